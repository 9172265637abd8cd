"""Plan checks over every job: work stays in the JVM and no join pairs everything with everything."""

from __future__ import annotations

import pytest

from feedmart.jobs import JOBS

# Jobs whose Python work is the point: fetching addresses inside tasks.
FETCHING = {"http_json_scan", "page_landing_fetch"}
STREAMING = {"revenue_stream_daily", "streaming_page_ingest", "feed_records_hourly_stream"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - FETCHING - STREAMING))
def test_plan_is_jvm_only_without_cartesian_joins(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
