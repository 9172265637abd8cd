"""Round trips and brute-force checks of jobs that have no expected-result SQL."""

from __future__ import annotations

import json
import os

import duckdb
from pyspark.sql import functions as F

from feedmart.operators.responses import FEED_SCHEMAS, counting_responses, decode_feed, records_per_response
from feedmart.plans import catalog, ingest
from feedmart.sources.tables import load


def _drop_nulls(v):
    if isinstance(v, dict):
        return {k: _drop_nulls(x) for k, x in v.items() if x is not None}
    return v


def test_inferred_union_holds_every_decoded_record(spark, sf001):
    pages = load(spark, sf001, "api_pages")
    out = ingest.inferred_schema_union(pages)
    per_feed = {r.feed: r.n for r in out.groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {feed: decode_feed(pages, feed).count() for feed in FEED_SCHEMAS}
    assert per_feed == {k: v for k, v in expected.items() if v}
    # Feeds send ids both as numbers and as zero-padded text, so the inferred column is text.
    assert dict(out.dtypes)["id"] == "string"
    ids = sorted(int(r.id) for r in out.where(F.col("feed") == "todos").collect())
    assert ids == sorted(r.id for r in decode_feed(pages, "todos").collect())


def test_hourly_monitor_matches_batch_windows(spark, sf001, root):
    from feedmart.functions.time import utc_hour_start
    from feedmart.streaming.pages import run_hourly_monitor
    from feedmart.streaming.common import table_glob

    pages = load(spark, sf001, "api_pages")
    got = run_hourly_monitor(spark, table_glob(sf001, "api_pages"), root)
    counted = records_per_response(counting_responses(pages))
    expected = counted.groupBy("feed", utc_hour_start("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.sum("n_records").cast("long").alias("n_records"))
    assert sorted(got.collect()) == sorted(expected.collect())
