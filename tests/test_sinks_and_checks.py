"""CSV round trips, alerts, data checks and the archive."""

from __future__ import annotations

import datetime as dt
import json

from feedmart.operators.checks import null_rate_check, overall_passed, row_count_check, run_checks, totals_check
from feedmart.plans.revenue import ratio_change
from feedmart.sinks.csv import read_csv, write_csv


def test_csv_rerun_replaces(spark, root):
    df = spark.createDataFrame([(1, "a")], "id long, s string")
    write_csv(df, f"{root}/r.csv")
    write_csv(df, f"{root}/r.csv")
    assert read_csv(spark, f"{root}/r.csv", "id long, s string").count() == 1


def test_ratio_change_alert_rules(spark):
    df = spark.createDataFrame([(1, 100), (2, 104), (3, 0), (4, 50)], "d int, v long")
    rows = ratio_change(df, "v", "d").orderBy("d").collect()
    assert [r.ratio_change for r in rows] == [None, 0.04, -1.0, None]
    assert [r.alert for r in rows] == [False, False, True, False]


def test_checks_on_empty_table_fail(spark):
    empty = spark.createDataFrame([], "title string, size long")
    report = run_checks(empty, [row_count_check(1), null_rate_check("title"), totals_check("size")])
    got = {r.check_name: (r.observed, r.passed) for r in report.collect()}
    assert got == {"row_count": (0.0, False), "null_rate": (None, False), "totals": (None, False)}
    assert overall_passed(report).collect()[0].passed is False


def test_checks_pass_on_good_table_in_one_scan(spark):
    df = spark.createDataFrame([("a", 5), (None, 7), ("b", None)] * 10 + [("c", 1)] * 70, "title string, size long")
    report = run_checks(df, [row_count_check(1), null_rate_check("title"), totals_check("size")])
    got = {r.check_name: r.passed for r in report.collect()}
    assert got == {"row_count": True, "null_rate": True, "totals": True}
    final_plan = report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final_plan.count("Scan ExistingRDD") == 1
