"""Stacking by name, storing with full replacement, previews and counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from feedmart.operators.profile import preview, table_stats
from feedmart.sinks.store import read_table, store_table


def test_store_replaces_and_never_appends(spark, root):
    df = spark.range(5)
    store_table(df, root, "t")
    store_table(df.where("id < 2"), root, "t")
    store_table(df.where("id < 2"), root, "t")
    assert sorted(r.id for r in read_table(spark, root, "t").collect()) == [0, 1]


def test_failed_refresh_keeps_previous_table(spark, root):
    store_table(spark.range(3), root, "t")
    # A refresh that fails while it runs: the division raises on the executors.
    bad = spark.range(3).select((F.lit(1) / F.when(F.col("id") == 2, 0).otherwise(1)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        store_table(bad, root, "t")
    assert sorted(r.id for r in read_table(spark, root, "t").collect()) == [0, 1, 2]


def test_missing_table_raises(spark, root):
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "never_stored")


def test_table_stats_counts_rows_and_top_level_columns(spark):
    df = spark.createDataFrame([(1, (1, 2)), (1, (1, 2))], "id long, s struct<a:int,b:int>")
    row = table_stats(df, "t").collect()[0]
    assert (row.table_name, row.num_records, row.num_columns) == ("t", 2, 2)


def test_version_trail_keeps_two_newest_of_its_own(spark, root):
    import os

    from feedmart.streaming.common import VersionTrail

    store_table(spark.range(1), root, "t")
    before = set(os.listdir(f"{root}/t"))
    trail = VersionTrail()
    for n in range(2, 7):
        trail.add(spark, root, store_table(spark.range(n), root, "t"))
    versions = set(os.listdir(f"{root}/t")) - before
    assert len(versions) == 2
    assert before <= set(os.listdir(f"{root}/t"))
    assert read_table(spark, root, "t").count() == 6
