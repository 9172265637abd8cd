"""Streaming jobs: results independent of batch boundaries, restarts and redelivery."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedmart.plans.ingest import current_records, feed_records
from feedmart.plans.revenue import revenue_daily
from feedmart.sources.tables import load
from feedmart.streaming.pages import hourly_records, run_hourly_monitor, run_page_ingest
from feedmart.streaming.revenue import run_revenue_stream


def _land_in_parts(df, order_col, folder, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one sub-folder per arrival."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


def test_revenue_stream_survives_restart_and_redelivery(spark, sf001, root):
    entries = load(spark, sf001, "revenue_entries")
    staged = _land_in_parts(entries.unionByName(entries.limit(50)), "recorded_at", f"{root}/staged", 4)
    landing = f"{root}/landing"
    _move_in(staged[:2], landing)
    run_revenue_stream(spark, landing, root)
    _move_in(staged[2:], landing)
    result = run_revenue_stream(spark, landing, root)
    expected = revenue_daily(entries)
    assert sorted(result.collect()) == sorted(expected.collect())


def test_page_ingest_survives_restart_and_matches_batch(spark, sf001, root):
    pages = load(spark, sf001, "api_pages")
    staged = _land_in_parts(pages.unionByName(pages.limit(5)), "fetched_at", f"{root}/staged", 3)
    landing = f"{root}/landing"
    _move_in(staged[:1], landing)
    run_page_ingest(spark, landing, root)
    _move_in(staged[1:], landing)
    result = run_page_ingest(spark, landing, root)
    expected = current_records(feed_records(pages))
    assert sorted(result.collect()) == sorted(expected.collect())


def test_hourly_monitor_counts_late_files_in_any_order(spark, sf001, root):
    pages = load(spark, sf001, "api_pages")
    staged = _land_in_parts(pages, "fetched_at", f"{root}/staged", 4)
    landing = f"{root}/landing"
    _move_in(staged[3:], landing)
    run_hourly_monitor(spark, landing, root, files_per_batch=1)
    _move_in([staged[1], staged[0], staged[2]], landing)
    result = run_hourly_monitor(spark, landing, root, files_per_batch=1)
    assert sorted(result.collect()) == sorted(hourly_records(pages).collect())
