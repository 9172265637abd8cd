"""Current records, history versions, lineage and the catalog build."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from feedmart.functions.time import utc_instant
from feedmart.plans.catalog import build_order, catalog_assets, materialize_all_assets
from feedmart.plans.fetch import http_json_scan
from feedmart.plans.ingest import CUTOFF, current_records, feed_records, merge_current_records, read_current_records, users_history
from feedmart.sinks.store import read_table, store_table
from feedmart.sources.tables import load


def _pages(spark, rows):
    return spark.createDataFrame(
        [(pid, feed, url, 1, ts, 200, body) for pid, feed, url, ts, body in rows],
        "page_id long, feed string, url string, page_no long, fetched_at long, status int, body string",
    ).withColumn("fetched_at", F.timestamp_seconds("fetched_at"))


def test_merge_equals_full_recompute_and_is_idempotent(spark, sf001, root):
    pages = load(spark, sf001, "api_pages")
    before = F.col("fetched_at") < utc_instant(CUTOFF)
    path = f"{root}/current_records"
    merge_current_records(feed_records(pages.where(before)), path)
    full = sorted(current_records(feed_records(pages)).collect())
    for _ in range(2):
        merge_current_records(feed_records(pages.where(~before)), path)
        assert sorted(read_current_records(spark, path).collect()) == full


def test_users_history_versions(spark):
    # Made-up users feed responses: user 1 changes e-mail once, then returns to the same content.
    def u(email):
        return json.dumps([{"id": 1, "name": "A", "email": email}])

    rows = [(1, "users", "p1", 100, u("a@x")), (2, "users", "p1", 200, u("a@x")),
            (3, "users", "p1", 300, u("b@x")), (4, "users", "p1", 400, u("b@x"))]
    got = users_history(_pages(spark, rows)).orderBy("valid_from").collect()
    assert [(r.email, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.is_current) for r in got] == [
        ("a@x", 100.0, 300.0, False), ("b@x", 300.0, None, True)]


def test_build_order_respects_inputs(spark, sf001):
    catalog = load(spark, sf001, "feed_catalog")
    pages = load(spark, sf001, "api_pages")
    assets = build_order(catalog_assets(catalog, pages, load(spark, sf001, "revenue_entries"), {}))
    position = {a.name: i for i, a in enumerate(assets)}
    for a in assets:
        for d in set(a.depends_on) | set(a.inputs):
            if d in position:
                assert position[d] < position[a.name]


def test_failed_asset_keeps_previous_table_and_blocks_dependents(spark, sf001, root):
    catalog = spark.createDataFrame(
        [("raw_todos", "api_fetch", []), ("merged_data", "transform", ["raw_todos"]),
         ("final_analytics", "transform", ["merged_data"])],
        "asset string, kind string, depends_on array<string>",
    )
    todos = load(spark, sf001, "todos")
    store_table(todos.limit(3), root, "merged_data")
    # A feed table missing from the inputs makes the fetch asset fail to build.
    out = materialize_all_assets(spark, root, catalog, load(spark, sf001, "api_pages"),
                                 load(spark, sf001, "revenue_entries"), {})
    counts = {r.asset: r.num_records for r in out.collect()}
    assert counts == {"raw_todos": None, "merged_data": 3, "final_analytics": None}
    assert read_table(spark, root, "merged_data").count() == 3


def test_http_scan_reads_each_address_once_and_fails_on_missing(spark, root):
    folder = f"{root}/files"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/a.json", "w", encoding="utf-8") as fh:
        fh.write('[{"id": 1}]\n  \n')
    addresses = spark.createDataFrame([(1, f"file://{folder}/a.json"), (2, f"file://{folder}/a.json")],
                                      "page_id long, address string")
    got = sorted(http_json_scan(addresses, root).collect())
    assert [(r.page_id, r.body) for r in got] == [(1, '[{"id": 1}]\n  \n'), (2, '[{"id": 1}]\n  \n')]
    missing = spark.createDataFrame([(3, f"file://{folder}/none.json")], "page_id long, address string")
    with pytest.raises(Exception):
        http_json_scan(missing, root).collect()


def test_rerun_with_same_run_id_rebuilds_only_failed_assets(spark, sf001, root):
    import os

    catalog = spark.createDataFrame(
        [("raw_todos", "api_fetch", []), ("raw_comments", "api_fetch", []),
         ("merged_data", "transform", ["raw_todos", "raw_comments"])],
        "asset string, kind string, depends_on array<string>",
    )
    pages = load(spark, sf001, "api_pages")
    ledger = load(spark, sf001, "revenue_entries")
    todos = load(spark, sf001, "todos")
    # First run: the comments table schema is missing, so raw_comments and merged_data fail.
    first = {r.asset: r.num_records for r in
             materialize_all_assets(spark, root, catalog, pages, ledger, {"todos": todos}, run_id="r1").collect()}
    assert first["raw_todos"] > 0 and first["raw_comments"] is None and first["merged_data"] is None
    versions_before = sorted(os.listdir(f"{root}/raw_todos"))
    second = {r.asset: r.num_records for r in materialize_all_assets(
        spark, root, catalog, pages, ledger, {"todos": todos, "comments": load(spark, sf001, "comments")},
        run_id="r1").collect()}
    assert sorted(os.listdir(f"{root}/raw_todos")) == versions_before
    assert second["merged_data"] == second["raw_todos"] + second["raw_comments"]


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_in_key_matches_plain_window(spark, direction):
    from pyspark.sql import Window

    from feedmart.operators.sequence import neighbour_in_key

    # Made-up events: a hot key with many rows over several buckets, gaps, and a key with one row.
    rows = [("hot", t, t * 7 % 13) for t in range(0, 400, 3)] + [("cold", 50, 1), ("b", 5, 2), ("b", 290, 3)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = neighbour_in_key(df, ["k"], ["t"], ["t", "v"], F.floor(F.col("t") / 97), direction=direction)
    w = Window.partitionBy("k").orderBy("t")
    shift = F.lag if direction == "previous" else F.lead
    expected = df.select("*", shift("t").over(w).alias("prev_t"), shift("v").over(w).alias("prev_v"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_bucketed_merge_rewrites_only_touched_buckets(spark, root):
    import datetime as dt

    def records(rows):
        return spark.createDataFrame(rows, "feed string, id long, page_id long, fetched_at timestamp, pos int, title string")

    t0 = dt.datetime(2026, 10, 1)
    path = f"{root}/current"
    merge_current_records(records([("todos", i, 1, t0, i, f"t{i}") for i in range(40)]), path, n_buckets=8)

    def versions():
        return {r.bucket: r.version for r in read_table(spark, root, "current_parts").collect()}

    before = versions()
    update = records([("todos", 7, 2, t0 + dt.timedelta(hours=1), 0, "new")])
    merge_current_records(update, path, n_buckets=8)
    after = versions()
    changed = [k for k in before if before[k] != after.get(k)]
    assert len(changed) == 1
    merge_current_records(update, path, n_buckets=8)
    rows = {r.id: r.title for r in read_current_records(spark, path).collect()}
    assert len(rows) == 40 and rows[7] == "new" and rows[8] == "t8"
