"""Publishing as a whole: what readers see after reruns, failures and stops."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from feedmart.plans import audit, registry, sketches
from feedmart.plans.ingest import ingest_pipeline
from feedmart.sinks.csv import read_csv
from feedmart.sinks.store import Release, current_versions, export_path, read_table, store_table
from feedmart.sources.tables import load


def breaks():
    """A value that fails when it is computed."""
    return F.raise_error(F.lit("made up for the test")).cast("long")


def test_tables_of_a_run_become_current_together(spark, root):
    store_table(spark.range(1), root, "a")
    run = Release(spark, root)
    run.add(spark.range(2), "a")
    run.add(run.read("a").where("id = 1"), "b")
    assert read_table(spark, root, "a").count() == 1 and set(current_versions(spark, root)) == {"a"}
    run.publish()
    assert read_table(spark, root, "a").count() == 2 and read_table(spark, root, "b").count() == 1
    assert read_csv(spark, export_path(spark, root, "b"), "id long").collect() == [(1,)]


def test_a_run_that_fails_leaves_all_tables(spark, root):
    store_table(spark.range(1), root, "a")
    before = current_versions(spark, root)
    run = Release(spark, root)
    run.add(spark.range(2), "a")
    with pytest.raises(Exception, match="made up"):
        run.add(spark.range(2).select(breaks().alias("id")), "b")
    assert current_versions(spark, root) == before


def test_failed_ingest_leaves_published_tables(spark, sf001, root):
    pages = load(spark, sf001, "api_pages")
    ingest_pipeline(pages, root, ("todos", "comments"), "merged", "copy")
    before = current_versions(spark, root)
    bad = pages.withColumn("status", F.when(F.col("feed") == "comments", breaks().cast("int")).otherwise(F.col("status")))
    with pytest.raises(Exception, match="made up"):
        ingest_pipeline(bad, root, ("todos", "comments"), "merged", "copy")
    assert current_versions(spark, root) == before


def _service(tables, rows_per_page, broken=None):
    """A feed service held in memory; ``broken`` is an address that it answers with an error."""
    def read(address, timeout):
        feed, page = address.split("?_page=")
        page = int(page.split("&")[0]) - 1
        if address.startswith(f"{broken}?_page=2&"):
            return 404, None, "gone"
        return 200, "application/json", json.dumps(tables[feed][page * rows_per_page : (page + 1) * rows_per_page])

    return read


# Made up for the test: records of the four feeds, one of them repeated and one with odd text.
SERVED = {
    "todos": [{"id": i, "userId": i % 3, "title": f" t{i}\n", "completed": i % 2 == 0} for i in range(23)],
    "comments": [{"id": 1, "post_id": 2, "name": "é", "email": None, "body": '"x",\\'}] * 2,
    "albums": [],
    "photos": [{"id": i, "albumId": 1, "title": "", "url": "u", "thumbnailUrl": "t", "size": 2**40} for i in range(7)],
}
FEEDS = {f: f for f in SERVED}


def _pages(spark, rows):
    schema = "page_id long, feed string, url string, page_no long, fetched_at timestamp, status int, body string"
    return spark.createDataFrame([(i, feed, url, 1, at.replace(tzinfo=dt.timezone.utc), 200, json.dumps(body)) for i, feed, url, at, body in rows], schema)


CATALOG = ("asset string, expected_columns array<string>", [("raw_albums", ["id", "title"]), ("merged", ["x"])])


def test_only_batches_that_pass_are_published(spark, root):
    catalog = spark.createDataFrame(CATALOG[1], CATALOG[0])
    day = dt.datetime(2026, 9, 5, 12)
    good, gaps = [{"id": 1, "title": "a"}], [{"id": 2, "title": None}, {"id": 3}]
    rows = [(1, "albums", "p1", day, good), (2, "albums", "p1", day + dt.timedelta(days=1), gaps), (3, "albums", "p1", day + dt.timedelta(days=2), []), (4, "other", "p1", day, good)]
    verdicts = {r.dt.day: (r.num_records, r.failed_checks, r.published) for r in audit.publish_batches(_pages(spark, rows), catalog, root).collect()}
    assert verdicts == {5: (1, [], True), 6: (2, ["null_rate"], False), 7: (0, ["columns", "null_rate", "row_count"], False)}
    assert [r.id for r in audit.read_published(spark, root, "albums").collect()] == [1]
    assert {(r.id, r.failed_checks[0]) for r in audit.read_set_aside(spark, root, "albums").collect()} == {(2, "null_rate"), (3, "null_rate")}
    # The second day comes again, mended: it replaces its batch and touches no other.
    for _ in range(2):
        audit.publish_batches(_pages(spark, [(5, "albums", "p1", day + dt.timedelta(days=1), [{"id": 9, "title": "b"}])]), catalog, root)
    assert sorted(r.id for r in audit.read_published(spark, root, "albums").collect()) == [1, 9]
    assert audit.read_set_aside(spark, root, "albums").count() == 0
    assert read_table(spark, root, "batch_verdicts").count() == 3


def test_registry_only_grows_and_stops_unknown_keys(spark, root):
    day = dt.datetime(2026, 9, 5)
    first = _pages(spark, [(1, "albums", "p1", day, [{"id": 1, "title": None}]), (2, "albums", "p2", day + dt.timedelta(1), [{"id": "1", "title": "x"}])])
    assert registry.register_keys(first, root) == 4
    assert registry.register_keys(first, root) == 0
    before = sorted(map(str, registry.schema_versions(spark, root).collect()))
    registry.require_known_keys(first, root)
    late = _pages(spark, [(3, "albums", "p1", day - dt.timedelta(3), [{"id": None, "Extra_Key": 1}]), (4, "photos", "p1", day, [{"id": 1}])])
    with pytest.raises(registry.UnknownKeysError, match="albums: Extra_Key; photos: id"):
        registry.require_known_keys(late, root)
    registry.register_keys(late, root)
    after = registry.schema_versions(spark, root)
    assert sorted(map(str, after.where("feed = 'albums' and version <= 2").collect())) == before
    newest = {r.raw_key: (r.column, r.json_types, r.is_new) for r in after.where("feed = 'albums' and version = 3").collect()}
    assert newest == {"id": ("id", ["number", "string"], False), "title": ("title", ["string"], False), "Extra_Key": ("extrakey", ["number"], True)}


def test_payer_sketches_are_close_and_replaced_by_day(spark, root):
    days = spark.range(60_000).selectExpr("id % 50000 AS user_id", "timestamp_micros(1788000000000000 + (id % 40) * 86400000000) AS booked_at", "CAST(if(id % 7 = 0, -1, 1) AS DECIMAL(12,2)) AS amount")
    sketches.store_daily_payers(days, root)
    one_day = days.where("booked_at = timestamp_micros(1788000000000000)")
    sketches.store_daily_payers(one_day, root)
    daily = read_table(spark, root, "daily_payers")
    assert daily.count() == 40
    paying = days.where("amount > 0").select("user_id", F.trunc(F.to_date("booked_at"), "month").alias("month")).distinct()
    exact = dict(paying.groupBy("month").count().collect())
    got = {r.period_start: r.n_payers_est for r in sketches.period_payers(daily).where("period = 'month'").collect()}
    assert got.keys() == exact.keys() and all(abs(got[m] - exact[m]) <= 0.03 * exact[m] for m in exact)
