"""One release of all tables a night: the raw tables, their unions and the marts belong together.

A run takes place for every date with new responses.  It fails if some feed sent responses that
day but none that can be used.  A run that succeeds writes all tables and their CSV exports and
then makes them current in one commit, together with the log of runs; a run that fails adds only
its line to the log, so readers keep the release before.  When several nights are due, only the
latest release is written, as nobody could read the ones between; the log has them all.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.payload import record_count
from feedmart.functions.time import utc_date
from feedmart.operators.combine import union_by_name
from feedmart.operators.responses import FEED_SCHEMAS, classify_responses, counting_responses, is_counting, latest_per_key, response_records
from feedmart.plans.decode_sql import RECORDS_SQL, SHAPE_SQL, USABLE
from feedmart.sinks.store import Release, read_table, table_exists
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

#: The tables of a release and the feeds whose records they hold.
RELEASED = {
    "raw_todos": ("todos",),
    "raw_comments": ("comments",),
    "merged_data": ("todos", "comments"),
    "final_analytics": ("todos", "comments"),
    "user_activity_mart": ("todos", "comments"),
    "raw_albums": ("albums",),
    "raw_photos": ("photos",),
    "enriched_albums": ("albums", "photos"),
    "album_stats": ("albums", "photos"),
    "album_engagement_mart": ("albums", "photos"),
}
FEEDS = sorted({f for feeds in RELEASED.values() for f in feeds})
RUNS = "release_runs"


def landed_responses(pages: DataFrame) -> DataFrame:
    """Every response of the released feeds with its date and number of records, null if it can't be used."""
    n = F.when(is_counting(), record_count(F.col("payload"), F.col("shape")))
    return classify_responses(pages.where(F.col("feed").isin(FEEDS))).select("feed", "url", "page_id", "fetched_at", utc_date("fetched_at").alias("run_date"), n.alias("n_records"))


def release_runs(responses: DataFrame) -> DataFrame:
    """For each run and table: the release that readers had after the run, and the table's records in it.

    Records are counted from what each date changed, page by page, so no run's tables are built.
    """
    usable = responses.groupBy("run_date", "feed").agg(F.bool_or(F.col("n_records").isNotNull()).alias("usable"))
    runs = usable.groupBy("run_date").agg(F.bool_and("usable").alias("succeeded"))
    versions = latest_per_key(responses.where("n_records is not null"), ["feed", "url", "run_date"], ["fetched_at", "page_id"])
    before = F.lag("n_records", 1, 0).over(Window.partitionBy("feed", "url").orderBy("run_date"))
    tables_of = F.create_map(*[x for f in FEEDS for x in (F.lit(f), F.array(*[F.lit(t) for t, feeds in RELEASED.items() if f in feeds]))])
    more = versions.select("feed", "run_date", (F.col("n_records") - before).alias("more")).groupBy("feed", "run_date").agg(F.sum("more").alias("more"))
    more = more.select("run_date", F.explode(tables_of[F.col("feed")]).alias("table_name"), "more").groupBy("run_date", "table_name").agg(F.sum("more").alias("more"))
    grid = runs.select("*", F.explode(F.array(*[F.lit(t) for t in RELEASED])).alias("table_name"))
    so_far = Window.partitionBy("table_name").orderBy("run_date")  # a row per run
    total = grid.join(more, ["run_date", "table_name"], "left").withColumn("total", F.sum(F.coalesce("more", F.lit(0))).over(so_far))

    def at_release(c: str):
        return F.last(F.when(F.col("succeeded"), F.col(c)), ignorenulls=True).over(so_far)

    return total.select("run_date", "table_name", at_release("run_date").alias("release_date"), at_release("total").alias("num_records"))


def release_tables(pages: DataFrame, root: str, until: dt.date | None = None) -> dt.date | None:
    """Do all runs up to the date ``until`` and return the date of the release that is then current.

    Running a date again gives the same release.
    """
    spark = pages.sparkSession
    if until is not None:
        pages = pages.where(utc_date("fetched_at") <= F.lit(until))
    responses = landed_responses(pages).checkpoint()  # a short row per response, without its body
    release = Release(spark, root)
    release.add(release_runs(responses), RUNS, ["run_date", "table_name"], export=False)
    newest = release.read(RUNS).agg(F.max("run_date").alias("run"), F.max("release_date").alias("released")).first()
    current = read_table(spark, root, RUNS).agg(F.max("release_date")).first()[0] if table_exists(spark, root, RUNS) else None
    failed = newest.run != newest.released
    if newest.released is not None and not (failed and newest.released == current):
        _add_tables(release, pages, responses.where(F.col("run_date") <= F.lit(newest.released)))
    release.publish()
    return newest.released


def _add_tables(release: Release, pages: DataFrame, responses: DataFrame) -> None:
    """Write the ten tables from the latest usable response of each page."""
    latest = latest_per_key(responses.where("n_records is not null"), ["feed", "url"], ["fetched_at", "page_id"]).select("page_id")
    bodies = pages.join(latest, "page_id", "left_semi")

    def add(table: str) -> None:
        feeds = RELEASED[table]
        if len(feeds) == 1:
            rows = response_records(counting_responses(bodies.where(F.col("feed") == feeds[0])), FEED_SCHEMAS[feeds[0]], keep=[]).drop("pos")
        else:
            rows = union_by_name(*[release.read(f"raw_{f}") for f in feeds])
        release.add(rows, table)

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        for n_feeds in (1, 2):  # the unions read the raw tables
            list(pool.map(add, [t for t, feeds in RELEASED.items() if len(feeds) == n_feeds]))


def release_all_tables_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Do every nightly run that the landed responses call for and report what readers had after each."""
    root = root or new_run_root(spark, "release_all_tables")
    release_tables(load(spark, folder, "api_pages"), root)
    return read_table(spark, root, RUNS)


_TABLES_SQL = ", ".join(f"('{t}', '{f}')" for t, feeds in RELEASED.items() for f in feeds)

RELEASE_ALL_TABLES_SQL = f"""
WITH a AS (SELECT *, CASE WHEN status = 200 THEN {SHAPE_SQL} END AS shape, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt
           FROM api_pages WHERE feed IN ('todos', 'comments', 'albums', 'photos')),
r AS (SELECT *, coalesce(shape IN {USABLE}, false) AS usable, {RECORDS_SQL} AS n FROM a),
f AS (SELECT dt, feed, bool_or(usable) AS usable FROM r GROUP BY dt, feed),
runs AS (SELECT dt AS run_date, bool_and(usable) AS succeeded FROM f GROUP BY dt),
rel AS (SELECT run_date, max(CASE WHEN succeeded THEN run_date END) OVER (ORDER BY run_date) AS release_date FROM runs),
p AS (SELECT run_date, feed, url, arg_max(n, (fetched_at, page_id)) AS n FROM rel JOIN r ON r.dt <= release_date AND usable GROUP BY run_date, feed, url),
t(table_name, feed) AS (VALUES {_TABLES_SQL})
SELECT rel.run_date, t.table_name, rel.release_date, CASE WHEN rel.release_date IS NOT NULL THEN coalesce(sum(p.n), 0)::BIGINT END AS num_records
FROM rel CROSS JOIN t LEFT JOIN p ON p.run_date = rel.run_date AND p.feed = t.feed
GROUP BY rel.run_date, t.table_name, rel.release_date"""
