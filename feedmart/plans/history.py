"""Marts as every past nightly run would have built them.

A run uses the latest usable response of each page url.  So all that a run adds to the one before
is the responses fetched in between, and the history stores just those: each response once, under
the first run that used it.  Days don't depend on each other, so any range of them can be filled
in or redone alone.  The mart of a date is read from the latest response of each url up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.time import utc_date
from feedmart.operators.combine import union_by_name
from feedmart.operators.responses import FEED_SCHEMAS, counting_responses, latest_per_key, records_per_response, response_records
from feedmart.plans.decode_sql import RECORDS_SQL, SHAPE_SQL, USABLE
from feedmart.plans.marts import MARTS
from feedmart.sinks.parts import PartedTable
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

#: Runs start at this hour, UTC, and see what was fetched before it.
RUN_HOUR = 4
FIRST_RUN, LAST_RUN = dt.date(2026, 9, 1), dt.date(2026, 12, 1)
#: Days that are stored in one commit; a stopped backfill goes on after the last of them.
DAYS_AT_ONCE = 31

PAGE_VERSION = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)
BY_RUN = T.StructType([T.StructField("run_date", T.DateType())])
_EVERY_FEED = sorted({f for _, feeds in MARTS.values() for f in feeds})


def _first_run(fetched_at: str, start: dt.date) -> Column:
    """Date of the first run that sees a response."""
    return F.greatest(F.date_add(utc_date(F.col(fetched_at) - F.expr(f"INTERVAL {RUN_HOUR} HOURS")), 1), F.lit(start))


def _page_versions(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, "page_versions", PAGE_VERSION, BY_RUN)


def _calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))


def backfill(pages: DataFrame, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN, start: dt.date = FIRST_RUN, again: bool = False) -> int:
    """Store what each run from ``first`` to ``last`` adds to the history in ``root``; returns the number of runs filled in.

    Runs that are stored already are skipped unless ``again`` is set, so a stopped backfill goes
    on where it ended.  ``start`` is the first run of the whole history, which also takes all
    earlier responses.  Other runs stay as they are.
    """
    spark, table = pages.sparkSession, _page_versions(pages.sparkSession, root)
    stored = table.parts()
    done = set() if again or stored is None else {r.run_date for r in stored.select("run_date").collect()}
    todo = [d for d in (first + dt.timedelta(n) for n in range((last - first).days + 1)) if d not in done]
    own = pages.where(F.col("feed").isin(*_EVERY_FEED)).withColumn("run_date", _first_run("fetched_at", start))
    for at in range(0, len(todo), DAYS_AT_ONCE):
        runs = todo[at : at + DAYS_AT_ONCE]
        usable = records_per_response(counting_responses(own.where(F.col("run_date").isin(runs)))).drop("payload", "shape")
        rows = latest_per_key(usable, ["feed", "url", "run_date"], ["fetched_at", "page_id"]).checkpoint()
        counts = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"))
        parts = spark.createDataFrame([(d,) for d in runs], "run_date date").join(counts, "run_date", "left").select("run_date", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        table.replace(rows, parts)
    return len(todo)


def mart_at(spark: SparkSession, root: str, mart: str, run_date: dt.date) -> DataFrame:
    """The whole mart as the run of ``run_date`` would have built it."""
    seen = _page_versions(spark, root).read(F.col("run_date") <= F.lit(run_date))
    feeds = MARTS[mart][1]
    latest = latest_per_key(seen.where(F.col("feed").isin(*feeds)), ["feed", "url"], ["run_date"])
    responses = counting_responses(latest)
    return union_by_name(*[response_records(responses.where(F.col("feed") == f), FEED_SCHEMAS[f], keep=[]).drop("pos") for f in feeds])


def mart_sizes(spark: SparkSession, root: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Pages and records of both marts at every run, and how many pages changed since the run before.

    Sizes follow from what each run changed, so no run's state is built.
    """
    of_mart = F.create_map(*[F.lit(x) for m, (_, feeds) in MARTS.items() for f in feeds for x in (f, m)])
    before = F.lag("n_records").over(Window.partitionBy("feed", "url").orderBy("run_date"))
    changes = _page_versions(spark, root).read().select(of_mart[F.col("feed")].alias("mart"), "run_date", "n_records", before.alias("before"))
    daily = changes.groupBy("mart", "run_date").agg(
        F.count(F.lit(1)).alias("changed_pages"),
        F.sum(F.col("before").isNull().cast("long")).alias("new_pages"),
        F.sum(F.col("n_records") - F.coalesce("before", F.lit(0))).alias("more_records"),
    )
    runs = _calendar(spark, first, last).select(F.explode(F.array(*[F.lit(m) for m in MARTS])).alias("mart"), "run_date")
    so_far = Window.partitionBy("mart").orderBy("run_date")  # a row per run

    def total(c: str) -> Column:
        return F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long")

    return runs.join(daily, ["mart", "run_date"], "left").select(
        "mart", "run_date", total("new_pages").alias("num_pages"), total("more_records").alias("num_records"), F.coalesce("changed_pages", F.lit(0)).cast("long").alias("changed_pages")
    )


def mart_history_backfill_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fill in the history of both marts and report their sizes at every run."""
    root = root or new_run_root(spark, "mart_history_backfill")
    backfill(load(spark, folder, "api_pages"), root)
    return mart_sizes(spark, root)


MART_HISTORY_BACKFILL_SQL = f"""
WITH s AS (SELECT page_id, feed, url, fetched_at, {SHAPE_SQL} AS shape, body,
                  CASE WHEN feed IN ('todos', 'comments') THEN 'user_activity_mart' ELSE 'album_engagement_mart' END AS mart
           FROM api_pages WHERE status = 200 AND feed IN ('todos', 'comments', 'albums', 'photos')),
r AS (SELECT *, {RECORDS_SQL} AS n FROM s WHERE shape IN {USABLE}),
runs AS (SELECT unnest(generate_series(DATE '{FIRST_RUN}', DATE '{LAST_RUN}', INTERVAL 1 DAY))::DATE AS run_date),
used AS (SELECT run_date, mart, feed, url, arg_max(page_id, (fetched_at, page_id)) AS page_id, arg_max(n, (fetched_at, page_id)) AS n
         FROM runs JOIN r ON r.fetched_at < (run_date + INTERVAL {RUN_HOUR} HOUR) AT TIME ZONE 'UTC' GROUP BY ALL)
SELECT m.mart, runs.run_date, count(u.url)::BIGINT AS num_pages, coalesce(sum(u.n), 0)::BIGINT AS num_records,
       count(CASE WHEN p.url IS NULL THEN u.url END)::BIGINT AS changed_pages
FROM runs CROSS JOIN (VALUES ('user_activity_mart'), ('album_engagement_mart')) m(mart)
LEFT JOIN used u ON u.run_date = runs.run_date AND u.mart = m.mart
LEFT JOIN used p ON p.run_date = u.run_date - 1 AND p.url = u.url AND p.feed = u.feed AND p.page_id = u.page_id
GROUP BY ALL"""
