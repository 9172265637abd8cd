"""Daily batches of landed responses, checked before anyone can read them.

A batch is what one feed brought on one UTC date.  A run decodes the batches it is given, counts
per expected column in how many records it is there and filled, and judges the batches by these
counts.  Records, counts and verdicts then become current in one commit.  Readers get the
batches that passed; the others lie beside them with the names of the checks they failed.  The
counts stay stored, so later questions about them need no response read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.payload import json_type, payload_records
from feedmart.functions.text import json_column_name
from feedmart.functions.time import utc_date
from feedmart.operators.responses import FEED_SCHEMAS, counting_responses, typed_records
from feedmart.plans.decode_sql import records_sql
from feedmart.sinks.parts import PartedTable
from feedmart.sinks.store import commit_tables, read_table, stage_replacing
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

MOST_NULLS = 0.1
SPIKE = 0.1
BATCH = ["feed", "dt"]
BY_DAY = T.StructType([T.StructField("dt", T.DateType())])


def checked_feeds(catalog: DataFrame) -> DataFrame:
    """``feed`` and its distinct expected columns, for every catalog asset ``raw_<feed>``."""
    return catalog.where(F.col("asset").startswith("raw_")).select(
        F.expr("substring(asset, 5)").alias("feed"), F.array_distinct("expected_columns").alias("expected")
    )


def batch_records(pages: DataFrame) -> DataFrame:
    """Decoded records of all successful responses: ``feed, dt, page_id, pos, record``."""
    responses = counting_responses(pages)
    return responses.select(
        "feed", utc_date("fetched_at").alias("dt"), "page_id", F.posexplode(payload_records(F.col("payload"), F.col("shape"))).alias("pos", "record")
    )


def count_columns(pages: DataFrame, records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Check results of every batch: one row per expected column, and one without a column for the batch itself.

    ``n_records`` counts the batch's records, ``n_present`` those with a key for the column and
    ``n_filled`` those with a value for it.  Keys are counted where they are read, so only
    counts are shuffled.
    """
    def keys(entries):
        return F.array_distinct(F.transform(F.map_keys(entries), json_column_name))

    filled = F.map_filter("record", lambda k, v: json_type(v) != "null")
    tagged = F.array_union(
        F.transform(keys(F.col("record")), lambda k: F.struct(k.alias("key"), F.lit(False).alias("filled"))),
        F.transform(keys(filled), lambda k: F.struct(k.alias("key"), F.lit(True).alias("filled"))),
    )
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(False).alias("filled")))
    seen = records.select(*BATCH, F.inline(F.concat(whole, tagged))).groupBy(*BATCH, "key", "filled").agg(F.count(F.lit(1)).alias("n"))
    totals = seen.where("key is null").select(*BATCH, F.col("n").alias("n_records"))
    columns = seen.where("key is not null").groupBy(*BATCH, "key").agg(
        F.sum(F.when(~F.col("filled"), F.col("n")).otherwise(0)).alias("n_present"), F.sum(F.when(F.col("filled"), F.col("n")).otherwise(0)).alias("n_filled")
    )
    batches = pages.select("feed", utc_date("fetched_at").alias("dt")).distinct().join(feeds, "feed")
    expected = batches.select(*BATCH, F.explode(F.concat("expected", F.array(F.lit(None).cast("string")))).alias("column_name"))
    return (
        expected.withColumn("key", json_column_name(F.col("column_name")))
        .join(totals, BATCH, "left")
        .join(columns, [*BATCH, "key"], "left")
        .select(*BATCH, "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_present", "n_filled")])
    )


def judge_batches(counts: DataFrame) -> DataFrame:
    """One row per batch: its records, the sorted names of failed checks, and whether it may be published.

    ``row_count`` fails without records, ``columns`` if no record has a key for some expected
    column, ``null_rate`` if some expected column is null in over a tenth of the records.  A
    batch without records fails all three.
    """
    column = F.col("column_name").isNotNull()
    nulls = F.col("n_records") - F.col("n_filled")
    judged = counts.groupBy(*BATCH).agg(
        F.max("n_records").alias("num_records"),
        F.coalesce(F.bool_or(column & (F.col("n_present") == 0)), F.lit(False)).alias("missing"),
        F.coalesce(F.bool_or(column & (nulls > F.col("n_records") * MOST_NULLS)), F.lit(False)).alias("empty"),
    )
    none = F.col("num_records") == 0
    failed = F.array_compact(F.array(F.when(none | F.col("missing"), "columns"), F.when(none | F.col("empty"), "null_rate"), F.when(none, "row_count")))
    return judged.select(*BATCH, "num_records", failed.alias("failed_checks"), (F.size(failed) == 0).alias("published"))


def _records_table(spark: SparkSession, root: str, feed: str) -> PartedTable:
    fields = [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()), *FEED_SCHEMAS[feed].fields]
    return PartedTable(spark, root, f"batches_{feed}", T.StructType(fields), BY_DAY)


def publish_batches(pages: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Check and store all batches in ``pages``; returns their verdicts.

    ``pages`` must hold whole batches.  A batch that was stored before is replaced, also when it
    fails now, and all other batches stay as they are.
    """
    spark = pages.sparkSession
    feeds = checked_feeds(catalog).where(F.col("feed").isin(*FEED_SCHEMAS))
    checked = pages.join(feeds.select("feed"), "feed", "left_semi")
    records = batch_records(checked).checkpoint()  # parsed once for the counts and for every feed's table
    counts = stage_replacing(count_columns(checked, records, feeds), root, "batch_column_counts", BATCH)
    own = checked.select("feed", utc_date("fetched_at").alias("dt")).distinct()
    judged = judge_batches(spark.read.parquet(counts.path).join(own, BATCH, "left_semi"))
    verdicts = stage_replacing(judged, root, "batch_verdicts", BATCH)
    staged = [counts, verdicts]
    current = spark.read.parquet(verdicts.path).join(own, BATCH, "left_semi")
    for feed in sorted(r.feed for r in own.select("feed").distinct().collect()):
        rows = typed_records(records.where(F.col("feed") == feed), "record", ["page_id", "pos", "dt"], FEED_SCHEMAS[feed])
        parts = current.where(F.col("feed") == feed).select("dt", F.col("num_records").alias("n_rows"), "published")
        staged.append(_records_table(spark, root, feed).stage(rows, parts))
    commit_tables(spark, root, staged)
    return current


def read_published(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Records of a feed's batches that passed their checks."""
    return _records_table(spark, root, feed).read(F.col("published"))


def read_set_aside(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Records of a feed's batches that failed, with the checks they failed."""
    verdicts = read_table(spark, root, "batch_verdicts").where(F.col("feed") == feed).select("dt", "failed_checks")
    return _records_table(spark, root, feed).read(~F.col("published")).join(verdicts, "dt")


def audited_daily_publish_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Check and publish the daily batches of all feeds."""
    root = root or new_run_root(spark, "audited_daily_publish")
    return publish_batches(load(spark, folder, "api_pages"), load(spark, folder, "feed_catalog"), root)


def null_spikes(counts: DataFrame) -> DataFrame:
    """Days on which a column is empty far more often than on all earlier days together.

    Works on stored check results alone, one row per feed, day and column.  The first day of a
    feed has nothing to compare with and is never a spike.
    """
    earlier = Window.partitionBy("feed", "column_name").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    nulls = F.col("n_records") - F.col("n_filled")
    summed = counts.where(F.col("column_name").isNotNull() & (F.col("n_records") > 0)).select(
        "feed", "dt", "column_name", nulls.alias("nulls"), "n_records", F.sum(nulls).over(earlier).alias("nulls_before"), F.sum("n_records").over(earlier).alias("n_before")
    )
    # nulls / n_records > nulls_before / n_before + 1 / 10, in whole numbers
    worse = 10 * (F.col("nulls") * F.col("n_before") - F.col("nulls_before") * F.col("n_records")) > F.col("n_records") * F.col("n_before")
    return summed.select(
        "feed", "dt", "column_name",
        F.round(F.col("nulls") / F.col("n_records"), 6).alias("null_rate"),
        F.round(F.col("nulls_before") / F.col("n_before"), 6).alias("usual_rate"),
        F.coalesce(worse, F.lit(False)).alias("spike"),
    )


def store_check_results(pages: DataFrame, catalog: DataFrame, root: str) -> None:
    """Count the columns of all batches in ``pages`` and store the results in place of earlier ones for the same batches."""
    feeds = checked_feeds(catalog)
    checked = pages.join(feeds.select("feed"), "feed", "left_semi")
    counts = count_columns(checked, batch_records(checked), feeds)
    commit_tables(pages.sparkSession, root, [stage_replacing(counts, root, "batch_column_counts", BATCH)])


def null_spike_watch_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the check results of all days and look for sudden gaps in them."""
    root = root or new_run_root(spark, "null_spike_watch")
    store_check_results(load(spark, folder, "api_pages"), load(spark, folder, "feed_catalog"), root)
    return null_spikes(read_table(spark, root, "batch_column_counts"))


_COUNTS_SQL = "WITH " + records_sql() + """,
cat AS (SELECT substr(asset, 5) AS feed, list_distinct(expected_columns) AS expected FROM feed_catalog WHERE starts_with(asset, 'raw_')),
batches AS (SELECT DISTINCT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt FROM api_pages WHERE feed IN (SELECT feed FROM cat)),
n AS (SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS n FROM rec GROUP BY ALL),
k AS (SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS dt, col, count(DISTINCT (page_id, pos)) AS n_present,
             count(DISTINCT CASE WHEN json_type(v) <> 'NULL' THEN (page_id, pos) END) AS n_filled FROM kv GROUP BY ALL),
wanted AS (SELECT feed, unnest(expected) AS column_name FROM cat),
counts AS (SELECT b.feed, b.dt, w.column_name, coalesce(n.n, 0) AS n, coalesce(k.n_present, 0) AS n_present, coalesce(k.n_filled, 0) AS n_filled
           FROM batches b LEFT JOIN wanted w USING (feed) LEFT JOIN n USING (feed, dt)
           LEFT JOIN k ON k.feed = b.feed AND k.dt = b.dt AND k.col = lower(replace(w.column_name, '_', '')))"""

AUDITED_DAILY_PUBLISH_SQL = _COUNTS_SQL + """,
f AS (SELECT feed, dt, max(n) AS num_records,
             list_filter([CASE WHEN max(n) = 0 OR bool_or(column_name IS NOT NULL AND n_present = 0) THEN 'columns' END,
                          CASE WHEN max(n) = 0 OR bool_or(column_name IS NOT NULL AND 10 * (n - n_filled) > n) THEN 'null_rate' END,
                          CASE WHEN max(n) = 0 THEN 'row_count' END], lambda x: x IS NOT NULL) AS failed_checks
      FROM counts GROUP BY feed, dt)
SELECT feed, dt, num_records, failed_checks, len(failed_checks) = 0 AS published FROM f"""

NULL_SPIKE_WATCH_SQL = _COUNTS_SQL + """,
d AS (SELECT feed, dt, column_name, n, n - n_filled AS nulls FROM counts WHERE n > 0 AND column_name IS NOT NULL),
e AS (SELECT a.feed, a.dt, a.column_name, a.n, a.nulls, sum(b.n) AS n_before, sum(b.nulls) AS nulls_before
      FROM d a LEFT JOIN d b ON a.feed = b.feed AND a.column_name = b.column_name AND b.dt < a.dt GROUP BY ALL)
SELECT feed, dt, column_name, round(nulls / n, 6) AS null_rate, round(nulls_before / n_before, 6) AS usual_rate,
       coalesce(10 * (nulls * n_before - nulls_before * n) > n * n_before, false) AS spike FROM e"""
