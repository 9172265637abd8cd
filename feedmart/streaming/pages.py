"""Streaming ingest of landed responses into current records, and an hourly monitor.

Current records: every micro-batch of new responses is decoded (stateless)
and merged into the stored current-records table by (feed, id), the later
response winning; only the id buckets the batch touches are rewritten.  The
merge is idempotent and order-insensitive, so replays after a restart and
responses delivered twice change nothing.
Unusable responses of the batch go to a quarantine table keyed by page_id.

Monitor: each micro-batch stores how many counting responses and records it
adds to the one-hour windows of ``fetched_at``, under its own batch id.  A
window is the sum of what all batches added to it, so responses may arrive in
any order and however late, and a batch replayed after a restart replaces its
own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.time import utc_hour_start
from feedmart.operators.responses import counting_responses, quarantine, records_per_response
from feedmart.plans.ingest import feed_records, merge_current_records, read_current_records
from feedmart.sinks.store import read_table, store_table, table_exists
from feedmart.streaming.common import FILES_PER_BATCH, VersionTrail, file_stream, run_available, table_glob
from feedmart.workspace import new_run_root

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def _ingest_batch(root: str):
    trail = VersionTrail()
    path = f"{root}/current_records"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_current_records(feed_records(batch), path)
        rejected = quarantine(batch).dropDuplicates(["page_id"])
        if table_exists(spark, root, "page_quarantine"):
            old = read_table(spark, root, "page_quarantine")
            rejected = old.join(rejected.select("page_id"), "page_id", "left_anti").unionByName(rejected)
        trail.add(spark, root, store_table(rejected, root, "page_quarantine"))

    return apply


def run_page_ingest(spark: SparkSession, source: str, root: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Ingest all response files available under ``source``; returns the current records."""
    stream = file_stream(spark, source, PAGES_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(_ingest_batch(root)), f"{root}/_checkpoints/page_ingest")
    return read_current_records(spark, f"{root}/current_records")


def streaming_page_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "streaming_page_ingest")
    return run_page_ingest(spark, table_glob(folder, "api_pages"), root)


def hourly_records(pages: DataFrame) -> DataFrame:
    """Counting responses and their records per feed and one-hour window."""
    counted = records_per_response(counting_responses(pages))
    return counted.groupBy("feed", utc_hour_start("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_responses"), F.sum("n_records").cast("long").alias("n_records")
    )


def run_hourly_monitor(spark: SparkSession, source: str, root: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Monitor all response files available under ``source``; returns the monitoring table."""
    counts = f"{root}/feed_records_hourly"

    def add(batch: DataFrame, batch_id: int) -> None:
        hourly_records(batch).coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}")

    stream = file_stream(spark, source, PAGES_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(add), f"{root}/_checkpoints/feed_records_hourly")
    parts = spark.read.schema("feed string, window_start timestamp, n_responses long, n_records long").parquet(counts)
    return parts.groupBy("feed", "window_start").agg(F.sum("n_responses").alias("n_responses"), F.sum("n_records").alias("n_records"))


def feed_records_hourly_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "feed_records_hourly_stream")
    return run_hourly_monitor(spark, table_glob(folder, "api_pages"), root)
