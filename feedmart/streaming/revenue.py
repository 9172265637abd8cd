"""Streaming daily revenue from ledger entries arriving late and redelivered.

Entries are de-duplicated by ``entry_id`` in the stream's state (a
redelivery is dropped however late it arrives) and summed per UTC booking
day.  In update mode each micro-batch emits the new totals of the days it
touched; ``foreachBatch`` upserts them into the daily totals table.  State
and progress live in the checkpoint, so a restart resumes exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.time import utc_date
from feedmart.sinks.store import read_table
from feedmart.streaming.common import FILES_PER_BATCH, file_stream, run_available, table_glob, upsert
from feedmart.workspace import new_run_root

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("amount", T.DecimalType(12, 2)),
    ]
)


def daily_revenue_stream(entries: DataFrame) -> DataFrame:
    """Streaming plan: distinct entries summed per booking day."""
    return (
        entries.dropDuplicates(["entry_id"])
        .groupBy(utc_date("booked_at").alias("dt"))
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.count(F.lit(1)).alias("n_entries"),
        )
    )


def run_revenue_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Process all ledger files available under ``source``; returns the daily totals table."""
    stream = daily_revenue_stream(file_stream(spark, source, LEDGER_SCHEMA, files_per_batch))
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert(root, "revenue_daily_stream", ["dt"]))
    run_available(writer, f"{root}/_checkpoints/revenue_daily_stream")
    return read_table(spark, root, "revenue_daily_stream")


def revenue_stream_daily_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "revenue_stream_daily")
    return run_revenue_stream(spark, table_glob(folder, "revenue_entries"), root)
