"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmart.sinks.store import StoredTable, drop_versions, read_table, store_table, table_exists


#: Files that one micro-batch takes, so that its cost is spread over many tasks.
FILES_PER_BATCH = 10_000


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_glob(folder: str, name: str) -> str:
    """Stream source path of a table stored as ``name.parquet`` (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


class VersionTrail:
    """Versions a streaming run has written, so superseded ones can be removed.

    Only versions written by this run are ever deleted, and the two newest
    are always kept (a reader may still be scanning the previous one).
    """

    def __init__(self, keep: int = 2):
        self.keep = keep
        self.written: dict[str, list[StoredTable]] = {}

    def add(self, spark: SparkSession, root: str, stored: StoredTable) -> None:
        trail = self.written.setdefault(stored.name, [])
        trail.append(stored)
        if len(trail) > self.keep:
            old, self.written[stored.name] = trail[: -self.keep], trail[-self.keep:]
            drop_versions(spark, root, old)


def upsert(root: str, name: str, keys: list[str], trail: VersionTrail | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink replacing the rows of ``keys`` present in the batch.

    The batch holds the complete new value of each key, so applying the same
    batch twice (a replay after a restart) gives the same table.
    """
    trail = trail or VersionTrail()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table_exists(spark, root, name):
            current = read_table(spark, root, name)
            merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            merged = batch
        trail.add(spark, root, store_table(merged, root, name))

    return apply


def run_available(writer, checkpoint: str):
    """Start a stream that processes all available input, wait for it, and return the query."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
