"""Keyed tables stored in hash buckets, merged by replacing only the buckets a batch touches.

A current-state table (one row per key) that receives frequent small
batches should not be rewritten whole for each batch.  Rows are stored by a
bucket of their key, below any leading columns, and a merge reads and
rewrites only the buckets that its batch touches.  The rewritten buckets
become current together in one commit, so a merge that fails leaves the table
as it was, and the cost of a merge grows with the touched buckets, not with
the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sinks.parts import PartedTable

BUCKET = "bucket"


def key_bucket(keys: list[str], n_buckets: int) -> Column:
    """Bucket number of a row's key."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def bucketed_table(spark: SparkSession, root: str, name: str, schema: T.StructType, lead: list[str]) -> PartedTable:
    """The table ``name`` under ``root`` with the columns of ``schema``, stored by ``lead`` and bucket."""
    by = T.StructType([*[schema[c] for c in lead], T.StructField(BUCKET, T.IntegerType())])
    return PartedTable(spark, root, name, T.StructType([f for f in schema.fields if f.name not in lead]), by)


def merge_buckets(table: PartedTable, batch: DataFrame, keys: list[str],
                  merge: Callable[[DataFrame, DataFrame], DataFrame], n_buckets: int = 64) -> None:
    """Merge ``batch`` into ``table``; ``merge(old_rows, batch)`` returns the new rows of the touched buckets."""
    rows = batch.withColumn(BUCKET, key_bucket(keys, n_buckets))
    part = F.to_json(F.array(*[F.col(c).cast("string") for c in table.keys]))
    touched = [r.part for r in rows.select(part.alias("part")).distinct().collect()]  # at most n_buckets for each leading value
    if not touched:
        return
    columns = batch.columns
    old = table.read(part.isin(touched)).select(*columns)
    merged = merge(old, batch).withColumn(BUCKET, key_bucket(keys, n_buckets)).checkpoint()
    table.replace(merged, merged.groupBy(*table.keys).agg(F.count(F.lit(1)).alias("n_rows")))
