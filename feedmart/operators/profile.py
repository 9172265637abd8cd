"""Run metadata of a table: counts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATS_SCHEMA = "table_name string, num_records bigint, num_columns int"


def table_stats(table: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its row count and its number of top-level columns."""
    return table.agg(F.count(F.lit(1)).alias("num_records")).select(
        F.lit(name).alias("table_name"),
        F.col("num_records"),
        F.lit(len(table.columns)).cast("int").alias("num_columns"),
    )


def tables_stats(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_stats` of several tables as one report (one row per table)."""
    parts = [table_stats(df, name) for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], STATS_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(table: DataFrame, order_by: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``table`` in the stated order (all columns by default).

    Planned as a distributed top-k (``TakeOrderedAndProject``): each
    partition keeps its best ``n`` rows, so nothing large reaches one task.
    """
    keys = list(order_by) if order_by else list(table.columns)
    return table.orderBy(*[F.col(f"`{k}`").asc_nulls_first() for k in keys]).limit(n)
