"""Reading input tables and empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` that lies in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_table(spark: SparkSession, schema: T.StructType | str | None = None) -> DataFrame:
    """A table without rows; with no schema it also has no columns.

    It is neutral in :func:`feedmart.operators.combine.union_by_name`.
    Storing a table needs at least one column, so pass a schema for that.
    """
    return spark.createDataFrame([], schema if schema is not None else T.StructType([]))
