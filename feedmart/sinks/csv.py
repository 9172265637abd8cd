"""CSV export that reads back to the same rows.

Spark's CSV defaults trim blanks, escape quotes with a backslash and cut
timestamps to milliseconds.  The options below keep values exactly: quotes
are doubled (RFC 4180), white space is kept, multi-line values are quoted
and read back with ``multiLine``, and timestamps keep microseconds.  Nested
columns are written as JSON text.  A null is written as an empty field and an
empty string as ``""``; Spark's reader returns both as null, the one change a
round trip makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "encoding": "UTF-8",
}


def _nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType, T.VariantType))


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; flat columns unchanged."""
    return df.select(
        *[
            (F.to_json(F.col(f"`{f.name}`")) if _nested(f.dataType) else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV with one header row, replacing any earlier export at ``path``."""
    csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export written by :func:`write_csv` with a known schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").schema(schema).csv(path)


def csv_schema(schema: T.StructType) -> T.StructType:
    """Schema of an export: nested fields become strings."""
    return T.StructType(
        [T.StructField(f.name, T.StringType() if _nested(f.dataType) else f.dataType, True) for f in schema.fields]
    )
