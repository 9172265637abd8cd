"""Previous or next row within a key, without putting a whole key in one task.

A plain ``lag``/``lead`` window holds every row of a key in one task, so a
key with a large share of the rows (one url refetched very often, one very
active user) becomes a straggler.  :func:`neighbour_in_key` gives the same
exact answer while partitioning by (key, bucket), where the bucket is a
coarse ordering value such as the UTC day:

1. inside each (key, bucket) the neighbour comes from an ordinary window;
2. each (key, bucket) contributes its first and last row to a small table
   (one row per key and bucket), where a window over buckets finds the
   neighbouring non-empty bucket;
3. the row at the edge of a bucket takes its neighbour from that table.

The bucket must be monotone in the ordering (rows of a later bucket come
later), which holds for any truncation of the leading timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_in_key(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket: Column,
                     direction: str = "previous", prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that column of the previous (or next) row of the key.

    Rows are ordered by ``order`` (ascending, later columns break ties; the
    order must be total within a key).  The first (or last) row of a key gets
    nulls.  Key columns must not be null.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    b = "_bucket"
    data = df.withColumn(b, bucket)
    ordered = [F.col(c).asc() if forward else F.col(c).desc() for c in order]
    inner = Window.partitionBy(*keys, b).orderBy(*ordered)
    step = [F.lag(F.col(v)).over(inner).alias(prefix + v) for v in values]
    data = data.select("*", F.row_number().over(inner).alias("_pos"), *step)

    # The row of each bucket that borders the next bucket in the walking direction.
    edge_key = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if forward else F.min_by
    edges = data.groupBy(*keys, b).agg(pick(F.struct(*[F.col(v) for v in values]), edge_key).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(F.col(b).asc() if forward else F.col(b).desc())
    carried = edges.select(*keys, b, F.lag("_edge").over(across).alias("_carry"))

    # Joined on (key, bucket), the partitioning the windows already use, so the
    # wide rows are not shuffled again; the carried side has one row per bucket.
    out = data.join(carried, [*keys, b], "left")
    return out.select(
        *df.columns,
        *[F.when(F.col("_pos") == 1, F.col(f"_carry.{v}")).otherwise(F.col(prefix + v)).alias(prefix + v)
          for v in values],
    )
