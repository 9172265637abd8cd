"""Top-k reports with explicit, total ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``rank`` 1..k.

    ``order`` must be total (end with a unique key) so ranks are stable.  The
    limit runs as a distributed top-k first; the numbering then sees at most
    ``k`` rows, so its single-partition window is bounded by ``k``.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns])
