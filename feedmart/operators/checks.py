"""Data checks as one-row reports ``(check_name, observed, passed)``.

Each check is an aggregate expression, so a validation report of several
checks scans its table once: all observations are computed in a single
``agg`` and then turned into rows.  A null observation always fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "check_name string, observed double, passed boolean"


@dataclass(frozen=True)
class Check:
    """A named observation over a table and the rule it must pass."""

    name: str
    observe: Column
    passes: "callable"


def row_count_check(min_rows: int = 1) -> Check:
    """The table has at least ``min_rows`` rows (duplicates included)."""
    return Check("row_count", F.count(F.lit(1)).cast("double"), lambda o: o >= F.lit(float(min_rows)))


def null_rate_check(column: str, max_rate: float = 0.1) -> Check:
    """Share of rows where ``column`` is null, rounded to 6 places, at most ``max_rate``."""
    rate = F.round(F.avg(F.col(column).isNull().cast("double")), 6)
    return Check("null_rate", rate, lambda o: o <= F.lit(max_rate))


def totals_check(column: str, low: float = 1, high: float = 1e15) -> Check:
    """Sum of non-null ``column`` lies within ``[low, high]``."""
    return Check("totals", F.sum(F.col(column)).cast("double"), lambda o: o.between(F.lit(float(low)), F.lit(float(high))))


def columns_check(table_columns: Sequence[str], expected: DataFrame) -> Check:
    """Number of expected names that match no table column, ignoring case.

    ``expected`` is a one-row table with an ``expected_columns`` array (a
    catalog entry); the count is taken there and enters the report as a
    scalar subquery, so it costs nothing per table row.  A missing catalog
    entry gives a null observation, which fails.
    """
    present = F.array(*[F.lit(c.lower()) for c in table_columns]) if table_columns else F.array().cast("array<string>")
    missing = F.size(F.filter("expected_columns", lambda c: ~F.array_contains(present, F.lower(c))))
    return Check("columns", expected.select(missing.cast("double")).scalar(), lambda o: o == F.lit(0.0))


def run_checks(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All checks over ``table`` in one aggregation pass, one report row per check."""
    observed = table.agg(*[c.observe.alias(f"_o{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.col(f"_o{i}").alias("observed"),
                F.coalesce(c.passes(F.col(f"_o{i}")), F.lit(False)).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return observed.select(F.inline(rows))


def expected_columns(catalog: DataFrame, asset: str) -> DataFrame:
    """One-row table with the ``expected_columns`` of a catalog asset."""
    return catalog.where(F.col("asset") == asset).select("expected_columns")


def check_columns(table: DataFrame, catalog: DataFrame, asset: str) -> DataFrame:
    """Columns check of ``table`` against the catalog's expected columns of ``asset``."""
    return run_checks(table, [columns_check(table.columns, expected_columns(catalog, asset))])


def overall_passed(report: DataFrame) -> DataFrame:
    """One row: true only if every check of the report passed."""
    return report.agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"))
