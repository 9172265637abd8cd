"""Data quality of the stored feed tables: checks, reports, keys, links and null profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions.text import sql_whitespace, trimmed
from feedmart.operators.checks import (
    check_columns,
    columns_check,
    expected_columns,
    null_rate_check,
    overall_passed,
    row_count_check,
    run_checks,
    totals_check,
)
from feedmart.sinks.store import read_table, store_table
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

PHOTOS_ASSET = "raw_photos"


# --- checks on the photos table ---------------------------------------------------

def check_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(load(spark, folder, "photos"), [row_count_check(1)])


def check_null_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(load(spark, folder, "photos"), [null_rate_check("title", 0.1)])


def check_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_checks(load(spark, folder, "photos"), [totals_check("size", 1, 1e15)])


def check_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_columns(load(spark, folder, "photos"), load(spark, folder, "feed_catalog"), PHOTOS_ASSET)


CHECK_ROW_COUNT_SQL = "SELECT 'row_count' AS check_name, count(*)::DOUBLE AS observed, count(*) >= 1 AS passed FROM photos"
CHECK_NULL_RATE_SQL = """
SELECT 'null_rate' AS check_name, round(avg((title IS NULL)::INT), 6) AS observed,
       coalesce(round(avg((title IS NULL)::INT), 6) <= 0.1, false) AS passed FROM photos
"""
CHECK_TOTALS_SQL = """
SELECT 'totals' AS check_name, sum(size)::DOUBLE AS observed,
       coalesce(sum(size)::DOUBLE BETWEEN 1 AND 1e15, false) AS passed FROM photos
"""
CHECK_COLUMNS_SQL = """
WITH e AS (SELECT unnest(expected_columns) AS c FROM feed_catalog WHERE asset = 'raw_photos'),
m AS (SELECT count(*) AS n FROM e WHERE lower(c) NOT IN (SELECT lower(column_name) FROM (DESCRIBE photos)))
SELECT 'columns' AS check_name, n::DOUBLE AS observed, n = 0 AS passed FROM m
"""


def validation_report(photos: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row count, expected columns, title null rate and size total of photos in one pass."""
    expected = expected_columns(catalog, PHOTOS_ASSET)
    checks = [
        row_count_check(1),
        columns_check(photos.columns, expected),
        null_rate_check("title", 0.1),
        totals_check("size", 1, 1e15),
    ]
    return run_checks(photos, checks)


def validation_report_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "validation_report")
    report = validation_report(load(spark, folder, "photos"), load(spark, folder, "feed_catalog"))
    store_table(report, root, "photos_validation")
    stored = read_table(spark, root, "photos_validation")
    store_table(overall_passed(stored), root, "photos_validation_verdict")
    return stored


VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    [CHECK_ROW_COUNT_SQL, CHECK_COLUMNS_SQL.replace("WITH e AS", "(WITH e AS") + ")", CHECK_NULL_RATE_SQL,
     CHECK_TOTALS_SQL]
)


# --- validation of all raw feed tables -----------------------------------------------

def feed_tables(catalog: DataFrame) -> list[tuple[str, str]]:
    """(asset, table) for every fetched feed of the catalog; the catalog is small metadata."""
    rows = catalog.where(F.col("kind") == "api_fetch").select("asset").collect()
    return [(r.asset, r.asset[len("raw_"):] if r.asset.startswith("raw_") else r.asset) for r in rows]


def raw_feeds_validation(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """Row count, expected columns and id null rate of every fetched feed's stored table."""
    reports = []
    for asset, table_name in feed_tables(catalog):
        table = load(spark, folder, table_name)
        expected = expected_columns(catalog, asset)
        checks = [
            row_count_check(1),
            columns_check(table.columns, expected),
            null_rate_check("id", 0.1),
        ]
        report = run_checks(table, checks)
        reports.append(report.select(F.lit(table_name).alias("table_name"), "*"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def raw_feeds_validation_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or new_run_root(spark, "raw_feeds_validation")
    report = raw_feeds_validation(spark, folder, load(spark, folder, "feed_catalog"))
    store_table(report, root, "raw_feeds_validation")
    stored = read_table(spark, root, "raw_feeds_validation")
    store_table(overall_passed(stored), root, "raw_feeds_validation_verdict")
    return stored


def _raw_feeds_validation_sql() -> str:
    parts = []
    for t in ("todos", "comments", "albums", "photos", "users", "posts"):
        parts.append(f"""
SELECT '{t}' AS table_name, 'row_count' AS check_name, count(*)::DOUBLE AS observed, count(*) >= 1 AS passed FROM {t}
UNION ALL
SELECT '{t}', 'columns', n::DOUBLE, n = 0 FROM (
  SELECT count(*) AS n FROM (SELECT unnest(expected_columns) AS c FROM feed_catalog WHERE asset = 'raw_{t}')
  WHERE lower(c) NOT IN (SELECT lower(column_name) FROM (DESCRIBE {t})))
UNION ALL
SELECT '{t}', 'null_rate', round(avg((id IS NULL)::INT), 6), coalesce(round(avg((id IS NULL)::INT), 6) <= 0.1, false)
FROM {t}""")
    return "\nUNION ALL\n".join(parts)


RAW_FEEDS_VALIDATION_SQL = _raw_feeds_validation_sql()


# --- keys and links ----------------------------------------------------------------

ID_COLUMNS = {
    "users": "id", "posts": "id", "comments": "id", "albums": "id", "photos": "id", "todos": "id",
    "api_pages": "page_id", "revenue_entries": "entry_id",
}


def key_uniqueness(table: DataFrame, name: str, id_col: str) -> DataFrame:
    """Repeated ids, exact copies and conflicting ids of one table.

    Rows are first grouped by all columns (two nulls equal), which is the
    exact distinct-row count; ids are then counted over those groups.
    """
    cols = [F.col(f"`{c}`") for c in table.columns]
    versions = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy(F.col(f"`{id_col}`").alias("_id")).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_id.agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("_id").alias("n_ids"),
        F.count_if(F.col("_id").isNotNull() & (F.col("_rows") > 1)).alias("n_repeated_ids"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("n_exact_copies"),
        F.count_if(F.col("_id").isNotNull() & (F.col("_versions") > 1)).alias("n_conflicting_ids"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "n_ids", "n_repeated_ids",
        F.coalesce("n_exact_copies", F.lit(0)).cast("long").alias("n_exact_copies"),
        "n_conflicting_ids",
        (F.col("n_repeated_ids") == 0).alias("passed"),
    )


def key_uniqueness_check_job(spark: SparkSession, folder: str) -> DataFrame:
    parts = [key_uniqueness(load(spark, folder, t), t, c) for t, c in ID_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_uniqueness_sql() -> str:
    parts = []
    for t, c in ID_COLUMNS.items():
        parts.append(f"""
SELECT '{t}' AS table_name, sum(r)::BIGINT AS n_rows, count(i)::BIGINT AS n_ids,
       count(*) FILTER (WHERE i IS NOT NULL AND r > 1)::BIGINT AS n_repeated_ids,
       (sum(r) - sum(v))::BIGINT AS n_exact_copies,
       count(*) FILTER (WHERE i IS NOT NULL AND v > 1)::BIGINT AS n_conflicting_ids,
       count(*) FILTER (WHERE i IS NOT NULL AND r > 1) = 0 AS passed
FROM (SELECT {c} AS i, sum(n) AS r, count(*) AS v
      FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 1)""")
    return "\nUNION ALL\n".join(parts)


KEY_UNIQUENESS_CHECK_SQL = _key_uniqueness_sql()

# Parent-child links between feed tables: (child, column, parent); parents are keyed by id.
LINKS = (
    ("posts", "user_id", "users"),
    ("albums", "user_id", "users"),
    ("todos", "user_id", "users"),
    ("revenue_entries", "user_id", "users"),
    ("comments", "post_id", "posts"),
    ("photos", "album_id", "albums"),
)


def orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Orphan rows and distinct orphan values of one link (nulls are neither).

    Child values are counted per value before the anti-join, so a hot key
    reaches the join as one row.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    parents = parent.select(F.col("id").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    missing = values.join(parents, "_v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    )


def referential_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for child, column, parent in LINKS:
        o = orphans(load(spark, folder, child), column, load(spark, folder, parent))
        parts.append(o.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            "orphan_rows", "orphan_keys", (F.col("orphan_rows") == 0).alias("passed"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT {col})::BIGINT AS orphan_keys, count(*) = 0 AS passed
FROM {c} WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.id = {c}.{col})"""
    for c, col, p in LINKS
)


# --- column profile -------------------------------------------------------------------

PROFILED_TABLES = ("users", "posts", "comments", "albums", "photos", "todos")


def column_null_profile(table: DataFrame, name: str) -> DataFrame:
    """Null and blank counts of every top-level column, from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(table.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        blank = F.count_if(trimmed(c) == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        aggs.append(blank.alias(f"_blank{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_null{i}").alias("n_null"),
                F.col(f"_blank{i}").alias("n_blank"),
            )
            for i, f in enumerate(table.schema.fields)
        ]
    )
    profiled = table.agg(*aggs).select(F.col("_rows"), F.inline(rows))
    return profiled.select(
        F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("n_rows"), "n_null", "n_blank",
        F.round(F.col("n_null").cast("double") / F.nullif(F.col("_rows"), F.lit(0)).cast("double"), 6).alias("null_rate"),
    )


def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    parts = [column_null_profile(load(spark, folder, t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- duplicates ------------------------------------------------------------------------

def duplicate_photo_report(photos: DataFrame) -> DataFrame:
    """Photo ids held by several rows: row count, distinct versions and their titles."""
    others = [F.col(f"`{c}`") for c in photos.columns]
    return (
        photos.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*others)).alias("n_versions"),
            F.array_sort(F.collect_set("title")).alias("titles"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_photo_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_photo_report(load(spark, folder, "photos"))


DUPLICATE_PHOTO_REPORT_SQL = """
SELECT id, count(*)::BIGINT AS n_rows,
       count(DISTINCT (id, album_id, title, url, thumbnail_url, size))::BIGINT AS n_versions,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), []) AS titles
FROM photos GROUP BY id HAVING count(*) > 1
"""


# Top-level columns of the profiled tables and whether they hold text.
_PROFILE_COLUMNS = {
    "users": [("id", 0), ("name", 1), ("username", 1), ("email", 1), ("address", 0), ("phone", 1), ("website", 1),
              ("company", 0)],
    "posts": [("id", 0), ("user_id", 0), ("title", 1), ("body", 1)],
    "comments": [("id", 0), ("post_id", 0), ("name", 1), ("email", 1), ("body", 1)],
    "albums": [("id", 0), ("user_id", 0), ("title", 1)],
    "photos": [("id", 0), ("album_id", 0), ("title", 1), ("url", 1), ("thumbnail_url", 1), ("size", 0)],
    "todos": [("id", 0), ("user_id", 0), ("title", 1), ("completed", 0)],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
       {"count(*) FILTER (WHERE trim(" + c + ", " + sql_whitespace() + ") = '')" if s else "0"}::BIGINT AS n_blank,
       round(count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / nullif(count(*), 0), 6) AS null_rate FROM {t}"""
    for t, cols in _PROFILE_COLUMNS.items()
    for c, s in cols
)
