"""A stored schema for every feed that only grows, to stop an ingest that meets unknown keys.

The registry keeps one row per key and JSON type that a feed has sent, with the version that
brought it.  New responses start new versions only for keys and types that are not there yet, so
registering the same responses again changes nothing, and no version is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.payload import json_type, payload_records
from feedmart.functions.text import json_column_name
from feedmart.operators.responses import counting_responses
from feedmart.plans.decode_sql import records_sql
from feedmart.sinks.store import read_table, store_table, table_exists
from feedmart.sources.tables import load
from feedmart.workspace import new_run_root

REGISTRY = "feed_schemas"
REGISTRY_COLUMNS = "feed string, raw_key string, json_type string, version int, valid_from timestamp"


class UnknownKeysError(ValueError):
    """Responses hold keys that the stored schema of their feed doesn't have."""


def sent_keys(pages: DataFrame) -> DataFrame:
    """First fetch of every key and JSON type of every feed; JSON null counts as no type."""
    responses = counting_responses(pages)
    records = responses.select("feed", "fetched_at", F.explode(payload_records(F.col("payload"), F.col("shape"))).alias("record"))
    entries = records.select("feed", "fetched_at", F.explode("record").alias("raw_key", "value"))
    typed = entries.select("feed", "raw_key", F.nullif(json_type(F.col("value")), F.lit("null")).alias("json_type"), "fetched_at")
    return typed.groupBy("feed", "raw_key", "json_type").agg(F.min("fetched_at").alias("valid_from"))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGISTRY) if table_exists(spark, root, REGISTRY) else spark.createDataFrame([], REGISTRY_COLUMNS)


def register_keys(pages: DataFrame, root: str) -> int:
    """Add what ``pages`` bring to the registry in ``root``; returns the number of new keys and types.

    Each fetch time that brings something new to a feed starts a version, after all versions
    that are stored.
    """
    spark = pages.sparkSession
    old = _stored(spark, root)
    sent = sent_keys(pages).checkpoint()  # a row per key and type
    known = old.select("feed", "raw_key", "json_type")
    same_key = (F.col("s.feed") == F.col("k.feed")) & (F.col("s.raw_key") == F.col("k.raw_key"))
    new = sent.alias("s").join(known.alias("k"), same_key & (F.col("s.json_type").eqNullSafe(F.col("k.json_type")) | F.col("s.json_type").isNull()), "left_anti")
    # A key without a value says nothing more once a value has come.
    first = F.min("valid_from").over(Window.partitionBy("feed", "raw_key"))
    new = new.withColumn("first", first).where(F.col("json_type").isNotNull() | (F.col("valid_from") == F.col("first"))).drop("first")
    latest = old.groupBy("feed").agg(F.max("version").alias("latest"))
    nth = F.dense_rank().over(Window.partitionBy("feed").orderBy("valid_from"))
    added = new.withColumn("nth", nth).join(latest, "feed", "left").select(
        "feed", "raw_key", "json_type", (F.coalesce("latest", F.lit(0)) + F.col("nth")).cast("int").alias("version"), "valid_from"
    ).checkpoint()
    n = added.count()
    if n:
        store_table(old.unionByName(added).coalesce(1), root, REGISTRY)
    return n


def schema_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every feed's schema, with all keys and types known by then."""
    stored = _stored(spark, root)
    versions = stored.select("feed", "version", "valid_from").distinct()
    known = stored.select("feed", "raw_key", "json_type", F.col("version").alias("since"))
    return (
        versions.join(known, "feed")
        .where(F.col("since") <= F.col("version"))
        .groupBy("feed", "version", "raw_key", "valid_from")
        .agg(F.array_sort(F.collect_set("json_type")).alias("json_types"), (F.min("since") == F.col("version")).alias("is_new"))
        .select("feed", "version", "raw_key", "valid_from", json_column_name(F.col("raw_key")).alias("column"), "json_types", "is_new")
    )


def require_known_keys(pages: DataFrame, root: str) -> None:
    """Raise an error that names each feed with keys that its latest stored schema doesn't have."""
    known = _stored(pages.sparkSession, root).select("feed", "raw_key").distinct()
    unknown = sent_keys(pages).join(known, ["feed", "raw_key"], "left_anti")
    found = unknown.groupBy("feed").agg(F.array_sort(F.collect_set("raw_key")).alias("keys")).orderBy("feed").collect()
    if found:
        raise UnknownKeysError("unknown keys in " + "; ".join(f"{r.feed}: {', '.join(r['keys'])}" for r in found))


def feed_schema_registry_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Register the keys of all landed responses and return every version."""
    root = root or new_run_root(spark, "feed_schema_registry")
    register_keys(load(spark, folder, "api_pages"), root)
    return schema_versions(spark, root)


FEED_SCHEMA_REGISTRY_SQL = "WITH " + records_sql() + """,
t AS (SELECT feed, key AS raw_key, fetched_at, CASE json_type(v) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string'
             WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type
      FROM kv WHERE key IS NOT NULL),
first_type AS (SELECT feed, raw_key, json_type, min(fetched_at) AS since FROM t WHERE json_type IS NOT NULL GROUP BY ALL),
first_key AS (SELECT feed, raw_key, min(fetched_at) AS since FROM t GROUP BY ALL),
starts AS (SELECT feed, since FROM first_type UNION SELECT feed, since FROM first_key),
versions AS (SELECT feed, since, row_number() OVER (PARTITION BY feed ORDER BY since)::INTEGER AS version FROM starts)
SELECT v.feed, v.version, k.raw_key, v.since AS valid_from, lower(replace(k.raw_key, '_', '')) AS "column",
       list_sort(coalesce((SELECT list(f.json_type) FROM first_type f WHERE f.feed = v.feed AND f.raw_key = k.raw_key AND f.since <= v.since), [])) AS json_types,
       k.since = v.since AS is_new
FROM versions v JOIN first_key k ON k.feed = v.feed AND k.since <= v.since"""
