"""Spark settings the feedmart jobs are designed for.

The jobs never change the session they are given; these are the settings a
deployment should start Spark with.  Adaptive execution re-plans joins and
partition counts from runtime sizes and splits skewed join partitions (one
user, post or album may hold a large share of the rows); shuffle partitions
start high and are coalesced to the data actually shuffled.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "feedmart", conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with :data:`RECOMMENDED_CONF` (and ``conf`` on top)."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(key, value)
    return b
