"""Stored tables made of parts, such as days, that are replaced one at a time.

The rows of a table lie in folders by version and part::

    root/<name>/version=v-<time>-<id>/<column>=<value>/   rows that one run wrote for a part
    <name>_parts                                          stored table: which version each part has

A run writes only the parts it works on and then stores the list of parts anew.  The list is an
ordinary stored table, so all parts of a run, and other tables with them, become current in one
commit, parts that the run didn't touch keep their versions, and a run that fails changes
nothing.  The list holds one row per part, and may hold more about each part than its version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.sinks.store import StoredTable, commit_tables, new_version_path, read_table, stage_table, table_exists


class PartedTable:
    """A table stored by the columns ``by``; ``schema`` lists its other columns."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType, by: T.StructType):
        self.spark, self.root, self.name = spark, root, name
        self.schema, self.by = schema, by
        self.keys = [f.name for f in by.fields]

    def parts(self) -> DataFrame | None:
        """The current parts with their versions, or None before the first run."""
        name = f"{self.name}_parts"
        return read_table(self.spark, self.root, name) if table_exists(self.spark, self.root, name) else None

    def stage(self, rows: DataFrame, parts: DataFrame) -> StoredTable:
        """Write new content for ``parts``, to be committed by the caller.

        ``parts`` has one row per replaced part: the columns of ``by``, ``n_rows`` (how many of
        ``rows`` belong to it) and any others.  Busy parts are written by several tasks.
        """
        path = new_version_path(self.root, self.name).replace(f"/{self.name}/v-", f"/{self.name}/version=v-")
        rows.select(*[f.name for f in self.schema.fields], *self.keys).hint("rebalance", *self.keys).write.partitionBy(*self.keys).parquet(path)
        new = parts.withColumn("version", F.lit(path.rsplit("=", 1)[-1]))
        old = self.parts()
        if old is not None:
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
            kept = old.alias("old").join(new.alias("new"), same, "left_anti")
            new = kept.unionByName(new, allowMissingColumns=True)
        return stage_table(new.coalesce(1), self.root, f"{self.name}_parts")

    def replace(self, rows: DataFrame, parts: DataFrame) -> None:
        """Write new content for ``parts`` and make it current."""
        commit_tables(self.spark, self.root, [self.stage(rows, parts)])

    def read(self, which: Column | None = None) -> DataFrame:
        """Rows of all current parts, or of those that ``which``, a condition on the list of parts, selects."""
        columns = [*[f.name for f in self.schema.fields], *self.keys]
        parts = self.parts()
        chosen = []
        if parts is not None:
            chosen = parts.where(F.col("n_rows") > 0).where(F.lit(True) if which is None else which).select("version", *[F.col(k).cast("string") for k in self.keys]).collect()
        full = T.StructType([*self.schema.fields, *self.by.fields, T.StructField("version", T.StringType())])
        if not chosen:
            return self.spark.createDataFrame([], full).select(*columns)
        folder_name = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        paths = ["/".join([self.root, self.name, f"version={row.version}", *[folder_name(k, row[k]) for k in self.keys]]) for row in chosen]
        return self.spark.read.schema(full).option("basePath", f"{self.root}/{self.name}").parquet(*paths).select(*columns)
