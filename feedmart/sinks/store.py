"""Named tables with full-replacement refresh, published together.

A folder of tables holds immutable versions and a log of commits::

    root/<name>/v-<time>-<id>/           Parquet files of one version
    root/exports/<name>/v-<time>-<id>/   the same rows as CSV
    root/_commits/c-<time>-<id>          which tables got which new versions

Nothing of a run can be read before its commit, one small file written last.  It names the new
versions of all tables of the run, so they become current at the same moment, and a run that
stops anywhere before leaves every table as it was.  Old versions are kept (a reader may still
be scanning them); retention is a separate clean-up concern.  File operations go through
Hadoop's FileSystem, so the same code works on any storage Spark can write to.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.profile import preview
from feedmart.sinks.csv import write_csv

COMMITS = "_commits"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _stamp(kind: str) -> str:
    return f"{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    """Finished commits, newest first."""
    fs, commits = _fs_path(spark, f"{root}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return sorted((n for n in names if n.startswith("c-")), reverse=True)


def _read_commit(spark: SparkSession, root: str, commit: str) -> dict[str, str]:
    fs, path = _fs_path(spark, f"{root}/{COMMITS}/{commit}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Latest committed version of a table, or None if it was never stored."""
    for commit in _commit_names(spark, root):
        versions = _read_commit(spark, root, commit)
        if name in versions:
            return versions[name]
    return None


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Current versions of all tables as of one moment, for reading several tables of the same run."""
    versions: dict[str, str] = {}
    for commit in _commit_names(spark, root):
        versions = _read_commit(spark, root, commit) | versions
    return versions


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return current_version(spark, root, name) is not None


def _known_version(spark: SparkSession, root: str, name: str) -> str:
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has not been stored under {root}")
    return version


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a stored table by name, without recomputing it."""
    return spark.read.parquet(f"{root}/{name}/{_known_version(spark, root, name)}")


def export_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder with the CSV export of a table's current version."""
    return f"{root}/exports/{name}/{_known_version(spark, root, name)}"


@dataclass
class StoredTable:
    """What a refresh reports: the run metadata of one table."""

    name: str
    path: str
    num_records: int
    num_columns: int
    preview: list = field(default_factory=list)
    commit: str | None = None

    @property
    def version(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def new_version_path(root: str, name: str) -> str:
    """Where a new, not yet visible version of a table may be written."""
    return f"{root}/{name}/{_stamp('v')}"


def stage_table(df: DataFrame, root: str, name: str) -> StoredTable:
    """Write ``df`` as a new, not yet visible version of table ``name``.

    The row count is observed while writing, so the data is scanned once.
    """
    if not df.columns:
        raise ValueError("a stored table needs at least one column; give the empty table a schema")
    path = new_version_path(root, name)
    obs = Observation(f"store_{name}_{uuid.uuid4().hex}".replace("-", "_"))
    df.observe(obs, F.count(F.lit(1)).alias("num_records")).write.mode("errorifexists").parquet(path)
    return StoredTable(name=name, path=path, num_records=int(obs.get["num_records"]), num_columns=len(df.columns))


def commit_tables(spark: SparkSession, root: str, staged: Iterable[StoredTable]) -> str:
    """Make staged versions current, all at the same moment.

    The commit is written under a temporary name and then renamed, so that a
    reader never finds half of it.
    """
    staged = list(staged)
    text = json.dumps({t.name: t.version for t in staged}, sort_keys=True)
    commit = _stamp("c")
    fs, draft = _fs_path(spark, f"{root}/{COMMITS}/.draft-{commit}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(draft, _fs_path(spark, f"{root}/{COMMITS}/{commit}")[1]):
        raise OSError(f"cannot commit {', '.join(t.name for t in staged)} under {root}")
    for t in staged:
        t.commit = commit
    return commit


def store_table(df: DataFrame, root: str, name: str) -> StoredTable:
    """Store ``df`` as the new full content of table ``name`` (write, then commit)."""
    stored = stage_table(df, root, name)
    commit_tables(df.sparkSession, root, [stored])
    return stored


class Release:
    """Tables of one run, with exports and previews, that become current together.

    :meth:`add` writes a table and everything that belongs to it; :meth:`read` gives later steps
    of the run what it wrote, and current tables for all other names; :meth:`publish` makes all
    of them current.  A run that fails before that changes nothing that readers see.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables: dict[str, StoredTable] = {}

    def add(self, df: DataFrame, name: str, order_by: Sequence[str] | None = None, export: bool = True) -> StoredTable:
        """Write ``df`` as table ``name``, export it as CSV and take its first five rows in ``order_by`` order.

        The export and the preview are read from the written version, so an
        upstream fetch is never repeated.
        """
        stored = stage_table(df, self.root, name)
        return self.include(stored, order_by, export)

    def include(self, stored: StoredTable, order_by: Sequence[str] | None = None, export: bool = True) -> StoredTable:
        """Take up a version that is already written."""
        table = self.spark.read.parquet(stored.path)
        if export:
            write_csv(table, f"{self.root}/exports/{stored.name}/{stored.version}")
        stored.preview = [r.asDict(recursive=True) for r in preview(table, order_by).collect()]
        self.tables[stored.name] = stored
        return stored

    def read(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.spark.read.parquet(self.tables[name].path)
        return read_table(self.spark, self.root, name)

    def publish(self) -> dict[str, StoredTable]:
        commit_tables(self.spark, self.root, self.tables.values())
        return self.tables


def drop_versions(spark: SparkSession, root: str, superseded: Iterable[StoredTable]) -> None:
    """Delete superseded versions of a table that the caller itself stored, one commit each.

    The commit goes first, so no reader can pick a version whose files are
    being removed.  A current version is left alone.
    """
    for t in superseded:
        if t.version == current_version(spark, root, t.name):
            continue
        fs, commit = _fs_path(spark, f"{root}/{COMMITS}/{t.commit}")
        fs.delete(commit, False)
        fs.delete(_fs_path(spark, t.path)[1], True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it already exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def stage_replacing(df: DataFrame, root: str, name: str, keys: Sequence[str]) -> StoredTable:
    """A new, not yet visible version of a small table: ``df``, and earlier rows whose ``keys`` aren't in it."""
    spark = df.sparkSession
    if table_exists(spark, root, name):
        old, new = read_table(spark, root, name).alias("old"), df.select(*keys).distinct().alias("new")
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]
        df = old.join(new, same, "left_anti").unionByName(df)
    return stage_table(df.coalesce(1), root, name)
