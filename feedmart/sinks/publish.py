"""Publishing a table: stored version, CSV export and run metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedmart.sinks.store import Release, StoredTable


def publish(df: DataFrame, root: str, name: str, order_by: Sequence[str] | None = None,
            export: bool = True) -> StoredTable:
    """Publish ``df`` as table ``name`` with its CSV export, and report its metadata.

    The table becomes current once the export is complete.
    """
    release = Release(df.sparkSession, root)
    stored = release.add(df, name, order_by, export)
    release.publish()
    return stored
