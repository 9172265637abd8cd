"""Structured Streaming jobs over continuously landed files.

Each job reads new Parquet files of a folder (or glob) as a stream, keeps
its progress and state in a checkpoint under the shared folder, and writes
results through ``foreachBatch`` as idempotent upserts into stored tables,
so a restart neither loses nor double-counts input.  ``run_available``
processes everything present and returns, which is how a scheduled
(incremental batch) run uses them; a long-running service starts them with
a processing-time trigger instead.
"""
