"""feedmart: JSON feed ingestion and data marts on Spark.

The library turns landed API responses into typed tables, stacks tables by
column name, publishes them as Parquet tables and CSV exports with row counts
and previews, and runs the enrichment joins, statistics, revenue alerts and
data-quality checks built on top of those tables.  Every operator is an
ordinary ``DataFrame -> DataFrame`` function; Spark plans and runs the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
