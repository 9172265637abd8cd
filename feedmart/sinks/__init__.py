"""Writers: versioned Parquet tables, CSV exports and partitioned archives."""
