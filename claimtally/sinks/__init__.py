"""Writers for human-readable CSV reports and incremental Parquet tables."""
