"""Star schema storage: Parquet tables, load operations and the run log."""
