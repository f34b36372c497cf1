"""I/O for CSV extracts, Parquet tables, keyed upsert tables and shared scratch storage."""
