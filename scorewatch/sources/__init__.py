"""Table I/O for catalog tables, Parquet directories and scratch storage."""
