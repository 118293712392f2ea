"""Storage I/O for files, Parquet tables, journals and scratch space."""
