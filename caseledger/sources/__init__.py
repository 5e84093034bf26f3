"""I/O for CSV files, the versioned Parquet database and shared scratch space."""
