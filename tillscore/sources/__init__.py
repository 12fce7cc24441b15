"""I/O for Parquet and CSV tables, versioned tables and shared scratch space."""
