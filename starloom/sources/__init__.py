"""Sources and sinks: parquet folders, SQLite files and versioned tables."""
