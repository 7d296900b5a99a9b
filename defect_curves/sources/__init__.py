"""Data sources and sinks: Parquet directories, a SQL warehouse and saved results."""
