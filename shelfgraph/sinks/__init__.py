"""Data sinks: plain Parquet tables, change logs and the graph built on top of them."""
