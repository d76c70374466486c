"""Data sources: broker topics, file-based topics, dump files and Parquet tables."""
