"""Data sources: Parquet tables, broker topics, landing folders and file exports."""
