"""Data sources: Parquet tables, text files, a database and file streams."""
