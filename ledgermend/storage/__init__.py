"""Storage layer: shared scratch space, Parquet tables, text sinks and run folders."""
