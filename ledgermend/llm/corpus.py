"""Helpers for text corpus tables, which are stored in one directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct

ROW_COLUMN = "row"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def wrap_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Wrap each row in a struct so that temporary columns can't collide with the caller's."""
    return df.select(struct("*").alias(ROW_COLUMN), *extra_cols)


def unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW_COLUMN}.*")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sample_by_hash(df: DataFrame, hash_col: Column, target_rows: int) -> DataFrame:
    """Sample approximately `target_rows` rows, keeping those with the lowest 64-bit `hash_col`.

    Use this as a prefilter for a sort with a limit, where every task would otherwise send its own
    top N rows.
    """
    return df.where(hash_col / 2.0**64 + 0.5 <= target_rows / max(df.count(), 1))
