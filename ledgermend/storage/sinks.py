"""Writers for text files and Parquet folders.

Caller-supplied paths must not already exist. Only per-run output at a job-managed path is
overwritten when that run is written again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgermend.storage.files import StoragePath


def write_lines(lines_df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a single string column as text files, one line per row."""
    lines_df.write.mode("overwrite" if replace else "error").text(path)


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet and return the stored table."""
    df.write.mode("overwrite" if replace else "error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_column: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    writer = df.hint("rebalance", partition_column).write.partitionBy(partition_column)
    writer.save(path, file_format, mode="overwrite", partitionOverwriteMode="dynamic")


def replace_run_partitions(df: DataFrame, path: str, runs_df: DataFrame) -> DataFrame:
    """Overwrite the Parquet partitions for `runs_df` with `df` and return the stored table.

    Dynamic partition overwrite only replaces partitions that receive rows, so the partition of a
    run that no longer has any rows is cleared explicitly.
    """
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path).select(df.columns)

    if StoragePath(spark, path).exists():
        empty_runs_df = runs_df.select("run_id").subtract(
            df.select("run_id").distinct()
        )
        empty_df = df.drop("run_id").limit(0)
        for stale_run in empty_runs_df.intersect(
            read_target().select("run_id").distinct()
        ).collect():
            write_table(empty_df, f"{path}/run_id={stale_run.run_id}", replace=True)
    replace_partitions(df, path, "run_id")
    return read_target()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
