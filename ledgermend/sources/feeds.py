"""Streaming sources that watch a folder for new Parquet files or replay a stored log."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ledgermend.schemas import TableSchema, to_ddl
from ledgermend.sources.tables import TABLE_SCHEMAS, InputTables
from ledgermend.storage.files import StoragePath
from ledgermend.storage.workspace import new_folder_path
from ledgermend.tuning import BATCH_BYTES


def read_folder_stream(
    spark: SparkSession, path: str, schema: TableSchema
) -> DataFrame:
    """Stream existing and new Parquet files from a folder, oldest file first."""
    reader = spark.readStream.schema(to_ddl(schema))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark)).parquet(str(path))


def read_table_stream(tables: InputTables, name: str) -> DataFrame:
    """Stream an input table in place, with no ordering guarantee."""
    # The file source accepts a single file only when the path is a glob pattern.
    return read_folder_stream(
        tables.spark, f"{tables.folder}/{{{name}.parquet}}", TABLE_SCHEMAS[name]
    )


def replay_in_order(log_df: DataFrame, arrival_column: str) -> DataFrame:
    """Replay a stored log as a stream ordered by `arrival_column`.

    Each backfill micro-batch then covers one contiguous time range, which a table's own files do
    not guarantee. The log is range-partitioned into files, whose modification times are then set
    to the intended read order.
    """
    spark = log_df.sparkSession
    folder = new_folder_path(spark, "replay")
    # Many rows can share a timestamp, so salt with the source partition ID to spread them over files.
    salted_df = log_df.withColumn("_origin", spark_partition_id())
    salted_df.repartitionByRange(arrival_column, "_origin").drop(
        "_origin"
    ).write.parquet(folder)
    files = StoragePath(spark, folder).find("part-*")
    for epoch_seconds, file in enumerate(files, start=int(time.time()) - len(files)):
        StoragePath(spark, file).set_modified(1000 * epoch_seconds)
    return read_folder_stream(spark, folder, dict(log_df.dtypes))
