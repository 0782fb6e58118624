"""Base class and helpers for streaming jobs: job folders, checkpointing and idempotent batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ledgermend.storage.workspace import scratch_folder
from ledgermend.tuning import STATE_PARTITIONS

# Keep state on disk in RocksDB so that it is not limited by executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    Spark may replay the last micro-batch after a restart. To stay idempotent, every write uses the
    batch ID as its version, and a table that already has that version skips the write.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from its input streams."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a non-empty micro-batch of the plan's output into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def start(self, *streams: DataFrame, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the query, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.write)
        )
        with _temporary_settings(self.spark, _get_state_settings(self.spark)):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize a micro-batch as Parquet, then merge the stored copy.

        This ensures that the streaming operators run exactly once and commit their state, even if
        every write is then skipped. It also lets Spark plan the merge with the batch's actual size
        and with adaptive query execution, which is disabled for stateful queries.
        """
        with scratch_folder(self.spark, "batch") as batch_path:
            batch_df.write.parquet(batch_path)
            materialized_df = self.spark.read.schema(batch_df.schema).parquet(
                batch_path
            )
            if not materialized_df.isEmpty():
                self.merge(materialized_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its first and latest batch timestamps are equal. Batch
    timestamps are stored in the checkpoint, so replays are deterministic.
    """
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the `STATE_SETTINGS` the user has not set, plus the state partition count, if any."""
    settings = {
        key: STATE_SETTINGS[key]
        for key in STATE_SETTINGS
        if not spark.conf.get(key, None)
    }
    if num_partitions := STATE_PARTITIONS.of(spark):
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so it retains them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
