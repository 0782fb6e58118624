"""Size thresholds and tuning settings, with defaults that the Spark session config can override."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size at which one side of a join is broadcast.
BROADCAST_BYTES = IntSetting("spark.ledgermend.broadcastBytes", 32 << 20)
# Groups with at most this many rows are too small to be worth splitting for skew.
SMALL_GROUP_ROWS = IntSetting("spark.ledgermend.smallGroupRows", 10_000)
# Maximum input file bytes per micro-batch. A larger backlog is processed over multiple batches.
BATCH_BYTES = IntSetting("spark.ledgermend.batchBytes", 16 << 30)
# If set, repartition request lines across this many tasks. Helps when input is a few small files.
PARSE_TASKS = IntSetting("spark.ledgermend.parseTasks", 0)
# If set, the number of state partitions for a new stream. Each one commits in every micro-batch.
STATE_PARTITIONS = IntSetting("spark.ledgermend.statePartitions", 0)

# Splits of a skewed group are hash-partitioned, which only balances if each task gets several.
PIECES_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession, total_rows: int) -> float:
    """Return the rows per task in a balanced shuffle. Larger groups are considered skewed."""
    return max(
        SMALL_GROUP_ROWS.of(spark), total_rows / get_shuffle_partitions(spark), 1
    )
