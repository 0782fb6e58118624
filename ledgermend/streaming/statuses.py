"""Streaming jobs that track payment settlement, current status and stuck payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from ledgermend.functions.times import HOUR, epoch_micros, from_epoch_micros, interval
from ledgermend.operators.joins import (
    anti_join,
    filter_to_batch_keys,
    filter_to_batch_range,
)
from ledgermend.operators.responses import aggregate_calls_per_payment, with_payment_id
from ledgermend.operators.selection import is_failed
from ledgermend.operators.status import (
    CHANGE_ORDER,
    change,
    filter_valid_changes,
    build_status_periods,
)
from ledgermend.schemas import (
    FAILED,
    REQUEST_KEY,
    RESPONSE_SCHEMA,
    SETTLED,
    STATUS,
    STATUS_CHANGE_SCHEMA,
)
from ledgermend.sources.feeds import read_table_stream
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import run_concurrently
from ledgermend.storage.tables import KeyedTable, VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path
from ledgermend.streaming.job import StreamJob, deduplicate_stream


class SettlementTracker(StreamJob):
    """Tracks whether any posting of each payment succeeded. Later failures do not revert a success.

    Duplicate responses can arrive arbitrarily late, so the deduplication state retains every call.
    """

    def __init__(self, spark: SparkSession, folder: str, manifest: DataFrame) -> None:
        super().__init__(spark, folder)
        self.manifest = manifest
        schema = {
            "payment_id": "bigint",
            "responses": "bigint",
            "settled_at": "timestamp_ntz",
            "latest": "struct<sent_at: timestamp_ntz, response_id: bigint, status_code: int>",
        }
        self.settlements = KeyedTable(
            spark, f"{folder}/settlements", schema, ["payment_id"]
        )
        call_columns = ("response_id", *REQUEST_KEY, "status_code", "sent_at")
        unlinked_schema = {name: RESPONSE_SCHEMA[name] for name in call_columns}
        self.unlinked = VersionedTable(spark, f"{folder}/unlinked", unlinked_schema)

    def plan(self, responses: DataFrame) -> DataFrame:
        return deduplicate_stream(responses.select(*self.unlinked.layout))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = filter_to_batch_range(self.manifest, batch_df, "run_id")
        calls = materialize(with_payment_id(batch_df, manifest, "left"))
        is_linked = isnotnull("payment_id")
        updates = aggregate_calls_per_payment(calls.where(is_linked))
        run_concurrently(
            self.spark,
            lambda: self.unlinked.append(calls.where(~is_linked), batch_id),
            lambda: self.settlements.merge(updates, self._combine, batch_id),
        )

    @staticmethod
    def _combine(settlements: DataFrame) -> DataFrame:
        return settlements.groupBy("payment_id").agg(
            F.sum("responses").alias("responses"),
            F.min("settled_at").alias("settled_at"),
            F.max("latest").alias("latest"),
        )

    def result(self) -> DataFrame:
        return self.settlements.read().select(
            "payment_id",
            "responses",
            when(isnull("settled_at"), FAILED).otherwise(SETTLED).alias("new_status"),
            "settled_at",
            col("latest.status_code").alias("last_status_code"),
        )


class StatusTracker(StreamJob):
    """Tracks each payment's current status.

    The state holds a max and a min aggregate per payment, so the result is correct even with
    out-of-order or duplicate changes.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = {
            "payment_id": "bigint",
            STATUS: "string",
            "change_id": "bigint",
            "changed_at": "timestamp_ntz",
            "first_failed_at": "timestamp_ntz",
        }
        self.statuses = KeyedTable(spark, f"{folder}/statuses", schema, ["payment_id"])

    def plan(self, changes: DataFrame) -> DataFrame:
        first_failed_at = F.min(when(is_failed(), col("changed_at")))
        return (
            filter_valid_changes(changes)
            .groupBy("payment_id")
            .agg(
                F.max(change()).alias("last"), first_failed_at.alias("first_failed_at")
            )
            .select("payment_id", "last.*", "first_failed_at")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.statuses.read()


class StuckPaymentAlerts(StreamJob):
    """Alerts on continuous error periods that exceed a time limit, measured in event time.

    A late change can split, merge or close periods, so the periods of the payments in a batch are
    recomputed from their stored changes. Open periods still within the limit are stored as
    `watched` and become alerts once the maximum event time (`clock`) passes their deadline, even if
    the payment has no new changes.

    Changes and periods (`stays`) are hash-partitioned by payment ID, and a batch reads only the
    buckets it touches. `num_buckets` should exceed the number of payments in a typical batch and
    cannot be changed for an existing folder.
    """

    WATCHED, ALERT, DROPPED = "watched", "alert", "dropped"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit_hours: int = 7 * 24,
        num_buckets: int = 32,
    ) -> None:
        super().__init__(spark, folder)
        self.limit = limit_hours * HOUR
        change_schema = {
            name: STATUS_CHANGE_SCHEMA[name]
            for name in ("payment_id", *CHANGE_ORDER, STATUS)
        }
        bucket_expr = f"pmod(xxhash64(payment_id), {num_buckets:d})"
        self.changes = VersionedTable(
            spark, f"{folder}/changes", change_schema, bucket_expr
        )
        self.clock = VersionedTable(
            spark, f"{folder}/clock", {"changed_at": "timestamp_ntz"}
        )
        # first_change_id alone identifies a period. The other two columns are in the key so that
        # filters on them are pushed down to the file scan.
        key_schema = {
            "first_change_id": "bigint",
            "payment_id": "bigint",
            "failed_at": "timestamp_ntz",
        }
        period_schema = {
            **key_schema,
            "left_at": "timestamp_ntz",
            "next_status": "string",
            "state": "string",
        }
        self.stays = KeyedTable(
            spark,
            f"{folder}/stays",
            period_schema,
            list(key_schema),
            partition=bucket_expr,
        )

    def plan(self, changes: DataFrame) -> DataFrame:
        return filter_valid_changes(changes)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        old_max_time = self.clock.read(before=batch_id)
        event_times = batch_df.select("changed_at").union(old_max_time)
        new_max_time = event_times.agg(F.max("changed_at").alias("changed_at"))
        run_concurrently(
            self.spark,
            lambda: self.clock.replace(new_max_time, batch_id),
            lambda: self.changes.append(batch_df.distinct(), batch_id),
        )
        was_overdue = self._overdue_by(old_max_time)
        is_overdue = self._overdue_by(self.clock.read())

        stored_changes = self.changes.near(batch_df, before=batch_id)
        history = batch_df.union(
            filter_to_batch_keys(stored_changes, batch_df, ["payment_id"])
        )
        current_periods = materialize(self._notable_stays(history, is_overdue))
        stored_periods = self.stays.lookup(batch_df, ["payment_id"]).where(
            col("state") != self.DROPPED
        )
        dropped = anti_join(stored_periods, current_periods, ["first_change_id"])
        watched = self.stays.read().where(col("state") == self.WATCHED)
        newly_overdue = anti_join(
            watched.where(is_overdue & ~was_overdue), batch_df, ["payment_id"]
        )
        updates = current_periods.union(dropped.withColumn("state", lit(self.DROPPED)))
        updates = updates.union(newly_overdue.withColumn("state", lit(self.ALERT)))
        self.stays.upsert(updates, batch_id)

    def _overdue_by(self, max_time_df: DataFrame) -> Column:
        """Build a pushdown predicate for open periods that are overdue at the given event time."""
        max_time_row = max_time_df.select(epoch_micros(col("changed_at"))).first()
        if max_time_row is None:
            return lit(False)
        return col("failed_at") < from_epoch_micros(lit(max_time_row[0] - self.limit))

    def _notable_stays(self, history: DataFrame, is_overdue: Column) -> DataFrame:
        """Return the error periods that exceed the limit or are still open."""
        state = (
            when(col("left_at") - col("failed_at") > interval(self.limit), self.ALERT)
            .when(col("is_current") & is_overdue, self.ALERT)
            .when(col("is_current"), self.WATCHED)
        )
        return (
            build_status_periods(history)
            .where(is_failed())
            .withColumnsRenamed({"valid_from": "failed_at", "valid_to": "left_at"})
            .withColumn("state", state)
            .dropna(subset="state")
            .select(*self.stays.layout)
        )

    def result(self) -> DataFrame:
        return self.stays.read().where(col("state") == self.ALERT).drop("state")


def stream_settle_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the settlement table as responses arrive."""
    tables = InputTables(spark, data_dir)
    job = SettlementTracker(
        spark, new_folder_path(spark, "settlements"), tables.manifest
    )
    return job.catch_up(read_table_stream(tables, "post_response"))


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track payment statuses from the change feed; a late change never overrides a newer one."""
    job = StatusTracker(spark, new_folder_path(spark, "statuses"))
    return job.catch_up(
        read_table_stream(InputTables(spark, data_dir), "payment_status_change")
    )


def stream_stuck_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on payments in error status for over seven days, and record when they leave it."""
    job = StuckPaymentAlerts(spark, new_folder_path(spark, "stuck"))
    return job.catch_up(
        read_table_stream(InputTables(spark, data_dir), "payment_status_change")
    )
