"""Streaming monitors for service health, dispatch sessions and unanswered requests.

These jobs do not use watermarks, which would drop out-of-order rows. They keep their state in
partitioned tables instead, and each micro-batch reads only the partitions its rows map to.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    try_divide,
    window,
)

from ledgermend.functions.http_status import is_unavailable, is_posted, is_rejected
from ledgermend.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    interval,
    timestamp_literal,
)
from ledgermend.operators.joins import anti_join, lookup_join, filter_to_batch_range
from ledgermend.schemas import MANIFEST_SCHEMA, REQUEST_KEY, RESPONSE_SCHEMA
from ledgermend.sources.feeds import replay_in_order, read_folder_stream
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import run_concurrently
from ledgermend.storage.tables import KeyedTable, VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path
from ledgermend.streaming.job import StreamJob

# The response log schema without its two large payload columns, which no monitor reads.
CALL_SCHEMA = {
    name: RESPONSE_SCHEMA[name]
    for name in RESPONSE_SCHEMA
    if name not in ("request", "response_body")
}


class CallMonitor(StreamJob):
    """Base job that aggregates deduplicated, on-time calls. Late calls go to a separate table.

    Duplicates share the same `logged_at`, so deduplication only checks the batch's time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self.late_after = late_after_hours * HOUR
        self.late = VersionedTable(spark, f"{folder}/late", CALL_SCHEMA)
        seen_schema = {name: CALL_SCHEMA[name] for name in ("response_id", "logged_at")}
        self.seen = VersionedTable(
            spark, f"{folder}/seen", seen_schema, "unix_date(date(logged_at)) div 7"
        )

    @abstractmethod
    def count(self, calls_df: DataFrame, batch_id: int) -> None:
        """Aggregate new calls into the job's table."""

    def plan(self, responses: DataFrame) -> DataFrame:
        return responses.select(*CALL_SCHEMA)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = filter_to_batch_range(
            self.seen.near(batch_df, before=batch_id), batch_df, "logged_at"
        )
        calls_df = materialize(anti_join(batch_df.distinct(), seen_df, ["response_id"]))
        is_late = col("logged_at") - col("sent_at") > interval(self.late_after)
        run_concurrently(
            self.spark,
            lambda: self.seen.append(calls_df, batch_id),
            lambda: self.late.append(calls_df.where(is_late), batch_id),
            lambda: self.count(calls_df.where(~is_late), batch_id),
        )


class HealthMonitor(CallMonitor):
    """Counts calls in sliding windows and recommends a pause when most find the service unavailable."""

    WINDOW, SLIDE = "15 minutes", "5 minutes"
    MIN_DOWN_CALLS = 3
    _SUMS = ("calls", "posted", "rejected", "down", "timed_calls", "total_ms")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder, late_after_hours)
        schema = {
            "window_start": "timestamp_ntz",
            **dict.fromkeys(self._SUMS, "bigint"),
        }
        self.windows = KeyedTable(spark, f"{folder}/windows", schema, ["window_start"])

    def count(self, calls_df: DataFrame, batch_id: int) -> None:
        window_start = window("sent_at", self.WINDOW, self.SLIDE)["start"]
        batch_metrics_df = calls_df.groupBy(window_start.alias("window_start")).agg(
            F.count("*").alias("calls"),
            count_if(is_posted()).alias("posted"),
            count_if(is_rejected()).alias("rejected"),
            count_if(is_unavailable()).alias("down"),
            F.count("elapsed_ms").alias("timed_calls"),
            F.sum("elapsed_ms").alias("total_ms"),
        )
        self.windows.merge(batch_metrics_df, self._combine, batch_id)

    def _combine(self, windows_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._SUMS)
        return windows_df.groupBy("window_start").agg(*sums)

    def result(self) -> DataFrame:
        down_calls = col("down")
        return self.windows.read().select(
            "window_start",
            "calls",
            "posted",
            "rejected",
            down_calls,
            try_divide("total_ms", "timed_calls").alias("mean_elapsed_ms"),
            (
                (down_calls >= self.MIN_DOWN_CALLS) & (2 * down_calls > col("calls"))
            ).alias("should_pause"),
        )


class SessionMonitor(CallMonitor):
    """Sessionizes each run's calls. Sessions are visible immediately and extended by later batches.

    Calls are pre-aggregated into tumbling windows the size of the session gap, so no window can
    contain a session boundary. Each run therefore contributes at most 48 rows per day to the window
    function that merges them with its stored sessions.
    """

    GAP = 30 * MINUTE
    _SUMS = ("calls", "posted", "transport_errors")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder, late_after_hours)
        schema = {
            "run_id": "bigint",
            "first_sent_at": "timestamp_ntz",
            "last_sent_at": "timestamp_ntz",
            **dict.fromkeys(self._SUMS, "bigint"),
        }
        self.sessions = KeyedTable(spark, f"{folder}/sessions", schema, ["run_id"])

    def count(self, calls_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = calls_df.groupBy(
            "run_id", floor_time(col("sent_at"), self.GAP)
        ).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("calls"),
            count_if(is_posted()).alias("posted"),
            count_if(isnull("status_code")).alias("transport_errors"),
        )
        self.sessions.merge(
            partial_sessions_df.select(*self.sessions.layout), self._combine, batch_id
        )

    def _combine(self, partial_sessions_df: DataFrame) -> DataFrame:
        run_window = Window.partitionBy("run_id").orderBy("first_sent_at")
        previous_end = F.max("last_sent_at").over(
            run_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_sent_at") - previous_end > interval(self.GAP)
        return (
            partial_sessions_df.withColumn("follows_gap", is_new_session)
            .withColumn("session_no", count_if("follows_gap").over(run_window))
            .groupBy("run_id", "session_no")
            .agg(
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
                *(F.sum(name).alias(name) for name in self._SUMS),
            )
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class UnansweredRequestAlerts(StreamJob):
    """Alerts once for each staged request that has no call logged within `allowed_hours`.

    A request stays pending until a matching call arrives or the response log's event time passes
    its deadline. If an on-time call is delivered after that, the alert is retracted through the
    `withdrawn` table, so the result does not depend on delivery order.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, allowed_hours: int = 4
    ) -> None:
        super().__init__(spark, folder)
        self.allowed_hours = allowed_hours
        request_schema = {**MANIFEST_SCHEMA, "due_at": "timestamp_ntz"}
        call_schema = {name: CALL_SCHEMA[name] for name in (*REQUEST_KEY, "logged_at")}
        clock_schema = {"logged_at": CALL_SCHEMA["logged_at"]}
        self.waiting = VersionedTable(spark, f"{folder}/waiting", request_schema)
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", request_schema, "run_id"
        )
        self.withdrawn = VersionedTable(spark, f"{folder}/withdrawn", request_schema)
        self.calls = VersionedTable(spark, f"{folder}/calls", call_schema, "run_id")
        self.clock = VersionedTable(spark, f"{folder}/clock", clock_schema)
        self.heartbeats = VersionedTable(
            spark, f"{folder}/heartbeats", clock_schema, merge_after=None
        )

    def declare_complete(self, until: datetime) -> None:
        """Write a heartbeat declaring that all calls up to `until` have been delivered.

        An idle response log does not advance event time, yet that is exactly when alerts are needed.
        """
        heartbeat_time = timestamp_literal(until).alias("logged_at")
        self.heartbeats.append(
            self.spark.range(1, numPartitions=1).select(heartbeat_time)
        )

    def plan(self, manifest: DataFrame, responses: DataFrame) -> DataFrame:
        heartbeats_df = read_folder_stream(
            self.spark, f"{self.heartbeats.path}/*-delta-*", self.clock.layout
        )
        due_at = col("staged_at") + interval(self.allowed_hours * HOUR)
        return (
            manifest.select(*MANIFEST_SCHEMA, due_at.alias("due_at"))
            .unionByName(responses.select(*self.calls.layout), allowMissingColumns=True)
            .unionByName(heartbeats_df, allowMissingColumns=True)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        calls_df = batch_df.select(*self.calls.layout).dropna()
        event_times_df = batch_df.select("logged_at").union(
            self.clock.read(before=batch_id)
        )
        run_concurrently(
            self.spark,
            lambda: self.calls.append(calls_df, batch_id),
            lambda: self.clock.replace(
                event_times_df.agg(F.max("logged_at").alias("logged_at")), batch_id
            ),
        )
        staged_df = batch_df.select(*self.waiting.layout).dropna()
        alerted_df = self.alerts.near(batch_df, before=batch_id)
        pending_df = staged_df.union(self.waiting.read(before=batch_id)).distinct()
        pending_df = materialize(anti_join(pending_df, alerted_df, REQUEST_KEY))
        # Only requests that are new in this batch can match a call from an earlier batch.
        candidate_calls_df = calls_df.union(self.calls.near(staged_df, before=batch_id))
        unanswered_df = materialize(
            pending_df.subtract(self._answered(pending_df, candidate_calls_df))
        )
        is_overdue = equal_null(col("due_at") < self.clock.read().scalar(), lit(True))
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(unanswered_df.where(is_overdue), batch_id),
            lambda: self.waiting.replace(unanswered_df.where(~is_overdue), batch_id),
            lambda: self.withdrawn.append(
                self._answered(alerted_df, calls_df), batch_id
            ),
        )

    @staticmethod
    def _answered(requests: DataFrame, calls_df: DataFrame) -> DataFrame:
        matched_df = lookup_join(calls_df, requests, REQUEST_KEY, "inner")
        on_time_df = matched_df.where("logged_at BETWEEN staged_at AND due_at")
        return on_time_df.select(requests.columns).distinct()

    def result(self) -> DataFrame:
        return anti_join(self.alerts.read(), self.withdrawn.read(), REQUEST_KEY)


def _read_call_stream(tables: InputTables) -> DataFrame:
    return replay_in_order(tables.responses.select(*CALL_SCHEMA), "logged_at")


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor posting service health in sliding windows and flag when sending should pause."""
    job = HealthMonitor(spark, new_folder_path(spark, "health"))
    return job.catch_up(_read_call_stream(InputTables(spark, data_dir)))


def stream_dispatch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's calls into sessions, which reveal its stops, restarts and replays."""
    job = SessionMonitor(spark, new_folder_path(spark, "sessions"))
    return job.catch_up(_read_call_stream(InputTables(spark, data_dir)))


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on staged requests with no call within four hours, or none by the end of the input."""
    tables = InputTables(spark, data_dir)
    streams = run_concurrently(
        spark,
        lambda: replay_in_order(tables.manifest, "staged_at"),
        lambda: _read_call_stream(tables),
    )
    job = UnansweredRequestAlerts(spark, new_folder_path(spark, "unanswered"))
    job.catch_up(*streams)
    job.declare_complete(until=datetime(9999, 1, 1))
    return job.catch_up(*streams)
