"""Test streaming jobs over several deliveries, with a restart after each and a simulated crash."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermend.crosscheck import load_expected_sql
from ledgermend.schemas import (
    FAILED,
    MANIFEST_SCHEMA,
    RESPONSE_SCHEMA,
    SETTLED,
    STATUS_CHANGE_SCHEMA,
)
from ledgermend.sources.feeds import read_folder_stream
from ledgermend.sources.tables import TABLE_SCHEMAS, InputTables
from ledgermend.streaming import monitors
from ledgermend.streaming.monitors import (
    HealthMonitor,
    SessionMonitor,
    UnansweredRequestAlerts,
)
from ledgermend.streaming.requests import stream_stage_requests
from ledgermend.streaming.statuses import (
    SettlementTracker,
    StatusTracker,
    StuckPaymentAlerts,
)
from ledgermend.tuning import BATCH_BYTES
from tests.support import (
    T0,
    Stop,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    response,
    collect_rows,
    run_sql,
    settings,
    fetch_sql_rows,
    collect_values,
)

NUM_DELIVERIES = 3


class WatchedFolder:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.layout = folder, schema
        self.feed = read_folder_stream(spark, folder, schema)

    def deliver(self, table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def deliver_rows(self, *rows):
        self.deliver(make_arrow_table(self.layout, rows))


@pytest.fixture
def feed_with_crash(spark, awkward_dir, tmp_path):
    """Return a function that streams the named tables through a job with a simulated crash.

    Each table is sorted by the given column, or shuffled if the column is None. On the second
    delivery, the job fails after writing its output but before Spark commits the micro-batch.
    """

    def split_table(table_name, sort_column):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled = table.take(random.Random(1).sample(range(len(table)), len(table)))
        table = table.sort_by(sort_column) if sort_column else shuffled
        chunk_size = len(table) // NUM_DELIVERIES + 1
        return [
            table.slice(start, chunk_size) for start in range(0, len(table), chunk_size)
        ]

    def run_job(job_factory, **sort_columns):
        sources = {
            name: WatchedFolder(spark, tmp_path / name, TABLE_SCHEMAS[name])
            for name in sort_columns
        }
        streams = [source.feed for source in sources.values()]
        for delivery_index in range(NUM_DELIVERIES):
            for name, source in sources.items():
                source.deliver(split_table(name, sort_columns[name])[delivery_index])
            if delivery_index == 1:
                with pytest.raises(StreamingQueryException, match="Stop"):
                    inject_failure_after_write(
                        job_factory(spark, tmp_path / "job")
                    ).catch_up(*streams)
            job = job_factory(spark, tmp_path / "job")
            job.catch_up(*streams)
        return job, streams

    return run_job


def inject_failure_after_write(job):
    original_write = job.write

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise Stop

    job.write = write_then_fail
    return job


def assert_staging_matches_batch(staged_df, data_dir):
    request_ids = collect_values(staged_df, "request_id")
    assert len(set(request_ids)) == len(request_ids)
    assert all(request_id.isdigit() for request_id in request_ids)
    ignored_columns = (
        "request_id",
        "payment_amt",
        "send_time_stamp",
        "payment_process_date",
    )
    actual_df = staged_df.drop(*ignored_columns)
    expected_df = run_sql(data_dir, load_expected_sql("prepare_repost_run"))
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_stream_staging_matches_batch_on_sample_data(spark, sample_dir):
    assert_staging_matches_batch(stream_stage_requests(spark, sample_dir), sample_dir)


def test_settlements_match_sql_after_crash(spark, awkward_dir, feed_with_crash):
    manifest_df = InputTables(spark, awkward_dir).manifest
    job, _ = feed_with_crash(
        lambda *args: SettlementTracker(*args, manifest_df), post_response=None
    )
    assert_matches_sql(job.result(), awkward_dir, "stream_settle_payments")
    unlinked_sql = (
        "SELECT DISTINCT response_id FROM post_response "
        "ANTI JOIN request_manifest USING (run_id, request_id)"
    )
    assert collect_rows(job.unlinked.read(), "response_id") == sorted(
        fetch_sql_rows(awkward_dir, unlinked_sql)
    )


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (StatusTracker, "stream_current_status"),
        (StuckPaymentAlerts, "stream_stuck_payments"),
    ],
)
def test_status_jobs_match_sql_after_crash(
    awkward_dir, feed_with_crash, job_type, name
):
    job, _ = feed_with_crash(job_type, payment_status_change=None)
    assert_matches_sql(job.result(), awkward_dir, name)


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (HealthMonitor, "stream_response_health"),
        (SessionMonitor, "stream_dispatch_sessions"),
    ],
)
def test_call_monitors_match_sql_after_crash(
    awkward_dir, feed_with_crash, job_type, name
):
    job, _ = feed_with_crash(job_type, post_response="logged_at")
    assert_matches_sql(job.result(), awkward_dir, name)
    late_sql = "SELECT DISTINCT response_id FROM post_response WHERE logged_at > sent_at + INTERVAL 1 DAY"
    assert collect_rows(job.late.read(), "response_id") == sorted(
        fetch_sql_rows(awkward_dir, late_sql)
    )


def test_unanswered_requests_match_sql_after_crash(awkward_dir, feed_with_crash):
    sort_columns = {"request_manifest": "staged_at", "post_response": "logged_at"}
    job, streams = feed_with_crash(UnansweredRequestAlerts, **sort_columns)
    assert not job.result().isEmpty()
    job.declare_complete(until=datetime(2030, 1, 1))
    assert_matches_sql(
        job.catch_up(*streams), awkward_dir, "stream_unanswered_requests"
    )


@pytest.mark.parametrize(
    "name", ["stream_response_health", "stream_unanswered_requests"]
)
def test_multi_batch_backfill_drops_no_rows(spark, awkward_dir, name):
    one_file_per_batch_conf = {
        BATCH_BYTES.key: "1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, one_file_per_batch_conf):
        assert_matches_sql(
            getattr(monitors, name)(spark, awkward_dir), awkward_dir, name
        )


def test_heartbeat_triggers_alerts_when_response_stream_is_idle(spark, tmp_path):
    manifest_source = WatchedFolder(spark, tmp_path / "a", MANIFEST_SCHEMA)
    response_source = WatchedFolder(spark, tmp_path / "b", RESPONSE_SCHEMA)
    job = UnansweredRequestAlerts(spark, tmp_path / "job")
    manifest_source.deliver_rows((1, "1", 1, T0), (1, "2", 2, at(hours=3)))
    assert job.catch_up(manifest_source.feed, response_source.feed).isEmpty()
    job.declare_complete(until=at(hours=6))
    assert collect_rows(job.catch_up(manifest_source.feed, response_source.feed)) == [
        (1, "1", 1, T0, at(hours=4))
    ]


def test_delayed_call_merges_two_sessions(spark, tmp_path):
    response_source = WatchedFolder(spark, tmp_path / "calls", RESPONSE_SCHEMA)
    job = SessionMonitor(spark, tmp_path / "job")
    response_source.deliver_rows(response(1), response(2, sent_at=at(minutes=60)))
    assert job.catch_up(response_source.feed).count() == 2
    response_source.deliver_rows(
        response(3, sent_at=at(minutes=30), logged_at=at(hours=9))
    )
    assert collect_rows(job.catch_up(response_source.feed)) == [
        (1, T0, at(minutes=60), 3, 3, 0)
    ]


def test_stuck_payment_alert_is_raised_on_timeout_then_updated_and_retracted(
    spark, tmp_path
):
    status_source = WatchedFolder(spark, tmp_path / "changes", STATUS_CHANGE_SCHEMA)
    job = StuckPaymentAlerts(spark, tmp_path / "job")
    query = job.start(status_source.feed)

    def collect_alerts_after(change_id, payment_id, status, changed_at):
        status_source.deliver_rows(
            (change_id, payment_id, status, None, changed_at, changed_at)
        )
        query.processAllAvailable()
        return collect_rows(job.result())

    try:
        assert collect_alerts_after(1, 1, FAILED, T0) == []
        assert collect_alerts_after(2, 2, "Pending", at(days=7)) == []
        assert collect_alerts_after(3, 2, SETTLED, at(days=9)) == [
            (1, 1, T0, None, None)
        ]
        assert collect_alerts_after(4, 1, SETTLED, at(days=8)) == [
            (1, 1, T0, at(days=8), SETTLED)
        ]
        assert collect_alerts_after(5, 1, "Pending", at(days=1)) == []
    finally:
        query.stop()


def test_duplicate_out_of_order_call_is_counted_once(spark, tmp_path):
    response_source = WatchedFolder(spark, tmp_path / "calls", RESPONSE_SCHEMA)
    job = SessionMonitor(spark, tmp_path / "job")
    for rows in ([response(2, sent_at=at(hours=1))], [response(1)] * 2, [response(1)]):
        response_source.deliver_rows(*rows)
        job.catch_up(response_source.feed)
    assert collect_rows(job.result(), "first_sent_at", "calls") == [
        (T0, 1),
        (at(hours=1), 1),
    ]


def test_out_of_order_rows_raise_and_retract_alerts(spark, tmp_path):
    manifest_source = WatchedFolder(spark, tmp_path / "a", MANIFEST_SCHEMA)
    response_source = WatchedFolder(spark, tmp_path / "b", RESPONSE_SCHEMA)
    job = UnansweredRequestAlerts(spark, tmp_path / "job")
    response_source.deliver_rows(response(1), response(9, sent_at=at(days=3)))
    assert job.catch_up(manifest_source.feed, response_source.feed).isEmpty()
    manifest_source.deliver_rows(*[(1, str(n), n, T0) for n in (1, 2, 3)])
    assert collect_values(
        job.catch_up(manifest_source.feed, response_source.feed), "payment_id"
    ) == [2, 3]
    manifest_source.deliver_rows((1, "3", 3, T0))
    response_source.deliver_rows(
        response(2, sent_at=at(hours=4)), response(3, sent_at=at(hours=5))
    )
    assert collect_values(
        job.catch_up(manifest_source.feed, response_source.feed), "payment_id"
    ) == [3]
    assert collect_values(job.alerts.read(), "payment_id") == [2, 3]
