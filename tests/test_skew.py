"""Tests for task skew when a third of the rows share a key and broadcast joins are disabled."""

import uuid

import pytest
from pyspark.sql.functions import col, format_string, lit

from ledgermend.operators.components import connected_components
from ledgermend.operators.responses import linked_calls
from ledgermend.reports.duplicate_charges import detect_duplicate_charges
from ledgermend.reports.request_checks import link_orphans, request_verdicts
from ledgermend.tuning import BROADCAST_BYTES, SMALL_GROUP_ROWS
from tests.support import at, payment, make_payments_df, settings

ROWS, TASKS = 48_000, 16
NO_AUTO_OPTIMIZATION_SETTINGS = {
    BROADCAST_BYTES.key: "-1",
    SMALL_GROUP_ROWS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": str(TASKS),
}


def measure_shuffle_reads(spark, job):
    """Run the job and yield, for each stage, the number of shuffle records read per task."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, NO_AUTO_OPTIMIZATION_SETTINGS):
            job().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {
        stage_id for job_info in job_infos for stage_id in job_info.stageIds
    }:
        tasks = status_store.taskList(stage_id, 0, 1_000)
        task_metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
        yield [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]


def assert_no_skew(spark, job):
    large_stages = [
        reads for reads in measure_shuffle_reads(spark, job) if sum(reads) > ROWS / 4
    ]
    assert large_stages
    assert max(max(reads) / (sum(reads) / TASKS) for reads in large_stages) <= 2


@pytest.fixture(scope="module")
def requests(spark):
    """Requests where every third row has a placeholder ID that cannot identify its payment."""
    return spark.range(ROWS, numPartitions=2 * TASKS).selectExpr(
        "1L AS run_id",
        "if(id % 3 = 0, 'unknown', string(id)) AS request_id",
        "id AS payment_id",
    )


def test_no_skew_for_calls_without_request_id(spark, requests):
    calls = requests.selectExpr(
        "payment_id AS response_id",
        "run_id",
        "request_id",
        "200 AS status_code",
        "0 AS sent_at",
    )
    assert_no_skew(
        spark, lambda: linked_calls(calls, requests.where("request_id != 'unknown'"))
    )


@pytest.mark.parametrize("report", [link_orphans, request_verdicts])
def test_no_skew_for_lines_without_request_id_or_payment_keys(spark, requests, report):
    text = format_string('{"headerInfo": {"requestId": "%s"}}', "request_id").alias(
        "line_text"
    )
    position_cols = lit("a").alias("file_name"), col("payment_id").alias("byte_offset")
    lines = requests.select(*position_cols, "run_id", text)
    manifest = requests.where("payment_id % 3 = 1")
    assert_no_skew(
        spark, lambda: report(lines, manifest, make_payments_df(spark, payment(1)))
    )


def test_no_skew_for_large_connected_component(spark):
    parent_expr = (
        "CASE WHEN id = 0 THEN -2 WHEN id % 3 = 0 THEN 0 ELSE -2 - id END AS parent"
    )
    edges_df = spark.range(ROWS, numPartitions=TASKS).selectExpr(
        "id AS node", parent_expr
    )
    assert_no_skew(spark, lambda: connected_components(edges_df))


def test_shuffle_scales_linearly_for_burst_of_payments_with_two_versions(spark):
    def count_shuffled_rows(num_ids):
        rows = (
            payment(
                n,
                masked_payment_accnt_no="x",
                payment_create_dt=at(milliseconds=n + delay_ms),
            )
            for n in range(num_ids)
            for delay_ms in (0, 5_000)
        )
        burst_df = make_payments_df(spark, *rows)
        return sum(
            map(
                sum,
                measure_shuffle_reads(
                    spark, lambda: detect_duplicate_charges(burst_df)
                ),
            )
        )

    assert count_shuffled_rows(2_000) < 2.2 * count_shuffled_rows(1_000)
