"""End-to-end pipeline: select failed payments, stage them, post them once approved, and settle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermend.functions.text import parse_numeric_id
from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.dispatch import (
    POSTING_LIMITS,
    Limits,
    ResponseLog,
    request_call_key,
)
from ledgermend.operators.envelope import RequestOptions
from ledgermend.operators.joins import adaptive_join
from ledgermend.operators.lines import classify_lines
from ledgermend.operators.selection import SelectionCriteria, select_eligible_payments
from ledgermend.plans.audit_reports import report_block
from ledgermend.plans.rehearsal import REHEARSAL, REHEARSAL_DECRYPTOR, rehearsal_run
from ledgermend.plans.settlement import settle_confirmed
from ledgermend.plans.staging import stage_run
from ledgermend.schemas import FAILED, REQUEST_KEY, SETTLED
from ledgermend.services import Service, rehearsal_posting
from ledgermend.sources.tables import InputTables
from ledgermend.storage.runs import RunFolder
from ledgermend.storage.sinks import run_concurrently, write_lines
from ledgermend.storage.tables import empty_table
from ledgermend.storage.workspace import materialize

OUTCOME_SCHEMA = {
    "request_id": "string",
    "payment_id": "bigint",
    "payment_amt": "decimal(18,2)",
    "status_code": "int",
    "response_body": "string",
    "new_status": "string",
}


def repost(
    payments: DataFrame,
    rules: DataFrame,
    run: RunFolder,
    options: RequestOptions,
    *,
    decryptor: Decryptor,
    posting: Service,
    approved: bool,
    criteria: SelectionCriteria = SelectionCriteria(),
    limits: Limits = POSTING_LIMITS,
) -> DataFrame:
    """Stage, send and finalize a run, and return the outcome of each request that was sent.

    Without approval the run is only staged. Rerunning after approval or an interruption reuses
    the staged files and posts only the requests that have no stored response.
    """
    if not run.state().is_staged:
        stage_run(
            select_eligible_payments(payments, rules, criteria), run, options, decryptor
        )
    if not (approved and run.state().is_staged):
        return empty_table(run.spark, OUTCOME_SCHEMA)
    send_run(run, posting, limits)
    return finalize_run(run, payments)


def send_run(run: RunFolder, posting: Service, limits: Limits = POSTING_LIMITS) -> None:
    """Post requests from the run's staged files, so that exactly the approved payloads are sent.

    Raises `ValueError` before the first call unless the files contain each request in the
    manifest exactly once, and nothing else.
    """
    run.begin_sending()
    lines = run.spark.read.text(run.requests).select(
        lit(run.run_id).cast("bigint").alias("run_id"), col("value").alias("line_text")
    )
    classified = classify_lines(lines)
    requests = materialize(
        classified.select(*REQUEST_KEY, "request", request_call_key())
    )
    # Invalid lines have a null request id, so they never offset a manifest entry.
    actual = requests.select("request_id", lit(1).alias("surplus"))
    expected = run.read_manifest().select("request_id", lit(-1))
    count_diffs = (
        actual.union(expected)
        .groupBy("request_id")
        .agg(F.sum("surplus").alias("surplus"))
    )
    if not count_diffs.where("surplus != 0").isEmpty():
        raise ValueError(f"a request file of run {run.run_id} is damaged")
    ResponseLog(run.spark, run.responses).send(requests, posting, limits)


def finalize_run(run: RunFolder, payments: DataFrame) -> DataFrame:
    """Write the audit report, final update script and new snapshot from the stored responses."""
    responses = ResponseLog(run.spark, run.responses).read()
    manifest = run.read_manifest()
    report = responses.orderBy(parse_numeric_id(col("request_id"))).select(
        report_block()
    )
    settlement, _ = run_concurrently(
        run.spark,
        lambda: settle_confirmed(payments, responses, manifest, run),
        lambda: write_lines(report, run.audit_report, replace=True),
    )
    sent_requests = manifest.join(responses, "request_id")
    settled = settlement.confirmed.withColumn("new_status", lit(SETTLED))
    outcomes = adaptive_join(sent_requests, settled, ["payment_id"])
    return outcomes.select(*OUTCOME_SCHEMA).fillna({"new_status": FAILED})


def repost_failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with approval and return each request's response and new payment status."""
    tables = InputTables(spark, data_dir)
    return repost(
        tables.payments,
        tables.rules,
        rehearsal_run(spark),
        REHEARSAL,
        decryptor=REHEARSAL_DECRYPTOR,
        posting=rehearsal_posting,
        approved=True,
    )
