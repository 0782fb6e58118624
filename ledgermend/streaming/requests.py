"""Streaming jobs that stage and post requests without waiting for a batch run."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from ledgermend.functions.text import trim_whitespace
from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.dispatch import (
    POSTING_LIMITS,
    Limits,
    ResponseLog,
    request_call_key,
)
from ledgermend.operators.envelope import FIELDS, RequestOptions
from ledgermend.operators.lines import UNKNOWN_ID, classify_lines
from ledgermend.operators.selection import SelectionCriteria, filter_eligible_rows
from ledgermend.plans.rehearsal import REHEARSAL, REHEARSAL_DECRYPTOR
from ledgermend.plans.staging import stage_run, join_manifest
from ledgermend.schemas import POSTABLE_SCHEMA, REQUEST_KEY, TEXT_LINE_SCHEMA
from ledgermend.services import Service, rehearsal_posting
from ledgermend.sources.feeds import read_table_stream
from ledgermend.sources.tables import InputTables
from ledgermend.sources.text_files import read_requests
from ledgermend.storage.runs import RunFolder
from ledgermend.storage.sinks import run_concurrently
from ledgermend.storage.tables import VersionedTable, empty_table
from ledgermend.storage.workspace import new_folder_path
from ledgermend.streaming.job import StreamJob, deduplicate_stream


class RequestStager(StreamJob):
    """Stages each micro-batch's eligible payments as a full run, to be approved and sent as usual.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every staged row.
    Batch n becomes run `first_run_id + n`, and the request ID sequence continues across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        decryptor: Decryptor,
        origin_address: str,
        criteria: SelectionCriteria = SelectionCriteria(),
        first_run_id: int = 1,
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.decryptor = decryptor
        self.origin_address = origin_address
        self.criteria = criteria
        self.first_run_id = first_run_id

    def plan(self, payments: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_eligible_rows(payments, self.rules, self.criteria)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        run = RunFolder(self.spark, self.folder, self.first_run_id + batch_id)
        if run.state().is_staged:
            return
        options = RequestOptions(datetime.now(UTC), self.origin_address)
        previous_run_ids = reversed(range(self.first_run_id, run.run_id))
        states = (replace(run, run_id=run_id).state() for run_id in previous_run_ids)
        if last_staged := next((state for state in states if state.is_staged), None):
            options = replace(options, first_request_id=last_staged.next_request_id)
        stage_run(batch_df, run, options, self.decryptor)

    def runs(self) -> list[RunFolder]:
        """Return the fully staged runs, oldest first."""
        runs = RunFolder.all_under(self.spark, self.folder)
        return runs[:-1] + [run for run in runs[-1:] if run.state().is_staged]

    def result(self) -> DataFrame:
        runs = self.runs()
        if not runs:
            request_schema = {name: field.sql_type for name, field in FIELDS.items()}
            payment_schema = {
                name: POSTABLE_SCHEMA[name] for name in ("payment_id", "payment_amt")
            }
            return empty_table(self.spark, payment_schema | request_schema)
        requests = read_requests(self.spark, [run.requests for run in runs])
        return join_manifest(
            requests, self.spark.read.parquet(*(run.manifest for run in runs))
        )


class RequestReplayer(StreamJob):
    """Posts each request once, when its first line arrives.

    The response log is the single source of truth for what was sent, so there is no second record
    to get out of sync after a restart. Lines that are invalid or have no ID are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        posting: Service,
        limits: Limits = POSTING_LIMITS,
    ) -> None:
        super().__init__(spark, folder)
        self.posting = posting
        self.limits = limits
        self.log = ResponseLog(spark, f"{folder}/responses")
        quarantine_schema = {**TEXT_LINE_SCHEMA, "line_class": "string"}
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", quarantine_schema
        )

    def plan(self, lines: DataFrame) -> DataFrame:
        return classify_lines(lines).drop("document", "request")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        has_id = coalesce("request_id", lit(UNKNOWN_ID)) != UNKNOWN_ID
        first_line = F.min(struct("file_name", "byte_offset", "line_text"))["line_text"]
        requests = (
            batch_df.where(has_id)
            .groupBy(*REQUEST_KEY)
            .agg(trim_whitespace(first_line).alias("request"), request_call_key())
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(batch_df.where(~has_id), batch_id),
            lambda: self.log.send(requests, self.posting, self.limits),
        )

    def result(self) -> DataFrame:
        return self.log.read()


def stream_stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a request for every eligible failed payment as the payment rows arrive."""
    tables = InputTables(spark, data_dir)
    folder = new_folder_path(spark, "stager")
    job = RequestStager(
        spark, folder, tables.rules, REHEARSAL_DECRYPTOR, REHEARSAL.origin_address
    )
    return job.catch_up(read_table_stream(tables, "payment")).select(
        "request_id",
        "payment_id",
        "vendor_payment_id",
        "payment_amt",
        "card_type",
        "business_name",
        "customer_email",
    )


def stream_replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each request once as its line arrives, and return the responses."""
    job = RequestReplayer(spark, new_folder_path(spark, "replayer"), rehearsal_posting)
    responses = job.catch_up(
        read_table_stream(InputTables(spark, data_dir), "request_line")
    )
    return responses.select(*REQUEST_KEY, "status_code", "response_body")
