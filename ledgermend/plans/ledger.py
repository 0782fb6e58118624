"""Build a unified ledger of posting calls from the response log and older runs' audit reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from ledgermend.functions.http_status import is_posted
from ledgermend.functions.json_values import with_parsed_json
from ledgermend.operators.envelope import typed_field
from ledgermend.operators.joins import lookup_join, lookup_semi_join
from ledgermend.operators.responses import deduplicate_calls, with_payment_id
from ledgermend.operators.selection import is_failed
from ledgermend.plans.audit_reports import parse_reports
from ledgermend.schemas import REQUEST_KEY
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import run_concurrently
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path

LOGGED, REPORTED = "log", "report"

_VENDOR_ID = "vendor_payment_id"
# Logged calls are identified by response id, reported calls by file name and block number.
_CALL_SCHEMA = {
    "origin": "string",
    "run_id": "bigint",
    "request_id": "string",
    _VENDOR_ID: "string",
    "status_code": "int",
    "response_id": "bigint",
    "file_name": "string",
    "block_no": "bigint",
}


class PostingLedger:
    """Calls matched to payments (`entries`) and quarantined calls with a reason (`set_aside`)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.entries = VersionedTable(
            spark, f"{folder}/entries", {"payment_id": "bigint", **_CALL_SCHEMA}
        )
        self.set_aside = VersionedTable(
            spark, f"{folder}/set_aside", {"reason": "string", **_CALL_SCHEMA}
        )

    def build(
        self,
        responses: DataFrame,
        reports: DataFrame,
        manifest: DataFrame,
        payments: DataFrame,
    ) -> None:
        """Overwrite both tables, so that rebuilding is idempotent.

        Reports are used only for runs without logged calls. Calls are matched to payments through
        the manifest, falling back to the vendor id if it identifies exactly one payment.
        """
        blocks, _ = parse_reports(reports)
        blocks = blocks.withColumn("origin", lit(REPORTED))
        reported_calls = _parse_reported_calls(blocks.where("complete"), responses)
        calls = _parse_logged_calls(responses).unionByName(
            reported_calls, allowMissingColumns=True
        )
        joined = materialize(_join_payments(calls, manifest, payments))
        incomplete = blocks.where("NOT complete").withColumn(
            "reason", lit("incomplete_block")
        )
        quarantined = joined.where(isnull("payment_id")).unionByName(incomplete, True)
        run_concurrently(
            self.entries.spark,
            lambda: self.entries.replace(joined.dropna(subset="payment_id")),
            lambda: self.set_aside.replace(quarantined),
        )

    def summary(self, payments: DataFrame) -> DataFrame:
        """Count calls per payment and flag payments that were posted but are still failed."""
        by_payment = self.entries.read().groupBy("payment_id")
        counts = by_payment.agg(
            count_if(col("origin") == LOGGED).alias("logged_calls"),
            count_if(col("origin") == REPORTED).alias("reported_calls"),
            count_if(is_posted()).alias("postings"),
            F.min(when(is_posted(), col("run_id"))).alias("first_posted_run_id"),
        )
        failed = payments.where(is_failed()).select(
            "payment_id", lit(True).alias("is_failed")
        )
        needs_settling = (col("postings") > 0) & isnotnull("is_failed")
        flagged = counts.join(failed.distinct(), "payment_id", "left")
        return flagged.select(*counts.columns, needs_settling.alias("needs_settling"))


def _normalize_vendor_id(value: Column) -> Column:
    return nullif(value, lit("")).alias(_VENDOR_ID)


def _parse_logged_calls(responses: DataFrame) -> DataFrame:
    parsed = with_parsed_json(responses, "document", "request")
    vendor_id = _normalize_vendor_id(typed_field("document", _VENDOR_ID))
    return deduplicate_calls(
        parsed, *REQUEST_KEY, vendor_id, "status_code", lit(LOGGED).alias("origin")
    )


def _parse_reported_calls(blocks: DataFrame, responses: DataFrame) -> DataFrame:
    """Deduplicate the blocks of unlogged runs on their call fields, keeping the first block."""
    logged_runs = materialize(responses.select("run_id").distinct())
    return (
        lookup_join(blocks, logged_runs, ["run_id"], "left_anti")
        .withColumn(_VENDOR_ID, _normalize_vendor_id(col(_VENDOR_ID)))
        .groupBy("origin", *REQUEST_KEY, _VENDOR_ID, "status_code")
        .agg(F.min(struct("file_name", "block_no")).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )


def _join_payments(
    calls: DataFrame, manifest: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add `payment_id` and a `reason` column that is only meaningful when `payment_id` is null."""
    calls_with_id = materialize(with_payment_id(calls, manifest, "left"))
    unmatched = calls_with_id.where(isnull("payment_id"))
    candidates = lookup_semi_join(
        payments.select(_VENDOR_ID, "payment_id"), unmatched, [_VENDOR_ID]
    )
    id_ranges = candidates.groupBy(_VENDOR_ID).agg(
        F.min("payment_id").alias("lowest"), F.max("payment_id").alias("highest")
    )
    unique_payment_id = when(col("lowest") == col("highest"), col("lowest"))
    reason = when(isnull("lowest"), "no_payment").otherwise("several_payments")
    joined = lookup_join(calls_with_id, materialize(id_ranges), [_VENDOR_ID])
    payment_id = coalesce("payment_id", unique_payment_id)
    return joined.withColumns({"payment_id": payment_id, "reason": reason})


def build_posting_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged and reported calls to payments, and flag failed payments that were posted."""
    tables = InputTables(spark, data_dir)
    ledger = PostingLedger(spark, new_folder_path(spark, "ledger"))
    ledger.build(
        tables.responses, tables.report_lines, tables.manifest, tables.payments
    )
    return ledger.summary(tables.payments)
