"""Generate update scripts, apply them as a single merge, and generate reversal scripts."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, equal_null, isnull, lit

from ledgermend.functions.http_status import is_rejected
from ledgermend.functions.statements import parse_settled_payment_id, update_statement
from ledgermend.functions.text import trim_whitespace
from ledgermend.operators.joins import lookup_join
from ledgermend.operators.selection import (
    select_eligible_payments,
    filter_approved_runs,
)
from ledgermend.operators.status import mark_settled
from ledgermend.plans.rehearsal import rehearsal_run, rehearsal_snapshot
from ledgermend.reports.run_audits import get_unconfirmed_settlements
from ledgermend.schemas import FAILED, SETTLED, STATUS
from ledgermend.sources.tables import InputTables
from ledgermend.storage.runs import RunFolder
from ledgermend.storage.sinks import run_concurrently, write_lines, write_table
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path


def build_update_statements(payments: DataFrame, status: str = SETTLED) -> DataFrame:
    """Build one `statement` per row with a payment id, for manual review and execution."""
    statement = update_statement(col("payment_id"), status).alias("statement")
    return payments.select(statement).dropna()


def write_proposed_script(selection: DataFrame, run: RunFolder) -> DataFrame:
    """Overwrite a run's proposed script with statements that settle each selected row."""
    payment_ids = materialize(selection.select("payment_id"))
    if not payment_ids.isEmpty():
        write_lines(
            build_update_statements(payment_ids), run.proposed_script, replace=True
        )
    return payment_ids.withColumn("statement", update_statement(col("payment_id")))


def apply_scripts(
    payments: DataFrame,
    script_lines: DataFrame,
    snapshot: VersionedTable,
    quarantine_path: str,
) -> DataFrame:
    """Apply update scripts as a single merge and return statement and row counts per payment id.

    Lines are parsed, never executed, so a line that was edited by hand or contains other SQL
    changes nothing and is quarantined.
    """
    parsed_df = script_lines.withColumn(
        "payment_id", parse_settled_payment_id("line_text")
    )
    invalid_df = parsed_df.where(
        isnull("payment_id") & (trim_whitespace("line_text") != "")
    ).drop("payment_id")
    statement_counts = parsed_df.groupBy("payment_id").agg(
        count("payment_id").alias("statements")
    )
    target_ids = materialize(statement_counts.where("statements > 0"))
    run_concurrently(
        snapshot.spark,
        lambda: snapshot.replace(mark_settled(payments, target_ids)),
        lambda: write_table(invalid_df, quarantine_path),
    )
    rows_per_id = (
        lookup_join(payments, target_ids, ["payment_id"], "left_semi")
        .groupBy("payment_id")
        .agg(
            count("*").alias("matched_rows"),
            count_if(~equal_null(STATUS, lit(SETTLED))).alias("changed_rows"),
        )
    )
    return target_ids.join(rows_per_id, "payment_id", "left").fillna(0)


def write_reversal_script(unconfirmed_df: DataFrame, script_path: str) -> DataFrame:
    """Write a script that reverts settlements whose last posting was rejected by the service.

    After a timeout, a conflict or no logged call, the payment may still have been posted, so those
    rows from `get_unconfirmed_settlements` are left for manual review.
    """
    is_conflict = col("last_status_code") == HTTPStatus.CONFLICT.value
    rejected_df = materialize(
        unconfirmed_df.where(is_rejected("last_status_code") & ~is_conflict)
    )
    write_lines(build_update_statements(rejected_df, FAILED), script_path)
    statement = update_statement(col("payment_id"), FAILED).alias("statement")
    return rejected_df.select(
        "payment_id", "payment_amt", "last_status_code", statement
    )


def write_update_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a proposed script that settles every eligible failed payment."""
    tables = InputTables(spark, data_dir)
    return write_proposed_script(
        select_eligible_payments(tables.payments, tables.rules), rehearsal_run(spark)
    )


def apply_update_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scripts of approved runs and return statement and row counts per payment id."""
    tables = InputTables(spark, data_dir)
    approved_lines = filter_approved_runs(tables.script_lines, tables.runs)
    quarantine_path = new_folder_path(spark, "quarantine")
    return apply_scripts(
        tables.payments, approved_lines, rehearsal_snapshot(spark), quarantine_path
    )


def write_reopening_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a proposed script that resets payments to failed if a script settled them despite a rejection."""
    tables = InputTables(spark, data_dir)
    unconfirmed_df = get_unconfirmed_settlements(
        tables.payments, tables.script_lines, tables.manifest, tables.responses
    )
    return write_reversal_script(
        unconfirmed_df, new_folder_path(spark, "reopening-script")
    )
