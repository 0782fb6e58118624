"""Stage a run by writing selected payments to disk as numbered requests. Nothing is sent."""

from __future__ import annotations

import dataclasses
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from ledgermend.functions.text import parse_numeric_id
from ledgermend.functions.times import timestamp_literal
from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.envelope import (
    RequestOptions,
    build_requests,
    normalized_card_type,
    request_json,
)
from ledgermend.operators.joins import anti_join
from ledgermend.operators.ordering import add_row_numbers
from ledgermend.operators.selection import (
    SelectionCriteria,
    select_eligible_payments,
    is_failed,
    select_recent_failures,
)
from ledgermend.plans.rehearsal import REHEARSAL, REHEARSAL_DECRYPTOR, rehearsal_run
from ledgermend.plans.update_scripts import build_update_statements
from ledgermend.schemas import MANIFEST_SCHEMA, POSTABLE_SCHEMA
from ledgermend.sources.tables import InputTables
from ledgermend.storage.runs import RunFolder
from ledgermend.storage.sinks import run_concurrently, write_lines, write_table
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path


def stage_run(
    selection: DataFrame,
    run: RunFolder,
    options: RequestOptions,
    decryptor: Decryptor | None,
) -> DataFrame:
    """Write a run's request files, manifest and rejects, overwriting any previously staged output.

    The selection may contain any subset of the payment columns; names are case-insensitive. Requests
    are numbered by sorting on all its columns, so ids are deterministic. With a decryptor this is a
    full run, which also decrypts e-mails, normalises card types and proposes an update script;
    without one it is a basic export. An empty selection writes nothing.

    Returns the staged requests: `payment_id`, the exact `payment_amt` and one column per field.
    """
    run.begin_staging()
    selection = selection.toDF(*(name.lower() for name in selection.columns))
    validated_df = materialize(
        selection.withColumn("reject_reason", _reject_reason(selection.columns))
    )
    is_rejected = isnotnull("reject_reason")
    numbered_df, request_count = add_row_numbers(
        validated_df.where(~is_rejected), selection.columns, "_place"
    )
    request_id = (col("_place") + options.first_request_id).cast("string")
    accepted_df = numbered_df.withColumn("request_id", request_id)
    staged_at = timestamp_literal(options.instant)
    manifest = _build_manifest(accepted_df, run, staged_at)
    prepared_df = (
        _apply_full_profile(accepted_df, decryptor) if decryptor else accepted_df
    )
    passthrough_cols = [
        _column_or_null(accepted_df, name) for name in ("payment_id", "payment_amt")
    ]
    requests = build_requests(
        prepared_df, staged_at, options.origin_address, options.zone, passthrough_cols
    )
    if request_count == 0 and validated_df.isEmpty():
        return requests

    writes = [
        lambda: write_table(manifest, run.manifest, replace=True),
        lambda: write_lines(
            requests.select(request_json()), run.requests, replace=True
        ),
        lambda: write_table(validated_df.where(is_rejected), run.rejects, replace=True),
    ]
    if decryptor and "payment_id" in selection.columns:
        writes.append(
            lambda: write_lines(
                build_update_statements(validated_df), run.proposed_script, replace=True
            )
        )
    run_concurrently(run.spark, *writes)
    run.finish_staging(next_request_id=options.first_request_id + request_count)
    return requests


def join_manifest(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the payment id and exact amount from the manifest to each staged request."""
    joined_df = requests.join(manifest, "request_id")
    return joined_df.select("payment_id", "payment_amt", *requests.columns)


def _reject_reason(columns: list[str]) -> Column:
    """Return a row's reject reason, or null if valid. Missing columns get defaults and aren't checked."""
    checks = {
        "payment_id": when(isnull("payment_id"), "no_payment_id"),
        "payment_amt": when(
            col("payment_amt").try_cast("double").isNull(), "no_amount"
        ),
    }
    reasons = (reason for column, reason in checks.items() if column in columns)
    return coalesce(*reasons, lit(None).cast("string"))


def _column_or_null(df: DataFrame, name: str) -> Column:
    return (
        col(name)
        if name in df.columns
        else lit(None).cast(POSTABLE_SCHEMA[name]).alias(name)
    )


def _build_manifest(
    accepted_df: DataFrame, run: RunFolder, staged_at: Column
) -> DataFrame:
    return accepted_df.select(
        lit(run.run_id).cast("bigint").alias("run_id"),
        "request_id",
        _column_or_null(accepted_df, "payment_id"),
        staged_at.alias("staged_at"),
        _column_or_null(accepted_df, "payment_amt"),
    )


def _apply_full_profile(df: DataFrame, decryptor: Decryptor) -> DataFrame:
    if "card_type_cd" in df.columns:
        df = df.withColumn("card_type_cd", normalized_card_type())
    if "email_adrs" in df.columns:
        return decryptor.decrypt(df)
    return df.withColumn("email_adrs", lit(None).cast("string"))


def export_requests(
    payments: DataFrame,
    run: RunFolder,
    options: RequestOptions,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Run the basic export: write requests for all recent failures, without rules or decryption."""
    return stage_run(
        select_recent_failures(payments, criteria), run, options, decryptor=None
    )


def stage_increment(
    selection: DataFrame,
    manifest: VersionedTable,
    runs_folder: str,
    options: RequestOptions,
    decryptor: Decryptor,
) -> DataFrame:
    """Stage the selected payments that are not yet in the manifest as a new run.

    Run and request ids continue from the manifest's maximums. The manifest is appended to last, so
    an interrupted attempt can be retried and rerunning a completed one stages nothing.
    """
    manifest_df = manifest.read()
    max_run_id, max_request_id = manifest_df.agg(
        zeroifnull(F.max("run_id")),
        zeroifnull(F.max(parse_numeric_id(col("request_id")))),
    ).first()
    # A run containing only rejects has no manifest rows, but may still have been sent.
    candidate_runs = (
        RunFolder(manifest.spark, runs_folder, run_id)
        for run_id in count(max_run_id + 1)
    )
    run = next(run for run in candidate_runs if not run.state().is_sending)
    first_request_id = max(options.first_request_id, max_request_id + 1)
    run_options = dataclasses.replace(options, first_request_id=first_request_id)
    staged_df = stage_run(
        anti_join(selection, manifest_df, ["payment_id"]), run, run_options, decryptor
    )
    if not staged_df.isEmpty():
        manifest.append(run.read_manifest())
    return staged_df


def prepare_repost_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a full run for approval: one request per eligible failed payment."""
    tables = InputTables(spark, data_dir)
    selection = select_eligible_payments(tables.payments, tables.rules)
    staged_df = stage_run(
        selection, rehearsal_run(spark), REHEARSAL, REHEARSAL_DECRYPTOR
    )
    return staged_df.drop("payment_amt")


def export_basic_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one request per recent failed payment row, with e-mail and card type as stored."""
    payments = InputTables(spark, data_dir).payments
    return export_requests(payments, rehearsal_run(spark), REHEARSAL).drop(
        "payment_amt"
    )


def export_with_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete requests from five columns of the failed payments, using defaults for the rest."""
    failed_df = InputTables(spark, data_dir).payments.where(is_failed())
    selection = failed_df.select(
        "PAYMENT_ID",
        "SOURCE_APPLICATION_CD",
        "FIRST_NM",
        "BILLING_APPLICATION_ACCNT_ID",
        "VENDOR_PAYMENT_ID",
    )
    staged_df = stage_run(
        selection, rehearsal_run(spark), REHEARSAL, REHEARSAL_DECRYPTOR
    )
    return staged_df.drop("payment_amt")


def stage_new_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the eligible payments not included in any earlier run, with new request ids."""
    tables = InputTables(spark, data_dir)
    runs_folder = new_folder_path(spark, "runs")
    manifest = VersionedTable(spark, f"{runs_folder}/manifest", MANIFEST_SCHEMA)
    manifest.append(tables.manifest)
    selection = select_eligible_payments(tables.payments, tables.rules)
    staged_df = stage_increment(
        selection, manifest, runs_folder, REHEARSAL, REHEARSAL_DECRYPTOR
    )
    return staged_df.select(
        "request_id", "payment_id", "vendor_payment_id", "payment_amt"
    )
