"""Update payment statuses from responses and the status feed, and build the status history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, when

from ledgermend.operators.joins import lookup_join
from ledgermend.operators.responses import get_confirmed_payment_ids
from ledgermend.operators.status import (
    change,
    filter_valid_changes,
    mark_settled,
    build_status_periods,
    with_new_status,
)
from ledgermend.plans.rehearsal import rehearsal_run, rehearsal_snapshot
from ledgermend.plans.update_scripts import build_update_statements
from ledgermend.schemas import STATUS
from ledgermend.sources.tables import InputTables
from ledgermend.storage.runs import RunFolder
from ledgermend.storage.sinks import run_concurrently, write_lines, write_table
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import materialize, new_folder_path


class Settlement(NamedTuple):
    """The confirmed payment ids, and all payment rows with their new status and `old_status`."""

    confirmed: DataFrame
    payments: DataFrame


def settle_confirmed(
    payments: DataFrame, responses: DataFrame, manifest: DataFrame, run: RunFolder
) -> Settlement:
    """Settle only the payments that the posting service accepted.

    Writes the new snapshot to the run folder, along with a final SQL script that applies the same
    update to the source database.
    """
    confirmed_ids = materialize(get_confirmed_payment_ids(responses, manifest))
    updated_payments = mark_settled(payments, confirmed_ids)
    run_concurrently(
        run.spark,
        lambda: run.payment_snapshot().replace(updated_payments),
        lambda: write_lines(
            build_update_statements(confirmed_ids), run.final_script, replace=True
        ),
    )
    return Settlement(confirmed_ids, updated_payments)


def merge_feed(
    payments: DataFrame, feed: DataFrame, snapshot: VersionedTable, quarantine_path: str
) -> DataFrame:
    """Apply each payment's latest status change, tolerating late-arriving and duplicate changes.

    Changes with a null status or an unknown payment id are quarantined with a reason.
    Returns the payment rows with their `old_status` and the change that was applied.
    """
    latest_changes = (
        filter_valid_changes(feed)
        .groupBy("payment_id")
        .agg(F.max(change()).alias("last"))
    )
    updates = latest_changes.select("payment_id", "last.*").withColumnRenamed(
        STATUS, "new_status"
    )
    merged = with_new_status(payments, materialize(updates))

    run_concurrently(
        snapshot.spark,
        lambda: snapshot.replace(merged),
        lambda: write_table(_find_invalid_changes(feed, payments), quarantine_path),
    )
    return merged


def _find_invalid_changes(feed: DataFrame, payments: DataFrame) -> DataFrame:
    feed_ids, known_ids = (
        df.select("payment_id").distinct() for df in (feed, payments)
    )
    unknown_ids = materialize(feed_ids.join(known_ids, "payment_id", "left_anti"))
    flagged = lookup_join(
        feed, unknown_ids.withColumn("reason", lit("unknown_payment")), ["payment_id"]
    )
    reason = when(isnull(STATUS), "no_status").otherwise(col("reason"))
    return flagged.withColumn("reason", reason).dropna(subset="reason").distinct()


def write_status_history(feed: DataFrame, path: str) -> DataFrame:
    """Write each payment's status history as contiguous, non-overlapping periods."""
    return write_table(
        build_status_periods(feed).drop("first_change_id", "next_status"), path
    )


def settle_confirmed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle payments confirmed by the response log and return every row's old and new status."""
    tables = InputTables(spark, data_dir)
    run = rehearsal_run(spark)
    settlement = settle_confirmed(
        tables.payments, tables.responses, tables.manifest, run
    )
    return settlement.payments.select(
        "payment_id",
        "old_status",
        col(STATUS).alias("new_status"),
        (~equal_null("old_status", STATUS)).alias("changed"),
    )


def merge_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status feed into the payments and return every row with the change applied."""
    tables = InputTables(spark, data_dir)
    outputs = rehearsal_snapshot(spark), new_folder_path(spark, "quarantine")
    return merge_feed(tables.payments, tables.status_changes, *outputs).select(
        "payment_id",
        "old_status",
        col(STATUS).alias("new_status"),
        "change_id",
        "changed_at",
    )


def build_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from the status feed, with the start and end time of every status."""
    feed = InputTables(spark, data_dir).status_changes
    return write_status_history(feed, new_folder_path(spark, "history"))
