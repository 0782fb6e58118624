"""Payment status updates and transformations of the status change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
)

from ledgermend.operators.joins import lookup_join
from ledgermend.operators.ordering import (
    OrderedGroups,
    max_before,
    min_after,
    sum_after,
    sum_before,
)
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import SETTLED, STATUS

# Changes are applied in event-time order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def with_new_status(payments_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Apply `new_status` from the materialized `updates_df` (one row per id) to all matching rows.

    The previous status is kept as `old_status`, and any other columns of `updates_df` are added.
    """
    status_cols = {"old_status": col(STATUS), STATUS: coalesce("new_status", STATUS)}
    return (
        lookup_join(payments_df, updates_df, ["payment_id"])
        .withColumns(status_cols)
        .drop("new_status")
    )


def mark_settled(payments_df: DataFrame, payment_ids_df: DataFrame) -> DataFrame:
    """Mark all rows matching the materialized `payment_ids_df` as settled, regardless of status."""
    payment_id = col("payment_id").try_cast(payments_df.schema["payment_id"].dataType)
    updates_df = payment_ids_df.select(payment_id, lit(SETTLED).alias("new_status"))
    return with_new_status(payments_df, updates_df)


def get_ever_failed_ids(payments_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the distinct ids of payments with a failed status, currently or in the change feed."""
    statuses_df = payments_df.select("payment_id", STATUS).union(
        changes_df.select("payment_id", STATUS)
    )
    return statuses_df.where(is_failed()).select("payment_id").distinct()


def filter_valid_changes(changes_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop changes with a null status. Duplicate deliveries are not removed."""
    return changes_df.where(isnotnull(STATUS)).select(
        "payment_id", *CHANGE_ORDER, STATUS, *extra_cols
    )


def change(*extra_cols: str) -> Column:
    """Return a status change as a struct that sorts by `CHANGE_ORDER`."""
    return struct(*CHANGE_ORDER, STATUS, *extra_cols)


def build_status_timelines(changes_df: DataFrame) -> OrderedGroups:
    """Return each payment's status changes, deduplicated and ordered."""
    return OrderedGroups.of(
        filter_valid_changes(changes_df), ["payment_id"], CHANGE_ORDER, distinct=True
    )


def build_status_periods(changes_df: DataFrame) -> DataFrame:
    """Collapse each payment's consecutive changes to the same status into one SCD Type 2 row."""
    one = lit(1)
    period_starts = (
        build_status_timelines(changes_df)
        .annotate(previous=max_before(change()), later_changes=sum_after(one))
        .where(~equal_null(STATUS, f"previous.{STATUS}"))
        .annotate(
            earlier_periods=sum_before(one), next=min_after(change("later_changes"))
        )
    )
    return period_starts.rows.select(
        "payment_id",
        (col("earlier_periods") + 1).alias("period_no"),
        STATUS,
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        isnull("next").alias("is_current"),
        (col("later_changes") - coalesce("next.later_changes", -one)).alias("changes"),
        col("change_id").alias("first_change_id"),
        col(f"next.{STATUS}").alias("next_status"),
    )
