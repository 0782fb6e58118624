"""Status feed trends: daily backlog, recovery cohorts and point-in-time payment status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    stack,
    weekday,
    when,
)

from ledgermend.functions.times import HOUR, epoch_micros
from ledgermend.operators.joins import lookup_semi_join
from ledgermend.operators.medians import exact_medians
from ledgermend.operators.ordering import OrderedGroups, max_before, min_after
from ledgermend.operators.responses import linked_calls
from ledgermend.operators.selection import is_failed
from ledgermend.operators.status import (
    change,
    filter_valid_changes,
    build_status_timelines,
)
from ledgermend.schemas import SETTLED, STATUS
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize


def compute_daily_backlog(status_changes: DataFrame) -> DataFrame:
    """Return the end-of-day count of failed payments for each day, with inflow and outflow.

    Both windows have at most one row per calendar day in each partition.
    """
    end_of_day_statuses = (
        filter_valid_changes(status_changes)
        .groupBy("payment_id", col("changed_at").cast("date").alias("day"))
        .agg(F.max(change())[STATUS].alias(STATUS))
    )
    was_open = lag(is_failed(), 1, False).over(
        Window.partitionBy("payment_id").orderBy("day")
    )
    daily_flows = (
        end_of_day_statuses.withColumn("was_open", was_open)
        .groupBy("day")
        .agg(
            count_if(is_failed() & ~col("was_open")).alias("entered"),
            count_if(~is_failed() & col("was_open")).alias("cleared"),
        )
    )
    day_window = Window.orderBy("day")
    date_ranges = daily_flows.withColumns(
        {
            "open_payments": F.sum(col("entered") - col("cleared")).over(day_window),
            "last_quiet_day": coalesce(
                date_sub(lead("day").over(day_window), 1), "day"
            ),
        }
    )
    daily_df = date_ranges.withColumn(
        "backlog_date", explode(sequence("day", "last_quiet_day"))
    )
    is_gap_day = col("backlog_date") > col("day")
    flow_columns = {
        name: when(is_gap_day, 0).otherwise(col(name))
        for name in ("entered", "cleared")
    }
    return daily_df.withColumns(flow_columns).select(
        "backlog_date", "open_payments", *flow_columns
    )


def compute_weekly_recoveries(status_changes: DataFrame) -> DataFrame:
    """Return recovery counts, time to settlement and repeat failures by week of first failure."""
    settlement = when(col(STATUS) == SETTLED, change())
    failures = (
        build_status_timelines(status_changes)
        .annotate(recovery=min_after(settlement))
        .rows.where(is_failed())
    )
    per_payment = failures.groupBy("payment_id").agg(
        F.min("changed_at").alias("failed_at"),
        F.min("recovery").alias("recovery"),
        F.max(change()).alias("last_failure"),
    )
    failure_date = col("failed_at").cast("date")
    wait_micros = epoch_micros(col("recovery.changed_at")) - epoch_micros(
        col("failed_at")
    )
    wait_histogram = materialize(
        per_payment.groupBy(
            date_sub(failure_date, weekday(failure_date)).alias("cohort_week"),
            wait_micros.alias("wait"),
        ).agg(
            count("*").alias("count"),
            count_if(col("last_failure") > col("recovery")).alias("relapsed"),
        )
    )

    recovery_conditions = {
        "recovered": isnotnull("wait"),
        "within_7_days": col("wait") <= 7 * 24 * HOUR,
        "within_30_days": col("wait") <= 30 * 24 * HOUR,
    }
    cohorts = wait_histogram.groupBy("cohort_week").agg(
        F.sum("count").alias("failed"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in recovery_conditions.items()
        ),
        F.sum("relapsed").alias("relapsed"),
    )
    medians = exact_medians(
        wait_histogram.dropna(subset="wait"), ["cohort_week"], "wait", "median_wait"
    )
    return cohorts.join(medians, "cohort_week", "left").select(
        *cohorts.columns, (col("median_wait") / HOUR).alias("median_hours")
    )


def get_status_at_send_time(
    responses: DataFrame, manifest: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Return each call with its payment's actual and known status as of the send time.

    The as-of lookup unions calls and changes into one timeline per payment instead of joining them.
    Each change appears twice: at its event time, and once it has both occurred and been received.
    Each call then takes the latest preceding change of each kind.
    """
    calls = materialize(
        linked_calls(responses, manifest).select(
            "payment_id",
            col("sent_at").alias("at"),
            lit(True).alias("is_call"),
            col("response_id").alias("id"),
        )
    )
    known_at = greatest("changed_at", "received_at")
    change_times = stack(lit(2), "changed_at", lit(False), known_at, lit(True))
    changes = lookup_semi_join(
        filter_valid_changes(status_changes, "received_at"), calls, ["payment_id"]
    ).select(
        "payment_id",
        change_times.alias("at", "has_arrived"),
        lit(False).alias("is_call"),
        col("change_id").alias("id"),
        change().alias("change"),
    )
    events = calls.unionByName(changes, allowMissingColumns=True)
    sort_keys = ["at", "is_call", "id", "has_arrived"]
    timeline = OrderedGroups.of(
        events, ["payment_id"], sort_keys, distinct=True
    ).annotate(
        actual=max_before(col("change")),
        known=max_before(when(col("has_arrived"), col("change"))),
    )
    return timeline.rows.where("is_call").select(
        col("id").alias("response_id"),
        "payment_id",
        col("at").alias("sent_at"),
        col(f"actual.{STATUS}").alias("actual_status"),
        col(f"known.{STATUS}").alias("known_status"),
        is_failed(f"actual.{STATUS}").alias("was_failed"),
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of failed payments, with inflow and outflow."""
    return compute_daily_backlog(InputTables(spark, data_dir).status_changes)


def recovery_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to settlement for each weekly cohort of failed payments."""
    return compute_weekly_recoveries(InputTables(spark, data_dir).status_changes)


def status_at_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each payment was still in the failed status when its request was sent."""
    tables = InputTables(spark, data_dir)
    return get_status_at_send_time(
        tables.responses, tables.manifest, tables.status_changes
    )
