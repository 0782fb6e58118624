"""Forecast the daily number of failed payments per source."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    median,
    sequence,
    sqrt,
    unix_date,
    weekday,
    when,
)

from ledgermend.operators.joins import lookup_semi_join
from ledgermend.operators.status import get_ever_failed_ids
from ledgermend.schemas import SOURCE
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize

# Half-life of the exponential decay that weights past days when estimating a source's level.
HALF_LIFE_DAYS = 42
# Pseudocount added to both sides of a seasonal ratio, shrinking it towards 1 for small sources.
SMOOTHING = 3.0
# Cap counts at this many Poisson standard deviations above the expected value, so that an incident
# is not mistaken for a level shift.
INCIDENT_DEVIATIONS = 3


def count_daily_failures(payments: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Count distinct payments that ever failed, as `actual`, by source and creation `day`."""
    day = col("payment_create_dt").cast("date").alias("day")
    created = payments.select("payment_id", SOURCE, day).dropna()
    failed = lookup_semi_join(
        created, get_ever_failed_ids(payments, status_changes), ["payment_id"]
    )
    return failed.groupBy(SOURCE, "day").agg(
        count_distinct("payment_id").alias("actual")
    )


def seasonal_forecast(
    counts: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each source from its counts before `first_day`, alongside the actual counts.

    The forecast is the source's recent level multiplied by its day-of-week and day-of-month
    factors; the latter captures billing cycles. Each window partition holds at most one source's
    daily series.
    """
    calendar = _fill_missing_days(
        counts, first_day, first_day + timedelta(days=horizon_days - 1)
    )
    is_past = col("day") < first_day
    by_source = Window.partitionBy(SOURCE)
    trend_window = by_source.orderBy(unix_date("day")).rangeBetween(-14, 13)
    by_weekday = Window.partitionBy(SOURCE, weekday("day"))
    by_monthday = Window.partitionBy(SOURCE, dayofmonth("day"))

    def smoothed_ratio(observed: Column, expected: Column) -> Column:
        return (observed + SMOOTHING) / (expected + SMOOTHING)

    known, trend, weekly, monthly = map(col, ("known", "trend", "weekly", "monthly"))
    weekday_factor = smoothed_ratio(
        F.sum(known).over(by_weekday), F.sum(trend).over(by_weekday)
    )
    monthday_factor = median(smoothed_ratio(known, trend * weekly)).over(by_monthday)
    expected = trend * weekly * monthly
    capped = least(known, expected + INCIDENT_DEVIATIONS * sqrt(expected + 1))
    weight = when(is_past, F.pow(0.5, datediff(lit(first_day), "day") / HALF_LIFE_DAYS))
    level = F.sum(weight * capped).over(by_source) / F.sum(
        weight * weekly * monthly
    ).over(by_source)
    return (
        calendar.withColumn("known", when(is_past, col("actual")))
        .withColumn("trend", when(is_past, avg(known).over(trend_window)))
        .withColumn("weekly", coalesce(weekday_factor, lit(1.0)))
        .withColumn("monthly", coalesce(monthday_factor, lit(1.0)))
        .withColumn("forecast", level * weekly * monthly)
        .where(~is_past)
        .select(SOURCE, col("day").alias("forecast_date"), "actual", "forecast")
    )


def _fill_missing_days(counts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Zero-fill each source's daily counts from its first failure through `last_day`.

    Sources with no failures before `first_day` are dropped.
    """
    return (
        counts.groupBy(SOURCE)
        .agg(F.min("day").alias("since"))
        .where(col("since") < first_day)
        .select(SOURCE, explode(sequence("since", lit(last_day))).alias("day"))
        .join(counts, [SOURCE, "day"], "left")
        .fillna({"actual": 0})
    )


def forecast_daily_failures(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 3)
) -> DataFrame:
    """Forecast four weeks of failed payments per source, to plan capacity for upcoming runs."""
    tables = InputTables(spark, data_dir)
    counts = materialize(count_daily_failures(tables.payments, tables.status_changes))
    return seasonal_forecast(counts, first_day)
