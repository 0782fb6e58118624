"""Reports on the failed payment backlog: aging, top accounts, failure rates and common patterns."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ledgermend.functions.numbers import money_sum, widen_count
from ledgermend.operators.copies import deduplicate_by_fingerprint
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import ACCOUNT, ROUTE, SOURCE, STATUS
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize

BILLING_APPLICATION = "billing_application_cd"
PATTERN_COLUMNS = (
    *ROUTE,
    "payment_method_cd",
    "card_type_cd",
    "payment_type_cd",
    "customer_type_cd",
)


def compute_backlog_by_age(payments: DataFrame, as_of: date) -> DataFrame:
    """Sum unposted amounts per billing application and source, bucketed by age in calendar days."""
    age_days = datediff(lit(as_of), col("payment_create_dt").cast("date"))
    age_buckets = {
        "amount_to_30": age_days <= 30,
        "amount_31_60": age_days.between(31, 60),
        "amount_61_90": age_days.between(61, 90),
        "amount_over_90": age_days > 90,
        "amount_undated": age_days.isNull(),
    }
    failed_df = payments.where(is_failed())
    amount = col("payment_amt")
    return (
        deduplicate_by_fingerprint(
            failed_df, BILLING_APPLICATION, SOURCE, "payment_amt", "payment_create_dt"
        )
        .groupBy(BILLING_APPLICATION, SOURCE)
        .agg(
            count("*").alias("failed_rows"),
            *(
                money_sum(when(in_bucket, amount)).alias(name)
                for name, in_bucket in age_buckets.items()
            ),
            F.min("payment_create_dt").alias("oldest_created"),
        )
    )


def rank_accounts_by_backlog(payments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top accounts by unposted amount in each billing application, with their share.

    Spark applies the limit within each partition first, so no application is ranked in a single task.
    """
    account_totals = (
        deduplicate_by_fingerprint(
            payments.where(is_failed()), BILLING_APPLICATION, ACCOUNT, "payment_amt"
        )
        .dropna()
        .groupBy(BILLING_APPLICATION, ACCOUNT)
        .agg(
            count("*").alias("failed_rows"),
            money_sum("payment_amt").alias("failed_amount"),
        )
    )
    app_totals = account_totals.groupBy(BILLING_APPLICATION).agg(
        F.sum("failed_amount").cast("double").alias("total")
    )
    rank_window = Window.partitionBy(BILLING_APPLICATION).orderBy(
        desc("failed_amount"), ACCOUNT
    )
    share = try_divide(col("failed_amount").cast("double"), "total").alias(
        "amount_share"
    )
    return (
        account_totals.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(app_totals, BILLING_APPLICATION)
        .select(
            BILLING_APPLICATION,
            "position",
            ACCOUNT,
            "failed_rows",
            "failed_amount",
            share,
        )
    )


def compute_failure_rates(
    payments: DataFrame,
    baseline_days: int = 28,
    spike_factor: int = 2,
    min_failures: int = 5,
) -> DataFrame:
    """Compute each source's daily failure rate and flag spikes against its trailing baseline."""
    daily_counts = (
        deduplicate_by_fingerprint(payments, SOURCE, STATUS, "payment_create_dt")
        .where(isnotnull("payment_create_dt"))
        .groupBy(SOURCE, col("payment_create_dt").cast("date").alias("created_date"))
        .agg(count("*").alias("payments"), count_if(is_failed()).alias("failed"))
    )
    # After aggregation, each source has at most one row per calendar day.
    source_window = Window.partitionBy(SOURCE).orderBy(unix_date("created_date"))
    baseline_window = source_window.rangeBetween(-baseline_days, -1)
    baseline_failed = F.sum("failed").over(baseline_window)
    baseline_total = F.sum("payments").over(baseline_window)
    exceeds_threshold = (
        widen_count("failed") * baseline_total
        > widen_count("payments") * baseline_failed * spike_factor
    )
    return daily_counts.withColumns(
        {
            "failure_rate": col("failed") / col("payments"),
            "baseline_rate": baseline_failed / baseline_total,
            "is_spike": (col("failed") >= min_failures)
            & exceeds_threshold.eqNullSafe(True),
        }
    )


def failure_patterns(
    payments: DataFrame,
    max_codes: int = 3,
    min_share: Fraction = Fraction(1, 200),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find code combinations with at least `min_share` of all failures and a lift of `min_lift` or more.

    Rows are pre-aggregated by all pattern columns, so the grouping sets only process those counts.
    """
    base_counts = materialize(
        deduplicate_by_fingerprint(payments, *PATTERN_COLUMNS, STATUS)
        .groupBy(*PATTERN_COLUMNS)
        .agg(count("*").alias("payments"), count_if(is_failed()).alias("failed"))
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in ("payments", "failed")]
    total_payments, total_failed = base_counts.agg(*sum_exprs).first()
    grouping_sets = [
        list(codes)
        for size in range(1, max_codes + 1)
        for codes in combinations(PATTERN_COLUMNS, size)
    ]
    patterns = base_counts.groupingSets(grouping_sets, *PATTERN_COLUMNS).agg(
        *sum_exprs, bit_count(grouping_id()).alias("open_codes")
    )
    null_code_count = sum(isnull(code).cast("int") for code in PATTERN_COLUMNS)
    observed = widen_count("failed") * total_payments
    expected = widen_count("payments") * total_failed
    return (
        patterns.where((null_code_count == col("open_codes")) & (col("failed") > 0))
        .where(
            col("failed") * min_share.denominator >= total_failed * min_share.numerator
        )
        .where(observed * min_lift.denominator >= expected * min_lift.numerator)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .drop("open_codes")
    )


def age_failed_backlog(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Report unposted amounts by age bucket."""
    return compute_backlog_by_age(InputTables(spark, data_dir).payments, as_of)


def top_backlog_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts by unposted amount in each billing application."""
    return rank_accounts_by_backlog(InputTables(spark, data_dir).payments)


def daily_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a source's failure rate was more than twice its trailing four-week rate."""
    return compute_failure_rates(InputTables(spark, data_dir).payments)


def find_failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of up to three payment codes with at least 1.5 times the overall failure rate."""
    return failure_patterns(InputTables(spark, data_dir).payments)
