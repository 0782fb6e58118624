"""Pre-approval reports showing which payments a run would post, which it would exclude, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sha2,
    when,
    zeroifnull,
)

from ledgermend.functions.numbers import money_sum
from ledgermend.operators.copies import deduplicate_by_fingerprint
from ledgermend.operators.joins import lookup_join
from ledgermend.operators.selection import (
    SelectionCriteria,
    get_allowed_routes,
    select_eligible_payments,
    is_failed,
)
from ledgermend.schemas import ACCOUNT, ROUTE, STATUS, VENDOR_RULE
from ledgermend.sources.tables import InputTables


def get_ineligibility_reasons(
    payments: DataFrame,
    rules: DataFrame,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Label each distinct failed row with the first full-run filter that excludes it, if any."""
    routes = (
        get_allowed_routes(rules, criteria).distinct().withColumn("has_rule", lit(True))
    )
    failed_df = lookup_join(
        payments.where(col(STATUS) == criteria.status), routes, ROUTE
    )
    is_billed_here = criteria.is_billed_here().eqNullSafe(True)
    is_recent = criteria.is_recent().eqNullSafe(True)
    reason = (
        when(~is_billed_here, "other_billing")
        .when(~is_recent, "too_old")
        .when(isnull("vendor_payment_id"), "no_vendor_id")
        .when(isnull("has_rule"), "no_rule")
        .when(isnull("payment_amt"), "no_amount")
        .otherwise("eligible")
    )
    in_basic_export = is_billed_here & is_recent & isnotnull("payment_amt")
    result_cols = {"reason": reason, "in_basic_export": in_basic_export}
    return deduplicate_by_fingerprint(
        failed_df.withColumns(result_cols), "payment_id", "payment_amt", *result_cols
    )


def compute_rule_coverage(
    payments: DataFrame, rules: DataFrame, rule_name: str = VENDOR_RULE
) -> DataFrame:
    """Count rules and payments for every source and channel in either table, and classify the coverage."""
    per_payment = payments.groupBy(*ROUTE, "payment_id").agg(
        bool_or(is_failed()).alias("failed")
    )
    finding = (
        when(isnull(ROUTE[0]) | isnull(ROUTE[1]), "null_key")
        .when(expr("failed_payments > 0 AND vendor_rules = 0"), "uncovered")
        .when(expr("vendor_rules > 0 AND payments = 0"), "unused_rule")
        .when(expr("vendor_rules > 1"), "repeated_rule")
        .otherwise("ok")
    )
    return (
        per_payment.unionByName(rules, allowMissingColumns=True)
        .groupBy(*ROUTE)
        .agg(
            count_if(col("rule_nm") == rule_name).alias("vendor_rules"),
            count("payment_id").alias("payments"),
            count_if("failed").alias("failed_payments"),
        )
        .withColumn("finding", finding)
    )


def build_approval_summary(selection: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by source, channel and method, with subtotals and a grand total."""
    group_cols = [*ROUTE, "payment_method_cd"]
    has_amount = isnotnull("payment_amt")
    per_account = selection.groupBy(
        *group_cols, when(has_amount, col(ACCOUNT)).alias(ACCOUNT)
    ).agg(
        count("payment_amt").alias("requests"),
        count_if(~has_amount).alias("rejects"),
        money_sum("payment_amt").alias("total_amount"),
        money_sum(when(has_amount, col("convenience_fee_amt"))).alias("total_fee"),
    )
    measures = [
        zeroifnull(F.sum("requests")).alias("requests"),
        zeroifnull(F.sum("rejects")).alias("rejects"),
        count_distinct(ACCOUNT).alias("accounts"),
        money_sum("total_amount").alias("total_amount"),
        money_sum("total_fee").alias("total_fee"),
    ]
    grouping_sets = [group_cols[:depth] for depth in range(1, len(group_cols) + 1)]
    level = len(group_cols) - bit_count(grouping_id())
    subtotals = per_account.groupingSets(grouping_sets, *group_cols).agg(
        level.alias("level"), *measures
    )
    # A rollup of empty input returns no grand total row, so compute it separately.
    grand_total = per_account.agg(lit(0).alias("level"), *measures)
    summary = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return summary.select("level", *summary.drop("level").columns)


def sample_for_review(
    selection: DataFrame, per_stratum: int = 20, seed: str = "review:"
) -> DataFrame:
    """Return a stratified sample of payments by source and channel, with sampling weights.

    Rows are ranked by the SHA-256 of the seed and payment id, so the sample is reproducible. Spark
    applies the limit within each partition first, so no stratum is shuffled in full to one task.
    """
    population = (
        selection.where(isnotnull("payment_amt"))
        .select(*ROUTE, "payment_id")
        .distinct()
    )
    stratum_sizes = population.groupBy(*ROUTE).agg(count("*").alias("stratum_size"))
    sort_key = sha2(concat(lit(seed), col("payment_id").cast("string")), 256)
    sampled_df = population.withColumn(
        "draw_no", row_number().over(Window.partitionBy(*ROUTE).orderBy(sort_key))
    ).where(col("draw_no") <= per_stratum)
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sampled_df.join(stratum_sizes, list(ROUTE)).withColumn("weight", weight)


def explain_ineligible_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment is eligible for a full run and for the basic export."""
    tables = InputTables(spark, data_dir)
    return get_ineligibility_reasons(tables.payments, tables.rules)


def audit_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failures that no rule covers, and rules that are unused or duplicated."""
    tables = InputTables(spark, data_dir)
    return compute_rule_coverage(tables.payments, tables.rules)


def summarize_backlog_for_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments a full run would post."""
    tables = InputTables(spark, data_dir)
    return build_approval_summary(
        select_eligible_payments(tables.payments, tables.rules)
    )


def sample_requests_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 eligible payments per source and channel for review before approval."""
    tables = InputTables(spark, data_dir)
    return sample_for_review(select_eligible_payments(tables.payments, tables.rules))
