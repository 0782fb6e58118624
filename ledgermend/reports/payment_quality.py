"""Data quality reports for the payment table: column profiles, duplicate ids and amount outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    struct,
    when,
)

from ledgermend.operators.copies import deduplicate_by_fingerprint
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.operators.medians import exact_medians
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import ACCOUNT, POSTABLE_SCHEMA
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Count nulls and exact distinct values per column, plus empty and padded values for strings.

    The table is scanned once. Values are pre-aggregated into counts before the shuffle, and all
    metrics are derived from those counts.
    """
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS STRING) AS `{name}`" for name in df.columns)
    )
    unpivoted_df = string_df.unpivot([], df.columns, "column_name", "value")
    value_counts = unpivoted_df.groupBy("column_name", "value").count()
    # Zero-count rows keep every column in the result even if the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("count")
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    value = col("value")
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    is_padded = btrim(value, lit(" \t\r\n")) != value
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            when(is_string, count_where(value == "")).alias("empty_count"),
            when(is_string, count_where(is_padded)).alias("padded_count"),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
    )


def conflicting_payments(payments: DataFrame) -> DataFrame:
    """Return ids with multiple rows, their distinct version counts, and the columns that differ."""
    rows_per_id = payments.groupBy("payment_id").agg(count("*").alias("row_count"))
    duplicate_ids = materialize(rows_per_id.where("row_count > 1"))

    def name_if_differing(name: str) -> Column:
        # Wrap the column in a struct so that min and max don't skip nulls.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    versions = lookup_join(payments, duplicate_ids, ["payment_id"], "inner").distinct()
    version_diffs = versions.groupBy("payment_id", "row_count").agg(
        count("*").alias("version_count"),
        concat_ws(",", *map(name_if_differing, payments.columns)).alias(
            "differing_columns"
        ),
    )
    postable_versions = versions.groupBy(*POSTABLE_SCHEMA).agg(
        bool_or(is_failed()).alias("failed")
    )
    request_counts = postable_versions.groupBy("payment_id").agg(
        count_if("failed").alias("request_versions")
    )
    return version_diffs.join(request_counts, "payment_id").select(
        "payment_id",
        "row_count",
        "version_count",
        "request_versions",
        "differing_columns",
    )


def find_amount_outliers(
    payments: DataFrame, min_history: int = 8, mad_threshold: int = 10
) -> DataFrame:
    """Find failed rows more than `mad_threshold` median absolute deviations from their account's median amount.

    Medians are used because the outliers themselves would skew a mean. They are exact and computed
    from counts per amount, so the cost for a very large account depends only on its number of
    distinct amounts.
    """
    valid_df = payments.dropna(subset=[ACCOUNT, "payment_amt"])
    amount_counts = (
        deduplicate_by_fingerprint(valid_df, ACCOUNT, "payment_amt")
        .groupBy(ACCOUNT, "payment_amt")
        .count()
    )
    amount_counts = materialize(amount_counts)
    medians = exact_medians(amount_counts, [ACCOUNT], "payment_amt", "median_amt")
    medians = materialize(
        medians.where(col("group_size") >= min_history).drop("group_size")
    )

    deviation = F.abs(col("payment_amt") - col("median_amt"))
    group_cols = [ACCOUNT, "median_amt"]
    deviation_counts = (
        lookup_join(amount_counts, medians, [ACCOUNT], "inner")
        .groupBy(*group_cols, deviation.alias("deviation"))
        .agg(F.sum("count").alias("count"))
    )
    mad_df = exact_medians(
        materialize(deviation_counts), group_cols, "deviation", "median_deviation"
    )
    failed_df = deduplicate_by_fingerprint(
        valid_df.where(is_failed()), "payment_id", ACCOUNT, "payment_amt"
    )
    return (
        adaptive_join(
            failed_df, mad_df.where("median_deviation > 0"), [ACCOUNT], "inner"
        )
        .where(deviation > mad_threshold * col("median_deviation"))
        .select(
            "payment_id",
            ACCOUNT,
            "payment_amt",
            col("median_amt").cast("double"),
            col("median_deviation").cast("double"),
        )
    )


def profile_payment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the payment table."""
    return profile_columns(InputTables(spark, data_dir).read("payment", spread=True))


def find_conflicting_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that are stored more than once, since each version could be posted."""
    return conflicting_payments(InputTables(spark, data_dir).payments)


def flag_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed payments to withhold because their amount is an outlier for the account."""
    return find_amount_outliers(InputTables(spark, data_dir).payments)
