"""Approximate reports with known error bounds, computed from bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from ledgermend.operators.bloom import BloomFilterTable
from ledgermend.operators.dispatch import POSTING_LIMITS
from ledgermend.operators.responses import get_confirmed_payment_ids, deduplicate_calls
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import ACCOUNT, SOURCE
from ledgermend.sources.tables import InputTables
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import new_folder_path

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors away.
ACCOUNT_SKETCH_BITS = 14
ACCOUNT_SKETCH_SCHEMA = {"created_month": "date", SOURCE: "string", "sketch": "binary"}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def account_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the accounts with failures for each month and source."""
    failed_df = payments.where(is_failed()).dropna(
        subset=[ACCOUNT, SOURCE, "payment_create_dt"]
    )
    month = trunc(col("payment_create_dt").cast("date"), "month").alias("created_month")
    # Hash the account first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(ACCOUNT), ACCOUNT_SKETCH_BITS).alias("sketch")
    return failed_df.groupBy(month, SOURCE).agg(sketch)


def estimate_affected_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts by month, by source, by both and overall. Sketches may overlap."""
    account_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts")
    return sketches.cube("created_month", SOURCE).agg(account_count)


def estimate_latency_quantiles(
    responses: DataFrame, timeout_seconds: float = POSTING_LIMITS.timeout_seconds
) -> DataFrame:
    """Estimate median and tail call latency per run, plus an overall row with a null `run_id`."""
    calls = deduplicate_calls(
        responses.where(isnotnull("elapsed_ms")), "run_id", "elapsed_ms"
    )
    quantiles = percentile_approx(
        "elapsed_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return calls.rollup("run_id").agg(
        count("*").alias("calls"),
        count_if(col("elapsed_ms") >= 1000 * timeout_seconds).alias("at_timeout"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_frequent_tokens(replies: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all tokens with at least `min_share` of the calls, and none with less than half of that.

    Each partition builds its own frequent-items sketch and emits its top k tokens, so no task has
    to merge all sketches. A sketch's error and the count of any token outside its top k are each
    under an eighth of `min_share`. The threshold is midway between the two guaranteed bounds.
    """
    total_calls = replies.count()
    top_k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    return (
        replies.select("token", spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(
            expr(f"approx_top_k(token, {top_k}, {max_items_tracked})").alias("leaders")
        )
        .select(inline("leaders").alias("token", "calls"))
        .groupBy("token")
        .agg(F.sum("calls").alias("estimated_calls"))
        .where(col("estimated_calls") >= 0.75 * min_share * total_calls)
        .withColumn("total_calls", lit(total_calls).cast("bigint"))
    )


def approx_affected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts with failed payments from stored sketches that later loads can append to."""
    sketch_table = VersionedTable(
        spark, new_folder_path(spark, "account-sketches"), ACCOUNT_SKETCH_SCHEMA
    )
    sketch_table.append(account_sketches(InputTables(spark, data_dir).payments))
    return estimate_affected_accounts(sketch_table.read())


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting call latency and count the calls that reached the timeout."""
    return estimate_latency_quantiles(InputTables(spark, data_dir).responses)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the encrypted values that cause the most calls to the decryption service."""
    return estimate_frequent_tokens(InputTables(spark, data_dir).decrypt_replies)


def approx_already_posted_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check failed payments against a Bloom filter of all posted payments, with no false negatives."""
    tables = InputTables(spark, data_dir)
    posted_filter = BloomFilterTable(spark, new_folder_path(spark, "posted"))
    posted_filter.add(
        get_confirmed_payment_ids(tables.responses, tables.manifest), "payment_id"
    )
    return posted_filter.screen(
        tables.payments.where(is_failed()), "payment_id", "maybe_posted"
    )
