"""Joins and aggregations that link the posting response log to payments.

Requests carry no payment id, so responses are joined to payments through the manifest, on run id
and request id. Both tables may contain duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    struct,
    transform,
    try_variant_get,
    when,
)

from ledgermend.functions.http_status import is_posted
from ledgermend.functions.json_values import json_string, with_parsed_json
from ledgermend.operators.joins import lookup_join
from ledgermend.schemas import REQUEST_KEY
from ledgermend.storage.workspace import materialize


def deduplicate_calls(responses_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call. Only `response_id` and `columns` are read and shuffled."""
    return responses_df.select("response_id", *columns).distinct()


def deduplicate_manifest(manifest_df: DataFrame) -> DataFrame:
    """Return one row per staged request, with its `payment_id`."""
    return manifest_df.select(*REQUEST_KEY, "payment_id").distinct()


def with_payment_id(
    df: DataFrame, manifest_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each request's `payment_id` from the manifest.

    Both sides are materialized for skew handling, because rows without a usable id share one key.
    """
    return lookup_join(
        materialize(df),
        materialize(deduplicate_manifest(manifest_df)),
        REQUEST_KEY,
        how,
    )


def linked_calls(responses_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return one row per call that matches a payment, with its status code and timestamp."""
    return with_payment_id(
        deduplicate_calls(responses_df, *REQUEST_KEY, "status_code", "sent_at"),
        manifest_df,
    )


def latest_call_agg() -> Column:
    """Aggregate a group to its latest call, as a struct of timestamp, id and status code."""
    return F.max(struct("sent_at", "response_id", "status_code"))


def aggregate_calls_per_payment(calls_df: DataFrame) -> DataFrame:
    """Return each payment's `responses` count, first acceptance time and `latest` call."""
    return calls_df.groupBy("payment_id").agg(
        count("*").alias("responses"),
        F.min(when(is_posted(), col("sent_at"))).alias("settled_at"),
        latest_call_agg().alias("latest"),
    )


def get_confirmed_payment_ids(
    responses_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Return the distinct ids of payments that the service accepted at least once."""
    accepted_df = responses_df.where(is_posted()).select(*REQUEST_KEY).distinct()
    confirmed_df = deduplicate_manifest(manifest_df).join(
        accepted_df, list(REQUEST_KEY), "left_semi"
    )
    return confirmed_df.select("payment_id").distinct()


def with_error_messages(responses_df: DataFrame, otherwise: Column) -> DataFrame:
    """Add `messages` from the JSON body's `errors` array, falling back to `[otherwise]` if none."""
    errors = try_variant_get("body", "$.errors", "array<variant>")
    error_messages = array_compact(
        transform(errors, lambda error: json_string(error, "$.message"))
    )
    messages_or_default = when(array_size("messages") > 0, col("messages")).otherwise(
        array(otherwise)
    )
    parsed_df = with_parsed_json(responses_df, "body", "response_body")
    return (
        parsed_df.withColumn("messages", error_messages)
        .withColumn("messages", messages_or_default)
        .drop("body")
    )
