"""Request file checks: line validity, field profiling, orphan matching and staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
)

from ledgermend.functions.json_documents import json_paths
from ledgermend.functions.json_values import json_is_not_null, json_shape
from ledgermend.operators.envelope import field_path, typed_field
from ledgermend.operators.joins import lookup_join, lookup_semi_join
from ledgermend.operators.lines import (
    BAD_SHAPE,
    BLANK,
    MALFORMED,
    VALID,
    classify_lines,
    filter_valid_requests,
)
from ledgermend.operators.responses import with_payment_id
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import ACCOUNT, REQUEST_KEY
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize

_LINE_KEY = ["file_name", "byte_offset"]


def count_lines_by_class(lines: DataFrame) -> DataFrame:
    """Count each file's lines by class and find the number of its first invalid, non-blank line.

    The line number is computed by counting lines up to a byte offset, which avoids a sort.
    """
    line_class = col("line_class")
    bad_offset = when(line_class.isin(MALFORMED, BAD_SHAPE), col("byte_offset"))
    file_stats = materialize(
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(
                count_if(line_class == name).alias(f"{name}_lines")
                for name in (VALID, BLANK, MALFORMED, BAD_SHAPE)
            ),
            F.min(bad_offset).alias("first_bad_offset"),
        )
    )
    is_up_to_first_bad = col("byte_offset") <= col("first_bad_offset")
    return (
        lookup_join(lines.select(*_LINE_KEY), file_stats, ["file_name"], "inner")
        .groupBy(*file_stats.columns)
        .agg(F.sum(is_up_to_first_bad.cast("int")).alias("first_bad_line"))
        .withColumn("sendable", col("valid_lines") > 0)
        .drop("first_bad_offset")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return each JSON path and type in the valid lines, with counts and first and last run ids.

    Lines are pre-aggregated by JSON shape, so each distinct shape is traversed only once.
    """
    shapes = (
        filter_valid_requests(lines)
        .groupBy(json_shape("request").alias("shape"))
        .agg(
            count("*").alias("lines"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
    )
    return (
        shapes.select(
            "lines", "first_run_id", "last_run_id", inline(json_paths("shape"))
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum(col("lines") * col("occurrences")).alias("value_count"),
            F.sum("lines").alias("line_count"),
            F.min("first_run_id").alias("first_run_id"),
            F.max("last_run_id").alias("last_run_id"),
        )
    )


def link_orphans(
    lines: DataFrame, manifest: DataFrame, payments: DataFrame
) -> DataFrame:
    """Link each request missing from the manifest to a payment, if exactly one matches.

    A match on vendor id takes precedence over one on account and order. Candidates are aggregated
    per join key before the join, so a key shared by many payments causes no fan-out.
    """
    vendor_key_fields = {"vendor_payment_id": "vendor_payment_id"}
    order_key_fields = {
        ACCOUNT: "billing_account_number",
        "order_no": "order_or_invoice_number",
    }
    join_key_columns = (
        nullif(typed_field("document", field), lit("")).alias(column)
        for column, field in (vendor_key_fields | order_key_fields).items()
    )
    requests = materialize(
        filter_valid_requests(lines).select(*_LINE_KEY, *REQUEST_KEY, *join_key_columns)
    )
    manifest_keys = materialize(manifest.select(*REQUEST_KEY).distinct())
    linked = lookup_join(requests, manifest_keys, REQUEST_KEY, "left_anti")
    for method, join_keys in (
        ("vendor_id", list(vendor_key_fields)),
        ("account_order", list(order_key_fields)),
    ):
        match = struct(
            lit(method).alias("matched_by"),
            count("*").alias("candidates"),
            when(count("*") == 1, F.min("payment_id")).alias("payment_id"),
        )
        orphans = materialize(linked)
        candidates = lookup_semi_join(
            payments.select(*join_keys, "payment_id").dropna(), orphans, join_keys
        ).distinct()
        matches = materialize(candidates.groupBy(*join_keys).agg(match.alias(method)))
        linked = lookup_join(orphans, matches, join_keys)
    return (
        linked.withColumn("match", coalesce("vendor_id", "account_order"))
        .select(*_LINE_KEY, "match.*")
        .fillna({"matched_by": "none", "candidates": 0})
    )


def request_verdicts(
    lines: DataFrame, manifest: DataFrame, payments: DataFrame
) -> DataFrame:
    """Classify each staged request by whether it still matches a failed row of its payment."""
    compared_fields = {
        "payment_amount": col("payment_amt").cast("double"),
        "masked_account_number": col("masked_payment_accnt_no"),
        "billing_account_number": col(ACCOUNT),
        "vendor_payment_id": col("vendor_payment_id"),
    }

    def has_expected_type(name: str) -> Column:
        is_not_null = json_is_not_null("document", field_path(name))
        return typed_field("document", name).isNotNull() | ~is_not_null

    requests = filter_valid_requests(lines).select(
        *_LINE_KEY,
        *REQUEST_KEY,
        *(typed_field("document", name) for name in compared_fields),
        least(*map(has_expected_type, compared_fields)).alias("has_right_types"),
    )
    failure_flags = payments.groupBy("payment_id").agg(
        bool_or(is_failed()).alias("is_failed")
    )
    failed_versions = payments.where(is_failed()).select(
        "payment_id",
        *(value.alias(name) for name, value in compared_fields.items()),
        lit(True).alias("agrees"),
    )
    staged = materialize(with_payment_id(requests, manifest))
    staged = materialize(
        lookup_join(staged, materialize(failure_flags), ["payment_id"])
    )
    distinct_versions = materialize(failed_versions.distinct())
    staged = lookup_join(
        staged, distinct_versions, ["payment_id", *compared_fields], nulls_match=True
    )
    verdict = (
        when(isnull("is_failed"), "no_payment")
        .when(~col("is_failed"), "not_failed")
        .when(col("agrees") & col("has_right_types"), "current")
        .otherwise("changed")
    )
    return staged.select(*_LINE_KEY, "payment_id", verdict.alias("verdict"))


def count_request_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per request file how many requests load and how many lines would be skipped."""
    return count_lines_by_class(InputTables(spark, data_dir).request_lines)


def profile_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types found in the request files, to detect schema drift."""
    return profile_json_fields(InputTables(spark, data_dir).request_lines)


def link_requests_to_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests to payments for runs with a missing or incomplete manifest."""
    tables = InputTables(spark, data_dir)
    return link_orphans(tables.request_lines, tables.manifest, tables.payments)


def detect_stale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every staged request against the current state of its payment before a replay."""
    tables = InputTables(spark, data_dir)
    return request_verdicts(tables.request_lines, tables.manifest, tables.payments)
