"""Build a typed table and a PII-redacted archive from the raw log of posting calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from ledgermend.functions.http_status import outcome
from ledgermend.functions.json_documents import masked_json
from ledgermend.functions.json_values import json_string, with_parsed_json
from ledgermend.operators.envelope import PAYMENT_PARENTS
from ledgermend.operators.joins import anti_join, filter_to_batch_range
from ledgermend.services.calls import FAILURE_PREFIX
from ledgermend.sources.tables import InputTables
from ledgermend.storage.files import StoragePath
from ledgermend.storage.sinks import write_table
from ledgermend.storage.workspace import new_folder_path

# Request fields that contain names or contact details.
PII_KEYS = (
    "customerEmail",
    "businessName",
    "customerFirstName",
    "customerLastName",
    "payerFirstName",
    "payerLastName",
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per call with its outcome and parsed body (JSON, plain text or an error)."""
    error_text = regexp_replace("response_body", rf"\A\Q{FAILURE_PREFIX}\E", "")
    return with_parsed_json(responses.distinct(), "body", "response_body").select(
        *responses.columns,
        outcome().alias("outcome"),
        isnotnull("body").alias("body_is_json"),
        json_string("body", "$.result").alias("result"),
        when(isnull("status_code"), error_text).alias("error_text"),
    )


def archive_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append calls to a date-partitioned archive with PII masked, and return the archive.

    The original request is not stored. Calls that are already archived are skipped; this check
    reads only the ids within the batch's date range. Existing files are never modified.
    """
    spark = responses.sparkSession
    calls = responses.withColumn("sent_date", col("sent_at").cast("date"))
    if StoragePath(spark, path).exists():
        archived = spark.read.schema("response_id bigint, sent_date date").parquet(path)
        calls = anti_join(
            calls, filter_to_batch_range(archived, calls, "sent_date"), ["response_id"]
        )
    redacted = (
        calls.distinct()
        .hint("rebalance", "sent_date")
        .withColumn("request", masked_json("request", PAYMENT_PARENTS, PII_KEYS))
        .withColumn("masked_fields", array_join("request.masked_keys", ","))
        .withColumn("request_redacted", col("request.document"))
        .drop("request")
    )
    redacted.write.parquet(path, mode="append", partitionBy="sent_date")
    return spark.read.schema(redacted.schema).parquet(path)


def normalize_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed record per posting call and return each call's outcome."""
    parsed = parse_responses(InputTables(spark, data_dir).responses)
    return write_table(parsed, new_folder_path(spark, "responses")).select(
        "response_id",
        "run_id",
        "request_id",
        "status_code",
        "outcome",
        "body_is_json",
        "result",
        "error_text",
    )


def archive_redacted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the response log by date, redacting email addresses and names from its requests."""
    archive = archive_responses(
        InputTables(spark, data_dir).responses, new_folder_path(spark, "archive")
    )
    return archive.select(
        "response_id", "sent_date", "status_code", "masked_fields", "request_redacted"
    )
