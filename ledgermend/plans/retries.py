"""Retry handling for failed posting requests."""

from __future__ import annotations

import time
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    max_by,
    struct,
    translate,
    when,
)

from ledgermend.functions.http_status import is_unavailable, is_posted, is_transient
from ledgermend.functions.text import NUMERIC_ID_PATTERN, fully_matches
from ledgermend.functions.times import HOUR, interval
from ledgermend.operators.dispatch import (
    POSTING_LIMITS,
    Limits,
    ResponseLog,
    request_call_key,
)
from ledgermend.operators.joins import semi_join, anti_join, lookup_join
from ledgermend.operators.responses import (
    aggregate_calls_per_payment,
    deduplicate_calls,
    linked_calls,
)
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import REQUEST_KEY
from ledgermend.services import Service, rehearsal_posting
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import run_concurrently, write_table
from ledgermend.storage.workspace import materialize, new_folder_path

MAX_ATTEMPTS = 3


def queue_retries(
    responses: DataFrame,
    manifest: DataFrame,
    payments: DataFrame,
    output_folder: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Assign an `action` to each failed payment whose posting attempts all failed.

    Transient errors get `retry` with exponential backoff, or `give_up` once `max_attempts` is
    reached. Non-transient errors get `review`. The latest request for each retry is written to
    `requests/run_id=<run>`, so a replay logs it under its original run and sends it with its
    original call key. All other payments are written to `manual_work`.
    """
    unposted = aggregate_calls_per_payment(linked_calls(responses, manifest)).where(
        isnull("settled_at")
    )
    attempts = col("responses")
    action = (
        when(~is_transient("latest.status_code"), "review")
        .when(attempts >= max_attempts, "give_up")
        .otherwise("retry")
    )
    next_try_at = col("latest.sent_at") + interval(HOUR) * F.pow(lit(2), attempts)
    queue = materialize(
        semi_join(unposted, payments.where(is_failed()), ["payment_id"]).select(
            "payment_id",
            attempts.alias("attempts"),
            col("latest.response_id").alias("last_response_id"),
            col("latest.status_code").alias("last_status_code"),
            action.alias("action"),
            when(action == "retry", next_try_at).alias("next_try_at"),
        )
    )

    is_retry = col("action") == "retry"
    last_response_ids = queue.where(is_retry).select(
        col("last_response_id").alias("response_id")
    )
    calls_to_retry = lookup_join(
        responses, last_response_ids, ["response_id"], "left_semi"
    )
    requests = deduplicate_calls(calls_to_retry, "run_id", "request")
    # Raw line breaks in JSON are only whitespace, so replace them to keep one request per line.
    lines = requests.select("run_id", translate("request", "\r\n", "  "))
    run_concurrently(
        responses.sparkSession,
        lambda: lines.write.partitionBy("run_id").text(f"{output_folder}/requests"),
        lambda: write_table(queue.where(~is_retry), f"{output_folder}/manual_work"),
    )
    return queue


def get_retryable_requests(responses: DataFrame) -> DataFrame:
    """Return never-posted requests with a numeric id whose latest call had a transient error."""
    retryable_request = when(is_transient(), col("request")).alias("request")
    latest_request = F.max(struct("sent_at", "response_id", retryable_request))[
        "request"
    ]
    return (
        responses.where(fully_matches("request_id", NUMERIC_ID_PATTERN))
        .groupBy(*REQUEST_KEY)
        .agg(latest_request.alias("request"), bool_or(is_posted()).alias("was_posted"))
        .where("request IS NOT NULL AND NOT was_posted")
        .select(*REQUEST_KEY, "request", request_call_key())
    )


def send_with_retries(
    requests: DataFrame,
    log: ResponseLog,
    posting: Service,
    max_attempts: int = MAX_ATTEMPTS,
    limits: Limits = POSTING_LIMITS,
    backoff_seconds: float = 0,
) -> DataFrame:
    """Send requests, retrying while the service is unavailable, and return each one's outcome.

    Each attempt is persisted before the next is derived from it, so a restart with the same log
    resumes where it stopped. The delay is `backoff_seconds` before the second attempt and doubles
    after that. Only the given requests are sent, regardless of what else is in the log, and those
    that already have a terminal response are skipped.
    """
    batch = materialize(requests)
    for attempt in range(1, max_attempts + 1):
        pending = anti_join(
            batch, log.near(batch).where(~is_unavailable()), ["call_key"]
        )
        if pending.isEmpty():
            break
        if attempt > 1 and backoff_seconds:
            time.sleep(backoff_seconds * 2 ** (attempt - 2))
        log.send(pending, posting, limits, attempt)
    is_rejected = col("status_code") == HTTPStatus.BAD_REQUEST.value
    outcome = (
        when(is_posted(), "posted").when(is_rejected, "rejected").otherwise("exhausted")
    )
    sort_key = struct(is_posted(), "attempt", "sent_at")
    by_request = log.near(batch).groupBy(*REQUEST_KEY)
    final_statuses = by_request.agg(
        F.max("attempt").alias("attempts"),
        max_by("status_code", sort_key).alias("status_code"),
    )
    return semi_join(final_statuses, batch, REQUEST_KEY).withColumn("outcome", outcome)


def build_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payments whose posting attempts all failed as `retry`, `review` or `give_up`."""
    tables = InputTables(spark, data_dir)
    output_folder = new_folder_path(spark, "retry-queue")
    return queue_retries(
        tables.responses, tables.manifest, tables.payments, output_folder
    )


def dispatch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend retryable requests until they are posted, rejected or out of attempts."""
    retryable = get_retryable_requests(InputTables(spark, data_dir).responses)
    log = ResponseLog(spark, new_folder_path(spark, "attempts"))
    return send_with_retries(retryable, log, rehearsal_posting)
