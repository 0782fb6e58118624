"""Posting service health reports: errors, outages, concurrency and send times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    regexp_replace,
    stack,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
)

from ledgermend.functions.http_status import is_unavailable, is_posted
from ledgermend.functions.json_values import with_parsed_json
from ledgermend.functions.text import ascii_lower
from ledgermend.functions.times import (
    EASTERN,
    HOUR,
    MILLISECOND,
    floor_time,
    interval,
    format_process_date,
    format_zoned_iso,
)
from ledgermend.operators.envelope import typed_field
from ledgermend.operators.joins import adaptive_join
from ledgermend.operators.ordering import OrderedGroups, min_after, sum_before
from ledgermend.operators.responses import deduplicate_calls, with_error_messages
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize


def signature(message: Column) -> Column:
    """Normalize a message by lowercasing it, masking numbers and collapsing whitespace."""
    masked = regexp_replace(ascii_lower(message), "[0-9]+", "#")
    return trim(regexp_replace(masked, "[ \t\r\n]+", " "))


def error_ranking(responses: DataFrame) -> DataFrame:
    """Rank the error signatures of failed calls by call count.

    If a response body lists no errors, its first line is used as the message.
    """
    failures = deduplicate_calls(
        responses.where(~is_posted()), "run_id", "sent_at", "response_body"
    )
    signatures = materialize(
        with_error_messages(
            failures, otherwise=substring_index("response_body", "\n", 1)
        )
        .withColumn(
            "signature", explode(array_distinct(transform("messages", signature)))
        )
        .groupBy("signature")
        .agg(
            count("*").alias("responses"),
            count_distinct("run_id").alias("runs"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    # Rank only the distinct counts: n messages give this global window at most sqrt(2n) rows.
    preceding_window = Window.orderBy(desc("responses")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (zeroifnull(F.sum("count").over(preceding_window)) + 1).alias("position")
    ranks = signatures.groupBy("responses").count().select("responses", rank)
    return adaptive_join(signatures, ranks, ["responses"], "inner")


def detect_outages(responses: DataFrame, min_calls: int = 5) -> DataFrame:
    """Find sequences of consecutive calls, across all runs, where the service was unavailable.

    Calls are grouped into outages by the next call for which the service was available.
    """
    sort_keys = ["sent_at", "response_id"]
    calls = OrderedGroups.of(
        deduplicate_calls(responses, "sent_at", "run_id", "status_code"), [], sort_keys
    )
    calls = calls.annotate(
        recovery=min_after(when(~is_unavailable(), struct(*sort_keys)))
    )
    return (
        calls.rows.where(is_unavailable())
        .groupBy("recovery")
        .agg(
            F.min(struct(*sort_keys))["response_id"].alias("first_response_id"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("calls"),
            count_if(isnull("status_code")).alias("transport_errors"),
            count_distinct("run_id").alias("runs"),
        )
        .where(col("calls") >= min_calls)
        .withColumn("recovered_at", col("recovery.sent_at"))
        .drop("recovery")
    )


def compute_hourly_peak_concurrency(responses: DataFrame) -> DataFrame:
    """Return the peak number of in-flight calls per hour, measured at each call's start.

    Each call emits a +1 start event and a -1 end event. Their running sum over time is the number
    of calls in flight.
    """
    calls = deduplicate_calls(
        responses.where("elapsed_ms > 0"), "sent_at", "elapsed_ms"
    )
    ends_at = col("sent_at") + interval(MILLISECOND) * col("elapsed_ms")
    events = stack(lit(2), "sent_at", lit(1), ends_at, lit(-1)).alias("at", "change")
    deltas = (
        calls.select(events)
        .groupBy("at")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("starts"))
    )
    running_totals = OrderedGroups.of(deltas, [], ["at"]).annotate(
        open_before=sum_before(col("net"))
    )
    in_flight = col("open_before") + col("net")
    return (
        running_totals.rows.where("starts > 0")
        .groupBy(floor_time(col("at"), HOUR).alias("hour_start"))
        .agg(
            F.sum("starts").alias("calls"),
            F.max(in_flight).alias("peak_in_flight"),
            F.min(struct(-in_flight, "at"))["at"].alias("peak_at"),
        )
    )


def compare_send_times(responses: DataFrame, time_zone: str = EASTERN) -> DataFrame:
    """Compare each call's actual local send time with the process date in its request."""
    staged_date = typed_field("document", "payment_process_date")
    calls = deduplicate_calls(
        with_parsed_json(responses, "document", "request"), "sent_at", staged_date
    )
    process_date = format_process_date(col("sent_at"), time_zone)
    return calls.select(
        "response_id",
        format_zoned_iso(col("sent_at"), time_zone).alias("send_time_stamp"),
        process_date.alias("process_date"),
        col("payment_process_date").alias("staged_process_date"),
        (process_date != col("payment_process_date")).alias("is_stale"),
    )


def rank_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the normalized error messages of failed posting calls by frequency."""
    return error_ranking(InputTables(spark, data_dir).responses)


def find_endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the service was unavailable for at least five consecutive calls."""
    return detect_outages(InputTables(spark, data_dir).responses)


def peak_requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly peak of in-flight calls, to help tune the sender's limits."""
    return compute_hourly_peak_concurrency(InputTables(spark, data_dir).responses)


def stamp_eastern_send_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each call's US Eastern send time, and flag requests staged for another day."""
    return compare_send_times(InputTables(spark, data_dir).responses)
