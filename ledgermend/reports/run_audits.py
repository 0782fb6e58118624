"""Cross-run audits: reconcile run records and detect incorrectly posted or settled payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ledgermend.functions.http_status import is_posted, outcome
from ledgermend.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from ledgermend.functions.statements import parse_settled_payment_id
from ledgermend.functions.text import is_approval, parse_numeric_id
from ledgermend.operators.envelope import typed_field
from ledgermend.operators.joins import adaptive_join, semi_join
from ledgermend.operators.lines import UNKNOWN_ID, filter_valid_requests
from ledgermend.operators.ordering import OrderedGroups, max_before
from ledgermend.operators.responses import (
    aggregate_calls_per_payment,
    deduplicate_calls,
    linked_calls,
    deduplicate_manifest,
)
from ledgermend.schemas import (
    FULL_PROFILE,
    POSTABLE_SCHEMA,
    REQUEST_KEY,
    SETTLED,
    STATUS,
)
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize


def run_comparison(runs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count the payments each run carried over, added and dropped relative to the previous run.

    Every window partition holds at most one row per run, regardless of how often a payment or
    request id was staged.
    """
    start_window = Window.orderBy("started_at", "run_id")
    run_sequence = materialize(
        semi_join(runs, manifest, ["run_id"]).select(
            "run_id",
            lag("run_id").over(start_window).alias("previous_run_id"),
            row_number().over(start_window).alias("run_no"),
        )
    )

    def with_last_use(df: DataFrame, key: str) -> DataFrame:
        key_window = Window.partitionBy(key).orderBy("run_no")
        last_use = lag(struct("run_id", "payment_id")).over(key_window)
        return adaptive_join(df, run_sequence, ["run_id"], "inner").withColumn(
            "last_use", last_use
        )

    was_in_previous_run = col("last_use.run_id") == col("previous_run_id")
    payment_counts = (
        with_last_use(manifest.select("run_id", "payment_id").distinct(), "payment_id")
        .groupBy("run_id", "previous_run_id", "run_no")
        .agg(
            count("*").alias("payments"),
            count_if(was_in_previous_run).alias("carried_over"),
            count_if(isnull("last_use")).alias("first_time"),
        )
    )
    is_reused = was_in_previous_run & (col("last_use.payment_id") != col("payment_id"))
    reuse_counts = (
        with_last_use(deduplicate_manifest(manifest), "request_id")
        .groupBy("run_id")
        .agg(count_if(is_reused).alias("reused_request_ids"))
    )
    previous_payment_count = lag("payments", default=0).over(Window.orderBy("run_no"))
    return payment_counts.join(reuse_counts, "run_id").select(
        "run_id",
        "previous_run_id",
        "payments",
        "carried_over",
        (col("payments") - col("carried_over")).alias("added"),
        (previous_payment_count - col("carried_over")).alias("dropped"),
        "first_time",
        "reused_request_ids",
    )


def reconcile_run_counts(
    runs: DataFrame,
    manifest: DataFrame,
    request_lines: DataFrame,
    script_lines: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return each run's manifest, request line, statement and response counts, and its `state`."""
    call_stats = (
        deduplicate_calls(responses, *REQUEST_KEY, "status_code")
        .groupBy(*REQUEST_KEY)
        .agg(count("*").alias("calls"), bool_or(is_posted()).alias("was_posted"))
    )
    staged = manifest.select(*REQUEST_KEY).distinct().withColumn("is_staged", lit(True))
    is_staged = isnotnull("is_staged")
    request_counts = (
        staged.join(call_stats, list(REQUEST_KEY), "full")
        .groupBy("run_id")
        .agg(
            count_if(is_staged).alias("staged"),
            F.sum("calls").alias("responses"),
            F.sum(when(~is_staged, col("calls"))).alias("unlinked_responses"),
            count_if(is_staged & isnotnull("calls")).alias("answered"),
            count_if(is_staged & col("was_posted")).alias("posted"),
        )
    )
    line_counts = (
        filter_valid_requests(request_lines)
        .groupBy("run_id")
        .agg(count("*").alias("valid_lines"))
    )
    statement_counts = script_lines.groupBy("run_id").agg(
        count(parse_settled_payment_id("line_text")).alias("statements")
    )
    lacks_approval = (col("run_profile") == FULL_PROFILE) & ~is_approval(
        "approval_answer"
    )
    state = (
        when(col("responses") == 0, "no_responses")
        .when(lacks_approval, "unapproved")
        .when(col("answered") < col("staged"), "incomplete")
        .otherwise("complete")
    )
    count_columns = [
        "staged",
        "valid_lines",
        "statements",
        *request_counts.drop("run_id", "staged").columns,
    ]
    return (
        runs.join(request_counts, "run_id", "left")
        .join(line_counts, "run_id", "left")
        .join(statement_counts, "run_id", "left")
        .fillna(0, count_columns)
        .select("run_id", *count_columns, state.alias("state"))
    )


def compute_control_totals(request_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Sum the amounts in each run's request files by request outcome.

    Each request is counted once, using the amount on its first line. It is posted if any call was
    accepted; otherwise it takes the outcome of its latest call, or is unanswered if it has none.
    """
    amount = typed_field("document", "payment_amount").try_cast(
        POSTABLE_SCHEMA["payment_amt"]
    )
    requests = (
        filter_valid_requests(request_lines)
        .where(col("request_id") != UNKNOWN_ID)
        .groupBy(*REQUEST_KEY)
        .agg(min_by(amount, struct("file_name", "byte_offset")).alias("amount"))
    )
    deciding_call = F.max(
        struct(is_posted(), "sent_at", "response_id", outcome().alias("fate"))
    )
    outcomes = responses.groupBy(*REQUEST_KEY).agg(deciding_call["fate"].alias("fate"))
    return (
        requests.join(outcomes, list(REQUEST_KEY), "left")
        .fillna({"fate": "unanswered"})
        .groupBy("run_id", "fate")
        .agg(
            count("*").alias("requests"),
            count_if(isnull("amount")).alias("without_amount"),
            money_sum("amount").alias("amount"),
        )
    )


def find_missing_request_ids(request_lines: DataFrame) -> DataFrame:
    """Return the ranges missing between the numeric request ids of each run's valid lines.

    A run assigns consecutive request ids, so gaps reveal lost lines even without a manifest.
    """
    numeric_id = parse_numeric_id(col("request_id")).alias("number")
    ids = materialize(
        filter_valid_requests(request_lines).select("run_id", numeric_id).dropna()
    )
    ordered_ids = OrderedGroups.of(ids, ["run_id"], ["number"], distinct=True)
    return (
        ordered_ids.annotate(previous=max_before(col("number")))
        .rows.where("number > previous + 1")
        .selectExpr(
            "run_id",
            "previous + 1 AS first_missing_id",
            "number - 1 AS last_missing_id",
            "number - previous - 1 AS missing",
        )
    )


def find_duplicate_postings(
    responses: DataFrame, manifest: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return payments the service accepted more than once, with the excess amount to reverse."""
    duplicates = (
        linked_calls(responses.where(is_posted()), manifest)
        .groupBy("payment_id")
        .agg(
            count("*").alias("postings"),
            count_distinct("run_id").alias("runs"),
            F.min("sent_at").alias("first_posted_at"),
            F.max("sent_at").alias("last_posted_at"),
        )
        .where("postings > 1")
    )
    excess_amount = ((col("postings") - 1) * col("payment_amt")).cast(MONEY_TOTAL_TYPE)
    with_amounts = duplicates.join(_get_max_amounts(payments), "payment_id", "left")
    return with_amounts.select(
        *duplicates.columns, excess_amount.alias("excess_amount")
    )


def get_unconfirmed_settlements(
    payments: DataFrame,
    script_lines: DataFrame,
    manifest: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return staged payments that appear in a script and are settled with no successful posting."""
    script_payments = script_lines.groupBy(
        parse_settled_payment_id("line_text").alias("payment_id")
    ).agg(F.max("run_id").alias("last_script_run_id"))
    settled = _get_max_amounts(payments.where(col(STATUS) == SETTLED))
    return (
        script_payments.join(settled, "payment_id")
        .join(manifest.select("payment_id").distinct(), "payment_id")
        .join(
            aggregate_calls_per_payment(linked_calls(responses, manifest)),
            "payment_id",
            "left",
        )
        .where(isnull("settled_at"))
        .select(
            "payment_id",
            "last_script_run_id",
            zeroifnull("responses").alias("responses"),
            col("latest.status_code").alias("last_status_code"),
            "payment_amt",
        )
    )


def _get_max_amounts(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_id").agg(F.max("payment_amt").alias("payment_amt"))


def compare_consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's payments and request ids with those of the previous run."""
    tables = InputTables(spark, data_dir)
    return run_comparison(tables.runs, tables.manifest)


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's record counts and flag runs that are incomplete or sent unapproved."""
    tables = InputTables(spark, data_dir)
    return reconcile_run_counts(
        tables.runs,
        tables.manifest,
        tables.request_lines,
        tables.script_lines,
        tables.responses,
    )


def reconcile_run_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each run's amounts by whether requests were posted, rejected, errored or unanswered."""
    tables = InputTables(spark, data_dir)
    return compute_control_totals(tables.request_lines, tables.responses)


def find_request_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lines missing from request files using gaps in the request id sequence."""
    return find_missing_request_ids(InputTables(spark, data_dir).request_lines)


def find_double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payments that replays or later runs posted again."""
    tables = InputTables(spark, data_dir)
    return find_duplicate_postings(tables.responses, tables.manifest, tables.payments)


def find_unconfirmed_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payments that a proposed script settled without the service's confirmation."""
    tables = InputTables(spark, data_dir)
    return get_unconfirmed_settlements(
        tables.payments, tables.script_lines, tables.manifest, tables.responses
    )
