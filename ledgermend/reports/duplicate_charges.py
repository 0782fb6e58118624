"""Detect duplicate charges: payments with the same account, card and amount within a few minutes.

A self-join to earlier charges would take quadratic time during a burst. Instead, time is split into
buckets (`span`) as long as the lookback window, so a window covers the tail of one bucket and the
head of the next. A sweep line over each bucket then counts the payments in the window using
running sums:

* a payment *enters* the window at its first charge in the bucket;
* one from the previous bucket starts in the window and *leaves* one window length after its last charge.

Summing counts over an id's charges would double-count any other id that several of them match. This
only happens when both ids were stored in conflicting versions. Usually such an id's charges share a
charge key and follow each other within the window. They then form a single time *interval*
(`is_stretch`), and intervals are counted by a second sweep. Only pairs involving an id with multiple
intervals fall back to a pairwise join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
)

from ledgermend.functions.times import SECOND, epoch_micros
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.operators.ordering import (
    OrderedGroups,
    max_before,
    min_after,
    min_before,
    sum_after,
    sum_before,
)
from ledgermend.schemas import ACCOUNT
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize
from ledgermend.tuning import PIECES_PER_TASK, get_shuffle_partitions

CHARGE_KEY = [ACCOUNT, "masked_payment_accnt_no", "payment_amt"]

_BUCKET_KEY = [*CHARGE_KEY, "span"]
# Sweep-line event types (query, enter, leave), in processing order for events at the same position.
_LOOK, _ENTER, _LEAVE = range(3)
# The pairwise join uses one salt value per this many ids in a bucket.
_IDS_PER_SALT = 100


def detect_duplicate_charges(
    payments: DataFrame, window_seconds: int = 600
) -> DataFrame:
    """Return each duplicate payment with the count and lowest id of the earlier payments it matches.

    When two charges have the same timestamp, the one with the higher id is the duplicate.
    """
    window_micros = window_seconds * SECOND
    charges = materialize(_find_candidate_charges(payments, window_micros))
    id_flags = charges.groupBy("payment_id").agg((count("*") == 1).alias("is_single"))
    charges = materialize(adaptive_join(charges, id_flags, ["payment_id"], "inner"))

    window_stats = _compute_window_stats(charges, window_micros)
    matches = window_stats.where("is_single").select("payment_id", "in_view", "lowest")
    multi_charge_df = charges.where("NOT is_single")
    if not multi_charge_df.isEmpty():
        matches = matches.union(
            _match_single_charge_ids(window_stats.where("NOT is_single"))
        )
        matches = matches.union(_match_multi_charge_ids(multi_charge_df, window_micros))
    return (
        matches.groupBy("payment_id")
        .agg(
            F.sum("in_view").alias("earlier_payments"),
            F.min("lowest").alias("lowest_earlier_id"),
        )
        .where("earlier_payments > 0")
    )


def _time_bucket(time_col: str, window_micros: int) -> Column:
    return expr(f"({time_col} - pmod({time_col}, {window_micros})) DIV {window_micros}")


def _replicate_to_next_bucket(
    charges: DataFrame, time_col: str, window_micros: int
) -> DataFrame:
    """Emit each row in its own time bucket and again, flagged `is_carried`, in the next one."""
    replicated_df = charges.withColumn("is_carried", explode(lit([False, True])))
    return replicated_df.withColumn(
        "span", _time_bucket(time_col, window_micros) + col("is_carried").cast("int")
    )


def _find_candidate_charges(payments: DataFrame, window_micros: int) -> DataFrame:
    """Prefilter to distinct charges that share a charge key with another id in the same or an adjacent bucket."""
    charges = payments.dropna(subset=[*CHARGE_KEY, "payment_create_dt"]).select(
        "payment_id", *CHARGE_KEY, epoch_micros(col("payment_create_dt")).alias("at")
    )
    bucketed_df = _replicate_to_next_bucket(charges, "at", window_micros)
    is_shared = (F.min("payment_id") != F.max("payment_id")).alias("is_shared")
    shared_buckets = materialize(
        bucketed_df.groupBy(*_BUCKET_KEY).agg(is_shared).where("is_shared")
    )
    return (
        lookup_join(bucketed_df, shared_buckets, _BUCKET_KEY, "left_semi")
        .select(charges.columns)
        .distinct()
    )


def _compute_window_stats(charges: DataFrame, window_micros: int) -> DataFrame:
    """Compute the count and lowest id in each charge's window, for all ids and for single-charge ids."""
    charge_time = col("at")
    is_carried = col("is_carried")
    intervals = (
        _replicate_to_next_bucket(charges, "at", window_micros)
        .groupBy(*_BUCKET_KEY, "payment_id", "is_single")
        .agg(
            F.min(when(~is_carried, charge_time)).alias("enters"),
            F.max(when(is_carried, charge_time + window_micros)).alias("leaves"),
        )
    )
    # An id that re-enters before it would leave is in the window for the whole bucket and must count once.
    covers_bucket = (col("enters") <= col("leaves")).eqNullSafe(True)
    enter_time = when(covers_bucket, col("span") * window_micros - 1).otherwise(
        col("enters")
    )
    leave_time = when(~covers_bucket, col("leaves"))
    boundary_events = stack(
        lit(2), lit(_ENTER), enter_time, lit(_LEAVE), leave_time
    ).alias("step", "at")
    query_events = charges.withColumns(
        {"span": _time_bucket("at", window_micros), "step": lit(_LOOK)}
    )
    events = (
        intervals.select(*_BUCKET_KEY, "payment_id", "is_single", boundary_events)
        .dropna(subset="at")
        .unionByName(query_events)
        .withColumn("is_last", col("step") == _LEAVE)
    )

    def payment_id_for(event_type: int, singles_only: bool) -> Column:
        is_included = col("is_single") if singles_only else lit(True)
        return when((col("step") == event_type) & is_included, col("payment_id"))

    def indicator_for(event_type: int, singles_only: bool) -> Column:
        return payment_id_for(event_type, singles_only).isNotNull().cast("int")

    running_stats = OrderedGroups.of(
        events, _BUCKET_KEY, ["at", "is_last", "payment_id", "step"]
    ).annotate(
        entered=sum_before(indicator_for(_ENTER, False)),
        staying=sum_after(indicator_for(_LEAVE, False)),
        lowest_entered=min_before(payment_id_for(_ENTER, False)),
        lowest_staying=min_after(payment_id_for(_LEAVE, False)),
        singles_entered=sum_before(indicator_for(_ENTER, True)),
        singles_staying=sum_after(indicator_for(_LEAVE, True)),
        singles_left=sum_before(indicator_for(_LEAVE, True)),
        lowest_single_entered=min_before(payment_id_for(_ENTER, True)),
        lowest_single_staying=min_after(payment_id_for(_LEAVE, True)),
    )
    return materialize(
        running_stats.rows.where(col("step") == _LOOK).withColumns(
            {
                "in_view": col("entered") + col("staying"),
                "lowest": least("lowest_entered", "lowest_staying"),
            }
        )
    )


def _match_single_charge_ids(window_stats: DataFrame) -> DataFrame:
    """For each multi-charge id, count the single-charge ids it matches in each bucket.

    An id's charges in a bucket cover that bucket's head, and its charges in the next bucket cover
    the tail. If the two overlap, they cover the whole bucket.
    """
    bucket_coverage = expr("""stack(2,
            span, singles_entered, 0L, NULL, lowest_single_entered,
            span - 1, 0L, singles_staying, singles_left + singles_staying, lowest_single_staying
        )""").alias("span", "head", "tail", "whole", "lowest")
    match_count = least(F.max("head") + F.max("tail"), F.max("whole"))
    return (
        window_stats.select("payment_id", *CHARGE_KEY, bucket_coverage)
        .groupBy("payment_id", *_BUCKET_KEY)
        .agg(match_count.alias("in_view"), F.min("lowest").alias("lowest"))
        .drop(*_BUCKET_KEY)
    )


def _match_multi_charge_ids(charges: DataFrame, window_micros: int) -> DataFrame:
    """For each multi-charge id, count the other multi-charge ids it matches."""
    intervals = charges.groupBy(
        "payment_id", *CHARGE_KEY, _time_bucket("at", window_micros).alias("span")
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ordered_intervals = OrderedGroups.of(
        materialize(intervals), ["payment_id", *CHARGE_KEY], ["span"]
    )
    intervals = materialize(
        ordered_intervals.annotate(previous=max_before(col("last"))).rows
    )
    is_interval_start = isnull("previous") | (
        col("first") - col("previous") > window_micros
    )
    id_flags = intervals.groupBy("payment_id").agg(
        (count_if(is_interval_start) == 1).alias("is_stretch")
    )
    intervals = materialize(
        lookup_join(intervals, materialize(id_flags), ["payment_id"])
    )

    single_interval_df = intervals.where("is_stretch")
    multi_interval_df = intervals.where("NOT is_stretch")
    matches = _match_single_interval_ids(single_interval_df, window_micros)
    if multi_interval_df.isEmpty():
        return matches
    matches = matches.union(
        _join_adjacent_buckets(multi_interval_df, intervals, window_micros)
    )
    return matches.union(
        _join_adjacent_buckets(single_interval_df, multi_interval_df, window_micros)
    )


def _match_single_interval_ids(intervals: DataFrame, window_micros: int) -> DataFrame:
    """For each single-interval id, count the other single-interval ids it matches.

    An interval matches those that start before it ends, excluding itself and those that end more
    than one window before it starts. The lowest matching id is in the head of one of its buckets or
    the tail of the previous bucket. Each of these four sweeps is a running aggregate over marker
    events (`is_mark`), read at the query events.
    """
    bounds = intervals.groupBy("payment_id", *CHARGE_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    alias_clause = "AS (sweep, span, at, tie, is_mark)"
    count_events_sql = f"""stack(4,
        'begun', 0L, first, payment_id, true, 'begun', 0L, last, payment_id, false,
        'ended', 0L, last, 0L, true, 'ended', 0L, first - {window_micros}, 0L, false) {alias_clause}"""
    min_id_events_sql = f"""stack(4,
        'head', span, first, payment_id, true, 'head', span, last, payment_id, false,
        'tail', span, -last, 0L, true, 'tail', span - 1, {window_micros} - first, 1L, false) {alias_clause}"""
    events = bounds.selectExpr("payment_id", *CHARGE_KEY, count_events_sql)
    events = materialize(
        events.union(intervals.selectExpr("payment_id", *CHARGE_KEY, min_id_events_sql))
    )

    is_marker = col("is_mark")
    payment_id = col("payment_id")
    min_id = col("lowest")
    running_stats = (
        OrderedGroups.of(
            events, [*_BUCKET_KEY, "sweep"], ["at", "tie", "is_mark", "payment_id"]
        )
        .annotate(
            marks=sum_before(is_marker.cast("int")),
            lowest=min_before(when(is_marker, payment_id)),
        )
        .annotate(
            second=min_before(
                when(is_marker & isnotnull(min_id), greatest(payment_id, min_id))
            )
        )
    )
    signed_count = expr(
        "CASE sweep WHEN 'begun' THEN marks - 1 WHEN 'ended' THEN -marks END"
    )
    min_other_id = when(min_id == payment_id, col("second")).otherwise(min_id)
    min_other_id = when(col("sweep").isin("head", "tail"), min_other_id)
    queries_by_id = running_stats.rows.where(~is_marker).groupBy("payment_id")
    return queries_by_id.agg(
        F.sum(signed_count).alias("in_view"), F.min(min_other_id).alias("lowest")
    )


def _join_adjacent_buckets(
    left_df: DataFrame, right_df: DataFrame, window_micros: int
) -> DataFrame:
    """Match intervals pairwise against those in the same or previous bucket, using a salted join."""
    max_salts = PIECES_PER_TASK * get_shuffle_partitions(left_df.sparkSession)
    num_salts = least(ceil(count("*") / _IDS_PER_SALT), lit(max_salts)).alias("salts")
    buckets = materialize(left_df.groupBy(*_BUCKET_KEY).agg(num_salts))
    salted_left = lookup_join(left_df, buckets, _BUCKET_KEY).withColumn(
        "salt", pmod(F.hash("payment_id"), "salts")
    )
    salted_right = lookup_join(
        _replicate_to_next_bucket(right_df, "first", window_micros),
        buckets,
        _BUCKET_KEY,
        "inner",
    ).select(
        *_BUCKET_KEY,
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
        struct("payment_id", "first", "last", "is_carried").alias("other"),
    )
    is_match = expr(f"""other.payment_id != payment_id AND CASE
            WHEN other.is_carried THEN first - other.last <= {window_micros}
            ELSE other.first < last OR (other.first = last AND other.payment_id < payment_id)
        END""")
    return (
        salted_left.join(salted_right, [*_BUCKET_KEY, "salt"])
        .where(is_match)
        .groupBy("payment_id")
        .agg(
            count_distinct("other.payment_id").alias("in_view"),
            F.min("other.payment_id").alias("lowest"),
        )
    )


def find_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that duplicate another within ten minutes, to avoid crediting them twice."""
    return detect_duplicate_charges(InputTables(spark, data_dir).payments)
