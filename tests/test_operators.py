"""Tests for the generic operators, against brute-force results and under key skew."""

import random
import re
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, spark_partition_id, when

from ledgermend.operators import joins
from ledgermend.operators.bloom import BloomFilterTable
from ledgermend.operators.components import connected_components
from ledgermend.operators.copies import deduplicate_by_fingerprint
from ledgermend.operators.medians import exact_medians
from ledgermend.operators.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    max_before,
    min_after,
    min_before,
    add_row_numbers,
    sum_after,
    sum_before,
)
from ledgermend.reports.duplicate_charges import detect_duplicate_charges
from ledgermend.tuning import BROADCAST_BYTES, SMALL_GROUP_ROWS
from tests.support import (
    at,
    get_final_plan,
    frame,
    payment,
    make_payments_df,
    collect_rows,
    settings,
    collect_values,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("small_group", ["0", "1000"])
def test_running_aggregates_match_with_and_without_slicing(spark, small_group):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), n, rng.choice([None, *range(-5, 9)])) for n in range(300)
    ]
    rows.append(("lone", 0, None))
    df = frame(spark, {"key": "string", "place": "int", "x": "int"}, rows + rows[:50])
    x = col("x")
    with settings(spark, {SMALL_GROUP_ROWS.key: small_group}):
        groups = OrderedGroups.of(df, ["key"], ["place"], distinct=True)
    assert (SLICE_COLUMN in groups.frame.columns) == (small_group == "0")
    result = groups.annotate(
        a=sum_before(x),
        b=sum_after(x),
        c=min_before(x),
        d=max_before(x),
        e=min_after(x),
    )

    def expected_aggregates(key, position):
        values = [(n, x) for k, n, x in rows if k == key and x is not None]
        before = [x for n, x in values if n < position]
        after = [x for n, x in values if n > position]
        extremes = (
            min(before, default=None),
            max(before, default=None),
            min(after, default=None),
        )
        return sum(before), sum(after), *extremes

    assert collect_rows(result.rows) == [
        (*row, *expected_aggregates(*row[:2])) for row in sorted(rows)
    ]


def test_skewed_group_is_split_into_slices(spark):
    df = spark.range(90_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0), "id"
    )
    groups = OrderedGroups.of(df.toDF("key", "place"), ["key"], ["place"])
    assert (
        max(collect_values(groups.frame.groupBy("key", SLICE_COLUMN).count(), "count"))
        < 6_000
    )


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    values = [None, "", "B", "a", "\uffee", "😀"] * 40 + ["copy"] * 300
    df = frame(spark, {"x": "string"}, [(value,) for value in values])
    expected = list(
        enumerate(sorted(values, key=lambda value: (value is not None, value)))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for num_partitions in (1, 7):
            numbered_df, count = add_row_numbers(
                df.repartition(num_partitions), ["x"], "n"
            )
            assert (count, collect_rows(numbered_df, "n", "x")) == (
                len(values),
                expected,
            )


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=16).select(lit("same").alias("x"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, _ = add_row_numbers(duplicates_df, ["x"], "n")
    assert collect_values(numbered_df, "n") == list(range(40_000))
    assert (
        max(Counter(collect_values(numbered_df, spark_partition_id())).values())
        <= 10_000
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [Decimal(rng.randrange(-9, 30)) / 100 for _ in range(size)]
        for size in range(1, 9)
    }
    groups[500] = [
        Decimal("9999999999999000.00") + Decimal(n) / 100 for n in range(500)
    ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = (
        frame(spark, {"key": "int", "x": "decimal(18,2)"}, rows)
        .groupBy("key", "x")
        .count()
    )
    with settings(spark, {SMALL_GROUP_ROWS.key: "0"}):
        result = collect_rows(exact_medians(counts, ["key"], "x", "median"))
    assert result == [
        (size, statistics.median(values), size) for size, values in groups.items()
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 400)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((3000, leaf) for leaf in range(2000, 2300)),
    ]
    edges += [tuple(rng.sample(range(5000, 5300), 2)) for _ in range(140)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    expected = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in expected:
                expected[node] = root
                stack += neighbours[node]

    edges_df = frame(spark, {"node": "bigint", "parent": "bigint"}, edges)
    small_batch_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_settings):
        assert collect_rows(connected_components(edges_df)) == sorted(expected.items())


def test_deduplication_keeps_rows_differing_only_in_null_position(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", ""), (1, "", "a"), (1, None, None)]
    df = frame(spark, {"id": "int", "x": "string", "y": "string"}, rows * 3)
    assert collect_values(deduplicate_by_fingerprint(df, "id"), "id") == [1] * 5


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = frame(spark, {"key": "string"}, [("",), (None,), ("b",)])
    lookup_df = frame(spark, {"key": "string", "fact": "int"}, [("", 1), (None, 2)])
    assert collect_rows(joins.adaptive_join(df, lookup_df, ["key"])) == [
        (None, None),
        ("", 1),
        ("b", None),
    ]
    assert collect_rows(
        joins.adaptive_join(df, lookup_df, ["key"], "inner", nulls_match=True)
    ) == collect_rows(lookup_df)
    assert collect_values(joins.anti_join(df, lookup_df, ["key"]), "key") == [None, "b"]


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, md5(col("id").cast("string")))
    df = df.toDF("key", "text")
    skew_join_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_settings):
        counts_df = df.groupBy("key").count()
        plain_plan, adaptive_plan = (
            get_final_plan(joined_df.groupBy("key").agg(F.max("text"), F.max("count")))
            for joined_df in (
                df.join(counts_df, "key", "left"),
                joins.adaptive_join(df, counts_df, ["key"]),
            )
        )
    assert "skew=true" in adaptive_plan
    assert "skew=true" not in plain_plan


@pytest.mark.parametrize(
    ("text_length", "join"), [(1, "BroadcastHash"), (1000, "SortMerge")]
)
def test_lookup_table_is_broadcast_only_below_size_threshold(spark, text_length, join):
    lookup_df = spark.range(100).withColumn("text", lit("x" * text_length))
    with settings(spark, {**NO_BROADCAST_SETTINGS, BROADCAST_BYTES.key: "10000"}):
        plan = get_final_plan(joins.lookup_join(spark.range(1000), lookup_df, ["id"]))
    assert re.findall(r"(\w+)Join .*_fact_id", plan) == [join]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(spark, how):
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END").alias("key")
    df = spark.range(60_000, numPartitions=32).select(key)
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS fact")
    unoptimized_settings = {
        **NO_BROADCAST_SETTINGS,
        BROADCAST_BYTES.key: "0",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, unoptimized_settings):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert (
            max(Counter(collect_values(joined_df, spark_partition_id())).values())
            < 15_000
        )
        assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key", how))


def test_bloom_filter_grows_without_false_negatives(spark, tmp_path):
    keys = spark.range(120_000).select((col("id") * 1_000_003).alias("key"), "id")
    for first, last in ((0, 4), (5, 999), (900, 1_499), (1_500, 59_999)):
        BloomFilterTable(spark, tmp_path).add(
            keys.where(col("id").between(first, last)), "key"
        )
    screened = (
        BloomFilterTable(spark, tmp_path).screen(keys, "key", "maybe").join(keys, "key")
    )
    assert screened.where("id < 60000 AND maybe").count() == 60_000
    assert screened.where("id >= 60000 AND NOT maybe").count() >= 59_940
    latest_dir = max(tmp_path.iterdir())
    assert sum(file.stat().st_size for file in latest_dir.glob("part-*")) < 7 * 60_000


@pytest.mark.parametrize("ids", [40, 400, 4000])
def test_duplicate_charges_match_pairwise_comparison(spark, ids):
    rng = random.Random(ids)
    seconds = [
        0,
        0,
        1,
        299,
        599,
        600,
        601,
        900,
        1199,
        1200,
        1201,
        1800,
        2400,
        3001,
        9000,
    ]
    charges = [
        (rng.randrange(ids), rng.choice("aaab"), rng.choice(seconds))
        for _ in range(250)
    ]
    earlier_ids = defaultdict(set)
    for charge_id, card, second in charges:
        for other_id, other_card, other_second in charges:
            is_before = (
                (second - 600, -1) < (other_second, other_id) < (second, charge_id)
            )
            if other_id != charge_id and other_card == card and is_before:
                earlier_ids[charge_id].add(other_id)

    rows = (
        payment(
            payment_id,
            masked_payment_accnt_no=card,
            payment_create_dt=at(seconds=second),
        )
        for payment_id, card, second in charges
    )
    with settings(spark, {SMALL_GROUP_ROWS.key: "0"}):
        result = collect_rows(detect_duplicate_charges(make_payments_df(spark, *rows)))
    assert result == [
        (key, len(matches), min(matches))
        for key, matches in sorted(earlier_ids.items())
    ]
