"""Compare approximate and exact results, including on data far beyond sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from ledgermend.crosscheck import load_expected_sql
from ledgermend.reports import estimates
from ledgermend.schemas import ACCOUNT, FAILED, SOURCE, STATUS
from ledgermend.sources.tables import InputTables
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.1")


def test_affected_accounts(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT date_trunc('month', payment_create_dt)::DATE, {SOURCE}, count(DISTINCT {ACCOUNT})
        FROM payment
        WHERE {STATUS} = '{FAILED}' AND {ACCOUNT} || {SOURCE} || payment_create_dt IS NOT NULL
        GROUP BY CUBE (1, 2)""",
    )
    estimated = collect_rows(estimates.approx_affected_accounts(spark, data_dir))
    actual = {(month, source): accounts for month, source, accounts in estimated}
    assert len(actual) == len(exact)
    for month, source, accounts in exact:
        assert actual[month, source] == pytest.approx(accounts, rel=0.05, abs=2)


def test_merged_sketches_deduplicate_accounts_across_batches(spark):
    def build_sketches(start, end):
        failed_df = spark.range(start, end).selectExpr(
            f"string(id) AS {ACCOUNT}",
            f"'PORTAL' AS {SOURCE}",
            f"'{FAILED}' AS {STATUS}",
            "TIMESTAMP_NTZ '2025-03-01' AS payment_create_dt",
        )
        return estimates.account_sketches(failed_df)

    sketches_df = build_sketches(0, 300_000).union(build_sketches(200_000, 500_000))
    assert max(len(sketch) for *_, sketch in collect_rows(sketches_df)) < 17_000
    for *_, accounts in collect_rows(estimates.estimate_affected_accounts(sketches_df)):
        assert accounts == pytest.approx(500_000, rel=0.05)


def assert_quantiles_within_bounds(responses_df):
    calls = collect_rows(
        responses_df.select("response_id", "run_id", "elapsed_ms").dropna().distinct()
    )
    actual = collect_rows(estimates.estimate_latency_quantiles(responses_df))
    assert [row[0] for row in actual] == [
        None,
        *sorted({run_id for _, run_id, _ in calls}),
    ]
    for run_id, count, timeout_count, *quantiles in actual:
        durations = sorted(
            elapsed for _, run, elapsed in calls if run_id in (None, run)
        )
        assert (count, timeout_count) == (
            len(durations),
            sum(ms >= 30_000 for ms in durations),
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            tolerance = 1 + 0.005 * count
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_latency_quantiles(spark, data_dir):
    assert_quantiles_within_bounds(InputTables(spark, data_dir).responses)


def test_latency_quantiles_on_large_input(spark):
    calls_df = spark.range(100_000).selectExpr(
        "id", "least(id % 9, 2)", "int(id * 7919 % 31000)"
    )
    assert_quantiles_within_bounds(calls_df.toDF("response_id", "run_id", "elapsed_ms"))


def assert_frequent_tokens_within_bounds(replies_df):
    exact = dict(collect_rows(replies_df.groupBy("token").count()))
    total = sum(exact.values())
    actual = collect_rows(estimates.estimate_frequent_tokens(replies_df))
    frequent_tokens = {
        token for token, calls in exact.items() if calls >= 0.002 * total
    }
    assert frequent_tokens <= {token for token, *_ in actual}
    for token, estimate, total_calls in actual:
        assert exact[token] >= 0.001 * total
        assert abs(estimate - exact[token]) <= 0.001 * total
        assert total_calls == total


def test_frequent_tokens(spark, data_dir):
    assert_frequent_tokens_within_bounds(InputTables(spark, data_dir).decrypt_replies)


def test_frequent_tokens_with_long_tail_of_rare_tokens(spark):
    row_id = col("id")
    token = (
        when(row_id < 120_000, row_id % 100)
        .when(row_id < 179_900, 100 + row_id % 100)
        .otherwise(row_id)
    )
    replies_df = spark.range(600_000, numPartitions=2).select(
        token.cast("string").alias("token")
    )
    assert_frequent_tokens_within_bounds(replies_df)


def test_already_posted_screen_has_no_false_negatives(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT DISTINCT payment_id, payment_id IN (
          SELECT payment_id FROM ({load_expected_sql("linked_calls")}) WHERE status_code // 100 = 2
        ) FROM payment WHERE {STATUS} = '{FAILED}'""",
    )
    screened = collect_rows(estimates.approx_already_posted_screen(spark, data_dir))
    maybe_posted = dict(screened)
    assert len(screened) == len(exact)
    assert all(
        maybe_posted[payment_id] for payment_id, was_posted in exact if was_posted
    )
    unposted_flags = [
        maybe_posted[payment_id] for payment_id, was_posted in exact if not was_posted
    ]
    assert sum(unposted_flags) <= 0.01 * len(unposted_flags) + 3
