"""Tests for model accuracy on holdout data and for the absence of data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from ledgermend.functions.times import timestamp_literal
from ledgermend.models import forecast, risk
from ledgermend.models.error_causes import cluster_error_messages, assign_error_causes
from ledgermend.schemas import FAILED, RESPONSE_SCHEMA, SOURCE, STATUS
from ledgermend.sources.tables import InputTables
from tests.support import frame, request_text, response, collect_rows, fetch_sql_rows

FIRST_DAY = date(2025, 6, 3)
EVER_FAILED_SQL = f"""
    SELECT payment_id FROM payment WHERE {STATUS} = '{FAILED}'
    UNION SELECT payment_id FROM payment_status_change WHERE {STATUS} = '{FAILED}'"""
HELD_OUT_PAYMENTS_SQL = f"""
    SELECT payment_id, payment_id IN ({EVER_FAILED_SQL}) FROM payment
    GROUP BY payment_id HAVING min(payment_create_dt) >= '2025-05-01'"""
HELD_OUT_CALLS_SQL = """
    SELECT DISTINCT response_id, status_code >= 400 FROM post_response
    WHERE sent_at >= '2025-05-01' AND status_code // 100 IN (2, 4)
      AND status_code NOT IN (409, 429)"""


@pytest.fixture
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize(
    ("predict", "held_out", "min_area", "max_bias"),
    [
        (risk.predict_posting_errors, HELD_OUT_PAYMENTS_SQL, 0.70, 0.02),
        (risk.predict_request_rejection, HELD_OUT_CALLS_SQL, 0.75, 0.03),
    ],
    ids=["payments", "requests"],
)
def test_risk_models_meet_auc_and_bias_limits(
    spark, large_dir, predict, held_out, min_area, max_bias
):
    scored = predict(spark, large_dir).toPandas()
    ids, labels, scores = (scored[column] for column in scored.columns)
    assert sorted(zip(ids, labels, strict=True)) == sorted(
        fetch_sql_rows(large_dir, held_out)
    )
    assert scores.between(0, 1).all()
    assert area_under_curve(labels, scores) >= min_area
    assert abs(scores.mean() - labels.mean()) <= max_bias


def test_holdout_statuses_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    def score_payments(payments, name):
        cases = risk.build_payment_cases(
            payments, InputTables(spark, awkward_dir).status_changes
        )
        path = f"{tmp_path}/{name}"
        scored = risk.backtest(
            cases, "failed", "payment_create_dt", risk.HOLDOUT_START, path
        )
        return dict(collect_rows(scored, "payment_id", "probability"))

    payments = InputTables(spark, awkward_dir).payments
    before = score_payments(payments, "before")
    flipped = when(col(STATUS) == FAILED, "Pending").otherwise(FAILED)
    status = when(col("payment_id").isin(list(before)), flipped).otherwise(col(STATUS))
    assert sorted(before) == sorted(
        dict(fetch_sql_rows(awkward_dir, HELD_OUT_PAYMENTS_SQL))
    )
    assert score_payments(
        payments.withColumn(STATUS, status), "after"
    ) == pytest.approx(before, abs=1e-6)


def test_loaded_model_scores_arbitrary_requests_without_retraining(
    spark, sample_dir, tmp_path
):
    cases = risk.build_request_cases(InputTables(spark, sample_dir).responses)
    train_df = cases.where(col("sent_at") < timestamp_literal(risk.HOLDOUT_START))
    trained_model = risk.RiskModel.train(train_df, "rejected", str(tmp_path))
    texts = [
        "not JSON",
        "{}",
        request_text("1", cardType="NEVER SEEN", paymentAmount="9"),
    ]
    texts.append(request_text("2", paymentAmount=1.0).replace("1.0", "1e999"))
    staged_df = risk.with_request_inputs(
        frame(spark, {"request": "string"}, list(zip(texts)))
    )
    loaded_model = risk.RiskModel.load(spark, str(tmp_path))
    scores = collect_rows(loaded_model.score(staged_df), "request", "probability")
    assert scores == collect_rows(
        trained_model.score(staged_df), "request", "probability"
    )
    assert [0 < probability < 1 for _, probability in scores] == [True] * len(texts)


def test_forecast_beats_trailing_mean_baseline(spark, large_dir):
    counts = fetch_sql_rows(
        large_dir,
        f"""SELECT {SOURCE}, payment_create_dt::DATE, count(DISTINCT payment_id) FROM payment
        WHERE payment_id IN ({EVER_FAILED_SQL}) AND {SOURCE} || payment_create_dt IS NOT NULL
        GROUP BY ALL""",
    )
    actuals = Counter({(source, day): count for source, day, count in counts})
    sources = sorted({source for source, day in actuals if day < FIRST_DAY})
    days = [FIRST_DAY + timedelta(days=n) for n in range(28)]
    result = collect_rows(forecast.forecast_daily_failures(spark, large_dir))
    expected = [
        (source, day, actuals[source, day]) for source in sources for day in days
    ]
    assert [row[:3] for row in result] == expected
    assert all(math.isfinite(estimate) and estimate >= 0 for *_, estimate in result)

    baseline = {
        s: sum(actuals[s, day - timedelta(days=28)] for day in days) / 28
        for s in sources
    }
    error = sum(abs(actual - estimate) for _, _, actual, estimate in result)
    assert error < 0.9 * sum(
        abs(actual - baseline[source]) for source, _, actual, _ in result
    )


def test_forecast_learns_seasonality_and_ignores_outliers_and_future_data(spark):
    def seasonal_count(day):
        return (300 if day.weekday() < 5 else 100) * (3 if day.day == 15 else 1)

    past_days = [FIRST_DAY - timedelta(days=n) for n in range(1, 240)]
    rows = [
        ("a", day, 3000 if day == past_days[5] else seasonal_count(day))
        for day in past_days
    ]
    rows += [("a", FIRST_DAY, 10**6), ("new", past_days[0], 2), ("later", FIRST_DAY, 5)]
    counts = spark.createDataFrame(rows, f"{SOURCE} string, day date, actual bigint")
    result = collect_rows(forecast.seasonal_forecast(counts, FIRST_DAY))
    assert Counter(source for source, *_ in result) == {"a": 28, "new": 28}
    for source, day, _, estimate in result:
        assert estimate == pytest.approx(
            seasonal_count(day) if source == "a" else 2, rel=0.25
        )


def test_clusters_messages_by_cause_across_wording_format_and_language(spark):
    def error_json(message):
        return json.dumps({"errors": [{"message": message}]})

    # Synthetic messages and names.
    names = ("Azi", "Vel", "Tor")
    causes = [
        [
            (400, error_json("amount is over the limit of 500.00")),
            (422, error_json("montant refusé")),
        ],
        [
            (400, error_json("Card type is NOT accepted")),
            (400, "<p>this card type: not accepted</p>"),
        ],
        [
            (404, error_json("account BA12 is not on file")),
            (404, "Konto BA77 unbekannt"),
        ],
        [
            (400, error_json(f"payer {name} does not match the holder"))
            for name in names
        ],
        [
            (503, "Ledger busy, lock 7 held"),
            (502, "<html><h1>502</h1></html>"),
            (500, ""),
        ],
        [
            (None, "Request failed: timeout"),
            (None, "Request failed: link dropped after 9 bytes"),
        ],
    ]
    replies = [
        (label, *reply) for label, cause in enumerate(causes) for reply in cause * 4
    ]
    responses = [
        response(response_id, status_code=status, response_body=body)
        for response_id, (_, status, body) in enumerate(replies)
    ]
    result = assign_error_causes(
        frame(spark, RESPONSE_SCHEMA, [*responses, responses[0], response(999)])
    )
    clusters = defaultdict(list)
    for response_id, cause_id in collect_rows(result, "response_id", "cause_id"):
        clusters[cause_id].append(replies[response_id][0])
    assert sorted(clusters.values()) == [
        [label] * 4 * len(cause) for label, cause in enumerate(causes)
    ]


def test_assigns_cause_to_every_failed_call(spark, awkward_dir):
    failed_sql = "SELECT response_id FROM post_response WHERE status_code // 100 IS DISTINCT FROM 2"
    messages = cluster_error_messages(spark, awkward_dir)
    result = collect_rows(messages, "response_id", "cause_id", "cause_messages")
    assert {row[:1] for row in result} == set(fetch_sql_rows(awkward_dir, failed_sql))
    assert Counter(cause for _, cause, _ in result) == {
        cause: size for _, cause, size in result
    }


def test_clusters_unknown_language_messages_by_request_features(spark):
    # Synthetic rejection messages in English and Finnish.
    causes = [
        (
            {"cardType": "PREPAID"},
            "card type is not accepted",
            "korttityyppi ei kelpaa",
        ),
        ({"paymentAmount": 70_000}, "amount is over the limit", "summa ylittää rajan"),
        (
            {"paymentMethodCd": "CHECK"},
            "checks are no longer taken",
            "sekkejä emme ota",
        ),
        ({}, "billing cycle is closed", "Billing cycle is CLOSED"),
    ]
    responses = []
    for n in range(80):
        overrides, *messages = causes[n % 4]
        defaults = {
            "cardType": "VISA",
            "paymentMethodCd": "CARD",
            "paymentAmount": 5 * 10 ** (n % 3),
        }
        request = request_text("1", **defaults | overrides)
        body = messages[n // 40]
        responses.append(
            response(n, status_code=400, request=request, response_body=body)
        )
    result = assign_error_causes(frame(spark, RESPONSE_SCHEMA, responses), glossary={})
    pairs = {
        (n % 4, cause_id)
        for n, cause_id in collect_rows(result, "response_id", "cause_id")
    }
    assert len(pairs) == len({cause_id for _, cause_id in pairs}) == 4
