"""Tests for text file and JDBC sources, using a Derby database embedded in the Spark JVM."""

import gzip
import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from ledgermend.plans.update_scripts import build_update_statements
from ledgermend.schemas import PAYMENT_SCHEMA
from ledgermend.settings import Settings
from tests.support import payment, make_payments_df, collect_values

CUT_OFF = datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def recent_payments(spark):
    dense_ids = [*range(10**10, 10**10 + 300), *range(4 * 10**15, 4 * 10**15 + 100)]
    sparse_ids = [-(2**62), *dense_ids, 2**62]
    edge_case_values = {
        "business_nm": "Zoë 😀 '\"\r\n" * 4000,
        "first_nm": "",
        "last_nm": " padded\t ",
        "payment_amt": Decimal("-9999999999999999.99"),
        "payment_create_dt": datetime(2025, 3, 9, 2, 30, 0, 123456),
    }
    rows = [payment(payment_id, payment_create_dt=CUT_OFF) for payment_id in sparse_ids]
    return make_payments_df(spark, *rows, *[payment(5, **edge_case_values)] * 3)


@pytest.fixture(scope="module")
def database_url(spark, recent_payments):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    before_cutoff = payment(
        1, payment_create_dt=datetime(2025, 1, 31, 23, 59, 59, 999999)
    )
    df = recent_payments.union(
        make_payments_df(spark, before_cutoff, payment(2, payment_create_dt=None))
    )
    df.toDF(*map(str.upper, PAYMENT_SCHEMA)).write.jdbc(f"{url};create=true", "payment")
    return url


def test_update_statements_preserve_string_ids_from_configured_query(
    spark, database_url, monkeypatch
):
    monkeypatch.setenv("MADE_UP_PASSWORD", "unused")
    query = (
        "SELECT * FROM (VALUES ('007', 1), ('A-1', 2)) AS p (payment_id, payment_amt)"
    )
    config = {
        "database": {
            "url": database_url,
            "user": "app",
            "password_env": "MADE_UP_PASSWORD",
        },
        "query": {"text": query, "in_database": True},
    }
    statements = collect_values(
        build_update_statements(Settings(config).selection(spark)), "statement"
    )
    assert [statement.split("'")[3] for statement in statements] == ["007", "A-1"]
