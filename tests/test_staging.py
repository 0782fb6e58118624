"""Tests for payment selection, request staging and the resulting run folder contents."""

import base64
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from ledgermend.plans.selection import ConfiguredQuery
from ledgermend.plans.update_scripts import write_proposed_script
from ledgermend.schemas import MANIFEST_SCHEMA
from ledgermend.storage.runs import RunFolder
from tests.support import (
    frame,
    read_part_lines,
    payment,
    make_payments_df,
    collect_rows,
    make_rules_df,
)

# Synthetic email address.
TOKEN = base64.b64encode(b"ann@example.test").decode()


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(spark, str(tmp_path / "runs"), 7)


def read_script_payment_ids(script_folder):
    return [line.split("'")[3] for line in read_part_lines(script_folder)]


def test_rerun_overwrites_proposed_script(spark, run):
    for ids in ([1, 2], [3]):
        write_proposed_script(make_payments_df(spark, *map(payment, ids)), run)
    assert read_script_payment_ids(run.proposed_script) == ["3"]


def test_configured_query_binds_parameters_and_leaves_no_temp_views(spark):
    query = "WITH p AS (FROM payment) SELECT payment_id, '{x}' FROM p WHERE last_nm = :name -- note"
    payments = make_payments_df(spark, payment(1, last_nm="O'Neil"), payment(2))
    selected = ConfiguredQuery(query, {"name": "O'Neil"}).select(
        payments, make_rules_df(spark)
    )
    assert collect_rows(selected) == [(1, "{x}")]
    assert not spark.catalog.tableExists("payment")


@pytest.mark.parametrize(
    "text", ["SELECT nothing FROM payment", "SELEC 1", "DROP VIEW payment"]
)
def test_configured_query_rejects_invalid_sql_and_ddl(spark, text):
    with pytest.raises(AnalysisException):
        ConfiguredQuery(text).select(make_payments_df(spark), make_rules_df(spark))
