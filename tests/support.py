"""Test helpers for building small inputs, reading outputs and comparing results."""

import json
import sys
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

from ledgermend.crosscheck import load_expected_sql
from ledgermend.schemas import FAILED, PAYMENT_SCHEMA, RULE_SCHEMA, VENDOR_RULE, to_ddl
from ledgermend.sources.tables import TABLE_SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = datetime(2025, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset):
    """Return the timestamp at the given offset from `T0`."""
    return T0 + timedelta(**offset)


def payment(payment_id, **changes):
    """Build a synthetic payment row, eligible for a full run unless `changes` disqualify it."""
    return {
        "payment_id": payment_id,
        "source_application_cd": "PORTAL",
        "input_channel_cd": "WEB",
        "payment_amt": Decimal("10.00"),
        "billing_application_cd": "ENS",
        "billing_application_accnt_id": "A1",
        "vendor_payment_id": f"V{payment_id}",
        "payment_create_dt": T0,
        "payment_status_cd": FAILED,
        **changes,
    }


def response(response_id, **changes):
    """Build a synthetic response log row."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "request_id": str(response_id),
        "status_code": 200,
        "response_body": "{}",
        "request": request_text(str(response_id)),
        "sent_at": T0,
        "elapsed_ms": 10,
        "logged_at": changes.get("sent_at", T0),
        **changes,
    }


def request_text(request_id, **payment_info):
    header = {"requestId": request_id}
    return json.dumps(
        {"headerInfo": header, "requestInfo": {"paymentInfo": payment_info}}
    )


def make_line_rows(lines, file_name="a", run_id=1):
    """Yield a line table row, including its byte offset, for each line of one file."""
    offset = 0
    for line in lines:
        yield {
            "file_name": file_name,
            "byte_offset": offset,
            "run_id": run_id,
            "line_text": line,
        }
        offset += len(line.encode()) + 1


def make_arrow_table(schema, rows):
    """Build an Arrow table from dict or tuple rows. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_payments_df(spark, *rows):
    return frame(spark, PAYMENT_SCHEMA, rows)


def make_rules_df(spark):
    """Build a DataFrame with the single rule that `payment` rows require."""
    return frame(spark, RULE_SCHEMA, [("PORTAL", "WEB", VENDOR_RULE)])


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df, *columns):
    """Collect DataFrame rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def read_part_text(output_dir):
    """Return the concatenated contents of all part files under a directory, recursively."""
    return "".join(
        file.read_text("utf-8") for file in sorted(Path(output_dir).rglob("part-*"))
    )


def read_part_lines(output_dir):
    return sorted(read_part_text(output_dir).split("\n")[:-1])


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def assert_same_rows(actual, expected):
    """Assert a DataFrame or Arrow table has the expected rows, doubles to 12 significant digits."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert sorted(table.column_names) == sorted(expected.column_names)
    actual_rows = _to_multiset(table)
    expected_rows = _to_multiset(expected.select(table.column_names))
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def assert_matches_sql(actual, data_dir, query_name):
    assert_same_rows(actual, run_sql(data_dir, load_expected_sql(query_name)))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _to_multiset(table):
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    )


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, method, call_no):
    """Patch a method to raise `Stop` on call number `call_no`; fail unless that ends the block."""
    original, calls = getattr(owner, method), []

    def counting_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_no:
            raise Stop
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, counting_wrapper)
        try:
            yield
        except Stop:
            return
    raise AssertionError("the job was not stopped")
