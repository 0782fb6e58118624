"""Edge-case tests for the column functions."""

import json
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, isnotnull, isnull

from ledgermend.functions import http_status, json_values, text, times
from ledgermend.functions.statements import parse_settled_payment_id, update_statement
from ledgermend.operators.lines import classify_lines
from tests.support import frame, collect_rows, settings


def assert_expression_results(
    spark, expression, cases, sql_type="string", prepare=lambda rows: rows
):
    """Assert that the expression over column `x` returns the expected value for each input."""
    rows = frame(spark, {"place": "int", "x": sql_type}, list(enumerate(cases)))
    actual = collect_rows(prepare(rows).select("place", expression))
    assert dict(zip(cases, (value for _, value in actual), strict=True)) == cases


def parsed(rows):
    return json_values.with_parsed_json(rows, "doc", "x")


def test_trim_removes_only_unicode_whitespace(spark):
    cases = {"\u3000\t a b\xa0\x85\n": "a b", "\x1fa\u200b": "\x1fa\u200b"}
    cases |= {"\u2028": "", None: None}
    assert_expression_results(spark, text.trim_whitespace("x"), cases)


def test_detects_base64_and_hex_formats(spark):
    neither = [None, "", "QQ=", "A===", "====", "QQ==QUJD", "ab-_", "a@b.c"]
    neither += ["QUJD\n", "abc\n", "١٢"]
    base64_only = ["QUJD", "QUI=", "QQ==", "John", "0xff"]
    hex_only = ["abc", "12345"]
    all_values = [*neither, *base64_only, *hex_only, "deadBEEF"]
    for predicate, matching in [
        (text.is_base64, [*base64_only, "deadBEEF"]),
        (text.is_hex, [*hex_only, "deadBEEF"]),
        (text.looks_encrypted, [*base64_only, *hex_only, "deadBEEF"]),
    ]:
        assert_expression_results(
            spark, predicate("x"), {value: value in matching for value in all_values}
        )


def test_looks_encrypted_checks_long_values_in_full(spark):
    assert_expression_results(
        spark,
        text.looks_encrypted("x"),
        {"Z" * 400_000: True, "Z" * 399_999 + "@": False},
    )


def test_is_approval_accepts_only_y(spark):
    cases = {"y": True, " Y\t": True, "yes": False, "n": False, "": False, None: False}
    assert_expression_results(spark, text.is_approval("x"), cases)


def test_outcome_at_http_status_class_boundaries(spark):
    cases = {199: "other", 200: "posted", 299: "posted", 300: "other", 400: "rejected"}
    cases |= {
        499: "rejected",
        599: "server_error",
        600: "other",
        None: "transport_error",
    }
    assert_expression_results(spark, http_status.outcome("x"), cases, "int")


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_eastern_times_round_trip_in_any_session_zone(spark, session_zone):
    iso_strings = {
        datetime(2025, 3, 9, 2, 30): "2025-03-08T21:30:00-05:00",
        datetime(2025, 3, 9, 6, 59, 59): "2025-03-09T01:59:59-05:00",
        datetime(2025, 3, 9, 7): "2025-03-09T03:00:00-04:00",
        datetime(2025, 3, 30, 6, 30, 0, 500_000): "2025-03-30T02:30:00.500000-04:00",
        datetime(2025, 7, 1, 3, 30, 0, 123): "2025-06-30T23:30:00.000123-04:00",
        datetime(2025, 11, 2, 5, 30): "2025-11-02T01:30:00-04:00",
        datetime(2025, 11, 2, 6, 30): "2025-11-02T01:30:00-05:00",
    }
    process_dates = {ts: f"{iso[:10]}T00:00:00" for ts, iso in iso_strings.items()}
    x = col("x")
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert_expression_results(
            spark, times.format_zoned_iso(x), iso_strings, "timestamp_ntz"
        )
        assert_expression_results(
            spark, times.format_process_date(x), process_dates, "timestamp_ntz"
        )
        assert_expression_results(
            spark,
            times.parse_zoned_iso(x),
            {iso: ts for ts, iso in iso_strings.items()},
        )


def test_format_zoned_iso_uses_offset_of_given_zone(spark):
    cases = {datetime(2025, 1, 1): "2025-01-01T05:30:00+05:30"}
    assert_expression_results(
        spark, times.format_zoned_iso(col("x"), "Asia/Kolkata"), cases, "timestamp_ntz"
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        "2025-02-30T00:00:00-05:00",
        "2025-01-01T24:00:00-05:00",
        "2025-01-01T00:00:60-05:00",
    ]
    invalid += ["2025-01-01T00:00:00", "2025-01-01T00:00:00-05:00\n", "today", "", None]
    assert_expression_results(
        spark, times.parse_zoned_iso(col("x")), dict.fromkeys(invalid)
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    aware_dt = datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    expected = aware_dt.astimezone(UTC).replace(tzinfo=None)
    assert_expression_results(spark, times.timestamp_literal(aware_dt), {"": expected})


# Synthetic examples of malformed JSON.
INVALID_JSON = [
    "",
    " ",
    "{",
    '{"a":1} x',
    "1,2",
    "1]",
    '{"a":1},0] x',
    '{"a":1}{"a":2}',
]
INVALID_JSON += ["{'a':1}", "01", "[NaN]", "[1,]"]
INVALID_JSON += ['{"a":{"b":1,"\\u0062":2}}', '"a\tb"', "\ufeff{}", "{} // note", '"a']


def test_parser_accepts_exactly_one_strict_json_value(spark):
    cases = dict.fromkeys(["null", " 5\n", '"a"', "[]", '{"a":1,"A":2}', "1e999"], True)
    cases |= dict.fromkeys([*INVALID_JSON, None], False)
    assert_expression_results(spark, isnotnull("doc"), cases, prepare=parsed)


def test_json_text_extracts_any_value_as_string(spark):
    values = {'"a\\n"': "a\n", "null": None, "7": "7", "100.0": "100.0", "true": "true"}
    values |= {
        "134255678.5": "134255678.5",
        '{"z": 1, "a": [2.5]}': '{"z":1,"a":[2.5]}',
    }
    values |= {"134255678.0": "134255678.0", "9" * 25: "9" * 25, "9" * 45: "9" * 45}
    cases = {f'{{"v": {value}}}': expected for value, expected in values.items()}
    assert_expression_results(
        spark, json_values.json_text("doc", "x", "$.v"), cases, prepare=parsed
    )


def test_typed_json_accessors_do_not_coerce(spark):
    null_cases = dict.fromkeys(['"1"', "1", "1.5e1", "true", "null", "[1]", "{}"])
    assert_expression_results(
        spark, json_values.json_string("doc"), null_cases | {'"1"': "1"}, prepare=parsed
    )
    number_cases = null_cases | {"1": 1.0, "1.5e1": 15.0}
    assert_expression_results(
        spark, json_values.json_number("doc"), number_cases, prepare=parsed
    )


def test_json_shape_preserves_keys_and_masks_values(spark):
    cases = {
        r'{"a1" : "x\":\\", "b": [-1.5e+3, "7", true, null], "\"2": 12}': (
            r'{"a1" : "", "b": [0, "", true, null], "\"2": 0}'
        ),
        json.dumps({"long": '"' * 100_000}): '{"long": ""}',
    }
    assert_expression_results(spark, json_values.json_shape("x"), cases)


def test_classify_lines_assigns_class_and_request_id(spark):
    cases = {
        '\t{"headerInfo":{"requestId":"7"},"extra":1}\xa0': ["valid", "7"],
        '{"headerInfo":{"requestId":7}}': ["valid", "7"],
        '{"headerInfo":{"requestId":null}}': ["valid", None],
        '{"headerInfo":{}}': ["valid", "unknown"],
        "{}": ["valid", "unknown"],
        " \t": ["blank", None],
        '{"headerInfo":{"requestId":"7"}} x': ["malformed", None],
        '{"headerInfo":null}': ["bad_shape", None],
        '[{"headerInfo":{}}]': ["bad_shape", None],
        "null": ["bad_shape", None],
    }

    def classify(rows):
        return classify_lines(rows.withColumnRenamed("x", "line_text"))

    assert_expression_results(
        spark, array("line_class", "request_id"), cases, prepare=classify
    )


def test_update_statement_escapes_quotes_to_prevent_sql_injection(spark):
    prefix = "UPDATE payment SET PAYMENT_STATUS_CD = 'Settlement_Completed' WHERE PAYMENT_ID = "
    cases = {"42": f"{prefix}'42';", "1' OR '1": f"{prefix}'1'' OR ''1';", None: None}
    assert_expression_results(spark, update_statement(col("x")), cases)


def test_parses_only_numeric_payment_ids_from_statements(spark):
    cases = {
        "42": 42,
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "-1": None,
        "": None,
    }
    assert_expression_results(
        spark, parse_settled_payment_id(update_statement(col("x"))), cases
    )


@pytest.mark.parametrize(
    ("template", "filling", "times"),
    [('["%s"]', "x", 21_000_000), ('{"%s": 1}', "k", 60_000), ("[%s]", "7", 1_100)],
    ids=["string", "key", "number"],
)
def test_json_exceeding_parser_limits_raises(spark, template, filling, times):
    rows = frame(spark, {"x": "string"}, [(template % (filling * times),)])
    with pytest.raises(Exception, match="too long or too deeply nested"):
        parsed(rows).where("doc IS NULL").count()


def test_deeply_nested_json_raises_but_long_malformed_json_parses_to_null(spark):
    nested_json = '{"a":[' * 550 + "]}" * 550
    with pytest.raises(Exception, match="too long or too deeply nested"):
        parsed(frame(spark, {"x": "string"}, [(nested_json,)])).where(
            "doc IS NULL"
        ).count()
    malformed = [
        nested_json[:-1],
        "[" + '{"a":[1]},' * 5_000 + "]",
        json.dumps(["7" * 90_000])[:-1] + ",]",
    ]
    assert_expression_results(
        spark, isnull("doc"), dict.fromkeys(malformed, True), prepare=parsed
    )
