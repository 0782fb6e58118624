"""One small boundary case per report, checked against hand-computed expected results.

All names, addresses and messages are synthetic.
"""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgermend.catalog import entry_points
from ledgermend.schemas import ACCOUNT, FAILED, SETTLED, STATUS, VENDOR_RULE
from tests.support import (
    T0,
    at,
    make_line_rows,
    payment,
    request_text,
    response,
    collect_rows,
    write_tables,
)

RULE_ROW = ("PORTAL", "WEB", VENDOR_RULE)
COLUMN_ALIASES = {
    "account": ACCOUNT,
    "created": "payment_create_dt",
    "source": "source_application_cd",
    "status": STATUS,
    "vendor": "vendor_payment_id",
}
CASES = {}


def register_case(name, columns, expected, **tables):
    CASES[name] = columns.split(), expected, tables


def pay(payment_id, amount=10, **changes):
    overrides = {
        COLUMN_ALIASES.get(name, name): value for name, value in changes.items()
    }
    return payment(payment_id, payment_amt=amount and Decimal(amount), **overrides)


def changes(*rows):
    """Build status change rows, numbered from 1, from (payment, status, time[, arrival time])."""
    return [
        (n, row[0], row[1], None, row[2], row[-1])
        for n, row in enumerate(rows, start=1)
    ]


def staged(run_id, *payment_ids):
    return [
        (run_id, str(n), payment_id, T0)
        for n, payment_id in enumerate(payment_ids, start=1)
    ]


def lines(*texts, **file_attrs):
    return list(make_line_rows(texts, **file_attrs))


def statement(payment_id, status=SETTLED):
    return f"UPDATE payment SET PAYMENT_STATUS_CD = '{status}' WHERE PAYMENT_ID = '{payment_id}';"


def block(request_id, vendor_id, status):
    request = request_text(request_id, vendorPaymentId=vendor_id)
    return (
        "Request:",
        request,
        "Response:",
        f"Status Code: {status}",
        "Response Body: 1",
        "-" * 50,
    )


register_case(
    "age_failed_backlog",
    "failed_rows amount_to_30 amount_31_60 amount_61_90 amount_over_90 amount_undated",
    [(9, 1 + 2, 4 + 8, 16 + 32, 64, 128)],
    payment=[
        *(
            pay(n, 2**n, created=datetime(2025, 7, 1, 23, 59) - timedelta(days=age))
            for n, age in enumerate((-1, 30, 31, 60, 61, 90, 91))
        ),
        *[pay(7, 128, created=None)] * 2,
        pay(8, None),
        pay(9, status=SETTLED),
    ],
)
register_case(
    "top_backlog_accounts",
    f"position {ACCOUNT} amount_share",
    [(1, "z", 5 / 25), *((n + 2, f"a{n:02}", 1 / 25) for n in range(19))],
    payment=[
        *(pay(n, 1, account=f"a{n:02}") for n in range(20)),
        pay(20, 7, account="z"),
        pay(21, -2, account="z"),
        pay(22, 99, account=None),
    ],
)
register_case(
    "daily_failure_rates",
    "source_application_cd payments failed baseline_rate is_spike",
    [
        ("above", 4, 1, None, False),
        ("above", 9, 5, 0.25, True),
        ("late", 4, 1, None, False),
        ("late", 9, 5, None, False),
        ("twice", 4, 1, None, False),
        ("twice", 10, 5, 0.25, False),
    ],
    payment=[
        pay(
            n,
            source=source,
            created=at(days=day),
            status=FAILED if n < failed else SETTLED,
        )
        for source, last_day, size in (
            ("above", 28, 9),
            ("late", 29, 9),
            ("twice", 28, 10),
        )
        for day, total, failed in ((0, 4, 1), (last_day, size, 5))
        for n in range(total)
    ],
)
register_case(
    "find_failure_patterns",
    "source_application_cd input_channel_cd payments failed lift",
    [("a", None, 4, 3, 1.5), ("a", "WEB", 4, 3, 1.5)],
    payment=[
        pay(n, source="aaaabbbb"[n], status=FAILED if n in (0, 1, 2, 4) else SETTLED)
        for n in range(8)
    ],
)
register_case(
    "explain_ineligible_payments",
    "payment_id reason in_basic_export",
    [
        (1, "other_billing", False),
        (2, "too_old", False),
        (3, "no_vendor_id", True),
        (4, "no_rule", False),
        (5, "no_amount", False),
        (6, "eligible", True),
    ],
    payment=[
        pay(1, billing_application_cd="ens", created=None),
        pay(2, created=datetime(2025, 1, 31, 23, 59, 59), vendor=None),
        pay(3, vendor=None, source=None),
        pay(4, None, source=None),
        pay(5, None),
        pay(6, vendor="", created=datetime(2025, 2, 1)),
    ],
    payment_process_rule_ref=[RULE_ROW, RULE_ROW, (None, "WEB", VENDOR_RULE)],
)
register_case(
    "audit_rule_coverage",
    "source_application_cd vendor_rules payments failed_payments finding",
    [
        (None, 1, 1, 1, "null_key"),
        ("a", 0, 1, 1, "uncovered"),
        ("b", 2, 0, 0, "unused_rule"),
        ("c", 2, 1, 1, "repeated_rule"),
        ("d", 0, 1, 0, "ok"),
    ],
    payment=[
        *(
            pay(1, n, source=source)
            for n, source in enumerate((None, "a", "c", "c"), start=1)
        ),
        pay(2, source="d", status=SETTLED),
    ],
    payment_process_rule_ref=[
        *((source, "WEB", VENDOR_RULE) for source in (None, *"bbcc")),
        ("a", "WEB", "Other"),
    ],
)
register_case(
    "summarize_backlog_for_approval",
    "level payment_method_cd requests rejects accounts total_amount",
    [
        *((level, None, 2, 1, 1, 7) for level in range(3)),
        (3, None, 1, 1, 1, 10),
        (3, "X", 1, 0, 1, -3),
    ],
    payment=[
        pay(1),
        pay(1, created=at(days=1)),
        pay(2, -3, payment_method_cd="X"),
        pay(3, None),
    ],
    payment_process_rule_ref=[RULE_ROW],
)
SAMPLE_ORDER = sorted(
    range(21), key=lambda n: hashlib.sha256(b"review:%d" % n).hexdigest()
)
register_case(
    "sample_requests_for_review",
    "draw_no payment_id stratum_size weight",
    [(draw_no, n, 21, 21 / 20) for draw_no, n in enumerate(SAMPLE_ORDER[:20], start=1)],
    payment=[*map(pay, range(21)), pay(0, 5), pay(21, None)],
    payment_process_rule_ref=[RULE_ROW],
)
register_case(
    "find_conflicting_payments",
    "payment_id row_count version_count request_versions differing_columns",
    [(1, 2, 1, 1, ""), (2, 3, 3, 1, f"first_nm,payment_create_dt,{STATUS}")],
    payment=[
        *(pay(1), pay(1), pay(3)),
        *(pay(2), pay(2, created=at(days=1)), pay(2, first_nm="", status=SETTLED)),
    ],
)
register_case(
    "flag_unusual_amounts",
    "payment_id median_amt median_deviation",
    [(7, 100, 1)],
    payment=[
        pay(n, amount, account=account)
        for account, start in (("eight rows", 0), ("seven rows", 1))
        for n, amount in list(enumerate((90, 99, 99, 99, 101, 101, 101, "110.01")))[
            start:
        ]
    ],
)
register_case(
    "group_related_payments",
    "payment_id group_id group_size group_has_settled",
    [(1, 1, 3, True), (2, 1, 3, True), (3, 1, 3, True)],
    payment=[
        *(
            pay(1),
            pay(2, vendor="V1", order_no="o"),
            pay(3, order_no="o", status=SETTLED),
        ),
        pay(4, order_no="o", account="other"),
        *(pay(n, vendor="", order_no="") for n in (5, 6)),
    ],
)
register_case(
    "cluster_payer_accounts",
    "cluster_id cluster_size cluster_failed_payments",
    [*[("a00", 10, 10)] * 10, *((f"b{n:02}", 1, 1) for n in range(11))],
    payment=[
        pay(0, account="a00", email_adrs=b" Ten@x".hex()),
        *(pay(n, account=f"a{n:02}", email_adrs="ten@x") for n in range(1, 10)),
        *(pay(n, account=f"b{n:02}", email_adrs="eleven@x") for n in range(11)),
    ],
)
register_case(
    "count_request_loads",
    "valid_lines blank_lines malformed_lines bad_shape_lines first_bad_line sendable",
    [(0, 1, 0, 0, None, False), (1, 1, 1, 2, 3, True)],
    request_line=lines("{}", "\t", '{"headerInfo": null}', "{} x", "1")
    + lines("", file_name="b"),
)
register_case(
    "profile_request_fields",
    "path json_type value_count line_count first_run_id last_run_id",
    [
        ("a", "array", 2, 2, 1, 4),
        ("a[]", "null", 1, 1, 4, 4),
        ("a[]", "number", 3, 2, 1, 4),
    ],
    request_line=lines('{"a": [1, 2]}', "[1]")
    + lines('{"a": [3, null]}', file_name="b", run_id=4),
)
ORDER_FIELDS = {"billingAccountNumber": "A1", "orderOrInvoiceNumber": "o"}
register_case(
    "link_requests_to_payments",
    "matched_by candidates payment_id",
    [
        ("account_order", 1, 3),
        ("none", 0, None),
        ("vendor_id", 1, 3),
        ("vendor_id", 2, None),
    ],
    request_line=lines(
        request_text("1", vendorPaymentId="V3"),
        request_text(None, vendorPaymentId="V3"),
        request_text("2", vendorPaymentId="V1", **ORDER_FIELDS),
        request_text("3", vendorPaymentId="gone", **ORDER_FIELDS),
        request_text("4", vendorPaymentId=""),
    ),
    request_manifest=staged(1, 3),
    payment=[
        pay(1),
        pay(2, vendor="V1"),
        pay(3),
        pay(3, order_no="o"),
        pay(4, vendor=""),
    ],
)
register_case(
    "detect_stale_requests",
    "payment_id verdict",
    [
        (1, "current"),
        (2, "changed"),
        (3, "changed"),
        (4, "not_failed"),
        (5, "no_payment"),
    ],
    request_line=lines(
        *(
            request_text(str(n), paymentAmount=amount, billingAccountNumber="A1")
            for n, amount in enumerate((10.0, "10", 10, 10, 10), start=1)
        )
    ),
    request_manifest=staged(1, 1, 2, 3, 4, 5),
    payment=[
        pay(1, 5),
        pay(1, vendor=None),
        pay(2, vendor=None),
        pay(3),
        pay(4, status=SETTLED),
    ],
)
register_case(
    "compare_consecutive_runs",
    "run_id previous_run_id payments carried_over added dropped first_time reused_request_ids",
    [(1, 9, 2, 1, 1, 1, 1, 1), (2, 1, 1, 0, 1, 2, 0, 1), (9, None, 2, 0, 2, 0, 2, 0)],
    repost_run=[
        (n, "full", at(days=day), "y") for n, day in ((9, 0), (5, 1), (1, 2), (2, 2))
    ],
    request_manifest=staged(9, 10, 20) * 2 + staged(1, 10, 30) + staged(2, 20),
)
register_case(
    "reconcile_runs",
    "run_id staged valid_lines statements responses unlinked_responses answered posted state",
    [
        (1, 2, 2, 1, 2, 1, 1, 0, "incomplete"),
        (2, 1, 0, 0, 1, 0, 1, 1, "unapproved"),
        (3, 0, 0, 0, 1, 1, 0, 0, "complete"),
        (4, 0, 0, 0, 0, 0, 0, 0, "no_responses"),
    ],
    repost_run=[
        *((1, "full", T0, " Y "), (2, "full", T0, "yes")),
        *((3, "basic", T0, None), (4, "full", T0, "n")),
    ],
    request_manifest=staged(1, 10, 20) + staged(2, 10),
    request_line=lines("{}", "{}", "{"),
    update_script_line=lines(statement(10), statement("x")),
    post_response=[
        *(response(1, status_code=None), response(2, request_id=None)),
        *[response(3, run_id=2, request_id="1")] * 2,
        response(4, run_id=3),
    ],
)
register_case(
    "reconcile_run_amounts",
    "fate requests without_amount amount",
    [("posted", 1, 0, 1), ("rejected", 1, 0, 2), ("unanswered", 2, 1, 4)],
    request_line=lines(
        *(
            request_text(n, paymentAmount=amount)
            for n, amount in zip("11234", (1, 9, 2, 4, None))
        )
    ),
    post_response=[
        *(response(1), response(2, status_code=500)),
        *(response(n + 2, request_id=str(n), status_code=400) for n in (1, 2)),
    ],
)
register_case(
    "find_request_id_gaps",
    "first_missing_id last_missing_id missing",
    [(11, 11, 1), (13, 99, 87)],
    request_line=lines(*map(request_text, ("9", "10", "10", "100", "12", "x"))),
)
register_case(
    "find_double_postings",
    "payment_id postings runs last_posted_at excess_amount",
    [(10, 3, 2, at(days=1), 2 * 7)],
    request_manifest=staged(1, 10, 20) + staged(2, 10),
    post_response=[
        *(response(1), response(3, request_id="1", status_code=299)),
        response(4, run_id=2, request_id="1", sent_at=at(days=1)),
        *(response(2), response(2), response(5, request_id="2", status_code=300)),
    ],
    payment=[pay(10, 5), pay(10, 7), pay(20)],
)
UPDATE_SCRIPT_TABLES = {
    "payment": [*(pay(n, status=SETTLED) for n in (1, 2, 3, 4, 6)), pay(5)],
    "update_script_line": lines(*map(statement, ("01", 2, 3, 4, 5, 6))),
    "request_manifest": staged(1, 1, 2, 3, 4, 5),
    "post_response": [
        response(n, status_code=code) for n, code in ((1, 400), (2, 409), (3, 200))
    ],
}
register_case(
    "find_unconfirmed_settlements",
    "payment_id responses last_status_code",
    [(1, 1, 400), (2, 1, 409), (4, 0, None)],
    **UPDATE_SCRIPT_TABLES,
)
register_case(
    "write_reopening_script",
    "statement",
    [(statement(1, FAILED),)],
    **UPDATE_SCRIPT_TABLES,
)
register_case(
    "rank_error_signatures",
    "position signature responses",
    [(1, "lock # held", 2), (1, "no", 2), (3, "", 1)],
    post_response=[
        response(n, status_code=500, response_body=body)
        for n, body in enumerate(
            (
                " Lock  12 held\nmore",
                json.dumps(
                    {
                        "errors": [
                            {"message": text} for text in ("lock 3 held", "No", "no")
                        ]
                    }
                ),
                "NO",
                "",
            )
        )
    ],
)
register_case(
    "find_endpoint_outages",
    "first_response_id calls transport_errors ended_at recovered_at",
    [(5, 5, 1, at(days=9), at(days=10)), (11, 5, 5, at(days=15), None)],
    post_response=[
        response(n, status_code=code, sent_at=at(days=n))
        for n, code in enumerate([*[500] * 4, 429, *[599] * 4, None, 200, *[None] * 5])
    ],
)
register_case(
    "peak_requests_in_flight",
    "hour_start calls peak_in_flight peak_at",
    [(at(hours=-1), 1, 1, at(seconds=-1)), (T0, 3, 2, T0)],
    post_response=[
        response(n, sent_at=at(seconds=start), elapsed_ms=1_000 * seconds)
        for n, (start, seconds) in enumerate([(-1, 2), (0, 1), (0, 0), (1, 1), (1, 1)])
    ],
)
register_case(
    "stamp_eastern_send_times",
    "send_time_stamp is_stale",
    [
        ("2024-11-02T23:59:59.000120-04:00", True),
        ("2024-11-03T01:30:00-04:00", False),
        ("2024-11-03T01:30:00-05:00", False),
    ],
    post_response=[
        response(
            n,
            sent_at=datetime(2024, 11, 3, *time),
            request=request_text("1", paymentProcessDate="2024-11-03T00:00:00"),
        )
        for n, time in enumerate([(3, 59, 59, 120), (5, 30), (6, 30)])
    ],
)
register_case(
    "daily_open_backlog",
    "backlog_date open_payments entered cleared",
    [
        (date(2025, 3, 1), 1, 1, 0),
        (date(2025, 3, 2), 1, 0, 0),
        (date(2025, 3, 3), 0, 0, 1),
    ],
    payment_status_change=changes(
        *((1, FAILED, T0), (1, SETTLED, at(days=2)), (1, None, at(days=5))),
        *((2, FAILED, T0), (2, SETTLED, T0)),
    ),
)
register_case(
    "recovery_cohorts",
    "cohort_week failed recovered within_7_days within_30_days relapsed median_hours",
    [(date(2025, 2, 24), 5, 4, 1, 3, 1, (169 + 720) / 2)],
    payment_status_change=changes(
        (0, SETTLED, T0),
        *((hours, FAILED, T0) for hours in (0, 168, 169, 720, 721)),
        *((hours, SETTLED, at(hours=hours)) for hours in (168, 169, 720, 721)),
        (168, FAILED, at(hours=168)),
    ),
)
register_case(
    "status_at_send_time",
    "response_id actual_status known_status was_failed",
    [(1, SETTLED, FAILED, False), (2, FAILED, FAILED, True), (3, None, None, False)],
    request_manifest=staged(1, 1, 2, 3),
    post_response=[*map(response, (1, 2, 3, 4))],
    payment_status_change=changes(
        *((1, FAILED, at(days=-1)), (1, SETTLED, T0, at(microseconds=1))),
        *((2, FAILED, T0), (3, FAILED, at(microseconds=1))),
    ),
)
register_case(
    "build_status_history",
    f"period_no {STATUS} valid_from valid_to is_current changes",
    [
        (1, FAILED, T0, at(days=2), False, 2),
        (2, SETTLED, at(days=2), at(days=2), False, 1),
        (3, FAILED, at(days=2), None, True, 1),
    ],
    payment_status_change=changes(
        *((1, FAILED, T0), (1, None, at(hours=1)), (1, FAILED, at(days=1))),
        *((1, SETTLED, at(days=2)), (1, FAILED, at(days=2))),
    ),
)
register_case(
    "normalize_responses",
    "response_id outcome body_is_json result error_text",
    [
        (1, "posted", True, "ok", None),
        (2, "other", True, None, None),
        (3, "rejected", False, None, None),
        (4, "transport_error", False, None, "timeout"),
    ],
    post_response=[
        response(1, status_code=299, response_body='{"result": "ok"}'),
        response(2, status_code=300, response_body="null"),
        response(3, status_code=499, response_body='{"result": "no"} x'),
        response(4, status_code=None, response_body="Request failed: timeout"),
    ],
)
register_case(
    "find_disputed_tokens",
    "token answers good_calls calls_for_latest_answer",
    [("a", 2, 3, 1)],
    decrypt_reply=[
        (n, token, 200, json.dumps({"decrypted": plaintext}), T0)
        for n, (token, plaintext) in enumerate(["ax", "ax", "ay", "bx", "bx"])
    ],
)
register_case(
    "build_posting_ledger",
    "payment_id logged_calls reported_calls postings first_posted_run_id needs_settling",
    [(1, 1, 2, 2, 0, True), (2, 1, 0, 1, 1, False), (3, 0, 1, 0, None, False)],
    request_manifest=staged(1, 1),
    payment=[
        pay(1),
        pay(2, status=SETTLED),
        pay(3),
        pay(4, vendor="W"),
        pay(5, vendor="W"),
    ],
    post_response=[
        response(n, request=request_text("x", vendorPaymentId="V2")) for n in (1, 1, 2)
    ],
    audit_report_line=lines(*block("1", "V3", 200))
    + lines(
        *block("1", "V1", 200) * 2,
        *block("1", "V1", None),
        *block("2", "V3", 500),
        *block("3", "W", 200),
        *block("4", "V3", 200)[:-1],
        file_name="old",
        run_id=0,
    ),
)
register_case(
    "locate_decrypted_emails",
    "store file_name records addresses",
    [
        ("audit_report_line", "a", 1, 1),
        ("post_response", "", 1, 2),
        ("request_line", "a", 4, 2),
    ],
    decrypt_reply=[
        (1, "t", 500, json.dumps({"decrypted": "Zoë😀@x", "data": "b@x"}), T0),
        (2, "t", 200, '{"decrypted": "c@x"} and more', T0),
    ],
    request_line=lines(
        *(json.dumps(json.dumps("zoë😀@X")), r"b@x", r"to b@x\nmore", "<b@x>, b@x"),
        *("b@x.", "ab@x", r"\nb@x", "ZOË😀@x", "c@x"),
    ),
    audit_report_line=lines('  "customerEmail": "B@X",'),
    post_response=[response(1, request="b@x", response_body="'zoë😀@x'")] * 2,
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Collect rows for each selected case, concurrently because query planning dominates."""
    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    names = [test.callspec.params["name"] for test in tests]
    jobs = entry_points()

    def run_case(name, data_dir):
        columns, _, tables = CASES[name]
        return collect_rows(
            jobs[name](spark, write_tables(data_dir, **tables)), *columns
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(outcomes, name):
    assert outcomes[name].result() == CASES[name][1]


def test_profiles_string_and_numeric_columns(spark, tmp_path):
    rows = [pay(1, first_nm=name) for name in ("", "é", "é", "😀😀😀\n", "é", None)]
    profile_df = entry_points()["profile_payment_columns"](
        spark, write_tables(tmp_path, payment=rows)
    )
    metrics = "row_count null_count distinct_count empty_count padded_count max_length".split()
    actual = {
        name: values
        for name, *values in collect_rows(profile_df, "column_name", *metrics)
    }
    assert len(actual) == 25
    assert actual["first_nm"] == [6, 1, 4, 1, 1, 4]
    assert actual["payment_id"] == [6, 0, 1, None, None, None]
