"""Tests for the snapshots, reports, archives and caches that jobs write, including on reruns."""

import json
import random
from datetime import date

import pytest
from ledgermend.plans.emails import DecryptCache
from ledgermend.plans.ledger import PostingLedger
from ledgermend.plans.response_log import (
    PII_KEYS,
    archive_redacted_responses,
    archive_responses,
)
from ledgermend.plans.settlement import merge_feed, settle_confirmed
from ledgermend.plans.update_scripts import apply_scripts
from ledgermend.schemas import (
    FAILED,
    MANIFEST_SCHEMA,
    RESPONSE_SCHEMA,
    SETTLED,
    STATUS,
    STATUS_CHANGE_SCHEMA,
    TEXT_LINE_SCHEMA,
)
from ledgermend.sources.tables import InputTables
from ledgermend.storage.runs import RunFolder
from tests.awkward_tables import SETTLE_SQL_TEMPLATE
from tests.support import (
    T0,
    assert_matches_sql,
    at,
    make_line_rows,
    frame,
    read_part_lines,
    payment,
    make_payments_df,
    request_text,
    response,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)


def make_lines_df(spark, texts, **kwargs):
    return frame(spark, TEXT_LINE_SCHEMA, list(make_line_rows(texts, **kwargs)))


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(spark, str(tmp_path), 1)


@pytest.fixture
def snapshot(spark, run):
    rows = payment(1), payment(1), payment(1, payment_status_cd=None), payment(2)
    run.payment_snapshot().replace(make_payments_df(spark, *rows))
    return run.payment_snapshot()


def assert_settles_the_first_payment_idempotently(snapshot, job):
    """Call ``job(payments, attempt)`` twice and assert that it only settles payment 1."""
    rows_without_status = collect_rows(snapshot.read().drop(STATUS))
    for attempt in range(2):
        job(snapshot.read(), attempt)
        assert collect_rows(snapshot.read(), "payment_id", STATUS) == [
            (1, SETTLED)
        ] * 3 + [(2, FAILED)]
        assert collect_rows(snapshot.read().drop(STATUS)) == rows_without_status


def test_settle_confirmed_is_idempotent_and_writes_final_script(spark, run, snapshot):
    responses = frame(
        spark, RESPONSE_SCHEMA, [response(1), response(1), response(2, run_id=2)]
    )
    manifest = frame(
        spark, MANIFEST_SCHEMA, [(1, "1", 1, T0), (1, "1", 1, T0), (1, "2", 2, T0)]
    )
    assert_settles_the_first_payment_idempotently(
        snapshot,
        lambda payments, _: settle_confirmed(payments, responses, manifest, run),
    )
    assert read_part_lines(run.final_script) == [SETTLE_SQL_TEMPLATE.format(1)]


def test_apply_scripts_is_idempotent_and_rejects_sql_injection(
    spark, snapshot, tmp_path
):
    # Simulated SQL injection that tries to settle every payment at once.
    injected_sql = SETTLE_SQL_TEMPLATE.format("2' OR 'a' = 'a")
    lines = make_lines_df(spark, [SETTLE_SQL_TEMPLATE.format("01"), " ", injected_sql])
    assert_settles_the_first_payment_idempotently(
        snapshot,
        lambda payments, attempt: apply_scripts(
            payments, lines, snapshot, f"{tmp_path}/{attempt}"
        ),
    )
    assert collect_values(spark.read.parquet(f"{tmp_path}/0"), "line_text") == [
        injected_sql
    ]


def test_merge_feed_is_idempotent_and_quarantines_invalid_changes(
    spark, snapshot, tmp_path
):
    changes = [
        (1, 1, SETTLED, None, at(hours=2), at(hours=2)),
        (2, 1, "Pending", None, at(hours=1), at(days=9)),
        *[(3, 2, None, None, T0, T0)] * 2,
        (4, 99, SETTLED, None, T0, T0),
    ]
    feed = frame(spark, STATUS_CHANGE_SCHEMA, changes)
    assert_settles_the_first_payment_idempotently(
        snapshot,
        lambda payments, attempt: merge_feed(
            payments, feed, snapshot, f"{tmp_path}/{attempt}"
        ),
    )
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/0"), "change_id", "reason"
    )
    assert quarantined == [(3, "no_status"), (4, "unknown_payment")]


def test_archive_masks_pii_and_preserves_other_fields(spark, sample_dir):
    requests = dict(
        fetch_sql_rows(sample_dir, "SELECT response_id, request FROM post_response")
    )
    archive = archive_redacted_responses(spark, sample_dir)
    archived = collect_rows(archive, "response_id", "masked_fields", "request_redacted")
    assert [response_id for response_id, *_ in archived] == sorted(requests)
    for response_id, masked_fields, redacted in archived:
        expected = json.loads(requests[response_id])
        payment_info = expected.get("requestInfo", {}).get("paymentInfo", {})
        pii_fields = [key for key in PII_KEYS if payment_info.get(key) is not None]
        payment_info.update(dict.fromkeys(pii_fields, "***"))
        assert (masked_fields, json.loads(redacted)) == (",".join(pii_fields), expected)


def test_incremental_archive_load_appends_late_rows_without_rewriting_files(
    spark, tmp_path
):
    path = tmp_path / "archive"
    initial_rows = [response(1), response(2, sent_at=at(days=1))]
    archive_responses(frame(spark, RESPONSE_SCHEMA, initial_rows), str(path))
    files = {file: file.read_bytes() for file in path.rglob("part-*")}
    late_row = response(3, request="not JSON, and so not kept", logged_at=at(days=20))
    archive = archive_responses(
        frame(spark, RESPONSE_SCHEMA, [*initial_rows, late_row, late_row]), str(path)
    )
    assert collect_rows(archive, "response_id", "sent_date", "masked_fields") == [
        (1, date(2025, 3, 1), ""),
        (2, date(2025, 3, 2), ""),
        (3, date(2025, 3, 1), None),
    ]
    assert "request" not in spark.read.parquet(str(path)).columns
    assert all(file.read_bytes() == content for file, content in files.items())
    assert len(list(path.rglob("part-*"))) == len(files) + 1


def test_decrypt_cache_is_independent_of_batching_order_and_replays(
    spark, awkward_dir, tmp_path
):
    replies = InputTables(spark, awkward_dir).decrypt_replies
    call_ids = collect_values(replies, "call_id")
    random.Random(1).shuffle(call_ids)
    cache = DecryptCache(spark, tmp_path)
    for batch_ids in (call_ids[120:], call_ids[:70], call_ids[50:130], call_ids[120:]):
        cache.load(replies.where(replies.call_id.isin(batch_ids)))
    assert_matches_sql(cache.read(), awkward_dir, "upsert_decrypt_cache")


def test_ledger_build_is_idempotent_and_quarantines_unusable_records(spark, tmp_path):
    vendor_ids = ("V1", "shared", "gone")
    responses = [
        response(n, request=request_text("x", vendorPaymentId=vendor_ids[n]))
        for n in range(3)
    ]
    ambiguous_payments = (payment(n, vendor_payment_id="shared") for n in (2, 3))
    input_dfs = frame(spark, RESPONSE_SCHEMA, responses), make_lines_df(
        spark, ["Request:", "{"]
    )
    lookup_dfs = frame(spark, MANIFEST_SCHEMA, []), make_payments_df(
        spark, payment(1), *ambiguous_payments
    )
    ledger = PostingLedger(spark, tmp_path)
    for _ in range(2):
        ledger.build(*input_dfs, *lookup_dfs)
    assert collect_rows(
        ledger.entries.read(), "payment_id", "origin", "response_id"
    ) == [(1, "log", 0)]
    assert collect_rows(
        ledger.set_aside.read(), "reason", "response_id", "block_no"
    ) == [
        ("incomplete_block", None, 1),
        ("no_payment", 2, None),
        ("several_payments", 1, None),
    ]
