"""Tests for WARC round trips, third-party archives, and predicate and projection pushdown."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from ledgermend.llm.queries import archive_pages
from ledgermend.llm.warc import page_records, read_warc, write_warc
from ledgermend.llm.warc.records import encode_record, gzip_member
from tests.llm.corpora import read_stored_rows, make_corpus_df
from tests.support import get_final_plan, collect_rows, collect_values

NOW = datetime(2025, 3, 1, tzinfo=UTC)


def make_warc_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_all_pages(spark, any_corpus):
    stored_rows = read_stored_rows(any_corpus, "pages", "page_id", "html")
    pages = [(page_id, (html or "").encode()) for page_id, html in stored_rows]
    expected = []
    for page_id, payload in pages:
        canonical_id = max(
            (
                other_id
                for other_id, other in pages
                if other == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert Counter(collect_rows(archive_pages(spark, any_corpus))) == Counter(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages = make_corpus_df(
        spark, "pages", [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    )
    records = page_records(pages, NOW, min_revisit_bytes=2)
    assert collect_rows(records, "record_type", "payload") == [
        ("response", b"e"),
        ("response", b"e"),
        ("response", "é".encode()),
        ("revisit", None),
    ]


@pytest.mark.parametrize("gzip_level", [0, 6])
def test_split_reads_return_each_record_once_when_payloads_resemble_records(
    spark, tmp_path, gzip_level
):
    rows = [
        (i, f"http://a/{i}", make_warc_record("resource", b"%d" % i).decode() * 3)
        for i in range(60)
    ]
    records = page_records(make_corpus_df(spark, "pages", rows), NOW).coalesce(1)
    write_warc(
        records, tmp_path, gzip_level=gzip_level, file_bytes=15_000, index_bytes=1_000
    )
    files = [file for file in tmp_path.iterdir() if file.suffix != ".offsets"]
    archive_bytes = b"".join(file.read_bytes() for file in files)
    assert (gzip.decompress(archive_bytes) if gzip_level else archive_bytes).count(
        b"WARC/1.1\r\n"
    ) == 60
    (tmp_path / "part-lost.warc.pending").write_bytes(files[0].read_bytes())
    result_df = read_warc(spark, tmp_path, ["target_uri", "payload"], split_bytes=6_000)
    assert result_df.rdd.getNumPartitions() > len(files) > 1
    assert collect_rows(result_df) == sorted(
        (url, html.encode()) for _, url, html in rows
    )


def test_reads_third_party_archives_and_pushes_down_predicates_with_nulls(
    spark, tmp_path
):
    http_content_type = "Content-Type: application/http; msgtype=response"
    records = [
        make_warc_record(
            "warcinfo", b"software: x", "X-Note: folded", "\tline", "X-Note: again"
        ),
        make_warc_record(
            "response",
            b"HTTP/1.1 200 OK\n\nbody\r\n\r\n",
            http_content_type,
            "WARC-Target-URI: http://a/",
        ),
        make_warc_record("resource", b"", "WARC-Target-URI: ftp://b/"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    unfiltered_df = read_warc(spark, tmp_path / "a.warc.gz")
    assert (
        unfiltered_df.where("record_type = 'response'").first().payload
        == b"body\r\n\r\n"
    )
    rows = unfiltered_df.collect()
    assert (len(rows), rows[0].other_headers) == (3, {"x-note": "folded line, again"})
    in_memory_df = spark.createDataFrame(unfiltered_df.toArrow())
    for predicate in (
        "NOT startswith(target_uri, 'http')",
        "NOT target_uri <=> 'ftp://b/' AND content_length > 11",
        "target_uri IS NULL AND record_type IN ('warcinfo', 'resource')",
        "record_type = 'resource' OR length(payload) = 8",
    ):
        pushdown_df = read_warc(spark, tmp_path, where=predicate)
        assert (
            collect_values(pushdown_df, "offset")
            == collect_values(in_memory_df.where(predicate), "offset")
            != []
        )


def test_pushdown_skips_decoding_unselected_payloads(spark, tmp_path):
    payload = b"".join(
        hashlib.sha256(b"%d" % i).hexdigest().encode() for i in range(3_000)
    )
    large_member = gzip_member(encode_record({"WARC-Type": "resource"}, payload), 6)
    # Deliberately corrupt the record well past its headers.
    corrupt_member = large_member[:-60_000] + b"\xff" * 60_000
    valid_member = gzip_member(encode_record({"WARC-Type": "metadata"}, b"fine"), 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)
    metadata_df = read_warc(spark, tmp_path, where="record_type = 'metadata'")
    assert "= metadata" not in get_final_plan(
        metadata_df
    ), "the condition was left to Spark"
    assert collect_values(metadata_df, "payload") == [b"fine"]
    assert read_warc(spark, tmp_path, ["record_type"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz is damaged"):
        read_warc(spark, tmp_path).collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(make_warc_record("resource", b"0123456789")[:-8])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, tmp_path, ["record_type"]).collect()
