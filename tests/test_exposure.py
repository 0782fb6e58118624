"""Check the plaintext email address scan against a pure-Python reference implementation."""

import json
import re
import time
from collections import defaultdict

import pyarrow.parquet as pq

from ledgermend.functions.text import WHITE_SPACE
from ledgermend.plans.exposure import locate_addresses, locate_decrypted_emails
from ledgermend.sources.tables import InputTables
from tests.support import T0, make_line_rows, collect_rows, write_tables

LINE_STORES = ("request_line", "audit_report_line")
# This address and the surrounding text, including malformed samples, are synthetic test data.
ADDRESS = "ann@example.org"
REPLY = {
    "call_id": 1,
    "token": "t",
    "reply_body": json.dumps({"data": ADDRESS}),
    "called_at": T0,
}


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def words(text):
    unescaped = re.sub(
        r"\\+u([0-9a-fA-F]{4})", lambda match: chr(int(match[1], 16)), text
    )
    decoded = unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return set(re.split(rf"""[{WHITE_SPACE}\\"',:;<>()\[\]{{}}]""", lower(decoded)))


def extract_addresses(reply_body):
    try:
        reply = json.loads(reply_body or "")
    except ValueError:
        return set()
    values = map(reply.get, ("decrypted", "data")) if isinstance(reply, dict) else ()
    return {lower(value) for value in values if isinstance(value, str) and "@" in value}


def test_finds_all_records_with_addresses_and_writes_only_locations(
    spark, sample_dir, tmp_path
):
    def read_rows(name):
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    known_addresses = set().union(
        *(extract_addresses(row["reply_body"]) for row in read_rows("decrypt_reply"))
    )
    locations = defaultdict(set)
    addresses = defaultdict(set)
    for store in (*LINE_STORES, "post_response"):
        for row in read_rows(store):
            texts = (
                row.get(column, "")
                for column in ("line_text", "request", "response_body")
            )
            if matches := words(" ".join(texts)) & known_addresses:
                file_key = store, row["run_id"], row.get("file_name", "")
                locations[file_key].add(
                    (*file_key, row.get("byte_offset"), row.get("response_id"))
                )
                addresses[file_key] |= matches

    tables = InputTables(spark, sample_dir)
    path = f"{tmp_path}/places"
    stores = {name: tables.read(name) for name in LINE_STORES}
    actual = collect_rows(
        locate_addresses(tables.decrypt_replies, stores, tables.responses, path)
    )
    assert actual == sorted(
        (*key, len(locations[key]), len(addresses[key])) for key in locations
    )
    assert len(actual) > 3
    assert set(collect_rows(spark.read.parquet(path))) == set().union(
        *locations.values()
    )


def test_tokenizes_on_all_separators_and_no_other_characters(spark, tmp_path):
    separators = WHITE_SPACE + "\\\"',:;<>()[]{}"
    delimiters = [*separators, *(rf"\u{ord(sep):04x}" for sep in separators)]
    matching = [
        *(f"x@y{sep}{ADDRESS}{sep}z" for sep in delimiters),
        ADDRESS.upper(),
        r"\u0061nn\\\u0040example.org",
        f"\\ud83d\u2003{ADDRESS}\u2003\\ud83d",
        "x\U0001f600" * 50_000 + f" {ADDRESS} " + "\\" * 100_000 + r" \u0040",
    ]
    affixes = ["x", "@", ".", "é", "\x1f", "\u200b", "\U0001f600", r"\u0040", r"\u0078"]
    non_matching = [
        "",
        "@",
        *(text for affix in affixes for text in (affix + ADDRESS, ADDRESS + affix)),
    ]
    lines = list(make_line_rows(matching + non_matching))

    tables = InputTables(
        spark, write_tables(tmp_path, decrypt_reply=[REPLY], request_line=lines)
    )
    stores = {"request_line": tables.read("request_line")}
    path = f"{tmp_path}/places"
    result_df = locate_addresses(tables.decrypt_replies, stores, tables.responses, path)
    assert collect_rows(result_df) == [("request_line", 1, "a", len(matching), 1)]
    offsets = [(line["byte_offset"],) for line in lines[: len(matching)]]
    assert collect_rows(spark.read.parquet(path), "byte_offset") == offsets


def test_surrounding_text_adds_little_scan_overhead(spark, tmp_path_factory):
    def time_scan(num_filler_fields):
        filler = '"paymentMethodCd":"CARD",' * num_filler_fields
        lines = make_line_rows(
            [f'{{{filler}"customerEmail":"{ADDRESS}",{filler}"n":1}}'] * 500
        )
        tmp_dir = tmp_path_factory.mktemp("lines")
        data_dir = write_tables(tmp_dir, decrypt_reply=[REPLY], request_line=lines)
        start_time = time.perf_counter()
        actual = collect_rows(locate_decrypted_emails(spark, data_dir))
        assert actual == [("request_line", 1, "a", 500, 1)]
        return time.perf_counter() - start_time

    baseline_seconds, padded_20mb_seconds = (
        min(time_scan(n), time_scan(n)) for n in (0, 800)
    )
    assert padded_20mb_seconds < 3 * baseline_seconds
