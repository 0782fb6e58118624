"""Test pattern matching against reference regexes, and the tagger on held-out secrets.

All credentials in this file are fake.
"""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgermend.llm.corpus import read_table
from ledgermend.llm.credentials import (
    SecretTagger,
    find_secrets,
    planted_examples,
    redact_secrets,
)
from ledgermend.llm.credentials.scan import find_pattern_spans
from ledgermend.llm.queries import report_secrets
from tests.llm.corpora import read_stored_rows, make_corpus_df
from tests.support import collect_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CREDENTIAL_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in CREDENTIAL_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]


@pytest.fixture(scope="module")
def sample_docs(spark, sample_dir):
    return read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def tagger(sample_docs):
    return SecretTagger.fit(planted_examples(sample_docs.where("doc_id % 2 = 0")))


def test_report_includes_all_pattern_matches(spark, any_corpus):
    expected = []
    for doc_id, text in read_stored_rows(any_corpus, "documents", "doc_id", "text"):
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in CREDENTIAL_PATTERNS
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = (
        (
            *row[:-1],
            ",".join(span for span in row[-1].split(",") if "tagged" not in span),
        )
        for row in collect_rows(report_secrets(spark, any_corpus))
    )
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    "text",
    [
        "token=12345 TOKEN : '123456 ApiKey\":abcdef",
        "secret=token: abcdefgh",
        "ſecret=abcdefgh to\u212aen=abcdefgh token\t=abcdefgh",
        f"AKIA{'A' * 15} AKIAAKIA{'7' * 12} {'a' * 23} {'0' * 24}g{'F' * 30}",
    ],
)
def test_pattern_edge_cases_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_tagger_detects_secrets_in_held_out_data(tagger, sample_docs):
    examples = planted_examples(
        sample_docs.where("doc_id % 2 = 1"), max_lines=1_000, seed=1
    )
    spans_per_example = tagger.spans(pa.array([example.text for example in examples]))
    predicted = {
        (i, span) for i, spans in enumerate(spans_per_example) for span in spans
    }
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_tagger_does_not_flag_clean_documents(tagger, sample_docs):
    flagged_df = find_secrets(sample_docs, tagger).where("size(spans) > 0")
    assert flagged_df.where("forall(spans, span -> span.kind = 'tagged')").isEmpty()


def test_redacts_tagger_only_secrets_and_preserves_other_data(spark, tagger):
    cases = [
        (
            "Größe 😀 ghp_Zq81LmXv03TbWk7RdYc52NpHs9Ag64JeUf1o here",
            "Größe 😀 [REDACTED] here",
        ),
        (
            "so the passphrase is Tr4mp0l1neX9 then",
            "so the passphrase is [REDACTED] then",
        ),
        (f'a token = "{"3fa9" * 10}" b', 'a [REDACTED]" b'),
        *((text, text) for text in ("Call 555-0100 on 2025-03-09.", "", None)),
    ]
    input_rows, expected_rows = (
        [(i, case[j]) for i, case in enumerate(cases)] * 2 for j in (0, 1)
    )
    redacted_df = redact_secrets(
        make_corpus_df(spark, "documents", input_rows, clashing=True), tagger
    )
    assert collect_rows(redacted_df) == collect_rows(
        make_corpus_df(spark, "documents", expected_rows, clashing=True)
    )


def test_detects_secrets_at_any_offset_in_long_line(tagger):
    secret = "ghp_Zq81LmXv03TbWk7RdYc52NpHs9Ag64JeUf1o"
    line = f"the of and {secret} to " * 30_000
    (spans,) = tagger.spans(pa.array([line]))
    assert [line[start:end] for start, end in spans] == [secret] * 30_000


def test_texts_without_tokens_have_no_spans(tagger):
    assert (
        tagger.spans(pa.array(["", ""]))
        == tagger.spans(pa.array([" ", "\n"]))
        == [[], []]
    )
