"""Scan full documents for secrets within each partition, without a shuffle."""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgermend.llm.batches import map_texts
from ledgermend.llm.credentials.tagger import SecretTagger

# Maps each kind of secret to its regex and the minimum length of the `value` group.
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
TAGGED = "tagged"
REDACTED = "[REDACTED]"

_KIND_ORDER = (*PATTERN_KINDS, TAGGED)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then kind.

    Offsets are in code points, end exclusive. All pattern matches are included, and the tagger adds
    spans of kind `tagged`, which may overlap them. Null text has no spans, duplicate rows are
    preserved, and other columns are ignored.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(tagger, texts), _SPANS_TYPE)

    return docs.select(
        "doc_id", map_texts(detect_spans, _SPANS_TYPE, "text").alias("spans")
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, mark: str = REDACTED
) -> DataFrame:
    """Replace secrets in `text` with `mark`, merging overlapping and adjacent spans.

    All rows and columns are kept. Null texts and texts without secrets are left unchanged.
    """
    redacted = map_texts(partial(_redact_texts, tagger, mark), pa.string(), "text")
    return docs.withColumn("text", coalesce(redacted, "text"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, skipping values that are too short."""
    return [
        (kind, *match.span())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    ]


def _find_all_spans(tagger: SecretTagger, texts: pa.Array) -> list[list[Span]]:
    return [
        sorted(
            find_pattern_spans(text) + [(TAGGED, *span) for span in tagged_spans],
            key=lambda span: (span[1], _KIND_ORDER.index(span[0])),
        )
        for text, tagged_spans in zip(
            texts.to_pylist(), tagger.spans(texts), strict=True
        )
    ]


def _redact_texts(tagger: SecretTagger, mark: str, texts: pa.Array) -> pa.Array:
    """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
    texts_with_spans = zip(texts, _find_all_spans(tagger, texts), strict=True)
    redacted = [
        _redact_spans(text.as_py(), spans, mark) if spans else None
        for text, spans in texts_with_spans
    ]
    return pa.array(redacted, pa.string())


def _redact_spans(text: str, spans: list[Span], mark: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mark]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
