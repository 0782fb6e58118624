"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Questions and answers are split into sliding word windows (n-grams), which are compiled into one
automaton. Each document is normalised and scanned once within its partition; the corpus is never
shuffled. Matches are mapped back to code point offsets in the original text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermend.llm.arrays import between, let
from ledgermend.llm.batches import map_texts, sanitize_utf8
from ledgermend.llm.corpus import ROW_COLUMN, wrap_rows, unwrap_rows
from ledgermend.storage.workspace import materialize

WINDOW_WORDS = 10
# An automaton uses up to 40 bytes of memory per byte of window text, in every Python worker.
AUTOMATON_BYTES = 8 << 20

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = re.compile(f"[^{_SEPARATORS}]+")
_NORMALISATION_TABLE = re.sub(
    f"[{_SEPARATORS}]".encode(), b" ", bytes(range(256))
).lower()

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "first_word", "end_word"), pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted strings) and `spans` for each row.

    `benchmark` has an `item_id` and the text columns in `fields`, such as a question and its
    answer. A field with at least one word but fewer than `window_words` forms a single window.
    Matching ignores ASCII case and punctuation. A span is a maximal run of matched words, given as
    end-exclusive code point offsets (`start`, `end`) and word offsets (`first_word`, `end_word`).

    A null text has no words. Duplicate documents are each returned and duplicate items count once.
    An item with a null id still matches but is omitted from `item_ids`. An empty benchmark matches
    nothing. Other columns are ignored. If the benchmark windows exceed `automaton_bytes`, the
    corpus is scanned in multiple passes, with the same result.
    """
    texts = docs.select("doc_id", "text")
    scanned = _scan(
        texts,
        _build_benchmark_windows(benchmark, fields, window_words),
        automaton_bytes,
    )
    hit_count = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scanned.select(
        f"{ROW_COLUMN}.doc_id",
        "found.n_words",
        hit_count.alias("n_hit"),
        "found.item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    scanned = _scan(
        docs, _build_benchmark_windows(benchmark, fields, window_words), automaton_bytes
    )
    return unwrap_rows(scanned.where(size("found.spans") == 0))


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return each distinct `window` of normalised words with the `item_ids` that contain it."""

    def build_windows(words: Column) -> Column:
        width = least(size(words), lit(window_words))
        starts = when(width > 0, sequence(lit(0), size(words) - width))
        return transform(
            starts,
            lambda start: array_join(between(words, start, start + width - 1), " "),
        )

    item_id = col("item_id").cast("string")
    texts = benchmark.select(item_id, explode(array(*fields)).alias("text"))
    lower = translate(
        sanitize_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    windows = let(
        regexp_extract_all(lower, lit(_WORD_PATTERN.pattern), 0), build_windows
    )
    exploded = texts.select("item_id", explode(windows).alias("window"))
    return materialize(
        exploded.groupBy("window").agg(collect_set("item_id").alias("item_ids"))
    )


def _scan(docs: DataFrame, windows: DataFrame, automaton_bytes: int) -> DataFrame:
    """Return the rows wrapped in `ROW_COLUMN`, with their match results in `found`."""
    window_bytes = octet_length(concat_ws(" ", "window", "item_ids"))
    total_bytes = windows.agg(zeroifnull(F.sum(window_bytes))).first()[0]
    n_passes = max(1, math.ceil(total_bytes / automaton_bytes))
    scanned, carry_cols = wrap_rows(docs), []
    for pass_index in range(n_passes):
        shard = windows.where(pmod(xxhash64("window"), lit(n_passes)) == pass_index)
        automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(shard.collect())
        )
        if pass_index:
            scanned = materialize(scanned)
            carry_cols = ["found"]
        findings = map_texts(
            partial(_search_texts, automaton),
            _FINDINGS_TYPE,
            f"{ROW_COLUMN}.text",
            *carry_cols,
        )
        scanned = scanned.withColumn("found", findings)
    return scanned


def _build_automaton(
    windows: Iterable[tuple[str, list[str]]],
) -> ahocorasick.Automaton | None:
    automaton = ahocorasick.Automaton()
    for window, item_ids in windows:
        words = window.encode().split(b" ")
        automaton.add_word(_pad_words(words), (len(words), tuple(item_ids)))
    automaton.make_automaton()
    return automaton or None


def _pad_words(words: list[bytes]) -> str:
    """Pad words with spaces so only whole words match, and decode to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _search_texts(
    automaton: Broadcast, texts: pa.Array, so_far: pa.Array | None = None
) -> pa.Array:
    findings = []
    empty_findings = [{"item_ids": (), "spans": ()}] * len(texts)
    previous_findings = empty_findings if so_far is None else so_far.to_pylist()
    for text, previous in zip(
        texts.cast(pa.binary()).to_pylist(), previous_findings, strict=True
    ):
        words = text.translate(_NORMALISATION_TABLE).split()
        hits = [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        item_ids = set(previous["item_ids"])
        for start, end, matched_ids in _iter_matches(automaton.value, words):
            hits.append((start, end))
            item_ids.update(matched_ids)
        spans = _to_original_spans(text.decode(), hits) if hits else []
        findings.append((len(words), sorted(item_ids), spans))
    return pa.array(findings, _FINDINGS_TYPE)


def _iter_matches(
    automaton: ahocorasick.Automaton | None, words: list[bytes]
) -> Iterator[tuple[int, int, tuple[str, ...]]]:
    """Yield the start and end word offsets and the item ids of every window match."""
    if automaton is None:
        return
    padded, cursor, end = _pad_words(words), 0, 0
    for last_space, (width, item_ids) in automaton.iter(padded):
        end += padded.count(" ", cursor, last_space)
        cursor = last_space
        yield end - width, end, item_ids


def _to_original_spans(
    text: str, hits: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and map them to original code point offsets."""
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        (word_spans[start][0], word_spans[end - 1][1], start, end)
        for start, end in merged
    ]
