"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by dictionary-free character and word features of itself and its adjacent
lines. The forward-backward algorithm gives each line's probability of being good, and the document
score is the mean of these probabilities, weighted by line length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode, xxhash64

from ledgermend.llm import crf
from ledgermend.llm.batches import (
    lengths_to_offsets,
    map_texts,
    shift_within_segments,
    segment_ids,
    segment_sums,
    utf8_bytes,
)
from ledgermend.llm.corpus import sample_by_hash

BAD, GOOD = 0, 1

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
# ASCII character classes whose per-line ratios are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
)
_SHORT_WORD_BYTES = 3
_SCORES_TYPE = pa.struct({"score": pa.float64(), "line_scores": pa.list_(pa.float32())})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
) -> crf.Crf:
    """Fit a CRF on `labels` (`doc_id`, `quality` 0 or 1); lines inherit their document's label.

    Trains on at most `max_lines` lines from the `max_documents` labelled ids with the lowest hash.
    Documents are concatenated in pairs so that the CRF also sees label transitions within a text.
    Other label values and ids without a document are ignored; conflicting labels resolve to bad.
    With no training examples, the model scores every line 0.5.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.where(col("quality").isin(BAD, GOOD))
    labels_by_doc = sample_by_hash(valid_labels, id_hash, 2 * max_documents).groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.min("quality").alias("quality"))
        .orderBy(id_hash)
        .limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    line_features = map_texts(
        _extract_line_features, pa.list_(pa.list_(pa.float32())), "text"
    )
    lines = examples.select(
        "doc_id", "quality", posexplode(line_features).alias("line", "features")
    )
    sample = lines.orderBy(id_hash, "line", "features").limit(max_lines).toArrow()

    num_features = _LineFeatures.of(pa.array([""])).features.shape[1]
    matrix = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, num_features)
        .astype(np.float64)
    )
    doc_starts = np.flatnonzero(sample["line"].to_numpy() == 0)
    offsets = np.append(doc_starts[::2], len(sample))
    return crf.fit(
        _DenseFeatures(matrix),
        sample["quality"].to_numpy().astype(int),
        offsets,
        n_labels=2,
    )


def score_quality(docs: DataFrame, model: crf.Crf) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `line_scores` (probability a line is good).

    Scores depend only on the text and require no shuffle. Null, empty or newline-only text
    scores 0. Duplicate rows are preserved, and other columns are ignored.
    """
    scores = map_texts(partial(_score_texts, model), _SCORES_TYPE, "text").alias(
        "assessed"
    )
    return docs.select("doc_id", scores).select("doc_id", "assessed.*")


@dataclass(frozen=True)
class _DenseFeatures:
    matrix: np.ndarray

    @property
    def width(self) -> int:
        return self.matrix.shape[1]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return self.matrix @ weights

    def totals(self, per_label: np.ndarray) -> np.ndarray:
        return self.matrix.T @ per_label


class _LineFeatures(NamedTuple):
    """Per-line features and lengths (in code points), with the offsets that delimit each text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _LineFeatures:
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
        is_duplicate = ~_is_first_occurrence(
            lines.dictionary_encode().indices.to_numpy(), offsets
        )
        content_features = [*_character_features(lines), *_word_features(lines)]
        current = np.column_stack(
            [np.ones(len(lines)), is_duplicate, *content_features]
        )
        window = [
            current,
            shift_within_segments(current, offsets, -1),
            shift_within_segments(current, offsets, 1),
        ]
        return cls(np.hstack(window), pc.utf8_length(lines).to_numpy(), offsets)


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_bytes(lines)
    byte_lengths = np.diff(offsets)
    class_masks = (
        np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES
    )
    ratios = (
        segment_sums(mask[data], offsets) / byte_lengths.clip(1) for mask in class_masks
    )
    patterns = (r"^\s*\p{Lu}", r"[.?\"”»。]\s*$")
    matches = (pc.match_substring_regex(lines, pattern) for pattern in patterns)
    return [
        np.log1p(byte_lengths) / 8,
        *map(np.sqrt, ratios),
        *map(np.asarray, matches),
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    byte_lengths = pc.binary_length(words).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    previous_codes = shift_within_segments(codes, offsets, -1)
    bigram_codes = (
        pa.array((previous_codes << 32) + codes).dictionary_encode().indices.to_numpy()
    )
    word_features = (
        np.log1p(byte_lengths) / 2,
        byte_lengths <= _SHORT_WORD_BYTES,
        codes == previous_codes,
        ~_is_first_occurrence(codes, offsets),
        ~_is_first_occurrence(bigram_codes, offsets),
    )
    return [
        segment_sums(values, offsets) / np.diff(offsets).clip(1)
        for values in word_features
    ]


def _is_first_occurrence(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each code's first occurrence in its segment. Relies on Arrow's first-seen index order."""
    indices = (
        pa.array((segment_ids(offsets) << 32) + codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(indices), prepend=-1) > 0


def _extract_line_features(texts: pa.Array) -> pa.Array:
    features, _, text_offsets = _LineFeatures.of(texts)
    line_offsets = np.arange(len(features) + 1) * features.shape[1]
    line_vectors = pa.ListArray.from_arrays(
        line_offsets, features.astype(np.float32).ravel()
    )
    return pa.ListArray.from_arrays(text_offsets, line_vectors)


def _score_texts(model: crf.Crf, texts: pa.Array) -> pa.Array:
    features, lengths, offsets = _LineFeatures.of(texts)
    good_probs = crf.marginals(features @ model.weights, offsets, model.transitions)[
        :, GOOD
    ].clip(0, 1)
    score = segment_sums(good_probs * lengths, offsets) / segment_sums(
        lengths, offsets
    ).clip(1)
    line_scores = pa.ListArray.from_arrays(offsets, good_probs.astype(np.float32))
    return pa.StructArray.from_arrays([score, line_scores], type=_SCORES_TYPE)
