"""A conditional random field (CRF) that tags secrets with BIO (begin, inside, outside) labels.

A token is a run of letters and digits, or a single punctuation character. Its features are its
shape, the surrounding shapes and words, and the file type. Each line is one chain (very long lines
are split into several), and all chains are decoded with the Viterbi algorithm.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermend.llm import crf
from ledgermend.llm.batches import (
    shift_within_segments,
    segment_ids,
    segment_sums,
    utf8_bytes,
)

OUTSIDE, BEGIN, INSIDE = range(3)

_LOWER, _UPPER, _DIGIT, _BEYOND_ASCII, _BEYOND_HEX, _MARK = (
    1 << bit for bit in range(6)
)
_WORD_CHAR_MASK = _LOWER | _UPPER | _DIGIT | _BEYOND_ASCII
_ASCII_CLASSES = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _BEYOND_HEX: string.ascii_lowercase[6:] + string.ascii_uppercase[6:],
    _MARK: string.punctuation,
}
_BYTE_CLASSES = np.array(
    [
        sum(bit for bit, chars in _ASCII_CLASSES.items() if chr(byte) in chars)
        for byte in range(128)
    ]
    + [_BEYOND_ASCII] * 128,
    np.uint8,
)

# Lower bin edges for token length and for the number of lowercase/uppercase/digit switches.
_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 32)
_CLASS_SWITCH_BINS = (1, 2, 4, 8)
# Words are identified by prefix. Keys use a shorter one, as many providers fix only a few bytes.
_STEM_BYTES = 8
_KEY_LENGTH = 16
_KEY_STEM_BYTES = 4
_WORD_DISTANCES = range(-5, 3)
_SHAPE_DISTANCES = range(-2, 3)
# Decoding takes one step per token of the longest chain. Feature windows still span the splits.
_MAX_CHAIN_TOKENS = 1_024

_SETTING_LINE_PATTERN = r"^[ \t\"']*(export )?[\w.-]+[\"']? *[:=]"
_CREDENTIAL_WORD_PATTERN = r"(?i)passw|secret|token|credential|bearer|api.?key"


class Example(NamedTuple):
    """A training text and the spans of its secrets, as end-exclusive code point offsets."""

    text: str
    spans: Sequence[tuple[int, int]]


@dataclass(frozen=True)
class SecretTagger:
    stems: np.ndarray
    field: crf.Crf

    @classmethod
    def fit(cls, examples: Sequence[Example], max_words: int = 1_000) -> SecretTagger:
        """Train on the examples, limiting the vocabulary to the `max_words` most frequent stems."""
        texts = pa.array([example.text for example in examples], pa.string())
        tokens = _Tokens.of(texts)
        stems, counts = np.unique(tokens.stems(), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:max_words]
        stems = np.union1d(
            stems[top_indices[counts[top_indices] > 2]], np.zeros(1, np.uint64)
        )
        features = _CategoricalFeatures.of(texts, tokens, stems)
        labels = _label_tokens(examples, tokens)
        return cls(
            stems,
            crf.fit(features, labels, tokens.line_bounds, n_labels=3, penalty=0.3),
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Return the code point spans of the secrets tagged in each text."""
        tokens = _Tokens.of(texts)
        scores = _CategoricalFeatures.of(texts, tokens, self.stems).scores(
            self.field.weights
        )
        # Constrain decoding so that every secret starts with BEGIN and contains no whitespace.
        transitions = self.field.transitions.copy()
        transitions[OUTSIDE, INSIDE] = scores[~tokens.are_glued(), INSIDE] = -np.inf
        labels = crf.viterbi(scores, tokens.chain_bounds(), transitions)
        first_tokens = np.flatnonzero(labels == BEGIN)
        last_tokens = np.flatnonzero(
            (labels != OUTSIDE) & (np.roll(labels, -1) != INSIDE)
        )
        spans_by_text: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        for text_id, start, end in tokens.code_points(first_tokens, last_tokens):
            spans_by_text[text_id].append((start, end))
        return spans_by_text


@dataclass(frozen=True)
class _Tokens:
    """The tokens of a batch of texts, stored as ranges into their concatenated UTF-8 bytes."""

    data: np.ndarray
    classes: np.ndarray
    text_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        data, text_bytes = utf8_bytes(texts)
        classes = _BYTE_CLASSES[data]
        in_word = classes & _WORD_CHAR_MASK > 0
        is_punct = classes == _MARK
        starts = np.flatnonzero(
            is_punct | in_word & ~shift_within_segments(in_word, text_bytes, -1)
        )
        ends = (
            np.flatnonzero(
                is_punct | in_word & ~shift_within_segments(in_word, text_bytes, 1)
            )
            + 1
        )
        breaks = np.concatenate([text_bytes, np.flatnonzero(data == ord("\n"))])
        return cls(
            data,
            classes,
            text_bytes,
            starts,
            ends,
            np.unique(starts.searchsorted(breaks)),
        )

    def chain_bounds(self) -> np.ndarray:
        """Return the line bounds, splitting long lines at whitespace so that no secret is split."""
        index_in_line = (
            np.arange(len(self.starts))
            - self.line_bounds[segment_ids(self.line_bounds)]
        )
        targets = np.flatnonzero(index_in_line % _MAX_CHAIN_TOKENS == 0)
        candidates = np.flatnonzero(~self.are_glued())
        return np.union1d(
            candidates[candidates.searchsorted(targets, side="right") - 1],
            self.line_bounds,
        )

    def stems(self) -> np.ndarray:
        """Pack each token's prefix into one integer, lowercasing ASCII letters."""
        lower = np.append(
            self.data | (self.classes & _UPPER) * 16, np.zeros(_STEM_BYTES, np.uint8)
        )
        byte_windows = np.ndarray(len(self.data), "<u8", lower, strides=(1,))
        lengths = self.ends - self.starts
        stem_lengths = np.where(
            lengths >= _KEY_LENGTH, _KEY_STEM_BYTES, lengths.clip(max=_STEM_BYTES)
        )
        return byte_windows[self.starts] << (8 * (_STEM_BYTES - stem_lengths)).astype(
            np.uint64
        )

    def are_glued(self) -> np.ndarray:
        """Return whether each token directly follows another in its line, with no gap."""
        return self.starts + 1 == shift_within_segments(
            self.ends + 1, self.line_bounds, -1
        )

    def shapes(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the character class and randomness features, each with its cardinality."""
        class_masks = np.bitwise_or.reduceat(self.classes, self.starts)
        yield 2 * class_masks + self.are_glued(), 4 * _MARK

        char_class = self.classes & (_LOWER | _UPPER | _DIGIT)
        prev_class = shift_within_segments(char_class, self.text_bytes, -1)
        is_switch = (char_class != prev_class) & (char_class > 0) & (prev_class > 0)
        switches = segment_sums(is_switch, np.append(self.starts, len(self.data)))
        length_bin = _bucketize(self.ends - self.starts, _LENGTH_BINS)
        randomness = length_bin * (len(_CLASS_SWITCH_BINS) + 1) + _bucketize(
            switches, _CLASS_SWITCH_BINS
        )
        yield randomness, (len(_LENGTH_BINS) + 1) * (len(_CLASS_SWITCH_BINS) + 1)

    def code_points(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Convert token ranges to (text index, start, end), with offsets in code points."""
        text_ids = (
            self.text_bytes.searchsorted(self.starts[first_tokens], side="right") - 1
        )
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        byte_offsets = np.stack(
            [
                self.text_bytes[text_ids],
                self.starts[first_tokens],
                self.ends[last_tokens],
            ]
        )
        text_start, start, end = byte_offsets - continuations.searchsorted(byte_offsets)
        return zip(
            text_ids.tolist(),
            (start - text_start).tolist(),
            (end - text_start).tolist(),
            strict=True,
        )


@dataclass(frozen=True)
class _CategoricalFeatures:
    """Sparse one-hot features. Each column holds the active feature's index at each position."""

    columns: list[np.ndarray]
    width: int

    @classmethod
    def of(
        cls, texts: pa.Array, tokens: _Tokens, vocabulary: np.ndarray
    ) -> _CategoricalFeatures:
        word_ids = (
            pc.index_in(tokens.stems(), pa.array(vocabulary)).fill_null(0).to_numpy()
        )
        file_types = _classify_files(texts)[
            segment_ids(tokens.starts.searchsorted(tokens.text_bytes))
        ]
        templates = [
            (word_ids, len(vocabulary), _WORD_DISTANCES),
            *((*shape, _SHAPE_DISTANCES) for shape in tokens.shapes()),
            (file_types, 4, [0]),
        ]
        columns, width = [], 0
        for values, cardinality, distances in templates:
            # Reserve 0 for padding beyond either end of the line.
            value_ids = values.astype(np.int32) + 1
            for distance in distances:
                columns.append(
                    shift_within_segments(value_ids, tokens.line_bounds, distance)
                    + width
                )
                width += cardinality + 1
        return cls(columns, width)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(self.columns[0]), weights.shape[1]))
        for column in self.columns:
            scores += weights.take(column, axis=0)
        return scores

    def totals(self, per_label: np.ndarray) -> np.ndarray:
        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return sum(
                np.bincount(column, values, self.width) for column in self.columns
            )

        return np.column_stack(
            [sum_by_feature(values) for values in per_label.T.copy()]
        )


def _bucketize(counts: np.ndarray, thresholds: Sequence[int]) -> np.ndarray:
    lookup_table = np.digitize(np.arange(thresholds[-1] + 1), thresholds)
    return lookup_table.take(counts.astype(np.intp), mode="clip")


def _classify_files(texts: pa.Array) -> np.ndarray:
    """Return two bit flags per text: mostly config lines, and contains a credential keyword."""
    lines = pc.split_pattern(texts, "\n")
    is_setting = np.asarray(
        pc.match_substring_regex(lines.flatten(), _SETTING_LINE_PATTERN)
    )
    bounds = lines.offsets.to_numpy()
    is_configuration = 2 * segment_sums(is_setting, bounds) > np.diff(bounds)
    return 2 * is_configuration + np.asarray(
        pc.match_substring_regex(texts, _CREDENTIAL_WORD_PATTERN)
    )


def _label_tokens(examples: Sequence[Example], tokens: _Tokens) -> np.ndarray:
    labels = np.full(len(tokens.starts), OUTSIDE)
    for (text, spans), text_start in zip(examples, tokens.text_bytes[:-1], strict=True):
        for span in spans:
            start, end = tokens.starts.searchsorted(
                [text_start + len(text[:k].encode()) for k in span]
            )
            labels[start:end] = INSIDE
            labels[start:end][:1] = BEGIN
    return labels
