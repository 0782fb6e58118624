"""Tests for sequence packing against the plain tokenizer and single-node best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermend.llm.packing import assemble_sequences, pack_best_fit
from ledgermend.llm.queries import SEQUENCE_TOKENS, VOCABULARY, pack_documents
from ledgermend.llm.tokens import ID_TYPE, Vocabulary, tokenize_into_pieces
from tests.llm.corpora import documents, read_stored_rows
from tests.support import frame, collect_rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its piece lengths."""
    sequences = []
    for _, rows in groupby(
        collect_rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        sequences.append([])
        for _, offset, length in rows:
            assert offset == sum(sequences[-1])
            sequences[-1].append(length)
        assert sum(sequences[-1]) <= capacity
    return sequences


def pack_lengths(spark, lengths, capacity):
    schema = {"length": "bigint", "item": "string", "offset": "string"}
    pieces = frame(spark, schema, [(length, "mine", "mine") for length in lengths])
    return validate_sequences(pack_best_fit(pieces, capacity), capacity)


def test_packs_each_token_once_with_sequence_count_near_single_node_baseline(
    spark, any_corpus
):
    tokenizer = Tokenizer.from_str(VOCABULARY.read())
    expected = []
    for doc_id, text in read_stored_rows(any_corpus, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
            piece_tokens = ids[start : start + SEQUENCE_TOKENS]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed_df = pack_documents(spark, any_corpus).cache()
    assert Counter(collect_rows(packed_df.drop("sequence_id", "offset"))) == Counter(
        expected
    )
    baseline_count = best_fit_decreasing(
        [piece[3] for piece in expected], SEQUENCE_TOKENS
    )
    assert len(validate_sequences(packed_df, SEQUENCE_TOKENS)) <= 1.005 * baseline_count


def test_assigns_best_fit_and_falls_back_to_next_best_on_conflict(spark):
    sequences = pack_lengths(spark, [16, 14, 12, 11, 6, 6, 4], capacity=20)
    assert sorted(sequences) == [[11], [12, 6], [14, 6], [16, 4]]


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 3_000 + [70] * 20,
        [34] * 301,
        random.Random(1).choices(range(1, 101), k=2_000),
        random.Random(2).choices(range(5, 12), k=600),
    ],
    ids=["mostly tiny", "all equal", "any length", "all short"],
)
def test_packs_skewed_lengths_efficiently(spark, lengths):
    sequences = pack_lengths(spark, lengths, capacity=100)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert len(sequences) <= 1.01 * best_fit_decreasing(lengths, 100) + 1


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_lengths(spark, [3, length], capacity=10)


def test_assembled_sequences_round_trip_with_whitespace_preserving_tokenizer(spark):
    texts = ["Two  spaces.", " A line\nand 😀", "", "Short"]
    vocabulary = Vocabulary("byte_bpe_50k.json", end_id=50_256)
    packed_df = pack_best_fit(
        tokenize_into_pieces(documents(spark, texts), vocabulary, 10), 10
    )
    tokenizer = Tokenizer.from_str(vocabulary.read())
    decoded = {}
    for row in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        decoded.update(
            zip(row.doc_ids, (tokenizer.decode(ids.tolist()) for ids in pieces))
        )
    assert decoded == dict(enumerate(texts))
