"""Tokenization of documents into pieces of token ids that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ledgermend.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    sanitize_utf8,
    segment_ids,
)

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Bytes of text per lookup chunk, and the size limit of each worker's word-to-ids cache.
_LOOKUP_BYTES, _MEMORY_BYTES = 8 << 20, 96 << 20
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file in the `tokenizers` library's format, which is only needed on the driver.

    Set `ignores_spacing` if the tokenizer drops whitespace and encodes each word independently.
    Workers then encode each distinct word once, which produces the same ids several times faster.
    """

    file_name: str
    end_id: int
    ignores_spacing: bool = False
    folder: str | None = None

    def read(self) -> str:
        return Path(
            self.folder or os.environ["TOKENIZER_DIR"], self.file_name
        ).read_text("utf-8")


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each `text`, append the end token, and split only documents longer than `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). A null or empty text yields one piece containing only the end token.
    Duplicate rows and rows with a null id are also tokenized; other columns are ignored.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.read()}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so the encoder's word cache persists.
        if "encoder" not in broadcast_state.value:
            encoder_cls = (
                _CachingWordEncoder if vocabulary.ignores_spacing else _TextEncoder
            )
            broadcast_state.value["encoder"] = encoder_cls(
                Tokenizer.from_str(broadcast_state.value["definition"])
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], _LOOKUP_BYTES):
                ids = encoder.encode(batch["text"][row_slice])
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice], ids, vocabulary.end_id, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


class _TextEncoder:
    """Encodes one text at a time, which works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _CachingWordEncoder(_TextEncoder):
    """Caches token ids per word and runs the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        # Make the space a special token so that it delimits words encoded together in one call.
        tokenizer.add_special_tokens([" "])
        self._space_id = tokenizer.token_to_id(" ")
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dictionary_array = words.flatten().dictionary_encode()
        ids = self._look_up(dictionary_array.dictionary).take(dictionary_array.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Arrow builds its hash table over the second argument, which should be the smaller one.
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        is_miss = cache_indices < 0
        if is_miss.any():
            cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
            self._learn(words.filter(is_miss))
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        word_batches = batched(words.to_pylist(), _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._ids(" ".join(batch) + " ") for batch in word_batches]
        )
        is_space = ids == self._space_id
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_space) - np.arange(len(words))]
        )
        word_ids = pa.ListArray.from_arrays(offsets, ids[~is_space])
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._word_ids = pa.concat_arrays([self._word_ids, word_ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))


def _build_pieces_batch(
    doc_ids: pa.Array, ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    token_offsets = ids.offsets.to_numpy().astype(np.int64)
    terminated_ids = np.insert(ids.values.to_numpy(), token_offsets[1:], end_id).astype(
        ID_TYPE, copy=False
    )
    doc_lengths = np.diff(token_offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        capacity, doc_lengths[doc_indices] - piece_indices * capacity
    )
    byte_offsets = (lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(terminated_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
