"""Helpers for running NumPy and Arrow code over a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from ledgermend.llm.corpus import null_to_empty

# Processing a chunk takes a few dozen bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20


def map_texts(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func(texts, *extra_cols)` per chunk as an Arrow UDF. Null text is treated as empty."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in iter_chunk_slices(columns[0])
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(return_type))(
        sanitize_utf8(text), *extra_cols
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(null_to_empty(text))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`, excluding the first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // max_bytes, prepend=-1)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    encoded = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = encoded.buffers()
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy())
    start = np.frombuffer(offsets_buffer, np.int64)[encoded.offset]
    return np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]], offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shift_within_segments(
    values: np.ndarray, offsets: np.ndarray, distance: int
) -> np.ndarray:
    """Return the value `distance` positions ahead of each element, or 0 outside its segment."""
    shifted = np.roll(values, -distance, axis=0)
    for step in range(abs(distance)):
        edge_indices = offsets[1:] - 1 - step if distance > 0 else offsets[:-1] + step
        shifted[edge_indices[np.diff(offsets) > step]] = 0
    return shifted
