"""A Bloom filter stored as a table, so its size is not limited by a single machine's memory.

A key hashes to one block, which is a row of eight 64-bit words, and sets one bit in each word
(Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Inserts are therefore an
aggregation and membership tests an equi-join. When the filter is full, a larger layer is added, as
in Almeida et al., "Scalable Bloom Filters" (2007), so existing keys never need to be rehashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from ledgermend.operators.joins import adaptive_join
from ledgermend.storage.tables import VersionedTable
from ledgermend.storage.workspace import materialize

# A full layer uses under three bytes per key, with a false positive rate of about 2 in 10,000.
KEYS_PER_BLOCK = 24
GROWTH_FACTOR = 2

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_KEYS = ["blocks", "block"]
_COLUMN_TYPES = dict.fromkeys([*_BLOCK_KEYS, "keys", *_WORD_COLUMNS], "bigint")


class BloomFilterTable:
    """A persisted Bloom filter, which can return false positives but never false negatives.

    Each layer has a different size, so its block count (`blocks`) identifies it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _COLUMN_TYPES)

    def add(self, df: DataFrame, key_col: str) -> None:
        """Insert the distinct values of `key_col` into the filter."""
        keys_df = materialize(df.select(key_col).distinct())
        num_blocks = self._layer_with_room(keys_df.count())
        masks = (
            _bit_mask(key_col, word_col).alias(word_col) for word_col in _WORD_COLUMNS
        )
        inserts_df = _assign_blocks(keys_df, key_col, [num_blocks]).select(
            *_BLOCK_KEYS, lit(1).alias("keys"), *masks
        )
        self._table.replace(
            inserts_df.unionByName(self._table.read())
            .groupBy(*_BLOCK_KEYS)
            .agg(
                F.sum("keys").alias("keys"),
                *(bit_or(word_col).alias(word_col) for word_col in _WORD_COLUMNS),
            )
        )

    def screen(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Return each distinct key, with `output_col` true if the filter might contain it."""
        probes_df = _assign_blocks(
            df.select(key_col).distinct(), key_col, list(self._layers()) or [1]
        )
        all_bits_set = least(
            *(
                col(word_col).bitwiseAND(_bit_mask(key_col, word_col)) != 0
                for word_col in _WORD_COLUMNS
            )
        )
        joined_df = adaptive_join(probes_df, self._table.read(), _BLOCK_KEYS)
        return joined_df.groupBy(key_col).agg(
            (count_if(all_bits_set) > 0).alias(output_col)
        )

    def _layers(self) -> dict[int, int]:
        """Return the key count per layer. Layer sizes at least double, so the result is small."""
        return dict(self._table.read().groupBy("blocks").sum("keys").collect())

    def _layer_with_room(self, num_new_keys: int) -> int:
        num_blocks, num_keys = max(self._layers().items(), default=(1, 0))
        if num_keys + num_new_keys <= num_blocks * KEYS_PER_BLOCK:
            return num_blocks
        return GROWTH_FACTOR * max(num_blocks, num_new_keys // KEYS_PER_BLOCK + 1)


def _assign_blocks(
    keys_df: DataFrame, key_col: str, layer_sizes: list[int]
) -> DataFrame:
    exploded_df = keys_df.withColumn(
        "blocks", explode(lit(layer_sizes).cast("array<bigint>"))
    )
    return exploded_df.withColumn("block", pmod(xxhash64(key_col), "blocks"))


def _bit_mask(key_col: str, word_col: str) -> Column:
    bit_index = xxhash64(lit(word_col), key_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
