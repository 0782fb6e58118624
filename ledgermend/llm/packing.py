"""Best-fit-decreasing packing of token pieces into sequences, in bulk-synchronous supersteps.

The state is a materialized table of pending pieces and gaps (free space in sequences). A superstep

1. opens as many empty sequences as the longest pending pieces need,
2. range-sorts pieces and gaps together by descending size,
3. matches each piece to the nearest preceding free gap, which is the tightest one that it fits;
   when two pieces compete for the same gap, the one with the lower rank gets it,
4. shrinks the gaps and materializes the new state.

Step 3 is parenthesis matching, where a gap opens and a piece closes. Matching rows are adjacent at
the same nesting depth, and a row's depth follows from its rank, so each depth is an independent
window partition. No depth has more than two rows per length, however many pieces share a length.
Only the row count per length is collected to the driver. The number of supersteps depends on the
capacity, not the corpus size, because the longest pending length drops by about a third per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgermend.llm.corpus import ROW_COLUMN, wrap_rows
from ledgermend.operators.ordering import add_row_numbers
from ledgermend.storage.workspace import store
from ledgermend.tuning import get_shuffle_partitions

_SEQUENCES_PER_TASK = 100_000


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset`, contiguous from 0.

    Existing columns with those two names are replaced. All other columns are preserved and shuffled
    only once, at the end. Duplicate rows are each placed, and rows of equal length are placed in
    storage order. Empty input returns an empty result. Raises `ValueError` if a length is null or
    outside 1 to `capacity`.
    """
    item_id = monotonically_increasing_id().alias("item")
    items = store(wrap_rows(pieces.drop("sequence_id", "offset"), item_id), "pieces")
    null_long = lit(None).cast("long")
    state = items.select(
        "item",
        col(ROW_COLUMN)["length"].cast("long").alias("size"),
        null_long.alias("sequence_id"),
        null_long.alias("offset"),
    )
    placed, num_sequences = state.limit(0), 0
    for step in count():
        histogram = _SizeHistogram.of(state, capacity)
        if not histogram.pieces.any():
            break
        num_new = histogram.sequences_needed()
        state = state.unionByName(
            _create_empty_sequences(state, num_sequences, num_new, capacity), True
        )
        num_sequences += num_new
        matched = _match_pieces_to_slots(state, histogram.with_empty(num_new))
        step_result = store(_fill_gaps(matched, capacity), f"packing-{step}")
        placed = placed.unionByName(step_result.where("offset IS NOT NULL"))
        state = step_result.where("offset IS NULL")
    return items.join(placed, "item").select(f"{ROW_COLUMN}.*", "sequence_id", "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of pending pieces and of gaps, indexed by size from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _SizeHistogram:
        sizes = state.selectExpr(
            "item IS NULL AS is_gap",
            f"if(size BETWEEN 1 AND {capacity}, size, 0) AS size",
        )
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, length, row_count in (
            sizes.groupBy("is_gap", "size").count().collect()
        ):
            counts[int(is_gap), length] = row_count
        if counts[0, 0]:
            raise ValueError(
                f"{counts[0, 0]} pieces have no length from 1 to {capacity}"
            )
        return cls(*counts)

    @property
    def capacity(self) -> int:
        return len(self.pieces) - 1

    @property
    def longest(self) -> int:
        return int(np.flatnonzero(self.pieces)[-1])

    def with_empty(self, num_sequences: int) -> _SizeHistogram:
        gaps = self.gaps.copy()
        gaps[self.capacity] += num_sequences
        return _SizeHistogram(self.pieces, gaps)

    def slots(self) -> np.ndarray:
        """Return the number of slots of each size that `_split_gaps_into_slots` produces."""
        sizes = np.arange(self.capacity + 1)
        extra_slots = np.maximum(sizes // self.longest - 1, 0)
        slots = np.zeros_like(self.gaps)
        np.add.at(slots, sizes - extra_slots * self.longest, self.gaps)
        slots[self.longest] += extra_slots @ self.gaps
        return slots

    def sequences_needed(self) -> int:
        """Return the number of new sequences needed for the longest pieces that get no existing gap.

        Shorter pieces do not open sequences yet, since they may fit alongside the longer ones.
        """
        pieces_per_sequence = self.capacity // self.longest
        size_cutoff = min(
            self.capacity // (pieces_per_sequence + 1), 2 * self.longest // 3
        )
        if pieces_per_sequence == 1:
            size_cutoff = self.capacity // 2
        sizes = np.arange(self.capacity, size_cutoff, -1)
        shortfall = np.cumsum(self.pieces[sizes] - self.slots()[sizes])
        unmatched_counts = np.diff(np.maximum.accumulate(shortfall.clip(0)), prepend=0)
        return math.ceil((unmatched_counts / (self.capacity // sizes)).sum().round(9))


def _create_empty_sequences(
    state: DataFrame, first_id: int, num_sequences: int, capacity: int
) -> DataFrame:
    spark = state.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), num_sequences // _SEQUENCES_PER_TASK + 1
    )
    ids = spark.range(first_id, first_id + num_sequences, numPartitions=num_partitions)
    return ids.selectExpr("id AS sequence_id", f"bigint({capacity}) AS size")


def _split_gaps_into_slots(state: DataFrame, max_length: int) -> DataFrame:
    """Split each gap that fits the longest piece several times into that many slots.

    This lets a sequence receive many short pieces in one superstep. Slot 0 includes the remainder.
    """
    extra_slots = f"greatest(size div {max_length} - 1, 0)"
    exploded = state.selectExpr("*", f"explode(sequence(0, {extra_slots})) AS slot")
    size_expr = (
        f"if(slot = 0, size - {extra_slots} * {max_length}, {max_length}) AS size"
    )
    return exploded.selectExpr("item", "sequence_id", "slot", "size AS gap", size_expr)


def _match_pieces_to_slots(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Return one row per gap and piece; matched pieces get their slot's `sequence_id` and `gap`."""
    with_sort_key = _split_gaps_into_slots(state, histogram.longest).selectExpr(
        "*", "-size AS shortness"
    )
    # Slots have a null item, so they sort before pieces of the same size.
    ranked, _ = add_row_numbers(
        with_sort_key, ["shortness", "item", "sequence_id", "slot"], "rank"
    )
    longer_pieces = _size_lookup_sql(
        _reverse_cumsum(histogram.pieces) - histogram.pieces
    )
    fitting_slots = _size_lookup_sql(_reverse_cumsum(histogram.slots()))
    depth_expr = f"if(item IS NULL, rank + 1 - 2 * {longer_pieces}, 2 * {fitting_slots} - rank) AS depth"
    match_exprs = (
        f"if(item IS NULL, {name}, lag({name}) OVER (PARTITION BY depth ORDER BY rank)) AS {name}"
        for name in ("sequence_id", "gap")
    )
    return (
        ranked.selectExpr("*", depth_expr)
        .selectExpr("item", "size", "slot", *match_exprs)
        .where("slot = 0")
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to the matched pieces and subtract their lengths from the gaps."""
    # Each unmatched piece gets its own window partition.
    used_space = """sum(size) OVER (
        PARTITION BY coalesce(sequence_id, -1 - item) ORDER BY item NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_free_space = matched.selectExpr(
        "*", f"gap - coalesce({used_space}, 0) AS room"
    )
    return with_free_space.selectExpr(
        "item",
        "if(item IS NULL, room, size) AS size",
        "sequence_id",
        f"if(item IS NULL, NULL, {capacity} - room) AS offset",
    ).where("size > 0")


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _size_lookup_sql(values_by_size: np.ndarray) -> str:
    return f"from_json('{values_by_size.tolist()}', 'array<bigint>')[int(size)]"
