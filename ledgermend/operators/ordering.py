"""Row numbers and running aggregates over ordered groups of any size.

A standard window processes a whole group in one task. This module splits large groups into
contiguous slices and runs a window over each. A second window over the slice totals (one row per
slice) then computes each slice's carry-over from the preceding or following slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ledgermend.storage.workspace import materialize
from ledgermend.tuning import PIECES_PER_TASK, get_rows_per_task

SLICE_COLUMN = "_slice"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows in a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = desc if self.backward else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_as_zero, backward=False)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add_null_as_zero, backward=True)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over preceding rows."""
    return RunningAggregate(value, F.min, least, backward=False)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows; acts as `lag` on a struct starting with the sort key."""
    return RunningAggregate(value, F.max, greatest, backward=False)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows; acts as `lead` on a struct starting with the sort key."""
    return RunningAggregate(value, F.min, least, backward=True)


def _add_null_as_zero(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null `keys` and sorted by `order`, which is unique within each group."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distinct: bool = False,
    ) -> OrderedGroups:
        """Partition rows into ordered groups, dropping exact duplicates if `distinct` is set.

        Group sizes are computed first. If every group fits in one task, later steps reuse a single
        shuffle by key. Otherwise, or if there are no keys, rows are range-partitioned into slices.
        The slices are materialized because their boundaries could change on recomputation.
        """
        num_slices = _get_slice_count(df, keys) if keys else None
        if num_slices == 0:
            partitioned_df = df.repartition(*keys)
            return cls(
                partitioned_df.distinct() if distinct else partitioned_df,
                keys,
                order_by,
            )
        df = df.distinct() if distinct else df
        sliced_df = df.repartitionByRange(
            *([num_slices] if num_slices else []), *keys, *order_by
        )
        return cls(
            materialize(sliced_df.withColumn(SLICE_COLUMN, spark_partition_id())),
            keys,
            order_by,
        )

    @classmethod
    def sliced_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_id: Column,
    ) -> OrderedGroups:
        """Slice groups by `slice_id`, which must follow the sort order and bound the slice size."""
        return cls(df.withColumn(SLICE_COLUMN, slice_id), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def annotate(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column for each running aggregate."""
        is_sliced = SLICE_COLUMN in self.frame.columns
        partition_cols = [*self.keys, SLICE_COLUMN] if is_sliced else list(self.keys)
        df = self.frame.withColumns(
            {
                name: agg.over(agg.value, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        carry_over = dict.fromkeys(aggregates, lit(None))
        if is_sliced:
            df = df.join(
                self._inheritance(partition_cols, aggregates), partition_cols, "left"
            )
            carry_over = {name: col("_inherited")[name] for name in aggregates}
        df = df.withColumns(
            {
                name: agg.combine(col(name), carry_over[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, frame=df.drop("_inherited"))

    def _inheritance(
        self, partition_cols: list[str], aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from the rest of its group, skipping single-slice groups."""
        slice_totals_df = self.frame.groupBy(*partition_cols).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        carry_over = (
            agg.over(col(name), self.keys, [SLICE_COLUMN]).alias(name)
            for name, agg in aggregates.items()
        )
        num_slices = count("*").over(Window.partitionBy(*self.keys))
        return (
            slice_totals_df.select(
                *partition_cols,
                struct(*carry_over).alias("_inherited"),
                num_slices.alias("_slices"),
            )
            .where("_slices > 1")
            .drop("_slices")
        )


def _get_slice_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of slices, or 0 if no group exceeds the target rows per task."""
    group_sizes_df = df.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes_df.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()
    rows_per_task = get_rows_per_task(df.sparkSession, total_rows)
    return (
        0
        if max_group_size <= rows_per_task
        else math.ceil(PIECES_PER_TASK * total_rows / rows_per_task)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers in ascending order; return the result and the row count.

    Rows are globally sorted and materialized, so the numbers are stable after executor loss.
    Only one count per partition is collected. Ties are broken by source partition id, so even a
    large group of duplicates is spread across tasks.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()).drop("_origin")
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    partition_offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    index_in_partition = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        indexed_df.withColumn(output_col, partition_offset + index_in_partition),
        offsets[-1],
    )
