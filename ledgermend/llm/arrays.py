"""Array expressions that run in time linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    get,
    lit,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluated once. Spark would otherwise recompute it per lambda call."""
    return transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def between(items: Column, first: Column, last: Column) -> Column:
    """Return items at 0-based indices `first` through `last`. `slice` would copy the whole array."""
    return transform(sequence(first, last), lambda i: get(items, i))


def runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into runs between each pair of adjacent items that satisfies `is_boundary`."""

    def split_runs(array: Column) -> Column:
        def index_if_run_end(item: Column, index: Column) -> Column:
            is_run_end = (index == size(array) - 1) | is_boundary(
                item, get(array, index + 1)
            )
            return when(is_run_end, index)

        def slice_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: between(
                    array, zeroifnull(get(run_ends, i - 1) + 1), end
                ),
            )

        return let(array_compact(transform(array, index_if_run_end)), slice_runs)

    return let(items, split_runs)
