"""Exact medians for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermend.operators.ordering import OrderedGroups, sum_after, sum_before


def exact_medians(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median as `output_col` and its number of values as `group_size`.

    `counts_df` has one row per distinct non-null value in a group, with its `count`. A middle value
    has at most half of the group on either side of it. Each group has one or two middle values,
    and the median is their mean, which is exact for decimals.
    """
    count = col("count")
    count_below = col("below")
    count_above = col("above")
    ranked_groups = OrderedGroups.of(counts_df, keys, [value_col]).annotate(
        below=sum_before(count), above=sum_after(count)
    )
    return (
        ranked_groups.rows.where(F.abs(count_below - count_above) <= count)
        .groupBy(*keys)
        .agg(
            ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col),
            F.max(count_below + count + count_above).alias("group_size"),
        )
    )
