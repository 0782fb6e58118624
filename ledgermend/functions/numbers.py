"""Exact decimal arithmetic for monetary amounts and ratios of large counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to two decimal places, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def widen_count(count_col: str) -> Column:
    """Cast a count to decimal so that ratios can be cross-multiplied exactly without overflow."""
    return col(count_col).cast("decimal(38,0)")
