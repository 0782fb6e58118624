"""Joins that handle data skew in the join key.

Except in semi joins, the lookup side must have one row per key, so no join fans out.
Use `lookup_join` for materialized inputs; it detects and salts skewed keys. Use `adaptive_join` for
intermediate results that are expensive to profile; it relies on adaptive query execution (AQE).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from ledgermend.storage.workspace import materialize
from ledgermend.tuning import BROADCAST_BYTES, get_rows_per_task

# Estimated memory overhead per field and per row, excluding string contents.
_FIELD_BYTES = 16
# Approximate number of rows sampled per task to detect skewed keys.
_SAMPLES_PER_TASK = 200
# Salts are hash-partitioned, so each task needs many of them for an even distribution.
_SALTS_PER_TASK = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table. Both inputs should be materialized, as they may be scanned repeatedly.

    A small lookup table is broadcast to avoid shuffling `df`. Otherwise each skewed key is salted
    in proportion to its row count, and only the lookup rows for those keys are replicated.
    Skew is measured in rows because duplicates compress too well to be detected by byte size.
    """
    if _estimate_size_bytes(lookup_df) <= BROADCAST_BYTES.of(lookup_df.sparkSession):
        return adaptive_join(df, broadcast(lookup_df), keys, how, nulls_match)
    if df.isStreaming:
        return adaptive_join(df, lookup_df, keys, how, nulls_match)
    skewed_keys_df = broadcast(_find_skewed_keys(df, keys))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = adaptive_join(input_df, skewed_keys_df, keys, nulls_match=True)
        return joined_df.select(*input_df.columns, salt.alias("_salt"))

    # A retried task reads materialized rows in the same order, so the salts are deterministic.
    salted_df = add_salt(df, pmod(F.hash(monotonically_increasing_id()), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return adaptive_join(
        salted_df, replicated_df, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")


def lookup_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `semi_join`, but for a materialized `df`, using `lookup_join` to handle skew."""
    return lookup_join(
        df, materialize(other_df.select(*keys).distinct()), keys, "left_semi"
    )


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Lazily join to a lookup table in a way that lets AQE split skewed partitions.

    AQE only does so when the join has its own shuffles, which is not the case next to an aggregation
    on the same key. Null-safe equality partitions by a derived key, so it always adds those shuffles.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(keys))
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = [
        equal_null(key, lookup_key) for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`. Keys containing a null never match."""
    return adaptive_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`."""
    return adaptive_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def filter_to_batch_range(
    history_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter `history_df` to the batch's min/max range of `column`, inclusive.

    The bounds are pushed down as literals, so the Parquet scan skips data outside the range.
    """
    data_type = batch_df.schema[column].dataType
    bounds = batch_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return history_df.where(
        col(column).between(*(lit(bound).cast(data_type) for bound in bounds))
    )


def filter_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large history table to the keys present in a small batch."""
    return semi_join(
        filter_to_batch_range(history_df, batch_df, keys[0]), batch_df, keys
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_bytes = _estimate_value_bytes(struct("*"), df.schema)
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value, including nested values."""
    data_bytes = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            data_bytes,
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        data_bytes = aggregate(
            value,
            data_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, element_type),
        )
    elif isinstance(data_type, MapType | VariantType):
        data_bytes = octet_length(to_json(value))
    return zeroifnull(data_bytes) + _FIELD_BYTES


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the target rows per task, with the number of salts for each.

    There can be at most as many such keys as tasks. Sampling error affects only performance.
    """
    rows_per_task = get_rows_per_task(df.sparkSession, df.count())
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts_df = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    skew_ratio = col("count") / (fraction * rows_per_task)
    num_salts = ceil(_SALTS_PER_TASK * skew_ratio).cast("int").alias("_salts")
    return materialize(sample_counts_df.where(skew_ratio > 1).select(*keys, num_salts))
