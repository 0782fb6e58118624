"""Dropping exact copies of wide rows without shuffling their width."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deduplicate_by_fingerprint(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` of `rows.distinct()`.

    The other columns travel only as a 128-bit fingerprint, which makes the shuffle of a payment
    row several times smaller. Hashes pass over nulls, so where the nulls are is hashed as well.
    """
    others = [f"`{name}`" for name in rows.columns if name not in keep]
    parts = [*others, *(f"{name} IS NULL" for name in others)]
    narrow = rows.selectExpr(
        *keep,
        f"xxhash64({', '.join(['1', *parts])}) AS _high",
        f"xxhash64({', '.join(['2', *reversed(parts)])}) AS _low",
    )
    return narrow.distinct().select(*keep)
