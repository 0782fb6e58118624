"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

The bit masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any
`radius` bits in which two fingerprints differ, some mask clears them all, so both share a bucket.
Oversized buckets are neither truncated nor compared pairwise. Their members agree on the bits the
mask keeps, so the construction is applied recursively to the other bits until all buckets are small.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    isnull,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from ledgermend.llm.batches import lengths_to_offsets, map_texts, segment_ids
from ledgermend.llm.corpus import ROW_COLUMN, wrap_rows, unwrap_rows
from ledgermend.operators.components import (
    connected_components,
    local_connected_components,
)
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.storage.workspace import store

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
# Maximum number of fingerprints in a bucket that is compared pairwise within a task.
MAX_BUCKET_SIZE = 128

_BUCKET_KEYS = ("mask", "bits")
_VOTE_BATCH_SIZE = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count
    each time. A text with too few words forms one shingle; null or no words gives fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        packed = b"".join(_compute_fingerprint(text, shingle_words) for text in encoded)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(compute_fingerprints, pa.int64(), text)


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the lowest id in its cluster).

    A cluster is a connected component of fingerprints linked by a Hamming distance of at most
    `radius`. Texts without words form one cluster. Duplicate rows are preserved, null ids sort
    last, other columns are ignored, and empty input returns an empty result.
    """
    members = _assign_components(docs, shingle_words, radius)
    component_id = coalesce("leader.doc_id", "doc_id").alias("component_id")
    return _with_representatives(members).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest `doc_id`, with all its columns.

    If several rows in a cluster share that id, or all ids are null, the lowest fingerprint and then
    text breaks the tie. Texts are not shuffled if the ids to drop are small enough to broadcast.
    """
    is_representative = isnull("leader") | (col("leader") == _representative_sort_key())
    flagged = _with_representatives(_assign_components(docs, shingle_words, radius))
    flagged = store(
        flagged.select("doc_id", "fingerprint", is_representative.alias("leads")),
        "leaders",
    )
    id_stats = flagged.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("leads").alias("leads")
    )
    duplicate_ids = store(id_stats.where("rows > 1 OR NOT leads"), "doubtful")

    def filter_docs_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            wrap_rows(docs, "doc_id"), ids.select("doc_id"), ["doc_id"], how, True
        )

    unique_docs = unwrap_rows(filter_docs_by_ids(duplicate_ids, "left_anti"))
    ambiguous_ids = duplicate_ids.where("leads")
    if ambiguous_ids.isEmpty():
        return unique_docs
    # An id shared by several rows does not identify the representative, so break ties by text.
    join_keys = ["doc_id", "fingerprint"]
    text = col(ROW_COLUMN)["text"]
    candidates = filter_docs_by_ids(ambiguous_ids, "left_semi").withColumn(
        "fingerprint", simhash(text, shingle_words)
    )
    deduplicated = candidates.groupBy(*join_keys).agg(
        min_by(ROW_COLUMN, struct(text)).alias(ROW_COLUMN)
    )
    return unique_docs.union(
        unwrap_rows(
            adaptive_join(
                deduplicated, flagged.where("leads"), join_keys, "left_semi", True
            )
        )
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that keep `fixed_bits`, such that any `radius` other bits are cleared by one.

    Each free bit is assigned a non-zero binary vector of length `radius + 1`. A vector's mask keeps
    the bits whose assigned vector is not orthogonal to it, and for any `radius` vectors there is a
    non-zero vector orthogonal to all of them. Masks are signed to match Spark's integer types.
    """
    free_bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    free_bits = [bit for bit in free_bits if not fixed_bits & bit]
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    return [
        fixed_bits
        | sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`node`, `parent`) connecting all distinct `fingerprint` values within `radius`.

    Each bucket emits a spanning forest, so a dense cluster of n fingerprints costs n edges per mask.
    """
    # A bucket above this size has more than `radius` free bits, so every refined mask gains a bit.
    is_oversized = col("count") > max(bucket_limit, 1 << radius)
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    pending, masks, edges = store(pending, "distinct"), [0], []
    while masks:
        bucketed = _assign_buckets(
            pending, {mask: covering_masks(radius, mask) for mask in masks}
        )
        bucket_sizes = store(
            bucketed.groupBy(*_BUCKET_KEYS).count().where("count > 1"), "bucket-sizes"
        )
        collisions = store(
            lookup_join(bucketed, bucket_sizes, _BUCKET_KEYS, "inner"), "buckets"
        )
        small_buckets = collisions.where(~is_oversized).groupBy(*_BUCKET_KEYS)
        bucket_members = small_buckets.agg(
            collect_list("fingerprint").alias("members")
        ).select("members")
        edges.append(
            bucket_members.mapInArrow(
                partial(_link_within_buckets, radius=radius), "node long, parent long"
            )
        )
        pending = collisions.where(is_oversized).select("fingerprint", "mask")
        masks = [
            row.mask
            for row in bucket_sizes.where(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
    return reduce(DataFrame.union, edges)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's id, fingerprint and `component` (the lowest fingerprint in its cluster)."""
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = store(fingerprints, "fingerprints")
    components = connected_components(find_near_duplicate_edges(fingerprints, radius))
    members = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return store(
        members.withColumn("component", coalesce("component", "fingerprint")), "members"
    )


def _representative_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "fingerprint")


def _with_representatives(members: DataFrame) -> DataFrame:
    """Add a `leader` column with the representative of each cluster that has more than one row."""
    clusters = members.groupBy("component").agg(
        F.min(_representative_sort_key()).alias("leader"), count("*").alias("rows")
    )
    representatives = store(clusters.where("rows > 1").drop("rows"), "classes")
    return lookup_join(members, representatives, ["component"])


def _assign_buckets(
    fingerprints: DataFrame, refined_masks: dict[int, list[int]]
) -> DataFrame:
    """Assign each fingerprint to one bucket per refinement of its mask."""
    mask_lookup = from_json(
        lit(json.dumps(refined_masks)), "map<string, array<bigint>>"
    )
    masks = explode(mask_lookup[col("mask").cast("string")]).alias("mask")
    exploded = fingerprints.select("fingerprint", masks)
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare Hamming distances within each small bucket; link nodes to their component's minimum."""
    for batch in batches:
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        fingerprints = batch["members"].flatten().to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bucket_ends = offsets[1:][segment_ids(offsets)]
        positions = np.arange(len(fingerprints))
        for step in range(1, np.diff(offsets).max(initial=0)):
            positions = positions[positions + step < bucket_ends[positions]]
            differing_bits = (
                fingerprints[positions] ^ fingerprints[positions + step]
            ).view(np.uint64)
            matches = positions[np.bitwise_count(differing_bits) <= radius]
            left = roots[node_indices[matches]]
            right = roots[node_indices[matches + step]]
            roots = local_connected_components(left, right, len(nodes))[roots]
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[children], "parent": nodes[roots[children]]}
        )
