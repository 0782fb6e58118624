"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgermend.llm.corpus import read_table
from ledgermend.llm.queries import group_near_duplicates
from ledgermend.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpora import read_stored_rows
from tests.support import frame, collect_rows, settings

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(fingerprints, edges):
    """Map each fingerprint to its connected component."""
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(
                    components[left] | components[right],
                    components[left] | components[right],
                )
            )
    return components


def find_near_pairs(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= radius]


def expected_rows(corpus_dir):
    texts = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    fingerprints = [value for _, value in rows]
    components = classes(fingerprints, find_near_pairs(fingerprints, 2))
    for doc_id, value in rows:
        member_ids = (
            other_id
            for other_id, other in rows
            if other in components[value] and other_id is not None
        )
        yield doc_id, f"{value:016x}", min(member_ids, default=None), components[value]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_bits in (0, covering_masks(2)[3]):
        masks = covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        for bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(bits) for mask in masks)


def test_clusters_match_all_pairs_reference(spark, any_corpus):
    expected = Counter(row[:3] for row in expected_rows(any_corpus))
    assert Counter(collect_rows(group_near_duplicates(spark, any_corpus))) == expected


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    dense_cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(44, 64), 5))
        for _ in range(400)
    }
    chain = {ALL_BITS >> 2 * step for step in range(33)}
    fingerprints = [value - (1 << 63) for value in dense_cluster | chain]
    fingerprints_df = frame(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints * 2]
    )
    edges = collect_rows(
        find_near_duplicate_edges(fingerprints_df, radius=2, bucket_limit=4)
    )
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_near_pairs(fingerprints, 2)
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_deduplication_keeps_exactly_one_row_per_cluster(
    spark, odd_corpus, broadcast_bytes
):
    docs = read_table(spark, odd_corpus, "documents")
    with settings(spark, {"spark.ledgermend.broadcastBytes": broadcast_bytes}):
        deduped_rows = collect_rows(drop_near_duplicates(docs))
    assert set(deduped_rows) <= set(collect_rows(docs))
    canonical_ids = {
        component: min_id for _, _, min_id, component in expected_rows(odd_corpus)
    }
    assert Counter(row[0] for row in deduped_rows) == Counter(canonical_ids.values())
    assert len({fingerprint(row[1]) for row in deduped_rows}) == len(deduped_rows)
