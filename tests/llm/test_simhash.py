"""SimHash fingerprints match a reference implementation, and the ring filter finds every pair that brute force finds."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm import simhash
from ridelens.llm.simhash import SegmentRing, drop_near_duplicates, cluster_by_simhash
from tests.llm.corpora import (
    ascii_words,
    documents,
    sort_rows,
    min_component_ids,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)


def reference_fingerprint(text):
    words = ascii_words(text)
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(ids, fingerprints, max_distance=4):
    pairs = combinations(range(len(ids)), 2)
    group_ids = min_component_ids(
        ids,
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )
    return sort_rows(
        zip(ids, np.array(fingerprints, np.uint64).view(np.int64).tolist(), group_ids)
    )


@pytest.fixture(scope="module")
def rows():
    originals = [prose(seed, 300) for seed in range(12)]
    variants = [
        f"{text} {prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in (1, 3, 8, 20, 40)
    ]
    return with_edge_case_rows(
        [
            *originals,
            *variants,
            originals[2].upper(),
            "a b c d e",
            "a a a a a a",
            prose(99, 8000),
        ]
    )


@pytest.mark.parametrize("length", [2, 4, 6, 8])
def test_every_four_bit_difference_matches_a_key_and_passes_chain_filter(length):
    ring = SegmentRing(4)
    bits = np.array(list(combinations(range(64), 4)), np.uint64)
    remaining = (np.uint64(1) << bits).sum(axis=1)
    for start, mask in ring.keys(length):
        matched = np.flatnonzero(remaining & np.uint64(mask) == 0)
        remaining = np.delete(
            remaining,
            matched[ring.viable(remaining[matched], np.full(len(matched), start))],
        )
    assert len(remaining) == 0


def test_chain_filter_prunes_nearly_all_random_bucket_collisions():
    ring = SegmentRing(4)
    start, mask = ring.keys(2)[3]
    differences = np.random.default_rng(0).integers(
        2**64, size=100_000, dtype=np.uint64
    ) & ~np.uint64(mask)
    assert len(ring.viable(differences, np.full(len(differences), start))) < 3


def test_key_length_grows_with_corpus_size():
    assert [SegmentRing(4).key_length(10**power) for power in (3, 8, 10, 12)] == [
        2,
        4,
        6,
        8,
    ]


def test_clusters_match_brute_force_reference(spark, rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    expected = reference_duplicate_groups(ids, fingerprints)
    assert len({row[2] for row in expected}) < len(set(fingerprints)) - 10
    assert (
        sort_rows(cluster_by_simhash(with_clashing_columns(documents(spark, rows))))
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 128), (1, 128), (4, 128), (4, 0.001), (7, 128)]
)
def test_clusters_match_reference_with_skewed_buckets_and_long_chains(
    spark, as_if_large, monkeypatch, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(200):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 1))
        )
        fingerprints.append(rng.choice([fingerprints[0], fingerprints[-1]]) ^ flip_mask)
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, width: F.col(text).cast("long")
    )
    monkeypatch.setattr(simhash, "CHANCE_BUCKET_SIZE", bucket_size)
    df = documents(
        spark, enumerate(map(str, np.array(fingerprints, np.uint64).view(np.int64)))
    )
    groups = cluster_by_simhash(df, max_distance=distance, block_rows=10)
    assert sort_rows(groups) == reference_duplicate_groups(
        list(range(len(fingerprints))), fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    groups = reference_duplicate_groups(
        [row[0] for row in rows], [reference_fingerprint(row[1]) for row in rows]
    )
    texts = dict(rows)
    assert deduplicated_df.columns == df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {(group_id, texts[group_id]) for _, _, group_id in groups}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
