"""Tests that LSH-based embedding deduplication matches brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm import embedding_dedup
from ridelens.llm.buckets import prune_redundant_buckets
from ridelens.llm.embedding_dedup import PStableLSH, cluster_embeddings
from ridelens.workspace import scratch_room
from tests.llm.corpora import sort_rows, min_component_ids, with_clashing_columns

DIMENSIONS = 24


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def unit_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with exactly the given cosine similarity to the unit vector `vector`."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def reference_duplicate_groups(rows):
    def normalize(vector, label):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            scaled = np.array(vector) / np.abs(vector).max()
            return scaled / np.linalg.norm(scaled)
        return None

    ids = [row[0] for row in rows]
    normalized = [normalize(*row[1:]) for row in rows]
    valid_indices = [i for i, vector in enumerate(normalized) if vector is not None]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= 0.98
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = min_component_ids(ids, edges)
    return sort_rows(
        (ids[i], degrees[i], component_ids[i], ids[i] == component_ids[i])
        for i in range(len(rows))
    )


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    centre, *others = (
        vec / np.linalg.norm(vec) for vec in rng.standard_normal((40, DIMENSIONS))
    )
    chain = [others[0]]
    for _ in range(25):
        chain.append(unit_vector_at_cosine(chain[-1], 0.987, rng))
    dense_cluster = [
        unit_vector_at_cosine(centre, 0.997, rng) * rng.uniform(0.1, 50)
        for _ in range(90)
    ]
    near_misses = [unit_vector_at_cosine(vec, 0.979, rng) for vec in others[1:]]
    edge_cases = [centre * 1e300, centre * 1e-300, -centre, centre[:5], centre[:5] * 2]
    vectors = [
        vec.tolist()
        for vec in (
            *others,
            *chain,
            *dense_cluster,
            *[centre] * 30,
            *near_misses,
            *edge_cases,
        )
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    labelled = [(vec, 1) for vec in vectors + invalid_vectors]
    labelled += [(centre.tolist(), label) for label in (2, 2, 3, None, None)]
    rows_with_ids = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    return [
        *rows_with_ids,
        rows_with_ids[5],
        (None, *labelled[6]),
        (None, [1.0, 2.0, 3.0], 1),
    ]


def test_clusters_match_brute_force_cosine_similarity(spark, rows):
    clusters_df = cluster_embeddings(
        with_clashing_columns(create_embeddings_df(spark, rows)), within="label"
    )
    assert sort_rows(clusters_df) == reference_duplicate_groups(rows)


def test_tiling_large_buckets_counts_each_edge_once(spark, as_if_large, rows):
    assert sort_rows(
        cluster_embeddings(
            create_embeddings_df(spark, rows), within="label", block_rows=8
        )
    ) == reference_duplicate_groups(rows)


def test_key_collisions_do_not_create_duplicate_or_cross_label_edges(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(embedding_dedup, "_SPARE_KEY_BITS", 1 - len(rows).bit_length())
    assert sort_rows(
        cluster_embeddings(create_embeddings_df(spark, rows), within="label")
    ) == reference_duplicate_groups(rows)


def test_bucket_assignment_is_independent_of_batching():
    lsh = PStableLSH.tuned(0.98, 0.999, 10**6, seed=0)
    vectors = pa.array(
        np.random.default_rng(2).standard_normal((50, DIMENSIONS)).tolist()
    )
    scopes = pa.array(range(50))
    per_row_buckets = [
        lsh.buckets(vectors[row : row + 1], scopes[row : row + 1]) for row in range(50)
    ]
    assert np.array_equal(np.vstack(per_row_buckets), lsh.buckets(vectors, scopes))


def test_pruning_drops_redundant_buckets_and_keeps_hot_bucket_intact(spark):
    members = {
        1: [7],
        2: [7, 8],
        3: [8, 7],
        4: [7, 8, 9],
        5: range(3000),
        6: range(3000),
    }
    entries = [(node, bucket) for bucket, nodes in members.items() for node in nodes]
    expected = [
        (node, bucket, blocks)
        for bucket, blocks in {2: 1, 4: 1, 5: 30}.items()
        for node in members[bucket]
    ]
    with scratch_room(spark) as scratch:
        pruned_df = prune_redundant_buckets(
            spark.createDataFrame(entries, "node long, bucket long"),
            len(entries),
            100,
            scratch,
        )
        assert sort_rows(pruned_df.select("node", "bucket", "blocks")) == sort_rows(
            expected
        )


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = [
        vec / np.linalg.norm(vec) for vec in rng.standard_normal((1000, DIMENSIONS))
    ]
    vectors = [
        *base_vectors,
        *(unit_vector_at_cosine(vec, 0.98001, rng) for vec in base_vectors),
    ]
    df = create_embeddings_df(
        spark, [(vec_id, vec.tolist(), None) for vec_id, vec in enumerate(vectors)]
    )
    # Recall is a probability over the choice of hash functions, so average it across several seeds.
    recalls = [
        cluster_embeddings(df, recall=0.95, seed=seed).agg(F.avg("n_links")).first()[0]
        for seed in range(3)
    ]
    assert np.mean(recalls) > 0.93


def test_hash_table_count_grows_slowly_with_input_size():
    small_lsh, large_lsh = (
        PStableLSH.tuned(0.98, 0.999, count, seed=0) for count in (10**4, 10**10)
    )
    assert (
        small_lsh.projections < large_lsh.projections
        and small_lsh.tables < large_lsh.tables < 200
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(create_embeddings_df(spark, []), within="label").collect()
        == []
    )
