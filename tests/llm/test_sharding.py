"""Tests that the shard shuffle is an invertible permutation determined only by the input rows and the seed."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.llm.sharding import FeistelPermutation, shuffle_into_shards, write_shards
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

ROWS = [
    *with_edge_case_rows([*(prose(seed, 3) for seed in range(400)), "long " * 100_000]),
    (2**63 - 1, "a"),
    (3, "other"),
]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(size=st.integers(1, 3000), seed=st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.position_of(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.number_at(positions), indices)


def test_consecutive_indices_spread_uniformly_over_large_range():
    permutation = FeistelPermutation(10**15 + 7, seed=1)
    indices = np.arange(20_000)
    positions = permutation.position_of(indices)
    assert np.array_equal(permutation.number_at(positions), indices)
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    assert np.histogram(positions, 10, (0, permutation.size))[0].min() > 1800
    with pytest.raises(ValueError, match="Only the numbers"):
        permutation.position_of([-1])


def test_slot_assignment_matches_inverse_permutation(spark):
    sharded_rows = (
        shuffle_into_shards(documents(spark, ROWS), shards=7, seed=5)
        .orderBy("row_number")
        .collect()
    )
    assert sort_rows(row[:2] for row in sharded_rows) == sort_rows(ROWS)
    ids_nulls_first = sorted(
        (doc_id for doc_id, _ in ROWS),
        key=lambda doc_id: -1 if doc_id is None else doc_id,
    )
    assert [row.doc_id for row in sharded_rows] == ids_nulls_first
    positions = [row.slot * 7 + row.shard for row in sharded_rows]
    assert FeistelPermutation(len(ROWS), 5).number_at(positions).tolist() == list(
        range(len(ROWS))
    )


def test_shuffle_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = documents(spark, ROWS)
    reordered_df = documents(spark, ROWS[::-1]).repartition(3)
    shuffled_rows = sort_rows(shuffle_into_shards(df, 8, seed=1))
    assert sort_rows(shuffle_into_shards(reordered_df, 8, seed=1)) == shuffled_rows
    assert sort_rows(shuffle_into_shards(df, 8, seed=2)) != shuffled_rows


def test_duplicate_rows_and_string_keys_get_unique_slots(spark):
    df = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("url")
    )
    sharded_df = shuffle_into_shards(df, 4, key_column="url")
    assert {(row.shard, row.slot) for row in sharded_df.collect()} == {
        divmod(i, 1500) for i in range(6000)
    }


def test_preserves_extra_columns_and_overwrites_clashing_columns(spark):
    df = with_clashing_columns(documents(spark, [(1, None)]))
    expected = df.first().asDict() | {"row_number": 0, "shard": 0, "slot": 0}
    assert shuffle_into_shards(df, 8).first().asDict() == expected


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, ROWS), shards=2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    files = sorted(tmp_path.glob("shards/shard=*/part=*/*.parquet"))
    written_texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert len(files) == 6 and written_texts == [
        row.text for row in sharded_df.orderBy("shard", "slot").collect()
    ]


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 8).collect() == []
