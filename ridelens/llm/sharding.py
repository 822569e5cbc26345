"""Deterministic shuffling into shards using a Feistel permutation of global row numbers.

A row's shuffled position depends only on its row number, the row count and a seed. The mapping is
invertible, so a data loader can compute which row is in any slot of any shard without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridelens.llm.arrays import combine_hashes, mix64
from ridelens.llm.frames import row_struct
from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline, running_count

FEISTEL_ROUNDS = 8

_ADDED_COLUMNS = ("row_number", "shard", "slot")
_MIN_KEY_SENTINEL = -(2**63)


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``.

    The Feistel network permutes a domain with an even bit width, at most four times as large as ``size``.
    Out-of-range results are fed through the network again until they are in range (cycle walking).
    """

    size: int
    seed: int

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. A position is ``slot * shards + shard``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return combine_hashes(
            mix64(np.array([self.seed % 2**64], np.uint64)),
            np.arange(FEISTEL_ROUNDS, dtype="u8"),
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel rounds. The halves are swapped at the end, so reversing the keys gives the inverse."""
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return (right << half_bits) | left


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_column: str = "doc_id",
    rows_per_slice: int = 20_000,
) -> DataFrame:
    """Add each row's ``row_number`` in key order and its shuffled ``shard`` and ``slot``.

    All three are zero-based and contiguous, and shard row counts differ by at most one. The result depends
    on the data and the seed, not on input order or partitioning. Rows are shuffled once, into key-range
    slices that are numbered in parallel; the default ``rows_per_slice`` suits rows of a few kilobytes.

    Null keys sort first, and non-integer keys are ordered by hash. Ties are broken by a hash of the row,
    and duplicate rows each get their own slot. Input columns are preserved, including null, empty and long
    texts, except that the added columns overwrite any with the same name. Empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    key = F.col(key_column)
    if not isinstance(df.select(key).schema[0].dataType, IntegralType):
        key = F.when(key.isNotNull(), F.xxhash64(key))
    row = row_struct(df, without=_ADDED_COLUMNS)
    # Duplicate rows are interchangeable, so the partition id is a safe tiebreaker that splits them across slices.
    sort_keys = {
        "key": F.coalesce(key.cast("long"), F.lit(_MIN_KEY_SENTINEL)),
        "content": F.xxhash64(row.cast("string")),
        "task": F.spark_partition_id(),
    }
    keyed = df.select(
        row.alias("row"), *[column.alias(name) for name, column in sort_keys.items()]
    )
    row_count = df.count()
    sample = Sample.draw(keyed, [], list(sort_keys), row_count, rows_per_slice)
    with_running_count = (
        Timeline.of(keyed, order=list(sort_keys), like=sample)
        .running(so_far=running_count())
        .rows
    )
    numbered = with_running_count.select(
        "row", (F.col("so_far") - 1).alias("row_number")
    )
    permuted = numbered.withColumn(
        "position",
        _make_permutation_udf(FeistelPermutation(row_count, seed))("row_number"),
    )
    shard = (F.col("position") % shards).cast("int")
    slot = F.expr(f"position div {shards:d}")
    return permuted.select(
        "row.*", "row_number", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``shard=S/part=P`` partitions to a new ``path``, each with one sorted file of consecutive slots."""
    with_part = sharded.withColumn("part", F.expr(f"slot div {rows_per_file:d}"))
    ordered = with_part.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _make_permutation_udf(permutation: FeistelPermutation) -> Callable:
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return F.arrow_udf(permute, "long")
