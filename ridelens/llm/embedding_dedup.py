"""Near-duplicate detection for embeddings using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, cosine similarity determines Euclidean distance. Each hash function projects a vector onto a
Gaussian direction, adds a random shift and bins the result into cells; a table's bucket is a tuple of such cells.
Vectors that share a bucket in any table are candidates, which are verified by exact cosine similarity.

Identical vectors are deduplicated first. Bucketing uses only ids and short keys, and a vector is shuffled only to
buckets that can yield new pairs. Its keys are then recomputed, which is cheaper than shuffling them with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import batch_slices_by_size, combine_hashes, mix64
from ridelens.llm.buckets import (
    TileBatch,
    compare_in_tiles,
    prune_redundant_buckets,
    assign_component_ids,
)
from ridelens.operators.forest import merge_roots
from ridelens.operators.picks import union_all
from ridelens.operators.skew import salted_join
from ridelens.workspace import ScratchSpace, persistent_scratch_space, scratch_room

#: Cell width as a multiple of the maximum distance between near duplicates.
CELL_WIDTH = 8
#: Expected collisions with unrelated vectors, per vector and table, regardless of input size.
TARGET_RANDOM_COLLISIONS = 0.05

_VALUES_PER_BATCH = 1 << 20
_MIN_RADIUS = 1e-3
# Extra key bits beyond those needed to index the vectors. Key collisions only add candidates.
_SPARE_KEY_BITS = 7
# Quantizing to this step makes dot products exact, so keys are deterministic across batches and machines.
_GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class PStableLSH:
    """Hashes each vector to ``tables`` buckets, each combining ``projections`` cells of the given ``width``.

    A bucket id is the table index followed by ``key_bits`` bits of a hash of the cells.
    """

    tables: int
    projections: int
    width: float
    key_bits: int
    seed: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, vector_count: int, seed: int
    ) -> PStableLSH:
        """Choose enough projections to separate orthogonal vectors and tables to reach ``recall`` at ``threshold``."""
        radius = max(math.sqrt(2 - 2 * threshold), _MIN_RADIUS)
        width = CELL_WIDTH * radius
        random_collision_prob = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(TARGET_RANDOM_COLLISIONS / max(vector_count, 1))
            / math.log(random_collision_prob)
        )
        recall_per_table = _collision_probability(CELL_WIDTH) ** projections
        tables = math.ceil(math.log1p(-recall) / math.log1p(-recall_per_table))
        return cls(
            tables,
            projections,
            width,
            vector_count.bit_length() + _SPARE_KEY_BITS,
            seed,
        )

    def buckets(self, vectors: pa.Array, scope_hashes: pa.Array) -> np.ndarray:
        """Return each valid vector's bucket in each table. The scope hash is part of the bucket key."""
        cells = np.empty((len(vectors), self.tables), np.int64)
        for mask, matrix in _group_by_dimension(vectors):
            cells[mask] = self._cell_hashes(_normalize_rows(matrix))
        keys = combine_hashes(
            scope_hashes.to_numpy().view(np.uint64)[:, None], cells.view(np.uint64)
        ) >> (64 - self.key_bits)
        return np.arange(self.tables) << self.key_bits | keys.view(np.int64)

    def bucket_array(self, vector_column: str, scope: str) -> Column:
        """Return an array column with the :meth:`buckets` of each row."""

        def compute_buckets(vectors: pa.Array, scope_hashes: pa.Array) -> pa.Array:
            bucket_ids = self.buckets(vectors, scope_hashes)
            return pa.FixedSizeListArray.from_arrays(
                bucket_ids.ravel(), self.tables
            ).cast(pa.list_(pa.int64()))

        return F.arrow_udf(compute_buckets, "array<long>")(vector_column, scope)

    def _cell_hashes(self, unit_vectors: np.ndarray) -> np.ndarray:
        hash_count = self.tables * self.projections
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        directions = _quantize(rng.standard_normal((unit_vectors.shape[1], hash_count)))
        shifts = rng.random(hash_count)
        weights = mix64(np.arange(hash_count, dtype=np.uint64)).view(np.int64)
        chunks = []
        for batch_slice in batch_slices_by_size(
            np.full(len(unit_vectors), hash_count), _VALUES_PER_BATCH
        ):
            cells = np.floor(
                _quantize(unit_vectors[batch_slice]) @ directions / self.width + shifts
            ).astype(np.int64)
            chunks.append(
                (cells * weights).reshape(-1, self.tables, self.projections).sum(axis=2)
            )
        return np.concatenate(chunks)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near duplicates and return each row's id, match count ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives; a pair at the threshold is found with probability ``recall``, and closer pairs more often. If
    ``within`` names a column, only rows with the same value in it are compared. ``component_id`` is the minimum
    id in the connected component, and the row with that id is kept. Other input columns are ignored.

    A row never matches if its ``within`` value is null, or if its vector is null, empty, all zeros, or has a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match each other
    and get the same result. Null ids are ignored when taking the minimum, so such a row is kept only if every
    id in its component is null. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    spark = embeddings.sparkSession
    rows = embeddings.select(id_column, vector_column, within or F.lit(0)).toDF(
        "id", "vector", "scope"
    )
    rows = rows.withColumn("identity", F.when(_is_valid_vector(), _vector_hash()))
    distinct_vectors = (
        rows.dropna(subset="identity")
        .groupBy("identity")
        .agg(
            F.min("id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first(F.xxhash64("scope")).alias("scope"),
            F.first("vector").alias("vector"),
        )
    )
    row_count = embeddings.count()
    hashing = PStableLSH.tuned(threshold, recall, row_count, seed)
    with scratch_room(spark) as scratch:
        points, point_count = scratch.counted(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        entries = points.select(
            "node", F.explode(hashing.bucket_array("vector", "scope")).alias("bucket")
        )
        candidates = prune_redundant_buckets(
            entries, point_count * hashing.tables, block_rows, scratch
        )
        forests = scratch.keep(
            _build_spanning_forests(candidates, points, hashing, threshold)
        )
        components = persistent_scratch_space(spark).keep(
            _summarize_components(points, forests, scratch)
        )
    component_id = F.coalesce("component_id", "id")
    return salted_join(
        rows.select("id", "identity"), components, ["identity"], "left", row_count
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_valid_vector() -> Column:
    """Check that the scope is non-null and the vector is nonzero, finite and free of nulls.

    Spark orders NaN above infinity, so the minimum and maximum are enough to detect non-finite elements.
    """
    max_value = F.array_max("vector")
    min_value = F.array_min("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (max_value < math.inf) & (min_value > -math.inf)
    return (
        F.col("scope").isNotNull()
        & has_no_nulls
        & is_finite
        & ((max_value != 0) | (min_value != 0))
    )


def _vector_hash() -> Column:
    """Return a 128-bit hash of the scope and vector."""
    return F.struct(
        *[
            F.xxhash64(F.lit(half), "scope", "vector").alias(half)
            for half in ("high", "low")
        ]
    )


def _build_spanning_forests(
    candidates: DataFrame, points: DataFrame, hashing: PStableLSH, threshold: float
) -> DataFrame:
    """Return spanning forest edges: a matched node ``src``, its root ``dst`` and its partial match count ``links``."""
    candidate_vectors = candidates.join(
        points.select("node", "copies", "scope", "vector"), "node"
    )
    return compare_in_tiles(
        candidate_vectors.withColumn("length", F.size("vector")),
        ["bucket", "scope", "length"],
        partial(_build_tile_forest, hashing, threshold),
        "src long, dst long, links long",
    )


def _summarize_components(
    points: DataFrame, forests: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by ``identity`` for every vector with near or exact duplicates."""
    partial_stats = [
        forests.select(F.col("src").alias("node"), "links"),
        assign_component_ids(forests, points.select("node", "least_id"), scratch),
        points.filter("copies > 1").selectExpr(
            "node", "copies - 1 AS links", "least_id AS component_id"
        ),
    ]
    totals = union_all(partial_stats).groupBy("node")
    totals = totals.agg(
        F.sum("links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return totals.join(points.select("node", "identity"), "node").drop("node")


def _build_tile_forest(
    hashing: PStableLSH, threshold: float, tiles: TileBatch
) -> pa.RecordBatch:
    nodes, node_idx = np.unique(tiles.rows["node"].to_numpy(), return_inverse=True)
    copies = tiles.rows["copies"].to_numpy()
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for left, right in _iter_unique_edges(tiles, hashing, threshold):
        np.add.at(match_counts, node_idx[left], copies[right])
        np.add.at(match_counts, node_idx[right], copies[left])
        roots = merge_roots(roots, node_idx[left], node_idx[right])
    return pa.record_batch(
        {"src": nodes, "dst": nodes[roots], "links": match_counts}
    ).filter(match_counts > 0)


def _iter_unique_edges(
    tiles: TileBatch, hashing: PStableLSH, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching row pairs per tile. Skip pairs that collide in an earlier table to avoid duplicate edges."""
    partner_starts, partner_counts = tiles.partners()
    vectors = tiles.rows["vector"]
    values = vectors.values.to_numpy()
    offsets = vectors.offsets.to_numpy()
    all_buckets = hashing.buckets(vectors, tiles.rows["scope"])
    table_idx = tiles.rows["bucket"].to_numpy() >> hashing.key_bits
    for start, end in zip(tiles.offsets, tiles.offsets[1:]):
        unit_vectors = _normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        left_count = np.count_nonzero(partner_counts[start:end])
        right_start = partner_starts[start] - start
        left, right = np.nonzero(
            unit_vectors[:left_count] @ unit_vectors[right_start:].T >= threshold
        )
        right += right_start
        left, right = left[left < right], right[left < right]
        for buckets in all_buckets[start:end, : table_idx[start]].T:
            if not len(left):
                break
            buckets_differ = buckets[left] != buckets[right]
            left = left[buckets_differ]
            right = right[buckets_differ]
        if len(left):
            yield start + left, start + right


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct dimension, yield a row mask and a matrix of the selected vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, vectors.filter(dims == dim).flatten().to_numpy().reshape(
            -1, dim
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first dividing by its largest absolute value to avoid overflow and underflow."""
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID_STEP) * _GRID_STEP


def _collision_probability(ratio: float) -> float:
    """Return the probability that two vectors collide in one projection, where ``ratio`` is cell width / distance."""
    return math.erf(ratio / math.sqrt(2)) + 2 * math.expm1(-(ratio**2) / 2) / (
        math.sqrt(2 * math.pi) * ratio
    )
