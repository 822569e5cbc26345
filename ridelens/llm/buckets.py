"""Cluster duplicates from hash buckets without requiring any bucket to fit in a single task.

An oversized bucket is split into blocks, and each pair of blocks is compared in one tile. Tiles are bounded in
size and distributed across tasks. Each task emits a spanning forest of the edges it finds instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.arrays import offsets_to_row_indices
from ridelens.llm.frames import join_lookup_table
from ridelens.operators.graph import component_labels
from ridelens.operators.skew import SLICE_COLUMN, Sample, RangeSlicer, salted_join
from ridelens.workspace import ScratchSpace

_ONLY_BLOCK, _FIRST_BLOCK, _SECOND_BLOCK = 0, 1, 2


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. Tile ``i`` consists of ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    offsets: np.ndarray

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the later rows to compare each row with, covering each pair once."""
        tile_ids = offsets_to_row_indices(self.offsets)
        side = self.rows["side"].to_numpy()
        ends = self.offsets[1:][tile_ids]
        second_block_starts = (
            ends
            - np.bincount(tile_ids[side == _SECOND_BLOCK], minlength=len(self.offsets))[
                tile_ids
            ]
        )
        starts = np.choose(
            side, [np.arange(1, len(side) + 1), second_block_starts, ends]
        )
        return starts, ends - starts


def with_block_counts(
    entries: DataFrame, keys: list[str], block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``blocks``, the number of blocks each bucket needs to limit a block to roughly ``block_rows`` rows."""
    sizes = entries.groupBy(*keys).count().filter(F.col("count") > block_rows)
    oversized, oversized_count = scratch.counted(
        sizes.select(*keys, F.ceil(F.col("count") / block_rows).alias("blocks"))
    )
    return join_lookup_table(entries, oversized, oversized_count, keys).fillna(
        {"blocks": 1}
    )


def prune_redundant_buckets(
    entries: DataFrame, entry_count: int, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the (``node``, ``bucket``) entries that can yield a new pair, with each bucket's ``blocks`` count.

    A bucket is redundant if it has one node, or the same nodes as a bucket with a smaller id. Most are singletons,
    so the full input is shuffled only once, to filter those out. Hot buckets are split into slices for that step.
    """
    slicer = RangeSlicer.plan(
        Sample.draw(entries, [["bucket"]], ["node"], entry_count), ["bucket"], ["node"]
    )
    is_shared = (
        F.count("*").over(Window.partitionBy("bucket", SLICE_COLUMN)) > 1
    ) | slicer.is_split()
    flagged = slicer.assign(entries).select(
        "node", "bucket", is_shared.alias("has_company")
    )
    shared, shared_count = scratch.counted(
        flagged.filter("has_company").drop("has_company")
    )

    fingerprint = {
        "size": F.count("*"),
        "least": F.min("node"),
        "digest": F.bit_xor(F.xxhash64("node")),
    }
    buckets = shared.groupBy("bucket").agg(
        *[column.alias(name) for name, column in fingerprint.items()]
    )
    unique_buckets = buckets.groupBy(*fingerprint).agg(F.min("bucket").alias("bucket"))
    block_counts = unique_buckets.select(
        "bucket", F.ceil(F.col("size") / block_rows).alias("blocks")
    )
    return salted_join(shared, block_counts, ["bucket"], row_count=shared_count)


def compare_in_tiles(
    entries: DataFrame,
    keys: list[str],
    compare: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to all tiles. ``entries`` must have the bucket ``keys``, ``blocks`` and ``node`` columns."""
    block = F.pmod(F.xxhash64("node"), "blocks")
    other_block = F.col("other")
    side = (
        F.when(block == other_block, _ONLY_BLOCK)
        .when(block < other_block, _FIRST_BLOCK)
        .otherwise(_SECOND_BLOCK)
    )
    tile_keys = [*keys, "tile"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, _iter_complete_tiles(batches, tile_keys))

    return (
        entries.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        .withColumns(
            {
                "tile": F.least(block, other_block) * F.col("blocks")
                + F.greatest(block, other_block),
                "side": side,
            }
        )
        .drop("other", "blocks")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "side")
        .mapInArrow(compare_partition, schema)
    )


def assign_component_ids(
    edges: DataFrame, nodes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign each linked ``node`` a ``component_id``: the minimum ``least_id`` in its connected component."""
    labels, node_count = component_labels(edges, scratch)
    components = (
        labels.join(nodes, "node")
        .groupBy("label")
        .agg(F.min("least_id").alias("component_id"))
    )
    return salted_join(labels, components, ["label"], row_count=node_count).drop(
        "label"
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[TileBatch]:
    """Yield complete tiles, buffering the last tile of each batch because it may continue in the next."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        columns = [rows[key].to_numpy() for key in keys]
        starts = np.flatnonzero(
            np.concatenate(
                [[True], np.any([col[1:] != col[:-1] for col in columns], axis=0)]
            )
        )
        if len(starts) > 1:
            yield TileBatch(rows[: starts[-1]], starts)
        pending = rows[starts[-1] :]
    if pending is not None:
        yield TileBatch(pending, np.array([0, pending.num_rows]))
