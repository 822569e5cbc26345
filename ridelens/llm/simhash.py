"""Near-duplicate detection with SimHash and pigeonring filtering (Qin and Xiao, 2018).

Split two fingerprints into m segments arranged in a ring. If their Hamming distance is at most d, there is a
start segment from which every chain of l consecutive segments differs in at most l*d/m bits. Most leading
segments of such a chain must match exactly, so they serve as bucket keys. The rest of the chain prunes candidate
pairs within a bucket before the full distance is computed. The filter has no false negatives.

Fingerprints are deduplicated before comparison, so exact duplicates add no comparison cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import (
    batch_slices_by_size,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from ridelens.llm.buckets import (
    TileBatch,
    compare_in_tiles,
    assign_component_ids,
    with_block_counts,
)
from ridelens.llm.frames import join_lookup_table, apply_text_udf, row_key, row_struct
from ridelens.llm.words import TokenizedTexts, byte_lengths
from ridelens.operators.forest import merge_roots
from ridelens.operators.skew import salted_join
from ridelens.workspace import ScratchSpace, persistent_scratch_space, scratch_room

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

#: Bucket keys are sized so that at most about this many fingerprints collide by chance.
CHANCE_BUCKET_SIZE = 128

_PAIRS_PER_BATCH = 1 << 20
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SegmentRing:
    """Fingerprint segments and per-chain error budgets for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"The distance must lie between 0 and {FINGERPRINT_BITS // 2 - 1} bits."
            )

    @property
    def segments(self) -> int:
        """The segment count, chosen so a chain's budget is zero for two segments, then grows one bit per two."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of this length."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | list[int]) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from ``start``."""
        boundaries = [
            1 << (i * FINGERPRINT_BITS // self.segments)
            for i in range(self.segments + 1)
        ]
        return sum(
            boundaries[i + 1] - boundaries[i]
            for i in ((start + offset) % self.segments for offset in offsets)
        )

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` bucket keys.

        Two fingerprints match under at least one mask if a chain of this length stays within all its budgets.
        """
        matching_offsets = [
            [offset for offset in range(length) if offset not in mismatches]
            for mismatches in combinations(range(length), self.budget(length))
            if all(
                self.budget(offset + 1) >= mismatch_count
                for mismatch_count, offset in enumerate(mismatches, start=1)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in matching_offsets
        ]

    def key_length(self, fingerprint_count: int) -> int:
        """Choose the chain length for bucket keys. Longer keys mean more hash tables and fewer random collisions."""
        length = min(2, self.segments)
        while length + 2 < self.segments:
            key_bits = (length - self.budget(length)) * FINGERPRINT_BITS / self.segments
            if fingerprint_count <= CHANCE_BUCKET_SIZE * 2**key_bits:
                break
            length += 2
        return length

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains from ``starts`` stay within budget, excluding the full ring."""
        candidates = np.arange(len(diff_bits))
        # When two lengths share a budget, checking the longer chain also covers the shorter one.
        for length in range(min(4, self.segments - 1), self.segments, 2):
            chain_masks = np.array(
                [self.mask(start, range(length)) for start in range(self.segments)],
                np.uint64,
            )
            candidates = candidates[
                np.bitwise_count(
                    diff_bits[candidates] & chain_masks[starts[candidates]]
                )
                <= self.budget(length)
            ]
        return candidates


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts without words return 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), text, pa.int64()
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, :func:`fingerprint` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``block_rows`` sets the
    tile size for large buckets and does not affect the result. Other input columns are ignored.

    Null and empty texts have fingerprint 0 and are clustered like any other; long texts are not truncated.
    Duplicate rows are preserved. Null ids are ignored when taking the minimum, so ``component_id`` is null
    only if every id in the cluster is null. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    persistent_scratch = persistent_scratch_space(spark)
    fingerprints = documents.select(
        id_column, fingerprint(text_column, shingle_words)
    ).toDF("id", "node")
    df, row_count = persistent_scratch.counted(fingerprints)
    with scratch_room(spark) as scratch:
        distinct = df.groupBy("node").agg(
            F.min("id").alias("least_id"), F.count("*").alias("copies")
        )
        nodes, node_count = scratch.counted(distinct)
        near_duplicates = assign_component_ids(
            _build_spanning_forests(
                nodes, node_count, SegmentRing(max_distance), block_rows, scratch
            ),
            nodes,
            scratch,
        )
        exact_duplicates = nodes.filter(F.col("copies") > 1).select(
            "node", F.col("least_id").alias("component_id")
        )
        components = persistent_scratch.keep(
            near_duplicates.unionByName(exact_duplicates)
            .groupBy("node")
            .agg(F.min("component_id").alias("least"))
        )
    return salted_join(df, components, ["node"], "left", row_count).select(
        F.col("id").alias(id_column),
        F.col("node").alias("fingerprint"),
        F.coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`cluster_by_simhash`.

    The row with the smallest id is kept; null ids sort last, and a hash of the row breaks ties. If that
    row is duplicated, only one copy is kept.
    """
    row = row_struct(documents)
    keyed = documents.select(
        row, row_key(id_column, row.cast("string")), text_column
    ).toDF("row", "key", "text")
    clusters = cluster_by_simhash(keyed, shingle_words, max_distance, id_column="key")
    key_counts = clusters.groupBy(
        "key", (F.col("key") == F.col("component_id")).alias("stays")
    ).count()
    duplicates, (duplicate_count, repeated_canonical_count) = persistent_scratch_space(
        documents.sparkSession
    ).measured(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        F.count("*"),
        F.count_if("stays"),
    )
    flagged = join_lookup_table(
        keyed.drop("text"), duplicates, duplicate_count, ["key"]
    )
    deduplicated = flagged.filter(F.col("stays").isNull())
    if repeated_canonical_count:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _build_spanning_forests(
    nodes: DataFrame,
    node_count: int,
    ring: SegmentRing,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``(src, dst)`` edges that form the same connected components as all pairs within the maximum distance."""
    starts, masks = zip(*ring.keys(ring.key_length(node_count)))
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = F.array(
        *[F.col("node").bitwiseAND(F.lit(mask).cast("long")) for mask in signed_masks]
    )
    keys = ["table", "bucket"]
    entries = with_block_counts(
        nodes.select("node", F.posexplode(buckets).alias(*keys)),
        keys,
        block_rows,
        scratch,
    )
    return compare_in_tiles(
        entries,
        keys,
        partial(_build_tile_forest, ring, np.array(starts)),
        "src long, dst long",
    )


def _build_tile_forest(
    ring: SegmentRing, start_of_table: np.ndarray, tiles: TileBatch
) -> pa.RecordBatch:
    fingerprints = tiles.rows["node"].to_numpy()
    starts = start_of_table[tiles.rows["table"].to_numpy()]
    distinct, codes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    candidate_starts, pair_counts = tiles.partners()
    for batch in batch_slices_by_size(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
        right = concat_ranges(candidate_starts[batch], pair_counts[batch])
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        candidates = ring.viable(diff_bits, starts[left])
        matches = candidates[
            np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
        ]
        roots = merge_roots(roots, codes[left[matches]], codes[right[matches]])
    return pa.record_batch({"src": distinct, "dst": distinct[roots]}).filter(
        distinct != distinct[roots]
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    text_indices = offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(shingle_starts + width, words.offsets[text_indices + 1])

    word_bytes = words.vocabulary.cast(pa.binary()).take(words.codes)
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(word_bytes)], word_bytes), b" "
    )[0].as_py()
    byte_offsets = lengths_to_offsets(byte_lengths(word_bytes) + 1)
    spans = zip(
        memoryview(byte_offsets[shingle_starts]),
        memoryview(byte_offsets[shingle_ends] - 1),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[start:end], SHINGLE_SEED) for start, end in spans),
        "<u8",
        len(text_indices),
    )

    # Per-text byte histograms need 8 passes over the hashes, whereas counting individual bits needs 64.
    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
