"""Detect short benchmark items inside long documents using MinHash containment search.

Containment is the fraction of an item's distinct shingles that appear in a document. MinHash estimates
Jaccard similarity instead, which is tiny when the two differ in size. As in LSH Ensemble (Zhu et al.,
2016), items are therefore partitioned by size. Each partition is compared with document windows of
matching size. This gives a lower bound on the similarity of a true match, which determines the number of
hash functions. Every candidate is then verified against the shingles of the whole document.

The benchmark is indexed in bounded-size blocks. The corpus is scanned once per block and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridelens.llm.arrays import (
    batch_slices_by_size,
    chunk_rows,
    lengths_to_offsets,
    find_sorted_indices,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    mix64,
)
from ridelens.llm.frames import (
    join_lookup_table,
    broadcast_value,
    row_key,
    row_struct,
    schema_with_id,
)
from ridelens.llm.words import TokenizedTexts, shingles, text_batch_slices
from ridelens.operators.picks import union_all
from ridelens.workspace import persistent_scratch_space, materialize

MIN_WINDOW_SIZE = 16

_PAIRS_PER_BATCH = 1 << 20
_INDEX_BYTES_PER_ITEM = 100


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. ``recall`` is the target detection probability at the containment ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    #: Approximate number of bytes of benchmark text to index and broadcast at a time.
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "Shingles need a word, the threshold must lie in (0, 1] and the recall in (0, 1)."
            )

    def hash_count(self, item_size: int, window: int) -> int:
        """Return the number of hash functions needed for a given minimum item size and maximum window size.

        A hash function matches if the item's minimum-hash shingle appears in the document and is also the
        minimum of its window. The bound holds however the item's shingles are distributed across windows.
        """
        match_probability = self.threshold * item_size / (item_size + window)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-match_probability))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output columns are the document id, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio
    ``containment``, which is exact and at least the threshold. Other input columns are ignored.

    Words are case-insensitive alphanumeric sequences. An item shorter than a shingle is matched as a single
    phrase. Null and empty texts never match, and document length does not affect matching. Null ids are
    preserved. Duplicate documents are each reported, while duplicate items are reported once. The result
    is empty if either input is empty.
    """
    items = (
        benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    block_count = math.ceil(item_bytes / config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))
    corpus = documents.select(id_column, text_column).toDF("id", "text")
    block_leaks = (
        _find_block_leaks(corpus, items.where(block_id == i), config)
        for i in range(block_count)
    )
    # Materialize each block before starting the next so that only one index is in memory at a time.
    leaks = union_all(
        block_leaks if block_count == 1 else map(materialize, block_leaks)
    )
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return leaks.select(
        F.col("id").alias(id_column),
        "item_id",
        "shared_shingles",
        "item_shingles",
        containment,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or shared with a contaminated row.
    """
    keyed = documents.select(
        row_struct(documents), row_key(id_column, text_column), text_column
    )
    keyed = keyed.toDF("row", "key", "text")
    leaks = find_leaks(keyed, benchmark, config, id_column="key")
    contaminated, count = persistent_scratch_space(documents.sparkSession).counted(
        leaks.select("key").distinct()
    )
    return join_lookup_table(
        keyed.drop("text"), contaminated, count, ["key"], "anti"
    ).select("row.*")


@dataclass(frozen=True)
class SizePartition:
    """A MinHash index of items with at most ``window`` shingles, using one hash value per LSH band."""

    window: int
    multipliers: np.ndarray
    values: pd.Index
    #: The posting list for ``values[i]`` is ``items[offsets[i]:offsets[i + 1]]``.
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        items: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        window: int,
        config: LeakSearchConfig,
    ) -> SizePartition:
        """Index ``items`` from their distinct shingle ``hashes``, concatenated in item order."""
        multipliers = mix64(
            np.arange(config.hash_count(sizes.min(), window), dtype=np.uint64)
        ) | np.uint64(1)
        minhashes = np.concatenate(
            [
                np.minimum.reduceat(hashes * multiplier, lengths_to_offsets(sizes)[:-1])
                for multiplier in multipliers
            ]
        )
        values, counts = np.unique(minhashes, return_counts=True)
        postings = np.tile(items, len(multipliers))[np.argsort(minhashes)]
        return cls(
            window, multipliers, pd.Index(values), postings, lengths_to_offsets(counts)
        )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct (text, item) pairs that share a MinHash value, one batch of texts at a time."""
        text_idx, window_offsets = chunk_rows(np.diff(offsets), self.window)
        starts = offsets[text_idx] + window_offsets
        matches = []
        for multiplier in self.multipliers:
            value_idx = self.values.get_indexer(
                np.minimum.reduceat(hashes * multiplier, starts)
            )
            matches.append(
                _pack_pairs(text_idx[value_idx >= 0], value_idx[value_idx >= 0])
            )
        text_idx, value_idx = _unpack_pairs(np.unique(np.concatenate(matches)))
        item_counts = self.offsets[value_idx + 1] - self.offsets[value_idx]
        for text_slice in batch_slices_by_size(
            np.bincount(text_idx, item_counts).astype(np.int64), _PAIRS_PER_BATCH
        ):
            match_slice = slice(
                *np.searchsorted(text_idx, [text_slice.start, text_slice.stop])
            )
            item_idx = self.items[
                concat_ranges(
                    self.offsets[value_idx[match_slice]], item_counts[match_slice]
                )
            ]
            yield _unpack_pairs(
                np.unique(
                    _pack_pairs(
                        np.repeat(text_idx[match_slice], item_counts[match_slice]),
                        item_idx,
                    )
                )
            )


class BenchmarkIndex:
    """An index of benchmark items with the same shingle ``width``, partitioned by distinct shingle count."""

    def __init__(
        self, items: pa.RecordBatch, width: int, config: LeakSearchConfig
    ) -> None:
        self.ids = items["item_id"]
        self.width = width
        self.threshold = config.threshold
        words = TokenizedTexts.plain(items["text"])
        hashes, offsets = shingles(words.hashes(), words.offsets, width)
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        item_idx, self.codes = _unpack_pairs(
            np.unique(_pack_pairs(offsets_to_row_indices(offsets), codes))
        )
        self.known = pd.Index(unique_hashes)
        self.sizes = np.bincount(item_idx)
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        windows = np.maximum(
            MIN_WINDOW_SIZE, 2 ** np.ceil(np.log2(self.sizes)).astype(np.int64)
        )
        self.partitions = []
        for window in np.unique(windows):
            members = np.flatnonzero(windows == window)
            member_hashes = unique_hashes[self._codes_of(members)]
            self.partitions.append(
                SizePartition.of(
                    members, member_hashes, self.sizes[members], int(window), config
                )
            )

    def leaks(
        self, ids: pa.Array, word_hashes: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate (text, item) pairs whose exact containment meets the threshold."""
        hashes, offsets = shingles(word_hashes, word_offsets, self.width)
        for partition in self.partitions:
            for text_idx, item_idx in partition.candidates(hashes, offsets):
                text_shingles = self._known_shingles(
                    np.unique(text_idx), hashes, offsets
                )
                for batch_slice in batch_slices_by_size(
                    self.sizes[item_idx], _PAIRS_PER_BATCH
                ):
                    yield self._verified(
                        ids, text_idx[batch_slice], item_idx[batch_slice], text_shingles
                    )

    def _known_shingles(
        self, text_idx: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return sorted, packed (text index, shingle code) pairs for the benchmark shingles in the given texts."""
        lengths = offsets[text_idx + 1] - offsets[text_idx]
        codes = self.known.get_indexer(
            hashes[concat_ranges(offsets[text_idx], lengths)]
        )
        return np.unique(
            _pack_pairs(np.repeat(text_idx, lengths)[codes >= 0], codes[codes >= 0])
        )

    def _verified(
        self,
        ids: pa.Array,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        text_shingles: np.ndarray,
    ) -> pa.RecordBatch:
        sizes = self.sizes[item_idx]
        is_shared = (
            find_sorted_indices(
                text_shingles,
                _pack_pairs(np.repeat(text_idx, sizes), self._codes_of(item_idx)),
            )
            >= 0
        )
        shared_counts = row_sums(is_shared, lengths_to_offsets(sizes)).astype(np.int64)
        columns = {
            "shared_shingles": shared_counts,
            "item_shingles": sizes,
            "item_id": self.ids.take(item_idx),
        }
        return pa.record_batch({"id": ids.take(text_idx), **columns}).filter(
            shared_counts / sizes >= self.threshold
        )

    def _codes_of(self, item_idx: np.ndarray) -> np.ndarray:
        return self.codes[concat_ranges(self.starts[item_idx], self.sizes[item_idx])]


def _find_block_leaks(
    corpus: DataFrame, block: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    indexes = []
    for items in block.toArrow().combine_chunks().to_batches():
        widths = np.minimum(
            TokenizedTexts.plain(items["text"]).counts, config.shingle_words
        )
        indexes += [
            BenchmarkIndex(items.filter(widths == width), int(width), config)
            for width in np.unique(widths)
            if width
        ]
    get_indexes = broadcast_value(corpus.sparkSession, indexes)

    def search_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_batch_slices(batch["text"]):
                words = TokenizedTexts.plain(batch["text"][text_slice])
                hashes = words.hashes()
                for index in get_indexes():
                    yield from index.leaks(
                        batch["id"][text_slice], hashes, words.offsets
                    )

    base_schema = schema_with_id(
        corpus, "id", "shared_shingles long, item_shingles long"
    )
    return corpus.mapInArrow(
        search_texts,
        StructType([*base_schema, StructField("item_id", block.schema[0].dataType)]),
    )


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into one 64-bit key that sorts by ``high`` and then by ``low``."""
    return (high << 32) | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
