"""Pack documents into training sequences with balanced compute cost.

With attention restricted to each document, a piece of n tokens costs ``linear * n + quadratic * n**2``.
Sequences of equal length can therefore differ widely in cost, and a training step waits for the slowest.
Pieces are hash-partitioned into pools of bounded size. Within a pool, they are assigned longest first,
each to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import chunk_rows
from ridelens.llm.frames import group_round_robin, broadcast_value, schema_with_id
from ridelens.llm.memory import working_memory
from ridelens.llm.tokenizing import TextEncoder
from ridelens.llm.words import text_batch_slices

#: The dtype of the token ids stored in the binary column ``ids``.
ID_TYPE = np.dtype("<u4")

_PIECE_FIELDS = "start long, doc_tokens long, ids binary, repeat long"
_PLACEMENT_FIELDS = "start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_SEQUENCE_BITS = 32
# Use large batches, because an encoder that caches words scans its cache once per batch.
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class AttentionCost:
    """Relative cost model for a piece. The default suits a dense transformer of width 1024: 24*n*d**2 + 4*n**2*d."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, token_count: int) -> float:
        """Return the cost of a piece with ``token_count`` tokens."""
        return self.linear * token_count + self.quadratic * token_count * token_count


class Placement(NamedTuple):
    """An assignment of ``length`` tokens of a piece, starting at index ``skipped``, to ``offset`` in a sequence."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    slack: float = 0.002,
    pool_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one
    piece. The output columns are the id, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` (unique, not consecutive), its ``offset`` in that sequence, its
    ``cost``, and its ``ids`` serialized as ``ID_TYPE``. Other input columns are ignored.

    A pool holds about ``pool_bytes`` of text. Its padding is at most ``slack`` times its token count plus one
    sequence; a piece that fits in no sequence is split again rather than given a new one.

    A null or empty text encodes to just ``eos_id``, and long texts are split every ``capacity`` tokens.
    Rows with null ids and duplicate rows are packed normally. Ties are broken by content hash, so the packing
    of distinct rows is independent of input partitioning. Empty input produces empty output.
    """
    if capacity < 1 or slack < 0:
        raise ValueError(
            "The capacity must be positive and the slack must not be negative."
        )
    text_bytes = (
        documents.agg(
            F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1)
        ).first()[0]
        or 1
    )
    # Use the smallest dtype that fits the vocabulary to reduce shuffle size.
    shuffle_dtype = np.min_scalar_type(max(encoder.highest_id, eos_id))
    get_encoder = broadcast_value(documents.sparkSession, encoder)

    def split_batch(rows: pa.RecordBatch, hash_counts: Counter[int]) -> pa.RecordBatch:
        ids, offsets = get_encoder().encode(rows["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(shuffle_dtype)
        return _split_into_pieces(
            rows, ids_with_eos, offsets + np.arange(len(offsets)), capacity, hash_counts
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_counts: Counter[int] = Counter()
        for batch in batches:
            for batch_slice in text_batch_slices(batch["text"], _BYTES_PER_BATCH):
                yield split_batch(batch[batch_slice], hash_counts)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        with working_memory():
            pool = pool.sort_by("lot")
            ids = [
                np.frombuffer(id_bytes, shuffle_dtype)
                for id_bytes in pool["ids"].to_pylist()
            ]
            return _build_placement_table(
                pool,
                key[0].as_py(),
                ids,
                assign([len(token_ids) for token_ids in ids], capacity, cost, slack),
                cost,
            )

    rows = documents.select(
        id_column, text_column, F.xxhash64(id_column, text_column)
    ).toDF("id", "text", "content")
    pool_count = math.ceil(text_bytes / pool_bytes)
    pieces = (
        rows.mapInArrow(split_documents, schema_with_id(rows, "id", _PIECE_FIELDS))
        .withColumn("lot", F.xxhash64("id", "start", "doc_tokens", "ids", "repeat"))
        .withColumn("pool", F.pmod("lot", F.lit(pool_count)).cast("int"))
    )
    placements = group_round_robin(pieces, "pool", pool_count).applyInArrow(
        pack_pool, schema_with_id(rows, "id", _PLACEMENT_FIELDS)
    )
    return placements.withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity``, piece ``lengths`` and total ``cost``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
        F.sum("cost").alias("cost"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )


def assign(
    lengths: Sequence[int], capacity: int, cost: AttentionCost, slack: float
) -> list[Placement]:
    """Assign pieces longest first, each to the lowest-cost sequence with enough remaining capacity.

    A piece that fits nowhere fills the largest gap and its remainder is requeued. Ties go to the lower index.
    """
    queue = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(queue)
    # Piece lengths never increase, so a sequence with enough capacity stays eligible until it is selected.
    eligible = [
        (0.0, sequence, capacity)
        for sequence in range(math.ceil(sum(lengths) * (1 + slack) / capacity))
    ]
    deferred: list[tuple[int, float, int]] = []
    placements = []
    while queue:
        neg_length, piece, skipped = heapq.heappop(queue)
        piece_length = -neg_length
        while deferred and (-deferred[0][0] >= piece_length or not eligible):
            neg_free_space, sequence_cost, sequence = heapq.heappop(deferred)
            heapq.heappush(eligible, (sequence_cost, sequence, -neg_free_space))
        sequence_cost, sequence, free_space = heapq.heappop(eligible)
        length = min(piece_length, free_space)
        placements.append(
            Placement(piece, skipped, length, sequence, capacity - free_space)
        )
        if length < piece_length:
            heapq.heappush(queue, (length - piece_length, piece, skipped + length))
        if length < free_space:
            heapq.heappush(
                deferred,
                (length - free_space, sequence_cost + cost.of(length), sequence),
            )
    return placements


def _split_into_pieces(
    rows: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    hash_counts: Counter,
) -> pa.RecordBatch:
    """Split each row's token ids into pieces. ``repeat`` salts a task's duplicate rows to spread them across pools."""
    salts = []
    for content_hash in rows["content"].to_pylist():
        salts.append(hash_counts[content_hash])
        hash_counts[content_hash] += 1
    token_counts = np.diff(offsets)
    row, start = chunk_rows(token_counts, capacity)
    flat_starts = offsets[row] + start
    parts = [
        ids[low:high].tobytes()
        for low, high in zip(
            flat_starts, np.minimum(flat_starts + capacity, offsets[row + 1])
        )
    ]
    columns = {
        "start": start,
        "doc_tokens": token_counts[row],
        "ids": parts,
        "repeat": np.array(salts)[row],
    }
    return pa.record_batch({"id": rows["id"].take(row), **columns})


def _build_placement_table(
    pool: pa.Table,
    pool_id: int,
    ids: list[np.ndarray],
    placements: list[Placement],
    cost: AttentionCost,
) -> pa.Table:
    placements = sorted(
        placements, key=lambda placement: (placement.sequence, placement.offset)
    )
    piece, skipped, length, sequence, offset = np.array(placements, np.int64).T
    parts = [
        ids[placement.piece][placement.skipped : placement.skipped + placement.length]
        for placement in placements
    ]
    return pa.table(
        {
            "id": pool["id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + skipped,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "sequence_id": (pool_id << _SEQUENCE_BITS) + sequence,
            "offset": offset,
            "cost": cost.of(length.astype(np.float64)),
            "ids": [part.astype(ID_TYPE).tobytes() for part in parts],
        }
    )
