"""Score a corpus with an n-gram backoff automaton trained on all of its training documents.

The full automaton grows with the corpus, so it is kept distributed rather than pruned or collected. Documents are
partitioned into blocks. Each block sends the hashes of its distinct n-grams, with its local training counts, to the
shards that own them. A shard sums the counts and responds in request order. From the responses, the block builds only
the states and arcs its texts can reach, and traverses them. A block sends each n-gram once, regardless of frequency.

If every block wrote to every shard, the number of messages would grow quadratically with corpus size, so the fan-out
is bounded. Above the limit, a shard serves one band of requesters and forwards their merged requests to finer shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import (
    distinct_hashes,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)
from ridelens.llm.automaton import BackoffAutomaton, NGrams, DirichletSmoothing
from ridelens.llm.frames import group_round_robin, schema_with_id
from ridelens.llm.words import TokenizedTexts, text_batch_slices

_BEGIN, _END = mix64(np.array([1, 2], np.uint64))

# To limit collisions, n-gram keys use this many more bits than are needed to index the corpus's bytes.
_SPARE_KEY_BITS = 18
_FEWEST_KEY_BITS = 48
_DISTINCT_WORDS_PER_BATCH = 4 << 20

_RESPONSE_SCHEMA = "asker long, length long, shard long, counts binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, band long, keys binary"
_SCORE_SCHEMA = (
    "is_training boolean, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = 6 << 20,
    max_fan_out: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on the rows where ``is_training`` is true.

    Texts are ASCII-lowercased, split on ASCII whitespace and given one end token. The output columns are the id,
    ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training set size),
    ``base_score`` (unigram score with add-half smoothing) and ``score``. Other input columns are ignored.

    A task needs about 50 times ``block_bytes`` of memory. The n-grams are shuffled once for up to ``max_fan_out``
    blocks, twice for up to its square, and so on. Neither setting affects the result.

    A null or empty text consists of just the end token, and long texts are not truncated. Null ids are preserved.
    Duplicate rows each count toward training and get the same score. With no training rows, the vocabulary holds
    only the unknown word and every score is 0. Empty input produces empty output.
    """
    if order < 1 or max_fan_out < 2:
        raise ValueError("The order must be at least 1 and the fan-out at least 2.")
    rows = documents.select(
        id_column, text_column, F.coalesce(is_training, F.lit(False))
    )
    rows = rows.toDF("id", "text", "is_training")
    text_bytes, train_tokens, vocab_size = _corpus_totals(rows)
    blocks = max(
        math.ceil(text_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    key_bits = min(64, max(_FEWEST_KEY_BITS, text_bytes.bit_length() + _SPARE_KEY_BITS))
    fan_out = math.ceil(
        blocks ** (1 / max(1, math.ceil(math.log(blocks, max_fan_out))))
    )
    exchange = _NGramCountExchange(
        order, key_bits, fan_out, train_tokens + 0.5 * (vocab_size + 1), smoothing
    )

    # Salt the hash with the input partition id so that even identical rows are spread across blocks.
    block_id = F.pmod(F.xxhash64("id", "text", F.spark_partition_id()), F.lit(blocks))
    grouped_rows = group_round_robin(
        rows.withColumn("block", block_id.cast("int")), "block", blocks
    )
    responses = _serve_count_requests(
        grouped_rows.applyInArrow(lambda texts: exchange.ask(texts), _REQUEST_SCHEMA),
        exchange,
        fan_out,
        blocks,
    )
    cogrouped = grouped_rows.cogroup(
        group_round_robin(
            responses.withColumn("asker", F.col("asker").cast("int")), "asker", blocks
        )
    )
    scores = cogrouped.applyInArrow(
        lambda texts, counts: exchange.score(texts, counts),
        schema_with_id(rows, "id", _SCORE_SCHEMA),
    )
    train_tokens_col = F.lit(train_tokens).cast("long").alias("train_tokens")
    scores = scores.select(
        "id",
        "is_training",
        "n_tokens",
        "n_known",
        train_tokens_col,
        "base_score",
        "score",
    )
    return scores.withColumnRenamed("id", id_column)


def _serve_count_requests(
    requests: DataFrame, exchange: _NGramCountExchange, shards: int, blocks: int
) -> DataFrame:
    """Return global counts for the requests, recursing to finer ``shards`` until each one covers all ``blocks``."""
    grouped_requests = requests.groupBy("length", "shard", "band")
    if shards >= blocks:
        return grouped_requests.applyInArrow(
            lambda group: exchange.answer(group), _RESPONSE_SCHEMA
        )
    child_shards = shards * exchange.fan_out
    forwarded = grouped_requests.applyInArrow(
        lambda group: exchange.pass_on(group, child_shards), _REQUEST_SCHEMA
    )
    parent_shard = F.expr(f"shard div {exchange.fan_out}")
    child_responses = _serve_count_requests(
        forwarded, exchange, child_shards, blocks
    ).withColumn("origin", parent_shard)
    cogrouped = grouped_requests.cogroup(
        child_responses.groupBy("length", "origin", "asker")
    )
    return cogrouped.applyInArrow(
        lambda group, responses: exchange.answer(group, responses), _RESPONSE_SCHEMA
    )


class _TextBlock:
    """A block's texts as one ``stream`` of symbols, delimited by begin and end tokens, along with their n-grams."""

    def __init__(self, rows: pa.Table, order: int, key_bits: int) -> None:
        hashes, self.offsets = _token_hashes(rows["text"].combine_chunks())
        is_training = np.repeat(rows["is_training"].to_numpy(), np.diff(self.offsets))
        words, self.stream = distinct_hashes(hashes)
        empty_context = np.zeros(len(words), np.int32)
        #: For each order, the sorted keys of the distinct n-grams, their components and their counts in this block.
        self.keys = [words]
        self.orders = [NGrams(np.arange(len(words)), empty_context, empty_context)]
        self.counts = [np.bincount(self.stream[is_training], minlength=len(words))]
        ngram_by_start = self.stream.copy()
        for length in range(2, order + 1):
            starts = concat_ranges(
                self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
            )
            # Derive each key from its prefix's key, so a state has one arc per word even if keys collide.
            ngram_hashes = combine_hashes(
                self.keys[-1][ngram_by_start[starts]], hashes[starts + length - 1]
            )
            keys, ngram_ids = distinct_hashes(
                ngram_hashes >> (64 - key_bits) << (64 - key_bits)
            )
            start = np.empty(len(keys), np.int32)
            start[ngram_ids] = starts
            self.keys.append(keys)
            self.orders.append(
                NGrams(
                    self.stream[start + length - 1],
                    ngram_by_start[start],
                    ngram_by_start[start + 1],
                )
            )
            self.counts.append(
                np.bincount(ngram_ids[is_training[starts]], minlength=len(keys))
            )
            ngram_by_start[starts] = ngram_ids

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-symbol values by text, excluding the begin token because it is not predicted."""
        predicted = np.delete(values, self.offsets[:-1])
        return row_sums(predicted, self.offsets - np.arange(len(self.offsets)))


@dataclass(frozen=True)
class _NGramCountExchange:
    """Executor-side steps of the count exchange. Each shard owns one key range for one n-gram length."""

    order: int
    key_bits: int
    fan_out: int
    word_mass: float
    smoothing: DirichletSmoothing

    def ask(self, rows: pa.Table) -> pa.Table:
        """Build a block's count requests, one for each shard that owns any of its n-grams."""
        block = _TextBlock(rows, self.order, self.key_bits)
        asker = rows["block"][0].as_py()
        requests = []
        for length, (keys, counts) in enumerate(zip(block.keys, block.counts), start=1):
            requests += self._parcels(asker, length, keys, counts, self.fan_out)
        return pa.Table.from_pylist(requests)

    def pass_on(self, requests: pa.Table, shards: int) -> pa.Table:
        """Merge a band's requests to one shard and forward them to the finer ``shards``, with the band as requester."""
        keys, counts, _ = _merge_requests(requests)
        band, length = (requests[name][0].as_py() for name in ("band", "length"))
        return pa.Table.from_pylist(
            list(self._parcels(band, length, keys, counts, shards))
        )

    def answer(
        self, requests: pa.Table, child_responses: pa.Table | None = None
    ) -> pa.Table:
        """Build a shard's responses by replacing each request's local counts with the global counts."""
        _, counts, request_indices = _merge_requests(requests)
        totals = (
            counts if child_responses is None else _counts_in_key_order(child_responses)
        )
        payloads = [_compress_uint64(totals[indices]) for indices in request_indices]
        return requests.select(["asker", "length", "shard"]).append_column(
            "counts", [payloads]
        )

    def score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block's texts with the partial automaton built from its count responses."""
        block = _TextBlock(rows, self.order, self.key_bits)
        counts = np.split(
            _counts_in_key_order(responses),
            lengths_to_offsets([len(keys) for keys in block.keys])[1:-1],
        )
        automaton = BackoffAutomaton.build(
            block.orders, counts, self.word_mass, self.smoothing
        )
        return pa.table(
            {
                "id": rows["id"],
                "is_training": rows["is_training"],
                "n_tokens": np.diff(block.offsets) - 1,
                "n_known": block.text_sums((counts[0] > 0)[block.stream]).astype(
                    np.int64
                ),
                "base_score": block.text_sums(
                    np.log10((counts[0] + 0.5) / self.word_mass)[block.stream]
                ),
                "score": block.text_sums(automaton.traverse(block.stream)),
            }
        )

    def _parcels(
        self, asker: int, length: int, keys: np.ndarray, counts: np.ndarray, shards: int
    ) -> Iterator[dict]:
        shard_ids, starts = np.unique((keys >> 32) * shards >> 32, return_index=True)
        for shard, shard_keys, shard_counts in zip(
            shard_ids.tolist(), np.split(keys, starts[1:]), np.split(counts, starts[1:])
        ):
            header = {
                "asker": asker,
                "band": asker // self.fan_out,
                "length": length,
                "shard": shard,
            }
            yield header | {
                "keys": _compress_uint64(np.diff(shard_keys, prepend=np.uint64(0))),
                "counts": _compress_uint64(shard_counts),
            }


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(_decompress_uint64(payload))
        for payload in requests["keys"].to_pylist()
    ]
    keys, indices = distinct_hashes(np.concatenate(request_keys))
    counts = np.bincount(
        indices,
        np.concatenate(
            [_decompress_uint64(payload) for payload in requests["counts"].to_pylist()]
        ),
    )
    return (
        keys,
        counts,
        np.split(
            indices,
            lengths_to_offsets([len(key_array) for key_array in request_keys])[1:-1],
        ),
    )


def _counts_in_key_order(responses: pa.Table) -> np.ndarray:
    payloads = responses.sort_by([("length", "ascending"), ("shard", "ascending")])[
        "counts"
    ].to_pylist()
    return np.concatenate([_decompress_uint64(payload) for payload in payloads]).astype(
        np.int64
    )


def _corpus_totals(rows: DataFrame) -> tuple[int, int, int]:
    """Return the corpus size in bytes, and the total and distinct token counts of the training texts."""
    per_task = rows.select("text", "is_training").mapInArrow(
        _task_totals, "bytes long, tokens long, word long"
    )
    totals = per_task.groupBy("word").agg(
        F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens")
    )
    return tuple(
        total or 0
        for total in totals.agg(
            F.sum("bytes"), F.sum("tokens"), F.count("word")
        ).first()
    )


def _task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of a task's distinct training tokens, then one row with its byte and token totals."""

    def build_vocab_batch(words: list[np.ndarray]) -> pa.RecordBatch:
        sorted_hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *words]))
        distinct = np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        ).view(np.int64)
        nulls = pa.nulls(len(distinct), pa.int64())
        return pa.record_batch({"bytes": nulls, "tokens": nulls, "word": distinct})

    text_bytes, token_count, buffer = 0, 0, []
    for batch in batches:
        text_bytes += (
            pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        ) + batch.num_rows
        training_texts = batch["text"].filter(batch["is_training"])
        for batch_slice in text_batch_slices(training_texts):
            hashes, offsets = _token_hashes(training_texts[batch_slice])
            buffer.append(np.delete(hashes, offsets[:-1]))
            token_count += len(buffer[-1])
            if sum(map(len, buffer)) > _DISTINCT_WORDS_PER_BATCH:
                yield build_vocab_batch(buffer)
                buffer = []
    yield build_vocab_batch(buffer)
    yield pa.record_batch(
        {
            "bytes": [text_bytes],
            "tokens": [token_count],
            "word": pa.nulls(1, pa.int64()),
        }
    )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, including begin and end tokens, and each text's offset into them."""
    hashes, lengths = [], []
    for batch_slice in text_batch_slices(texts):
        words = TokenizedTexts.split(pc.ascii_lower(texts[batch_slice]))
        boundaries = np.repeat(words.offsets, 2)[1:-1]
        hashes.append(
            np.insert(
                words.hashes(), boundaries, np.tile([_BEGIN, _END], len(words.counts))
            )
        )
        lengths.append(words.counts + 2)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(lengths))


def _compress_uint64(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers with one Zstandard block per byte plane, so unused bits compress away."""
    stream = zstandard.ZstdCompressor(1).compressobj(8 * len(numbers))
    byte_planes = np.ascontiguousarray(numbers.astype("<u8").view("8u1").T)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join(blocks) + stream.flush()


def _decompress_uint64(payload: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
