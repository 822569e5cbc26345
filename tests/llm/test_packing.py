"""Tests that sequence packing emits every token exactly once, needs little padding and balances attention cost."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridelens.llm import tokenizing
from ridelens.llm.packing import (
    ID_TYPE,
    AttentionCost,
    Placement,
    assemble_sequences,
    assign,
    pack_documents,
)
from ridelens.llm.queries import TOKENIZER_FILE
from ridelens.llm.tokenizing import TextEncoder, WordEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
)

END, CAPACITY = 1, 128
COST = AttentionCost(quadratic=1 / 64)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_path())


@pytest.fixture(scope="module")
def plain_tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [prose(seed, int(rng.lognormvariate(2, 1))) for seed in range(300)]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(0, 20_000), "x" * 30_000]))


def token_ids_by_document(chunks):
    token_ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda row: row.start):
        assert (
            chunk.start == len(token_ids[chunk.doc_id])
            and len(chunk.ids) == chunk.length * ID_TYPE.itemsize
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    return token_ids


def sequence_lengths(chunks):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def reference_bin_assignment(lengths, capacity, slack):
    num_bins = math.ceil(sum(lengths) * (1 + slack) / capacity)
    used = [0] * num_bins
    costs = [0.0] * num_bins
    placements = []
    pending = [(-length, chunk_index, 0) for chunk_index, length in enumerate(lengths)]
    while pending:
        neg_length, chunk_index, chunk_offset = pending.pop(pending.index(min(pending)))
        feasible_bins = [i for i in range(num_bins) if used[i] - neg_length <= capacity]
        best_bin = min(
            feasible_bins or [i for i in range(num_bins) if used[i] == min(used)],
            key=costs.__getitem__,
        )
        length = min(-neg_length, capacity - used[best_bin])
        placements.append(
            Placement(chunk_index, chunk_offset, length, best_bin, used[best_bin])
        )
        used[best_bin] += length
        costs[best_bin] += COST.of(length)
        if length < -neg_length:
            pending.append((neg_length + length, chunk_index, chunk_offset + length))
    return placements


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    lengths=st.lists(st.integers(1, 16), max_size=40),
    slack=st.sampled_from([0, 0.1, 1]),
)
def test_assignment_matches_greedy_reference(lengths, slack):
    assert assign(lengths, 16, COST, slack) == reference_bin_assignment(
        lengths, 16, slack
    )


def test_assignment_balances_cost_better_than_sequential_packing():
    rng = random.Random(1)
    lengths = [min(60, 1 + int(rng.expovariate(1 / 12))) for _ in range(2000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for placement in assign(lengths, CAPACITY, COST, 0.02):
        balanced_costs[placement.sequence] += COST.of(placement.length)
    for length, end in zip(lengths, np.cumsum(lengths)):
        sequential_costs[end // CAPACITY] += COST.of(length)
    assert (
        np.std(list(balanced_costs.values()))
        < np.std(list(sequential_costs.values())) / 3
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.text(max_size=5)
        | st.sampled_from([*" \n\x1c\x85 ́Σ'", "'s", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_tokenizer, parts):
    text = "".join(parts)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain_tokenizer.encode(text, add_special_tokens=False).ids


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    texts = pa.array([prose(1), None, prose(2)])
    cached_result = encoder.encode(texts)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 0)
    assert all(map(np.array_equal, encoder.encode(texts), cached_result))


@pytest.mark.parametrize(
    ("kind", "name"),
    [(WordEncoder, TOKENIZER_FILE), (TextEncoder, "byte_bpe_50k.json")],
)
def test_chunks_reconstruct_every_document(spark, as_if_large, rows, kind, name):
    df = with_clashing_columns(documents(spark, rows))
    chunks = pack_documents(
        df, kind(tokenizer_path(name)), END, CAPACITY, pool_bytes=50_000
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for doc_id, text in rows
    }
    assert token_ids_by_document(chunks) == expected
    assert all(chunk.doc_tokens == len(expected[chunk.doc_id]) for chunk in chunks)
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= CAPACITY and sum(lengths) > 0.99 * CAPACITY * len(lengths)


def test_packing_is_independent_of_partitioning(spark, encoder, rows):
    input_dfs = documents(spark, rows), documents(spark, rows[::-1]).repartition(3)
    first, second = (
        sort_rows(pack_documents(df, encoder, END, CAPACITY, pool_bytes=50_000))
        for df in input_dfs
    )
    assert first == second


def test_duplicate_rows_and_null_ids_are_packed_without_pool_skew(spark, encoder):
    df = documents(spark, [(7, "the same")] * 600 + [(None, None)] * 2)
    chunks = pack_documents(df, encoder, END, CAPACITY, pool_bytes=1000).collect()
    assert sum(chunk.length for chunk in chunks if chunk.doc_id == 7) == 600 * 3
    assert sum(sequence_lengths(chunks)) == 600 * 3 + 2
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 200


def test_assembly_concatenates_chunks_in_order_and_pads(spark, encoder, rows):
    chunks_df = pack_documents(documents(spark, rows[:40]), encoder, END, CAPACITY)
    expected = defaultdict(list)
    for chunk in chunks_df.orderBy("offset").collect():
        expected[chunk.sequence_id] += np.frombuffer(chunk.ids, ID_TYPE).tolist()
    sequences = assemble_sequences(
        chunks_df, pad_id=70_000, capacity=CAPACITY
    ).collect()
    assert len(sequences) == len(expected)
    for sequence in sequences:
        padding = [70_000] * (CAPACITY - sum(sequence.lengths))
        assert (
            np.frombuffer(sequence.ids, ID_TYPE).tolist()
            == expected[sequence.sequence_id] + padding
        )


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(documents(spark, []), encoder, END).collect() == []
