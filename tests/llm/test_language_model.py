"""Tests that the distributed n-gram automaton matches the smoothing formula regardless of corpus partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens.llm import language_model
from ridelens.llm.automaton import DirichletSmoothing
from ridelens.llm.language_model import score_documents
from tests.compare import assert_rows
from tests.llm.corpora import (
    ascii_words,
    documents,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

BEGIN, END = " begin", " end"
SMOOTHING = DirichletSmoothing()


class ReferenceLanguageModel:
    """In-memory n-gram model that evaluates the recursive smoothing formula directly from counts."""

    def __init__(self, texts, order):
        self.order = order
        sequences = [[BEGIN, *ascii_words(text), END] for text in texts]
        self.counts = Counter(
            tuple(tokens[start : start + length])
            for tokens in sequences
            for length in range(1, order + 1)
            for start in range(len(tokens) - length + 1)
        )
        self.words = {word for tokens in sequences for word in tokens[1:]}
        self.size = sum(len(tokens) - 1 for tokens in sequences)

    def probability(self, history, word):
        if not history:
            return (self.counts[word,] + 0.5) / (
                self.size + 0.5 * (len(self.words) + 1)
            )
        history_count = self.counts[history]
        strength = SMOOTHING.scale * max(history_count, 1) ** SMOOTHING.growth
        return (
            self.counts[*history, word] + strength * self.probability(history[1:], word)
        ) / (history_count + strength)

    def describe(self, text):
        tokens = (BEGIN, *ascii_words(text), END)
        ngrams = [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]
        base_score = sum(math.log10(self.probability((), word)) for _, word in ngrams)
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            self.size,
            base_score,
            score,
        )


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a c", "b a", ""], order=3)
    for history in [(), (BEGIN,), ("a",), ("b", "a"), ("unseen", "a"), ("a", "unseen")]:
        assert sum(
            model.probability(history, word) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 10**6, 64), (2, 10**6, 2), (3, 8000, 64), (3, 8000, 3), (5, 10**6, 64)],
)
def test_scores_match_reference_model(spark, as_if_large, order, block_bytes, fan_out):
    texts = [f"{prose(seed, seed)} {prose(seed % 7, 9).upper()}" for seed in range(100)]
    rows = with_edge_case_rows([*texts, prose(1, 12_000), "a a a a a a a", "a a"])
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4], order
    )
    df = with_clashing_columns(documents(spark, rows))
    scores_df = score_documents(
        df, F.col("doc_id") % 4 > 0, order, block_bytes=block_bytes, max_fan_out=fan_out
    )
    assert_rows(
        scores_df,
        [
            (doc_id, bool(doc_id is not None and doc_id % 4), *model.describe(text))
            for doc_id, text in rows
        ],
    )


def test_fluent_text_scores_higher_than_reversed_text(spark):
    phrases = [prose(seed, 6) for seed in range(30)]
    training_rows = [
        (seed, " ".join(phrases[seed * step % 30] for step in (1, 7, 11)))
        for seed in range(200)
    ]
    fluent_text = " ".join(phrases[3:9])
    rows = [
        *training_rows,
        (-1, fluent_text),
        (-2, " ".join(reversed(fluent_text.split()))),
    ]
    reversed_row, fluent_row = (
        score_documents(documents(spark, rows), F.col("doc_id") >= 0)
        .orderBy("doc_id")
        .take(2)
    )
    assert fluent_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        fluent_row.score > fluent_row.base_score + 20
        and reversed_row.score < reversed_row.base_score
    )


def test_key_collisions_still_produce_valid_log_probabilities(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FEWEST_KEY_BITS", 12)
    monkeypatch.setattr(language_model, "_SPARE_KEY_BITS", -64)
    df = documents(spark, [(seed, prose(seed, 100)) for seed in range(100)])
    scores = score_documents(df, F.col("doc_id") < 30).collect()
    assert len(scores) == 100 and all(-math.inf < row.score < 0 for row in scores)


def test_text_shuffle_exchange_is_reused(spark, tmp_path):
    documents(spark, [(1, "a b"), (2, "b c")]).write.parquet(
        str(tmp_path / "documents")
    )
    scores_df = score_documents(
        spark.read.parquet(str(tmp_path / "documents")), F.col("doc_id") > 1
    )
    scores_df.collect()
    assert "ReusedExchange" in scores_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_training_set_and_empty_input(spark):
    assert_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(False)),
        [(1, False, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
