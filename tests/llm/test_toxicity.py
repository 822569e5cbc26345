"""Per-class language models are valid distributions, and their likelihood ratio detects toxicity in unseen documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm.examples import SampleLimits, sample_labelled_texts
from ridelens.llm.toxicity import (
    DISCOUNT,
    ClassModels,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ridelens.workspace import scratch_room
from tests.llm.corpora import (
    VOCABULARY,
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

# Made-up insults.
INSULTS = ["blarg", "snorf", "Grubwit"]


def make_toxic_text(seed, num_words=80):
    rng = random.Random(seed)
    clean_words = prose(seed, num_words).split()
    return " ".join(
        rng.choice(INSULTS) + "!" if i % 25 == 7 else word
        for i, word in enumerate(clean_words)
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = with_edge_case_rows(
        make_toxic_text(seed) if seed % 8 == 0 else prose(seed) for seed in range(400)
    )
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (400, 1),
        (401, None),
        (None, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(documents(spark, rows)),
        with_clashing_columns(labels(spark, label_rows)),
    )


def test_conditional_probabilities_sum_to_one_per_class(model):
    words = np.append(model.classes.words.to_numpy(), np.uint64(12345))
    for prev_word in words[::20].tolist() + [12345]:
        totals = model.classes.probabilities(
            np.full(len(words), prev_word, np.uint64), words
        ).sum(axis=0)
        assert totals == pytest.approx([1, 1])


def test_class_models_equal_pooled_kneser_ney_without_markers():
    # Three words without a common stem.
    a, b, c = (n << 60 for n in (1, 2, 3))
    counts = {"ordinary": [2, 1, 3, 1], "toxic": [2, 1, 3, 1]}
    bigrams = pa.table({"before": [a, a, b, c], "word": [b, c, c, a], **counts})
    backoff_mass = [2 * DISCOUNT, DISCOUNT, DISCOUNT]
    words = pa.table(
        {
            "word": [a, b, c],
            "ordinary": [1, 1, 2],
            "toxic": [1, 1, 2],
            "freed": backoff_mass,
        }
    )
    models, (prev_word, word) = ClassModels.estimate(words, bigrams), np.array(
        [[a], [c]], np.uint64
    )
    word_probability = (4 - DISCOUNT + DISCOUNT * 3 / 4) / 8
    expected = (2 - DISCOUNT) / 6 + 2 * DISCOUNT / 6 * word_probability
    assert models.probabilities(prev_word, word)[0] == pytest.approx(
        [expected, expected]
    )


def test_classifies_unseen_documents_of_any_length(spark, as_if_large, model):
    lengths = [30, 80, 500] * 30 + [40_000]
    clean = [
        (seed, prose(seed, num_words))
        for seed, num_words in enumerate(lengths, start=1000)
    ]
    toxic = [
        (seed, make_toxic_text(seed, num_words))
        for seed, num_words in enumerate(lengths, start=2000)
    ]
    assert sort_rows(
        drop_toxic(documents(spark, clean + toxic), model, 0.7)
    ) == sort_rows(clean)


def test_stem_backoff_flags_unseen_inflections_but_not_known_benign_words(spark):
    def make_inflected_text(seed):
        return " ".join(
            f"{prose(3 * seed + part, 25)} zorg{VOCABULARY[(seed + part) % 512]}"
            for part in range(3)
        )

    rows = [
        (n, make_inflected_text(n) if n % 8 == 0 else f"{prose(n)} zorgonia")
        for n in range(400)
    ]
    fitted_model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 8 == 0)) for n in range(400)]),
    )
    endings = [
        "zorgest zorging zorged",
        "zorgonia zorgonia zorgonia",
        "quopest quoping quoped",
    ]
    scores = fitted_model.scores(
        pa.array([f"{prose(5000, 60)} {ending}" for ending in endings])
    )
    assert (scores > 0.7).tolist() == [True, False, False]


def test_edge_case_rows_are_preserved_and_texts_without_words_score_zero(spark, model):
    rows = with_edge_case_rows([make_toxic_text(1), prose(2)])
    df = with_clashing_columns(documents(spark, rows))
    scored_df = score_toxicity(df, model, output="score")
    assert sort_rows(scored_df.drop("score")) == sort_rows(df.drop("score"))
    scores = {(row.text, row.score) for row in scored_df.collect()}
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {(None, 0), ("", 0), ("!?", 0)} <= scores
    assert drop_toxic(df, model, 0.7).columns == df.columns


@pytest.mark.parametrize("rows", [[], [(1, "only one class")]])
def test_score_is_neutral_when_training_data_lacks_a_class(spark, rows):
    neutral_model = fit_toxicity(documents(spark, rows), labels(spark, [(1, 0)]))
    assert (
        score_toxicity(documents(spark, [(2, "one blarg")]), neutral_model)
        .first()
        .toxicity
        == 0.5
    )
    assert score_toxicity(documents(spark, []), neutral_model).collect() == []


@pytest.mark.parametrize(
    ("bound", "expected"), [(SampleLimits(5, 10**6), 5), (SampleLimits(100, 70), 7)]
)
def test_sampling_respects_per_class_limits(spark, bound, expected):
    texts_df = spark.range(60).select(
        "id", F.lpad(F.col("id").cast("string"), 10, "x").alias("text")
    )
    labels_df = spark.range(-1000, 1000).select(
        "id", F.pmod("id", F.lit(2)).alias("label")
    )
    with scratch_room(spark) as scratch:
        sample_df = sample_labelled_texts(texts_df, labels_df, (0, 1), bound, scratch)
        assert sort_rows(sample_df.groupBy("label").count()) == [
            (0, expected),
            (1, expected),
        ]
