"""Tests that positive-unlabelled learning estimates the class prior and flags low quality without negative labels."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.arrays import sigmoid
from ridelens.llm.positive_unlabelled import (
    Loss,
    NonNegativeRisk,
    estimate_prior,
    total_risk,
)
from ridelens.llm.quality import fit_quality, score_quality, with_features
from ridelens.llm.text_features import FEATURE_NAMES, text_features
from ridelens.workspace import materialize
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = [
    lambda words: "### ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(sorted(words[:6] * 15)),
]


def text_of(seed):
    text = prose(seed, 40 + seed % 150)
    return CORRUPTIONS[seed // 4 % 4](text.split()) if seed % 4 == 0 else text


def test_features_are_per_document_ratios():
    features = text_features(
        pa.array(["no", "no no STOP ###\nThe end.", "", "end. a b a b"])
    )
    second_doc_counts = dict(zip(FEATURE_NAMES, features[1] * 6))
    expected = {
        "lower_case": 2,
        "capitalised": 1,
        "shouted": 1,
        "with_symbols": 1,
        "stuttered": 1,
        "line_breaks": 1,
    }
    assert {name: round(second_doc_counts[name]) for name in expected} == expected
    assert features[3, FEATURE_NAMES.index("repeated_2_grams")] == 1 / 4
    assert not features[2].any()


def test_risk_is_exact_with_true_prior_and_clamped_with_overestimated_prior():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (60, 3))
    negatives = rng.normal(-1, 1, (40, 3))
    weights = np.ones(3)
    unlabelled_loss = partial(Loss.of, np.vstack([positives, negatives]))
    positive_loss = sigmoid(-positives @ weights).mean()
    negative_loss = sigmoid(negatives @ weights).mean()
    true_prior_terms, high_prior_terms = (
        NonNegativeRisk(positives, unlabelled_loss, prior, ridge=0).parts(weights)
        for prior in (0.6, 0.9)
    )
    assert total_risk(*true_prior_terms) == pytest.approx(
        0.6 * positive_loss + 0.4 * negative_loss
    )
    assert high_prior_terms[1].value < 0 and total_risk(
        *high_prior_terms
    ) == pytest.approx(0.9 * positive_loss)


@pytest.mark.parametrize("prior", [0.6, 0.7])
def test_optimizer_converges_to_local_minimum(prior):
    rng = np.random.default_rng(1)
    means = np.repeat([1.5, -1.5], [900, 400])[:, None]
    features = np.column_stack([rng.normal(means, 1, (1300, 2)), np.ones(1300)])
    risk = NonNegativeRisk(
        features[:300], partial(Loss.of, features[300:]), prior, ridge=1e-3
    )
    best_weights = risk.minimise(np.zeros(3), max_steps=300, tolerance=1e-10)
    perturbed_risks = [
        total_risk(*risk.parts(best_weights + delta))
        for delta in rng.normal(0, 0.1, (200, 3))
    ]
    assert total_risk(*risk.parts(best_weights)) <= min(perturbed_risks) + 1e-5


def test_prior_is_estimated_from_positive_only_bins():
    positives = np.array([0, 0, 2000, 5000, 3000])
    negatives = np.array([7000, 3000, 0, 0, 0])
    assert estimate_prior(positives, 3 * positives + 7 * negatives) == pytest.approx(
        0.3
    )


@pytest.mark.parametrize("sample_rows", [150, 50_000])
def test_classifies_quality_of_held_out_documents(spark, sample_rows):
    corpus_df = materialize(
        with_features(documents(spark, with_edge_case_rows(map(text_of, range(1200)))))
    )
    trusted_df = documents(
        spark,
        [
            (seed, None)
            for seed in [None, 1, 1, *range(600)]
            if seed is None or seed % 4
        ],
    )
    model = fit_quality(
        with_clashing_columns(corpus_df), with_clashing_columns(trusted_df), sample_rows
    )
    assert model.prior == pytest.approx(0.75, abs=0.04)
    held_out_df = with_features(
        documents(spark, [(seed, text_of(seed)) for seed in range(5000, 5400)])
    )
    is_correct = [
        (row.quality_score >= 0.3) == (row.doc_id % 4 > 0)
        for row in score_quality(held_out_df, model).collect()
    ]
    assert np.mean(is_correct) > 0.98


def test_empty_training_set_gives_neutral_scores_and_preserves_edge_case_rows(
    spark, as_if_large
):
    empty_df = with_features(documents(spark, []))
    model = fit_quality(empty_df, empty_df)
    assert score_quality(empty_df, model).collect() == []
    df = with_clashing_columns(
        documents(spark, with_edge_case_rows([prose(1, 50_000), prose(2)]))
    )
    scored_df = score_quality(with_features(df), model, output="score")
    assert sort_rows(scored_df.drop("score", "features")) == sort_rows(
        df.drop("score", "features")
    )
    assert all(
        row.score == (0.5 if (row.text or "").strip() else 0)
        for row in scored_df.collect()
    )
