"""A quality classifier trained on trusted documents and the unlabelled corpus, without negative examples.

Texts are read once to extract features. A model that separates trusted documents from the corpus ranks all
documents, and the fraction of good documents is estimated from the top of that ranking. Using this class prior,
a linear model minimises the non-negative risk. Samples are used only for initialisation: the prior and the risk
are aggregated over the full corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.frames import apply_text_udf
from ridelens.llm.logistic import fit_logistic
from ridelens.llm.positive_unlabelled import Loss, NonNegativeRisk, estimate_prior
from ridelens.llm.text_features import FEATURE_NAMES, text_features
from ridelens.operators.skew import salted_join

RIDGE = 1e-4

_RANKER_RIDGE = 1e-3
_SAMPLE_STEPS, _SAMPLE_TOLERANCE = 300, 1e-9
_CORPUS_STEPS, _CORPUS_TOLERANCE = 30, 1e-5
_RANK_BINS, _RANK_RANGE = 4096, 16.0
_NUM_COEFFICIENTS = len(FEATURE_NAMES) + 1


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: feature weights followed by the intercept, and the estimated fraction of good documents."""

    coefficients: tuple[float, ...]
    prior: float


def with_features(
    documents: DataFrame, text_column: str = "text", output: str = "features"
) -> DataFrame:
    """Add a feature array computed from each text, without truncation. Materialize the result before fitting.

    A square-root transform spreads out the small ratios, where good and bad text differ most. Null text is
    treated as empty.
    """

    def extract_features(texts: pa.Array) -> list[np.ndarray]:
        return list(np.sqrt(text_features(texts)).astype(np.float32))

    return documents.withColumn(
        output, apply_text_udf(extract_features, text_column, pa.list_(pa.float32()))
    )


def fit_quality(
    corpus: DataFrame,
    trusted: DataFrame,
    sample_size: int = 50_000,
    id_column: str = "doc_id",
    features_column: str = "features",
) -> QualityModel:
    """Fit a model with the ``corpus`` rows whose id is in ``trusted`` as positives and all rows as unlabelled data.

    At most ``sample_size`` trusted rows are used, and a corpus sample with the same limit initialises the model.
    Null ids are never trusted and duplicate trusted ids count once, but corpus rows are not deduplicated. If no
    rows are trusted, as with empty tables, the model scores 0.5 for every text that contains words.
    """
    df = corpus.select(id_column, features_column).toDF("id", "features")
    positives = _sample_features(
        salted_join(
            df, trusted.select(id_column).toDF("id").distinct(), ["id"], "semi"
        ),
        sample_size,
    )
    if not len(positives):
        return QualityModel((0.0,) * _NUM_COEFFICIENTS, 0.5)

    # Centre the features on the trusted mean so that the ridge term does not penalise typical good text.
    centre = np.append(positives[:, :-1].mean(axis=0), 0.0)
    positives = positives - centre
    corpus_sample = _sample_features(df, sample_size) - centre
    ranker = _fit_ranker(positives, corpus_sample)
    trusted_histogram = np.bincount(
        _rank_bins(positives @ ranker), minlength=_RANK_BINS
    )
    prior = estimate_prior(
        trusted_histogram,
        _sum_over_corpus(df, partial(_rank_histogram, centre=centre, ranker=ranker)),
    )

    def compute_corpus_loss(coefficients: np.ndarray) -> Loss:
        return Loss.mean(
            _sum_over_corpus(
                df, lambda features: Loss.sums(features - centre, coefficients)
            ),
            _NUM_COEFFICIENTS,
        )

    sample_risk = NonNegativeRisk(
        positives, partial(Loss.of, corpus_sample), prior, RIDGE
    )
    warm_start = sample_risk.minimise(ranker, _SAMPLE_STEPS, _SAMPLE_TOLERANCE)
    fitted = NonNegativeRisk(positives, compute_corpus_loss, prior, RIDGE).minimise(
        warm_start, _CORPUS_STEPS, _CORPUS_TOLERANCE
    )
    return QualityModel(
        (*fitted[:-1].tolist(), float(fitted[-1] - fitted @ centre)), prior
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    features_column: str = "features",
    output: str = "quality_score",
) -> DataFrame:
    """Add a quality score between 0 and 1 that depends only on the text's features.

    Null texts and texts without words score 0. All rows and other columns are preserved, including null ids
    and duplicate rows, and identical texts get identical scores.
    """
    features = F.col(features_column)
    *weights, intercept = model.coefficients
    margin = sum(
        (features[i] * weight for i, weight in enumerate(weights)), F.lit(intercept)
    )
    return documents.withColumn(
        output,
        F.when(F.array_max(features) > 0, 1 / (1 + F.exp(-margin))).otherwise(0.0),
    )


def _sample_features(df: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` rows by hash into a design matrix, sorted so that row order is independent of ids."""
    sample = _design_matrix(
        df.orderBy(F.xxhash64(*df.columns))
        .limit(size)
        .select("features")
        .toArrow()["features"]
    )
    return sample[np.lexsort(sample.T)]


def _fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a trusted-vs-unlabelled classifier, which ranks rows in the same order as a good-vs-bad classifier."""
    labels = np.repeat([1, 0], [len(positives), len(unlabelled)])
    row_weights = np.where(labels, 1 / len(positives), 1 / len(unlabelled))
    return fit_logistic(
        np.vstack([positives, unlabelled]), labels, row_weights, _RANKER_RIDGE
    )


def _rank_bins(margins: np.ndarray) -> np.ndarray:
    return np.clip(
        (margins / _RANK_RANGE + 0.5) * _RANK_BINS, 0, _RANK_BINS - 1
    ).astype(np.int64)


def _rank_histogram(
    features: np.ndarray, centre: np.ndarray, ranker: np.ndarray
) -> np.ndarray:
    return np.bincount(_rank_bins((features - centre) @ ranker), minlength=_RANK_BINS)


def _sum_over_corpus(
    df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``summarise`` to each batch's design matrix and sum the vectors, per partition and then via a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(
            sum(summarise(_design_matrix(batch["features"])) for batch in batches)
        )
        yield pa.record_batch(
            {"place": np.arange(len(total)), "amount": total.astype(np.float64)}
        )

    partial_sums = df.select("features").mapInArrow(
        sum_partition, "place long, amount double"
    )
    return np.array(
        [
            amount
            for _, amount in sorted(
                partial_sums.groupBy("place").sum("amount").collect()
            )
        ]
    )


def _design_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert feature arrays to a matrix with a trailing column of ones for the intercept."""
    values = (
        pa.chunked_array(features)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return np.column_stack([values, np.ones(len(values))])
