"""Toxicity as the likelihood ratio of two Kneser-Ney bigram models, one of toxic and one of ordinary text.

Most of a toxic text is ordinary, so two independent models would differ mainly by noise and by topic. Here
both start from the same pooled counts, and each takes its share of every expression. An expression keeps a
share of its own as far as the evidence says that it marks abuse. A rare one backs off: a bigram to its last word,
a word to its stems, so that unseen inflections of an insult are known, and a stem to even shares.

Every count is a continuation count: the number of distinct words seen before the expression, or with the stem. So
near copies and boilerplate count once. The log-likelihood ratio per word is mapped to a score on held-out examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.arrays import combine_hashes, row_sums, sigmoid
from ridelens.llm.examples import SampleLimits, sample_labelled_texts
from ridelens.llm.frames import broadcast_value, apply_text_udf, unused_column_name
from ridelens.llm.logistic import fit_logistic
from ridelens.llm.words import TokenizedTexts, string_hashes, text_batch_slices
from ridelens.workspace import scratch_room

ORDINARY, TOXIC = 0, 1

#: Taken from a bigram's count. A bigram that was seen once gives up all of it and is not stored.
DISCOUNT = 0.75

#: How many times more often an expression occurs in toxic text through topic or language, or as a mark of abuse.
INCIDENTAL_RATIO, MARKER_RATIO = 2.0, 50.0
#: The share of all expressions that are expected to mark abuse.
MARKER_PRIOR = 1e-3

#: One in so many examples is held out to calibrate the score.
CALIBRATION_FOLDS = 4

# A stem is so many leading letters. Their hash fills these bits of a word's key, so a key tells its stems.
_STEM_MASKS = {4: np.uint64(0xFFFFFF00_00000000), 5: np.uint64(0xFFFFFFFF_00000000)}
_START_OF_TEXT_HASH = np.uint64(0)


@dataclass(frozen=True)
class ClassModels:
    """Both interpolated models. Each table has a column per class, and a last row for what is unknown."""

    #: The keys of the words, and of the stems that several words have. A stem stands for its unseen words.
    words: pd.Index
    word_probabilities: np.ndarray
    #: By the previous word, the weight of ``word_probabilities``.
    backoff_weights: np.ndarray
    bigrams: pd.Index
    bigram_probabilities: np.ndarray

    @classmethod
    def estimate(cls, words: pa.Table, bigrams: pa.Table) -> ClassModels:
        """From continuation counts in the columns ``ordinary`` and ``toxic``.

        ``words`` has a row for every ``word``, with the mass that discounting has ``freed`` among its followers.
        ``bigrams`` has one for every ``before`` and ``word`` that were seen together more than once.
        """
        # A fixed order makes the sums, and so the scores, the same to the last bit in every run.
        bigrams = bigrams.sort_by([("before", "ascending"), ("word", "ascending")])
        index = pd.Index(_with_shared_stems(_to_uint64_array(words["word"])))
        seen = index.get_indexer(_to_uint64_array(words["word"]))
        word_counts = np.zeros((len(index) + 1, 2))
        freed = np.zeros((len(index) + 1, 1))
        word_counts[seen], freed[seen, 0] = (
            _class_count_matrix(words),
            words["freed"].to_numpy(),
        )

        pooled_words = word_counts.sum(axis=1, keepdims=True)
        stem_shares = np.vstack(
            [_stem_shares(index.to_numpy(), word_counts[:-1] > 0), np.ones(2)]
        )
        word_shares = _class_shares(
            word_counts, word_counts.sum(axis=0), fallback=stem_shares
        )
        spread = DISCOUNT * max(np.count_nonzero(pooled_words), 1) / len(word_counts)
        word_masses = (
            np.maximum(pooled_words - DISCOUNT, 0) * word_shares + spread * stem_shares
        )

        before = _to_uint64_array(bigrams["before"])
        word = _to_uint64_array(bigrams["word"])
        counts = _class_count_matrix(bigrams)
        context = index.get_indexer(before)
        shares = _class_shares(
            counts,
            word_counts.sum(axis=0),
            fallback=word_shares[index.get_indexer(word)],
        )
        masses = (counts.sum(axis=1, keepdims=True) - DISCOUNT) * shares
        freed[freed == 0] = 1
        totals = (
            np.column_stack(
                [np.bincount(context, each, len(freed)) for each in masses.T]
            )
            + freed
        )
        direct = np.vstack([masses / totals[context], np.zeros(2)])
        pairs = pd.Index(combine_hashes(before, word))
        return cls(
            index, word_masses / word_masses.sum(axis=0), freed / totals, pairs, direct
        )

    def probabilities(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The probability in each class of a ``word`` after the one ``before`` it."""
        direct = self.bigram_probabilities[
            self.bigrams.get_indexer(combine_hashes(before, word))
        ]
        weights = self.backoff_weights[self.words.get_indexer(before)]
        entries = self.words.get_indexer(word)
        for mask in reversed(_STEM_MASKS.values()):
            entries[entries < 0] = self.words.get_indexer(word[entries < 0] & mask)
        return direct + weights * self.word_probabilities[entries]

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Each text's toxic less its ordinary log-likelihood, per word; NaN if it has no words."""
        words = TokenizedTexts.plain(texts)
        keys = _word_keys(words)
        each = self.probabilities(_previous_word_hashes(keys, words), keys)
        totals = row_sums(np.log(each[:, TOXIC] / each[:, ORDINARY]), words.offsets)
        return totals / np.where(words.counts > 0, words.counts, np.nan)


@dataclass(frozen=True)
class ToxicityModel:
    """The class models, and the line that turns their ratio per word into log-odds for equally likely classes."""

    classes: ClassModels
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The scores of an array of texts."""
        ratios = self.classes.log_ratios(texts)
        return np.where(
            np.isnan(ratios),
            0.0,
            sigmoid(self.slope * np.nan_to_num(ratios) + self.intercept),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 or 0. ``bound`` limits them, and with them the model's size.

    Null ids, labels and texts teach nothing, and repeated rows count once. Unless there are examples of both
    classes, as with empty tables, every text that has words gets the score 0.5.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    marks = labels.select(id_column, label_column).toDF("id", "label")
    with scratch_room(documents.sparkSession) as room:
        sample = sample_labelled_texts(texts, marks, (ORDINARY, TOXIC), bound, room)
        sample = sample.select(
            "text",
            "label",
            (F.pmod("lot", F.lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
        )
        counts = room.keep(_continuation_counts(sample))
        trial = broadcast_value(
            documents.sparkSession, _build_class_models(counts, "trial")
        )
        ratio = apply_text_udf(
            lambda batch: trial().log_ratios(batch), "text", pa.float64()
        )
        held_out = (
            sample.where("held_out")
            .select(ratio.alias("ratio"), "label")
            .dropna()
            .toArrow()
        )
        classes = _build_class_models(counts, "all")
    held_out = held_out.sort_by([("ratio", "ascending"), ("label", "ascending")])
    calibration = _calibrate(held_out["ratio"].to_numpy(), held_out["label"].to_numpy())
    return ToxicityModel(classes, *calibration)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a score from 0 to 1 that depends on the whole text, however long, and on nothing else.

    A text that is null or has no words scores 0. All rows and other columns pass through, null ids and
    repeated rows included, and equal texts tie exactly.
    """
    own_model = broadcast_value(documents.sparkSession, model)
    return documents.withColumn(
        output,
        apply_text_udf(
            lambda batch: own_model().scores(batch), text_column, pa.float64()
        ),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """The rows, with all their columns, to which :func:`score_toxicity` gives less than ``threshold``."""
    score = unused_column_name(documents)
    return (
        score_toxicity(documents, model, text_column, score)
        .where(F.col(score) < threshold)
        .drop(score)
    )


def _continuation_counts(sample: DataFrame) -> DataFrame:
    """Per bigram and class, the distinct words before it in ``all`` examples, and in those of the ``trial`` model."""
    trigrams = sample.mapInArrow(
        _extract_trigrams,
        "first long, before long, word long, label int, held_out boolean",
    )
    distinct = trigrams.groupBy("first", "before", "word", "label").agg(
        F.bool_and("held_out").alias("held_out")
    )
    counts = [
        F.count_if(is_included & (F.col("label") == label))
        .cast("int")
        .alias(f"{name}{label}")
        for name, is_included in {
            "all": F.lit(True),
            "trial": ~F.col("held_out"),
        }.items()
        for label in (ORDINARY, TOXIC)
    ]
    return distinct.groupBy("before", "word").agg(*counts)


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_batch_slices(batch["text"]):
            words = TokenizedTexts.plain(batch["text"][run])
            word = _word_keys(words)
            before = _previous_word_hashes(word, words)
            hashes = {
                "first": _previous_word_hashes(before, words),
                "before": before,
                "word": word,
            }
            marks = {
                name: np.repeat(batch[name][run], words.counts)
                for name in ("label", "held_out")
            }
            yield pa.record_batch(
                {name: each.view(np.int64) for name, each in hashes.items()} | marks
            )


def _build_class_models(counts: DataFrame, name: str) -> ClassModels:
    """Most bigrams were seen once. They count only toward their words, so they are summed up and never collected."""
    pooled = F.col("ordinary") + F.col("toxic")
    bigrams = counts.select("before", "word", f"{name}{ORDINARY}", f"{name}{TOXIC}")
    bigrams = bigrams.toDF("before", "word", "ordinary", "toxic").where(pooled > 0)
    as_last = bigrams.select("word", F.sign("ordinary"), F.sign("toxic"), F.lit(0.0))
    as_first = bigrams.select(
        "before", F.lit(0.0), F.lit(0.0), F.when(pooled > 1, DISCOUNT).otherwise(1.0)
    )
    columns = ["ordinary", "toxic", "freed"]
    words = (
        as_last.union(as_first)
        .toDF("word", *columns)
        .groupBy("word")
        .sum(*columns)
        .toDF("word", *columns)
    )
    return ClassModels.estimate(words.toArrow(), bigrams.where(pooled > 1).toArrow())


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    keys = string_hashes(words.vocabulary)
    for letters, mask in reversed(_STEM_MASKS.items()):
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, letters
        ).dictionary_encode()
        keys = (
            string_hashes(stems.dictionary)[stems.indices.to_numpy()] & mask
            | keys & ~mask
        )
    return keys[words.codes]


def _with_shared_stems(keys: np.ndarray) -> np.ndarray:
    counted = (
        np.unique(keys & mask, return_counts=True) for mask in _STEM_MASKS.values()
    )
    return np.unique(
        np.concatenate([keys, *(stems[words > 1] for stems, words in counted)])
    )


def _stem_shares(keys: np.ndarray, is_seen: np.ndarray) -> np.ndarray:
    """The class shares of each key's longest stem, from the distinct words that each class has with it."""
    shares = np.ones(is_seen.shape)
    for mask in _STEM_MASKS.values():
        _, stem = np.unique(keys & mask, return_inverse=True)
        counts = np.column_stack([np.bincount(stem, each)[stem] for each in is_seen.T])
        shares = _class_shares(counts, is_seen.sum(axis=0), fallback=shares)
    return shares


def _class_shares(
    counts: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Each expression's rate in classes of these ``sizes`` over its pooled rate, as far as it is a marker.

    Otherwise it takes over the ``fallback``, except as far as its own counts show it to be harmless.
    """
    if not sizes.all():
        return np.broadcast_to(fallback, counts.shape)
    marker, incidental = (
        sizes * [1, ratio] / (sizes @ [1, ratio])
        for ratio in (MARKER_RATIO, INCIDENTAL_RATIO)
    )
    evidence = (counts @ np.log(marker / incidental))[:, None]
    belief = sigmoid(math.log(MARKER_PRIOR) + evidence)
    even = sizes / sizes.sum()
    own = (counts + even) / (counts.sum(axis=1, keepdims=True) + 1) / even
    inherited = 1 + (fallback - 1) * np.exp(np.minimum(evidence, 0))
    return belief * own + (1 - belief) * inherited


def _calibrate(ratios: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling with both classes weighted equally. Without held-out examples of both, the ratio is the odds."""
    sizes = np.bincount(labels, minlength=2)
    if (
        not sizes.all()
        or (gap := ratios[labels == TOXIC].mean() - ratios[labels == ORDINARY].mean())
        <= 0
    ):
        return 1.0, 0.0
    centre = ratios.mean()
    features = np.column_stack([(ratios - centre) / gap, np.ones(len(ratios))])
    slope, intercept = fit_logistic(
        features, labels, len(labels) / 2 / sizes[labels], ridge=0.01
    )
    return float(slope / gap), float(intercept - slope * centre / gap)


def _previous_word_hashes(hashes: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    shifted = np.roll(hashes, 1)
    shifted[words.offsets[:-1][words.counts > 0]] = _START_OF_TEXT_HASH
    return shifted


def _to_uint64_array(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _class_count_matrix(counts: pa.Table) -> np.ndarray:
    return np.column_stack([counts["ordinary"].to_numpy(), counts["toxic"].to_numpy()])
