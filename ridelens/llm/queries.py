"""Corpus queries with production parameters. Each input table is read from ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.decontamination import find_leaks
from ridelens.llm.embedding_dedup import cluster_embeddings
from ridelens.llm.language_model import score_documents
from ridelens.llm.licenses import scan_licenses
from ridelens.llm.packing import pack_documents
from ridelens.llm.personal_data import DISCOVERED_KIND, RULES, find_personal_data
from ridelens.llm.quality import fit_quality, score_quality, with_features
from ridelens.llm.sharding import shuffle_into_shards
from ridelens.llm.simhash import cluster_by_simhash
from ridelens.llm.tokenizing import WordEncoder
from ridelens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ridelens.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 8
SHUFFLE_SEED = 42
EMBEDDING_COSINE = 0.98
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables: ``documents``, ``labels``, ``benchmark`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into cost-balanced training sequences and return each chunk with a checksum of its token ids."""
    return pack_for_training(read_table(spark, folder, "documents")).drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license notice with its position and wording differences, or one null row if a document has none."""
    notices = scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", F.inline_outer("notices")
    )
    return notices.withColumn("differences", F.array_join("differences", " "))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of three folds from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"),
        train_toxicity_model(spark, folder),
        output="score",
    )
    return _select_predictions(scored, _is_held_out_from_toxicity(), TOXICITY_THRESHOLD)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count and return their positions, sizes and checksums."""
    text_bytes = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shuffle_into_shards(
        read_table(spark, folder, "documents"), SHARDS, SHUFFLE_SEED
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        # Always null: with a row-number permutation, adding a shard redistributes all rows.
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep."""
    return cluster_embeddings(
        read_table(spark, folder, "embeddings"), EMBEDDING_COSINE, within="label"
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, folder, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the rule-based spans, and all spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULES],
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, training on the corpus and the good documents in four of five folds."""
    is_held_out = _is_in_fold(0, folds=5)
    corpus = materialize(
        with_features(read_table(spark, folder, "documents")).select(
            "doc_id", "features"
        )
    )
    trusted = read_table(spark, folder, "labels").filter(
        ~is_held_out & (F.col("quality") == 1)
    )
    return _select_predictions(
        score_quality(corpus, fit_quality(corpus, trusted), output="score"),
        is_held_out,
        QUALITY_THRESHOLD,
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on four of five folds."""
    scores = score_documents(
        read_table(spark, folder, "documents"), is_training=~_is_in_fold(1, folds=5)
    )
    return scores.withColumn("is_training", ~F.col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed chunks with their token ``ids``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    encoder = WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    chunks = pack_documents(documents, encoder, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out_from_toxicity())
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def _is_held_out_from_toxicity() -> Column:
    return _is_in_fold(1, folds=3)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
