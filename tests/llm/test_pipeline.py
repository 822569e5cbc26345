"""Tests for each corpus pipeline stage on targeted test cases, and for the queries on the generated tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridelens.llm import queries, statements
from ridelens.llm.__main__ import main
from ridelens.workspace import materialize
from tests.llm.corpora import documents, sort_rows, prose, with_clashing_columns
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_toxicity import make_toxic_text, labels

BENCHMARK_ITEM = prose(9000, 30)
CLEAN_DOCS = [
    (seed, prose(seed, 400 if seed == 1 else 80)) for seed in range(300) if seed % 6
]
TOXIC_DOCS = [(seed, make_toxic_text(seed)) for seed in range(0, 300, 6)]
# The email address is synthetic.
PII_DOC = (504, f"{prose(504)} ann@example.org")
EDGE_CASE_DOCS = [(505, None), (None, prose(506)), (507, prose(507, 20_000))]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[1][1]),
    (501, f"{CLEAN_DOCS[0][1]} postscript"),
    CLEAN_DOCS[2],
    (508, ""),
]
CONTAMINATED_DOCS = [(502, f"{prose(502)} {BENCHMARK_ITEM} {prose(503)}")]


def run_duckdb_query(sql, data_dir, *table_names):
    with duckdb.connect() as conn:
        for name in table_names:
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return sort_rows(conn.sql(sql).fetchall())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            PII_DOC,
            *EDGE_CASE_DOCS,
        ],
    )
    tables = {
        "documents": with_clashing_columns(
            docs_df.withColumn("n_chars", F.length("text").cast("long"))
        ),
        "labels": labels(spark, [(seed, int(seed % 6 == 0)) for seed in range(300)]),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_affects_only_its_target_rows(spark, folder):
    docs_df = source_df = queries.read_table(spark, folder, "documents")
    expected_by_stage = [
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, PII_DOC, *CONTAMINATED_DOCS, *DUPLICATE_DOCS],
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, PII_DOC, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, PII_DOC],
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, (504, f"{prose(504)} [EMAIL]")],
    ]
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == source_df.dtypes, name
        assert sort_rows(docs_df.select("doc_id", "text")) == sort_rows(
            expected_rows
        ), name
    assert docs_df.filter(F.length("text") != F.col("n_chars")).isEmpty()
    assert sort_rows(corpus_pipeline.run(spark, folder)) == sort_rows(
        queries.pack_for_training(docs_df)
    )


def test_each_stage_handles_empty_input(spark, folder):
    empty_df = materialize(queries.read_table(spark, folder, "documents").limit(0))
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 1, 3),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifiers_generalize_to_held_out_documents(
    spark, data_root, query, label, fold, folds
):
    data_dir = str(data_root / "sf0.1")
    rows = (
        query(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for true_label in (0, 1):
        is_correct = [
            row.predicted == true_label
            for row in rows
            if row.held_out and row[label] == true_label
        ]
        assert sum(is_correct) > 0.9 * len(is_correct)


def test_digests_match_reference_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    joined_df = queries.read_table(spark, data_dir, "documents")
    for query in (
        queries.shuffled_shards,
        queries.simhash_duplicates,
        queries.personal_data_spans,
    ):
        joined_df = joined_df.join(query(spark, data_dir), "doc_id", "left")
    for row in joined_df.collect():
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        )
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )
        assert row.fingerprint == f"{reference_fingerprint(row.text):016x}"
        assert (row.base_sha256, row.n_ip) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans.count("ip:"),
        )


def test_cli_saved_output_matches_reference_sql(spark, data_root, tmp_path):
    main(
        [
            "benchmark_leaks",
            "--tables",
            str(data_root / "sf0.001"),
            "--save",
            f"{tmp_path}/leaks",
        ]
    )
    expected = run_duckdb_query(
        statements.BENCHMARK_LEAKS_SQL, data_root / "sf0.001", "documents", "benchmark"
    )
    assert sort_rows(spark.read.parquet(f"{tmp_path}/leaks")) == expected != []


def test_embedding_duplicates_match_reference_sql(spark, data_root, tmp_path):
    source_df = queries.read_table(spark, str(data_root / "sf0.001"), "embeddings")
    perturbed = F.transform(
        "embedding", lambda value: value + F.lit(0.01).cast("float")
    )
    near_duplicates_df = source_df.filter("vec_id < 50").withColumns(
        {"vec_id": F.col("vec_id") + 1000, "embedding": perturbed}
    )
    pq.write_table(
        source_df.union(near_duplicates_df).toArrow(), tmp_path / "embeddings.parquet"
    )
    expected = run_duckdb_query(
        statements.EMBEDDING_DUPLICATES_SQL, tmp_path, "embeddings"
    )
    assert sort_rows(queries.embedding_duplicates(spark, str(tmp_path))) == expected
    assert sum(not is_kept for *_, is_kept in expected) == 50
