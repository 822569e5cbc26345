"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
written to Parquet and read back by the next stage. All stages except the last preserve the document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm import queries
from ridelens.llm.decontamination import drop_contaminated
from ridelens.llm.personal_data import redact_personal_data
from ridelens.llm.simhash import drop_near_duplicates
from ridelens.llm.toxicity import drop_toxic
from ridelens.session import build_session
from ridelens.workspace import materialize, scratch_room


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are non-toxic. Each row is scored independently, and empty input produces empty output.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each SimHash group.

    Null and empty texts form a single group. Exact duplicate rows are also removed.
    """
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain an item from the benchmark table. Null and empty texts are retained."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders. Rows without PII are returned unchanged."""
    return redact_personal_data(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document pieces with token ids and positions. Null or empty text yields only the end token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, delete the intermediate tables, and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_room(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--save",
        required=True,
        help="write the packed pieces to this new Parquet folder",
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.save)
