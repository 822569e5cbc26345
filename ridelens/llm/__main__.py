"""Run a corpus query: ``python -m ridelens.llm QUERY --tables FOLDER [--save FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ridelens.llm import queries
from ridelens.session import build_session

QUERIES = (
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.license_notices,
    queries.toxicity_scores,
    queries.shuffled_shards,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.language_model_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and show its first rows, or save the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="ridelens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--tables", required=True, help="the folder that holds <table>.parquet"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
    options = parser.parse_args(argv)
    result = options.query(build_session(), options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
