"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go ku lé mo ña".split(), repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!?",
    "one",
    "Two words",
    "😀 İstanbul ΟΔΟΣ é a b\x0bc\x1cd \x00",
]

# Column names that the operators use internally or add to their output, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id row key node label lot block count score features spans notices shard slot start found stays _shard _slice a.`b"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate random text with Zipf-like frequencies, where earlier vocabulary words are more common."""
    weights = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then append a duplicate row and two rows with null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[1][1]), (None, prose(-1_000_003))]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMN_NAMES``, using its name as its value."""
    return rows.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        ],
    )


def ascii_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given ``edges`` between row indices."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
