"""Tests that the containment search matches a brute-force comparison of all benchmark items and documents."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest

from ridelens.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [
    (item_id, prose(1000 + item_id, length))
    for item_id, length in enumerate([5, 9, 14, 21, 36, 37, 70, 150, 600])
]
EDGE_CASE_ITEMS = [
    (20, "Straße nach Süden"),
    (21, None),
    (22, ""),
    (23, "?"),
    (None, prose(2000, 30)),
    BENCHMARK_ITEMS[3],
]


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def shingle_set(text, width):
    words = re.findall(
        r"(?:[^\W_]|[̀-ͯ])+", unicodedata.normalize("NFKD", text or "").casefold()
    )
    width = width or min(len(words), 5)
    return {
        tuple(words[start : start + width])
        for start in range(len(words) - width + 1)
        if width
    }


def brute_force_leaks(rows, items):
    for item_id, item_text in set(items):
        item_shingles = shingle_set(item_text, None)
        for doc_id, text in rows if item_shingles else []:
            overlap = len(item_shingles & shingle_set(text, len(min(item_shingles))))
            if overlap / len(item_shingles) >= 0.8:
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                )


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(0), []
    for _, item_text in [*BENCHMARK_ITEMS, EDGE_CASE_ITEMS[0], EDGE_CASE_ITEMS[4]]:
        words = item_text.split()
        middle = len(words) // 2
        passages = [
            item_text,
            "!! ".join(words).upper(),
            " ".join([*words[:middle], "changed", *words[middle + 1 :]]),
            " ".join([*words[:middle], prose(7, 300), *words[middle:]]),
            *(
                " ".join(words[: int(4 + fraction * (len(words) - 4))])
                for fraction in (0.5, 0.78, 0.8, 0.85)
            ),
        ]
        texts += [
            f"{prose(len(texts), rng.randrange(200))} ({passage}) {prose(3, 9)}"
            for passage in passages
        ]
    return with_edge_case_rows(
        [
            *texts,
            BENCHMARK_ITEMS[0][1],
            f"{prose(1, 30_000)} {BENCHMARK_ITEMS[2][1]}",
            *map(prose, range(50)),
        ]
    )


def test_find_leaks_matches_brute_force(spark, rows):
    expected = sort_rows(brute_force_leaks(rows, BENCHMARK_ITEMS + EDGE_CASE_ITEMS))
    assert any(leak[-1] == 0.8 for leak in expected) and len(expected) > 40
    input_dfs = documents(spark, rows), make_benchmark(
        spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    )
    assert sort_rows(find_leaks(*map(with_clashing_columns, input_dfs))) == expected


def test_find_leaks_matches_brute_force_with_multiple_benchmark_blocks(
    spark, as_if_large, rows
):
    leaks = find_leaks(
        documents(spark, rows),
        make_benchmark(spark, BENCHMARK_ITEMS),
        LeakSearchConfig(block_bytes=3000),
    )
    assert sort_rows(leaks) == sort_rows(brute_force_leaks(rows, BENCHMARK_ITEMS))


def test_find_leaks_distinguishes_items_with_shared_template(spark):
    items = [
        (item_id, f"{prose(0, 20)} {prose(item_id, 20)}") for item_id in range(1, 200)
    ]
    rows = [(1, prose(0, 20)), (2, f"see {items[41][1]}")]
    leaks = find_leaks(documents(spark, rows), make_benchmark(spark, items))
    assert sort_rows(leaks.select("doc_id", "item_id")) == [(2, 42)]


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(spark, as_if_large):
    leaked = f"Before. {BENCHMARK_ITEMS[4][1]} After."
    clean = [(1, "fine"), (1, "fine"), (2, prose(2)), (None, prose(3)), (4, None)]
    df = with_clashing_columns(
        documents(
            spark, [*clean, (2, leaked), (None, leaked), (5, leaked), (5, leaked)]
        )
    )
    result_df = drop_contaminated(df, make_benchmark(spark, BENCHMARK_ITEMS))
    assert result_df.columns == df.columns
    assert sort_rows(result_df) == sort_rows(
        with_clashing_columns(documents(spark, clean))
    )


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), make_benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
