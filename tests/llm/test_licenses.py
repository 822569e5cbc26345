"""Tests for compression-based license template ranking and diff-based notice confirmation."""

from __future__ import annotations

import random
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelens.llm.license_templates import LicenseTemplate, common_templates
from ridelens.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)

SCANNER = LicenseScanner()
MIT_NOTICE = max(
    (template.text for template in common_templates() if template.license == "MIT"),
    key=len,
)


class ExhaustiveScanner(LicenseScanner):
    """Scanner that aligns every template with every block, without pruning candidates."""

    def ranking(self, words):
        block = " ".join(words).encode()
        baseline_size = len(self._compressor.compress(block))
        return [
            (
                (baseline_size - len(template.compressor.compress(block)))
                / template.size,
                template,
            )
            for template in self._wordings
        ]


def find_all_matches(text, blocks):
    """Return all matches, including overlapping ones, omitting the block-dependent compression scores."""
    notices = (
        notice
        for start, end in blocks
        for _, notice in SCANNER._matches(text, start, end)
    )
    return {
        (notice.license, notice.start, notice.end, *notice.differences)
        for notice in notices
    }


def summarize_notices(text, scanner=SCANNER):
    return [
        (notice.license, " ".join(notice.differences), notice.confirmed)
        for notice in scanner.notices(text)
    ]


def test_detects_every_template_inside_block_comment():
    for seed, template in enumerate(common_templates()):
        comment = textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        text = f"{prose(seed, 200)}\n/*\n{comment}\n */\n{prose(seed + 1, 200)}"
        assert summarize_notices(text) == [(template.license, "", True)]


def test_compression_ranks_matching_template_first():
    block = f"{prose(1, 30)} licensed under the apache license version 2 {prose(2, 30)}".split()
    assert SCANNER.ranking(block)[0][1].license == "Apache-2.0"
    assert SCANNER.ranking(prose(1).split()) == []


def test_ranked_scan_matches_exhaustive_scan():
    exhaustive_scanner = ExhaustiveScanner()
    for seed, template in enumerate(common_templates()):
        words = template.text.split()
        words[seed % len(words)] = "altered"
        text = f"{prose(seed, 100)} {' '.join(words)} {prose(seed + 1, 100)}"
        assert summarize_notices(text) == summarize_notices(text, exhaustive_scanner)


def test_detects_every_license_line_in_generated_documents(data_root):
    license_by_line = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    table = pq.read_table(data_root / "sf0.1" / "documents.parquet")
    ids = table["doc_id"].to_pylist()
    texts = table["text"].combine_chunks().fill_null("")
    licenses_by_doc = {
        doc_id: [notice.license for notice in notices]
        for doc_id, notices in zip(ids, SCANNER.scan(texts))
    }
    assert licenses_by_doc[2193] == ["MIT"]
    for doc_id, text in zip(ids, texts.to_pylist()):
        assert licenses_by_doc[doc_id] == [
            license_by_line[line]
            for line in text.split("\n")
            if line in license_by_line
        ]


def test_ranking_keeps_short_templates_despite_low_compression_gain(data_root):
    texts = (
        pq.read_table(data_root / "sf0.1" / "documents.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    contexts = [text.lower().split()[:140] for text in texts[:2000]]
    for template in (
        candidate for candidate in common_templates() if len(candidate.text) <= 40
    ):
        scanner = LicenseScanner([template])
        words = scanner._wordings[0].words
        assert all(
            scanner.ranking([*context[:70], *words, *context[70:]])
            for context in contexts
        ), template


# Synthetic notices; some are corrupted versions of real ones.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT Licence.", [("MIT", "-licensed +released", True)]),
        ("This is not licensed under the MIT License.", [("MIT", "+not", False)]),
        (
            "Licensed under the Apache License, Version 1.1",
            [("Apache-2.0", "-2 +1.1", False)],
        ),
        (
            "licensed under the GNU General Public License, version 3.",
            [("GPL-3.0", "", True)],
        ),
        ("Licensed under CC BY-NC 4.0.", [("CC-BY-NC-4.0", "", True)]),
        (
            MIT_NOTICE.replace("hereby granted", "not granted"),
            [("MIT", "-hereby +not", False)],
        ),
        (MIT_NOTICE.replace("hereby ", ""), [("MIT", "-hereby", True)]),
        ("You need a fishing license and the owner's permission.", []),
    ],
)
def test_word_differences_determine_confirmation(text, expected):
    assert summarize_notices(text) == expected


# Synthetic notices, created by rewording real ones.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("Available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("SPDX-Identifier: CC0-1.0", "CC0-1.0"),
        ("All rights\n * reserved", "LicenseRef-All-Rights-Reserved"),
        (
            "This is free and unencumbered software released into the commons.",
            "Unlicense",
        ),
    ],
)
def test_detects_notice_without_cue_word(text, expected):
    assert [notice.license for notice in SCANNER.scan(pa.array([text]))[0]] == [
        expected
    ]


def test_block_scan_finds_all_full_text_matches_within_edit_limit():
    rng = random.Random(3)
    for seed, template in enumerate(SCANNER._wordings * 5):
        # Corrupt each template with random word deletions, substitutions and insertions.
        words = list(template.words)
        for _ in range(template.allowed):
            index = rng.randrange(len(words))
            words[index : index + 1] = rng.choice(
                [[], ["altered"], ["added", words[index]]]
            )
        notice = (
            rng.choice([" ", "\n * ", "_", " " * 500])
            .join(words)
            .replace("licens", "licenc")
            .upper()
        )
        text = f"{prose(seed, 150)} {notice} {prose(seed + 1, 150)}"
        expected = find_all_matches(text, [(0, len(text))])
        assert expected and expected <= find_all_matches(text, SCANNER._blocks(text))
        assert SCANNER.scan(pa.array([text])) == [SCANNER.notices(text)]


def test_custom_templates_require_matching_cue():
    templates = [LicenseTemplate("House", "Share this with any friend of the house.")]
    scanner = LicenseScanner(templates, "share")
    assert summarize_notices(
        "PS: share this with any friend of the house", scanner
    ) == [("House", "", True)]
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(templates)


def test_locates_all_notices_in_long_text_and_preserves_edge_case_rows(
    spark, as_if_large
):
    notices = ["All rights reserved", "Licensed under the ISC License"]
    long_text = f"😀 {prose(1, 30_000)} " + "".join(
        f"{notices[0]}. {notices[1]}. {prose(n, n % 9)}\n" for n in range(150)
    )
    df = with_clashing_columns(
        documents(spark, with_edge_case_rows([long_text, "(c) all rights reserved"]))
    )
    scanned_df = scan_licenses(df)
    assert sort_rows(scanned_df.drop("notices")) == sort_rows(df.drop("notices"))
    for row in scanned_df.collect():
        expected = {
            long_text: notices * 150,
            "(c) all rights reserved": ["all rights reserved"],
        }.get(row.text, [])
        assert [
            row.text[notice.start : notice.end] for notice in row.notices
        ] == expected
    assert scan_licenses(documents(spark, [])).collect() == []
