"""Tests for PII detection and redaction using regex rules and learned contexts. All personal data here is synthetic."""

from __future__ import annotations

import random
import re

import pytest

from ridelens.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    documents,
    sort_rows,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

FRAGMENTS = [
    *"@@..  --+()_\n😀éa0",
    *[
        "ann@example.org",
        "x.y",
        "10.0.0.1",
        "255",
        "256",
        "000000000007",
        "99999999999",
        "4111 1111 1111 1111",
    ],
    *["+1 (202) 555-0143", "+4111111111117", "a@b.c_d@e.f", " word "],
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_redaction(text):
    parts, last_end = [], 0
    for kind, start, end in reference_spans(text):
        if end > last_end:
            parts.append(f"{text[last_end:start]}[{kind.upper()}]")
            last_end = end
    return "".join([*parts, text[last_end:]]) if parts else text


def collect_discovered_values(spark, texts, **options):
    rows = find_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(**options)
    ).collect()
    return sorted(
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == DISCOVERED_KIND
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(600)]
    return with_edge_case_rows(
        ["ann@example.org", "at 10.0.0.1", *texts, " ".join(texts)]
    )


@pytest.fixture(scope="module")
def contexts():
    seed_texts = [
        f"{prose(n, 5)}. Reach me at: user{n}@example.org {prose(n + 50, 5)}"
        for n in range(30)
    ]
    handle_texts = [
        f"{prose(n, 5)}, reach me at night_owl{n} {prose(n + 100, 5)}" for n in range(7)
    ]
    new_context_texts = [
        f"{prose(n, 5)} my handle night_owl{n} {prose(n + 200, 5)}" for n in range(7)
    ]
    order_texts = [f"The order number 5550{n}123 has shipped." for n in range(20)]
    return [
        *seed_texts,
        *handle_texts,
        *new_context_texts,
        *order_texts,
        "My handle: zed_99.",
        "Reach me at 202 555 0188!",
        "Reach me at home.",
    ]


def test_rule_spans_match_reference_regexes(spark, rows):
    df = with_clashing_columns(documents(spark, rows))
    spans_df = find_personal_data(df, BootstrapConfig(iterations=0))
    assert sort_rows(spans_df.drop("spans")) == sort_rows(df.drop("spans"))
    for row in spans_df.collect():
        assert [tuple(span) for span in row.spans] == reference_spans(
            row.text
        ), row.text
    assert {kind for _, text in rows for kind, _, _ in reference_spans(text)} == set(
        REFERENCE_RULES
    )


def test_redaction_handles_overlapping_spans_and_preserves_other_text(
    spark, as_if_large, rows
):
    df = with_clashing_columns(documents(spark, rows)).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_personal_data(
        df, BootstrapConfig(iterations=0), length_column="n_chars"
    )
    expected = [
        (doc_id, redacted, -1 if redacted == text else len(redacted))
        for doc_id, text in rows
        for redacted in [reference_redaction(text)]
    ]
    assert redacted_df.dtypes == df.dtypes
    assert sort_rows(redacted_df.select("doc_id", "text", "n_chars")) == sort_rows(
        expected
    )


def test_redaction_handles_pathological_inputs_and_many_spans(spark):
    adversarial = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + " @", "1." * 150_000]
    adversarial += ["a-" * 150_000 + " 7", "+1" + " (" * 99]
    texts = [*adversarial, "x@" + "a." * 150_000 + "a", "é 10.0.0.1, " * 30_000]
    redacted = [
        row.text
        for row in redact_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted == [
        *adversarial[:3],
        "[IP]." * 37_500,
        *adversarial[4:],
        "[EMAIL]",
        "é [IP], " * 30_000,
    ]


def test_high_confidence_context_finds_identifiers_missed_by_rules(spark, contexts):
    handles = [f"night_owl{n}" for n in range(7)]
    assert collect_discovered_values(spark, contexts, iterations=1) == sorted(
        ["202 555 0188", *handles, *handles]
    )


def test_discovered_identifiers_bootstrap_new_contexts(spark, as_if_large, contexts):
    discovered = collect_discovered_values(spark, contexts)
    assert "zed_99" in discovered and len(discovered) == 16


def test_learns_no_patterns_from_common_words_or_duplicates(spark):
    common_word_texts = [
        f"the user{n}@example.org {' the '.join(prose(n, 20).split())}"
        for n in range(30)
    ]
    duplicate_texts = ["Write to ann@example.org"] * 50 + [
        "Write to B-52x7",
        "Write to C-64x7",
    ]
    assert (
        collect_discovered_values(
            spark,
            [*common_word_texts, "the model X1000", "the X1000", *duplicate_texts],
        )
        == []
    )


def test_redaction_uses_no_python_udfs_and_handles_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    redacted_df = redact_personal_data(empty_df)
    assert not re.search(
        "Python|Arrow|Pandas", redacted_df._jdf.queryExecution().analyzed().toString()
    )
    assert redacted_df.collect() == []
