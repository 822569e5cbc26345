"""PII detection with regex rules and bootstrapped context patterns. No Python runs on the executors.

The rules match the seeds: email addresses, IP addresses, card numbers and phone numbers. Any other token that
looks like an identifier is a candidate. The words around each mention are its context patterns, and patterns and
distinct values form a bipartite graph. Each iteration computes pattern confidence from the trust scores of the
linked values, then propagates trust from confident patterns to candidates. A trusted value is flagged wherever
it occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.frames import (
    join_lookup_table,
    row_key,
    unused_column_name,
    row_struct,
)
from ridelens.llm.spans import let, find_matches, replace_spans
from ridelens.operators.matching import prefilter_by_keys
from ridelens.operators.skew import HotKeys
from ridelens.workspace import ScratchSpace, persistent_scratch_space, scratch_room


class SeedRule(NamedTuple):
    """A rule for one kind of seed: a required substring, a regex, and a validator for its matches."""

    sign: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digits: Column, pos: Column) -> Column:
        weighted = F.substr(digits, -pos, F.lit(1)).cast("int") * (2 - pos % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(digits))
        checksum = F.aggregate(
            positions, F.lit(0), lambda acc, pos: acc + luhn_term(digits, pos)
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear in time and
# avoid deep recursion.
RULES = {
    "email": SeedRule(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": SeedRule(
        ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": SeedRule("", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": SeedRule(
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}

#: The kind assigned to spans that only the learned patterns detect.
DISCOVERED_KIND = "identifier"
KINDS = (*RULES, DISCOVERED_KIND)

# Matches groups of digits, or a token containing a digit, an underscore or an at sign.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w@+])(?<![\w@+][./-])(?:"
    r"[+(]{0,2}+[0-9](?:[\x20().-]{0,2}+[0-9]){5,30}+(?![\p{L}\w@])"
    r"|(?=(?:[A-Za-z+]++[./-]?+)*+[0-9_@])[\w@+]++(?:[./-][\w@+]++)*+)"
)
MIN_CANDIDATE_LENGTH = 5

_WORD_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating trust from seeds to candidates."""

    iterations: int = 4
    #: Pattern confidence is ``sum(trust) / (count + doubt)`` over its distinct values; ``doubt`` is a smoothing term.
    min_confidence: float = 0.5
    doubt: float = 2.0
    min_values: int = 3
    #: Minimum fraction of a pattern's occurrences in the corpus that must be next to a mention.
    min_occupancy: float = 0.2


def find_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Add an array column of PII spans (``kind``, ``start``, ``end``), sorted by start and then in ``KINDS`` order.

    Matches of the same rule never overlap, and a match that fails validation is dropped without a retry. Matches
    of different rules may overlap. A discovered span never overlaps another span.

    Null and empty texts have no spans, and long texts are scanned in full. Rows with a null or duplicate id get
    the spans of their own text. Duplicate texts add no distinct values, so they cannot raise a pattern's
    confidence. All other columns are preserved, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    keyed = documents.select(
        row_struct(documents, without=[output]),
        row_key(id_column, text_column),
        text_column,
    )
    keyed = keyed.toDF("row", "key", "text")
    with scratch_room(spark) as scratch:
        extracted = keyed.filter(F.col("text").rlike("[0-9_@]")).select(
            "key", F.inline(_extract_mentions(F.col("text")))
        )
        mentions, mention_count = scratch.counted(extracted)
        edges, edge_count = _build_pattern_graph(
            mentions, keyed.select("text"), config, scratch
        )
        trusted, trusted_count = _propagate_trust(edges, edge_count, config, scratch)
        scored = join_lookup_table(
            mentions.drop("patterns"),
            trusted,
            trusted_count,
            ["value"],
            row_count=mention_count,
        )
        accepted = scored.filter(_is_seed() | F.col("trust").isNotNull())
        spans_by_key = accepted.groupBy("key").agg(
            F.collect_set(F.struct("start", "kind", "end")).alias("found")
        )
        spans, (span_count,) = persistent_scratch_space(spark).measured(
            spans_by_key, F.sum(F.size("found"))
        )

    def decode_kind(span: Column) -> Column:
        kind = F.get(F.lit(list(KINDS)), span["kind"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = F.coalesce(
        F.transform(F.sort_array("found"), decode_kind), F.array()
    )
    return join_lookup_table(
        keyed.drop("text"), spans, span_count or 0, ["key"]
    ).select("row.*", sorted_spans.alias(output))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``. Null texts and texts without spans are unchanged."""
    return replace_spans(
        text, spans, lambda span, width: F.format_string("[%s]", F.upper(span["kind"]))
    )


def redact_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Apply :func:`redact_spans` to all spans from :func:`find_personal_data`, keeping the same rows and columns.

    For redacted rows, ``length_column`` is set to the new text length. All other rows are unchanged.
    """
    spans_column = unused_column_name(documents)
    spans = F.col(spans_column)
    with_spans = find_personal_data(
        documents, config, id_column, text_column, output=spans_column
    )
    redacted = with_spans.withColumn(
        text_column, redact_spans(F.col(text_column), spans)
    )
    if length_column:
        length = F.when(F.size(spans) > 0, F.length(text_column)).otherwise(
            F.col(length_column)
        )
        redacted = redacted.withColumn(length_column, length)
    return redacted.drop(spans_column)


def _extract_mentions(text: Column) -> Column:
    """Extract seed mentions, then mask them and extract candidates from the remaining text."""

    def to_mentions(
        kind: str, matches: Column, is_valid: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            F.filter(matches, lambda match: is_valid(match["value"])),
            lambda match: _build_mention(kind, match),
        )

    def append_candidates(seeds: Column) -> Column:
        masked = replace_spans(
            text, seeds, lambda span, width: F.repeat(F.lit(" "), width)
        )
        matches = let(
            masked, lambda masked_text: find_matches(masked_text, CANDIDATE_PATTERN)
        )
        candidates = to_mentions(
            DISCOVERED_KIND,
            matches,
            lambda value: F.length(value) >= MIN_CANDIDATE_LENGTH,
        )
        return F.coalesce(F.concat(seeds, candidates), seeds)

    seeds_by_rule = [
        to_mentions(
            kind,
            F.when(text.contains(rule.sign), find_matches(text, rule.pattern)),
            rule.accepts,
        )
        for kind, rule in RULES.items()
    ]
    return let(
        F.sort_array(F.flatten(F.array_compact(F.array(*seeds_by_rule)))),
        append_candidates,
    )


def _build_mention(kind: str, match: Column) -> Column:
    """Build a mention struct with its span, kind, hashed value and context patterns.

    A pattern is a phrase and the side it occurs on: the previous word, the previous two words, or the next two.
    """

    def build_patterns(before: Column, after: Column) -> Column:
        last = F.try_element_at(before, F.lit(-1))
        second_last = F.try_element_at(before, F.lit(-2))
        phrases = [
            ([last], True),
            ([second_last, last], True),
            ([F.get(after, 0), F.get(after, 1)], False),
        ]
        hashed = [
            F.struct(
                _hash_phrase(*words).alias("phrase"), F.lit(precedes).alias("precedes")
            )
            for words, precedes in phrases
        ]
        return F.filter(F.array(*hashed), lambda pattern: pattern["phrase"].isNotNull())

    patterns = let(
        _extract_words(match["before"]),
        lambda left: let(
            _extract_words(match["after"]), lambda right: build_patterns(left, right)
        ),
    )
    return F.struct(
        match["start"].alias("start"),
        F.lit(KINDS.index(kind)).alias("kind"),
        match["end"].alias("end"),
        F.xxhash64(F.lower(match["value"])).alias("value"),
        patterns.alias("patterns"),
    )


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    config: BootstrapConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, int]:
    """Return the distinct edges between values and identifier-specific patterns, and the edge count.

    Generic phrases are filtered out: "the" precedes many seeds, but far more ordinary words.
    """
    pattern_keys = ["phrase", "precedes"]
    edges, edge_count = scratch.counted(
        mentions.select("value", "kind", F.inline("patterns"))
        .groupBy(*pattern_keys, "value")
        .agg(F.count("*").alias("mentions"), F.bool_or(_is_seed()).alias("is_seed"))
    )
    pattern_stats = edges.groupBy(*pattern_keys).agg(
        F.count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    supported = scratch.keep(pattern_stats.filter(F.col("values") >= config.min_values))
    phrase_counts = (
        prefilter_by_keys(_extract_phrases(texts), "phrase", supported.select("phrase"))
        .groupBy("phrase")
        .count()
    )
    high_occupancy = supported.join(phrase_counts, "phrase").filter(
        F.col("mentions") >= config.min_occupancy * F.col("count")
    )
    patterns, pattern_count = scratch.counted(high_occupancy.select(*pattern_keys))
    return scratch.counted(
        join_lookup_table(
            edges, patterns, pattern_count, pattern_keys, "semi", edge_count
        ).drop("mentions")
    )


def _propagate_trust(
    edges: DataFrame, edge_count: int, config: BootstrapConfig, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return each discovered ``value`` with its ``trust`` (its highest pattern confidence), and the row count."""
    pattern_keys = ["phrase", "precedes"]
    hot_values, hot_patterns = (
        HotKeys.find(edges, keys, edge_count) for keys in (["value"], pattern_keys)
    )
    trust = F.when(F.col("is_seed"), 1.0).otherwise(F.col("trust"))
    # Round so that floating-point summation order cannot move a pattern across the threshold.
    confidence = F.round(F.sum(trust) / (F.count("*") + config.doubt), 9).alias(
        "confidence"
    )
    trusted = edges.select("value", F.lit(0.0).alias("trust")).limit(0)
    trusted_count = 0
    total_trust = None
    for _ in range(config.iterations if edge_count else 0):
        scored = (
            hot_values.join(edges, trusted, "left")
            .groupBy(*pattern_keys)
            .agg(confidence)
        )
        confident = scored.filter(F.col("confidence") >= config.min_confidence)
        candidates_by_value = hot_patterns.join(
            edges.filter(~F.col("is_seed")), confident
        ).groupBy("value")
        previous_total = total_trust
        trusted, (trusted_count, total_trust) = scratch.measured(
            candidates_by_value.agg(F.max("confidence").alias("trust")),
            F.count("*"),
            F.sum(F.col("trust").cast("decimal(10,9)")),
        )
        if total_trust == previous_total:
            break
    return trusted, trusted_count


def _extract_phrases(texts: DataFrame) -> DataFrame:
    """Return a hashed ``phrase`` row for every unigram and bigram in the texts."""
    words = texts.select(
        F.explode(F.array(_extract_words(F.col("text")))).alias("word")
    )
    bigrams = words.select(
        F.inline(
            F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("following"))
        )
    )
    word = F.col("word")
    next_word = F.col("following")
    return bigrams.select(
        F.explode(F.array(_hash_phrase(word), _hash_phrase(word, next_word))).alias(
            "phrase"
        )
    )


def _hash_phrase(*words: Column) -> Column:
    """Hash a unigram or bigram, returning null if a word is null."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _is_seed() -> Column:
    return F.col("kind") < len(RULES)
