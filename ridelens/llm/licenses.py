"""Detect license notices using conditional compression.

The text around cue words forms candidate blocks. Each block is compressed on its own, then once with each template
as a raw Zstandard dictionary: the more of a template it contains, the better it compresses. Templates are ranked by
this size reduction and aligned with the block word by word. The alignment gives the notice's span and its exact
word differences, which determine whether it actually grants the template's license.

The reduction is only used for ranking, since the text around a short notice can cancel out the few bytes it saves.
A template is skipped only if the block is missing more of its words than the maximum edit distance allows.

A reworded notice may contain no cue words, so a template that allows k edits is split into k + 1 phrases. Any fuzzy
match leaves at least one phrase intact, and the text around these phrases also forms candidate blocks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ridelens.llm.frames import broadcast_value, apply_text_udf
from ridelens.llm.license_templates import (
    CUE_PATTERN,
    DECISIVE_WORDS,
    LicenseTemplate,
    common_templates,
)

_COMPRESSION_LEVEL = 9
_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_NEGATION_PATTERN = re.compile(r"\b(not|never) +\Z", re.IGNORECASE)
_NEGATION_LOOKBACK_CHARS = 16
# Matches a superset of what can separate two normalized words, including a version's trailing zero.
_SEPARATOR_PATTERN = "[^a-z1-9]*"


class LicenseNotice(NamedTuple):
    """A text span that fuzzy-matches a template of ``license``. Offsets are in code points, end exclusive."""

    license: str
    start: int
    end: int
    #: Bytes saved by compressing the block with the template, divided by the template's size in bytes.
    reduction: float
    #: One minus the ratio of word-level edit distance to template word count.
    similarity: float
    #: Word diff in reading order: ``-word`` appears only in the template and ``+word`` only in the text.
    differences: list[str]
    #: True if none of the differences can change the meaning.
    confirmed: bool


_NOTICE_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.float64(),
    pa.float64(),
    pa.list_(pa.string()),
    pa.bool_(),
)


@dataclass(frozen=True)
class LicenseScanner:
    """Detects license notices given templates, a cue pattern that matches each one, and a similarity threshold."""

    templates: Sequence[LicenseTemplate] = tuple(common_templates())
    cues: str = CUE_PATTERN
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not self.templates or not all(
            re.search(self.cues, template.text, re.IGNORECASE)
            for template in self.templates
        ):
            raise ValueError(
                "There must be templates, and each needs a cue by which to find it."
            )

    def scan(self, texts: pa.Array) -> list[list[LicenseNotice]]:
        """Return the license notices found in each text."""
        has_cue = pc.match_substring_regex(
            texts, self._cue_or_phrase, ignore_case=True
        ).to_pylist()
        return [
            self.notices(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, has_cue)
        ]

    def notices(self, text: str) -> list[LicenseNotice]:
        """Return the notices in reading order. Where matches overlap, keep the one with the best alignment score."""
        matches = [
            match
            for start, end in self._blocks(text)
            for match in self._matches(text, start, end)
        ]
        covered, selected = bytearray(len(text)), []
        for _, notice in sorted(
            matches,
            key=lambda match: (
                -match[0],
                not match[1].confirmed,
                -match[1].reduction,
                match[1],
            ),
        ):
            if covered.find(1, notice.start, notice.end) < 0:
                covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start)

    def ranking(self, words: Sequence[str]) -> list[tuple[float, _CompiledTemplate]]:
        """Rank the templates that could match these words by compressed size reduction, in descending order."""
        block = " ".join(words).encode()
        word_set = set(words)
        candidates = [
            template
            for template in self._wordings
            if sum(word not in word_set for word in template.words) <= template.allowed
        ]
        baseline_size = len(self._compressor.compress(block))
        reductions = [
            (
                (baseline_size - len(template.compressor.compress(block)))
                / template.size,
                template,
            )
            for template in candidates
        ]
        return sorted(reductions, key=lambda pair: -pair[0])

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans to search, splitting long ones into overlapping blocks so each notice fits within one."""
        starts = [*(token.start() for token in _WORD_PATTERN.finditer(text)), len(text)]
        step = 2 * max(self._margin, *(template.size for template in self._wordings))
        max_words = max(template.reach for template in self._wordings)
        for start, end in self._stretches(text, starts):
            for block_start in range(start, max(end - step, start + 1), step):
                max_notice_end = starts[
                    min(
                        bisect_left(starts, block_start + step) + max_words,
                        len(starts) - 1,
                    )
                ]
                yield block_start, min(max(block_start + 2 * step, max_notice_end), end)

    def _stretches(self, text: str, starts: list[int]) -> list[list[int]]:
        """Return merged spans around cues and phrases. ``starts`` holds each word's offset, then the text length."""
        cues = re.finditer(self.cues, text, re.IGNORECASE)
        words = _tokenize(text)
        spans = [
            (max(cue.start() - self._margin, 0), cue.end() + self._margin)
            for cue in cues
        ]
        for index, word in enumerate(words):
            for phrase, max_words in self._phrases.get(word, ()):
                if tuple(words[index : index + len(phrase)]) == phrase:
                    spans.append(
                        (
                            starts[max(index - max_words, 0)],
                            starts[min(index + max_words, len(words))],
                        )
                    )
        merged_spans: list[list[int]] = []
        for start, end in sorted(spans):
            if not merged_spans or start > merged_spans[-1][1]:
                merged_spans.append([start, end])
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        return merged_spans

    def _matches(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, LicenseNotice]]:
        """Yield ``(score, notice)`` for each fuzzy match in the block, scored as template words minus two per edit."""
        tokens = list(_WORD_PATTERN.finditer(text, start, end))
        words = [_normalize_word(token[0]) for token in tokens]
        for reduction, template in self.ranking(words):
            word_count = len(template.words)
            for word_start, word_end, edits, differences in _find_alignments(
                template.words, words, template.allowed
            ):
                char_start = tokens[word_start].start()
                char_end = tokens[word_end - 1].end()
                if negation := _NEGATION_PATTERN.search(
                    text, max(char_start - _NEGATION_LOOKBACK_CHARS, 0), char_start
                ):
                    char_start, differences = negation.start(), [
                        f"+{negation[1].lower()}",
                        *differences,
                    ]
                confirmed = not any(
                    diff[1:] in self._decisive or not diff[1:].isalpha()
                    for diff in differences
                )
                notice = LicenseNotice(
                    template.license,
                    char_start,
                    char_end,
                    reduction,
                    1 - edits / word_count,
                    differences,
                    confirmed,
                )
                yield word_count - 2 * edits, notice

    @cached_property
    def _wordings(self) -> list[_CompiledTemplate]:
        return [
            _CompiledTemplate(template, self.min_similarity)
            for template in self.templates
        ]

    @cached_property
    def _phrases(self) -> dict[str, set[tuple[tuple[str, ...], int]]]:
        """Template phrases indexed by first word, each paired with its template's maximum match length."""
        by_first_word = {}
        for template in self._wordings:
            for phrase in template.phrases:
                by_first_word.setdefault(phrase[0], set()).add((phrase, template.reach))
        return by_first_word

    @cached_property
    def _cue_or_phrase(self) -> str:
        """An RE2 pattern, applied case-insensitively, that matches the cues and every spelling of the phrases."""
        phrases = sorted(
            {
                _SEPARATOR_PATTERN.join(map(re.escape, phrase))
                for template in self._wordings
                for phrase in template.phrases
            }
        )
        # The dotted capital I is the only letter that lowercases to two code points, which RE2 does not case-fold.
        phrase_pattern = (
            "|".join(phrases).replace("licens", "licen[cs]").replace("İ".lower(), "İ")
        )
        return f"(?:{self.cues})|{phrase_pattern}"

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL)

    @cached_property
    def _decisive(self) -> frozenset[str]:
        return DECISIVE_WORDS.union(
            *(_tokenize(template.license) for template in self.templates)
        )

    @cached_property
    def _margin(self) -> int:
        """Characters to search around a cue: 1.5 times the longest cue-free template span, plus negation lookback."""
        between_cues = (
            part
            for template in self.templates
            for part in re.split(self.cues, template.text, flags=re.IGNORECASE)
        )
        return (
            max(len(part or "") for part in between_cues) * 3 // 2
            + _NEGATION_LOOKBACK_CHARS
        )


def scan_licenses(
    documents: DataFrame,
    scanner: LicenseScanner = LicenseScanner(),
    text_column: str = "text",
    output_column: str = "notices",
) -> DataFrame:
    """Add an array column of each text's notices as :class:`LicenseNotice` structs, in one pass with no shuffle.

    A null or empty text has no notices. Long texts are scanned in full, with no limit on the number of notices.
    Ties between templates go to confirmed matches, then the larger reduction, then the smaller identifier. All rows
    and other columns are preserved, including null ids and duplicate rows. Empty input produces empty output.
    """
    # Broadcast a fresh copy, because cached compressors cannot be pickled.
    get_scanner = broadcast_value(documents.sparkSession, replace(scanner))
    output_type = pa.list_(pa.struct(zip(LicenseNotice._fields, _NOTICE_TYPES)))
    return documents.withColumn(
        output_column,
        apply_text_udf(
            lambda texts: get_scanner().scan(texts), text_column, output_type
        ),
    )


class _CompiledTemplate:
    """A tokenized template with its maximum edit distance and a compressor that uses it as a dictionary."""

    def __init__(self, template: LicenseTemplate, min_similarity: float) -> None:
        self.license = template.license
        self.words = _tokenize(template.text)
        self.allowed = int(round(len(self.words) * (1 - min_similarity), 9))
        #: Maximum match length in words.
        self.reach = len(self.words) + self.allowed
        boundaries = {
            len(self.words) * part // (self.allowed + 1)
            for part in range(self.allowed + 2)
        }
        #: Disjoint phrases, at least one of which stays intact under the allowed edits.
        self.phrases = [
            tuple(self.words[start:end]) for start, end in pairwise(sorted(boundaries))
        ]
        encoded = f" {' '.join(self.words)} ".encode()
        # Add padding because Zstandard does not index the last eight bytes of a dictionary.
        dictionary = zstandard.ZstdCompressionDict(
            encoded + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.size = len(encoded)
        self.compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _find_alignments(
    template: list[str], words: list[str], max_edits: int
) -> Iterator[tuple[int, int, int, list[str]]]:
    """Yield the spans of ``words`` whose edit distance to the template is a local minimum and at most ``max_edits``.

    Each result holds the start word index, the exclusive end index, the edit distance and the differences.
    """
    word_array = np.array(words, object)
    column_indices = np.arange(len(words) + 1)
    costs = np.zeros((len(template) + 1, len(words) + 1), np.int32)
    for row, word in enumerate(template, start=1):
        partial_costs = np.append(
            row,
            np.minimum(
                costs[row - 1, :-1] + (word_array != word), costs[row - 1, 1:] + 1
            ),
        )
        costs[row] = (
            np.minimum.accumulate(partial_costs - column_indices) + column_indices
        )
    distances = np.append(costs[-1], len(template))
    for end in np.flatnonzero(
        distances[:-1] <= min(max_edits, len(template) - 1)
    ).tolist():
        if distances[end - 1] >= distances[end] < distances[end + 1]:
            start, differences = _trace_back(costs, template, words, end)
            yield start, end, int(distances[end]), differences


def _trace_back(
    costs: np.ndarray, template: list[str], words: list[str], column: int
) -> tuple[int, list[str]]:
    row, reversed_diffs = len(template), []
    while row:
        is_mismatch = column and template[row - 1] != words[column - 1]
        if column and costs[row, column] == costs[row - 1, column - 1] + is_mismatch:
            row, column = row - 1, column - 1
            reversed_diffs += (
                [f"+{words[column]}", f"-{template[row]}"] if is_mismatch else []
            )
        elif costs[row, column] == costs[row - 1, column] + 1:
            row -= 1
            reversed_diffs.append(f"-{template[row]}")
        else:
            column -= 1
            reversed_diffs.append(f"+{words[column]}")
    return column, reversed_diffs[::-1]


def _tokenize(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]


def _normalize_word(word: str) -> str:
    """Lowercase a word, normalize the British spelling of "license" and strip a version's trailing zero."""
    return word.lower().replace("licenc", "licens").removesuffix(".0")
