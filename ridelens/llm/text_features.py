"""Language-independent, document-level text features, each in the range [0, 1]."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import offsets_to_row_indices, row_sums, mix64
from ridelens.llm.words import TokenizedTexts, byte_lengths, shingles

#: RE2 patterns for word categories. Each feature is the fraction of a text's words that match the pattern.
WORD_KINDS = {
    "lower_case": r"^[\p{Ll}\p{Lo}\pM]+$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "without_letters": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbols": r"[\pS#%&*@\\_]",
    "with_runs_of_marks": r"[\pP\pS]{2}",
    "ending_a_sentence": r"[\pL\pN][.!?。]$",
    "ending_a_clause": r"[\pL\pN][,;:]$",
    "short": r"^.{1,3}$",
    "overlong": r"^.{25}",
}
#: Word n-gram sizes. Each feature is the fraction of a text's n-grams that duplicate an earlier one in that text.
REPEATED_WIDTHS = (1, 2, 5)

FEATURE_NAMES = (
    *WORD_KINDS,
    *(f"repeated_{width}_grams" for width in REPEATED_WIDTHS),
    "stuttered",
    "line_breaks",
    "white_space",
    "brevity",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text, in ``FEATURE_NAMES`` order. Texts without words get all zeros."""
    words = TokenizedTexts.split(texts)
    counts = np.maximum(words.counts, 1)
    hashes = mix64(words.codes.astype(np.uint64))
    match_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_KINDS.values()
    )
    is_consecutive_duplicate = np.diff(words.codes, prepend=-1) == 0
    is_consecutive_duplicate[words.offsets[:-1][words.counts > 0]] = False
    word_bytes = row_sums(byte_lengths(words.vocabulary)[words.codes], words.offsets)
    columns = [
        *(
            row_sums(mask.to_numpy(zero_copy_only=False)[words.codes], words.offsets)
            / counts
            for mask in match_masks
        ),
        *(
            _repetition_ratio(*shingles(hashes, words.offsets, width))
            for width in REPEATED_WIDTHS
        ),
        row_sums(is_consecutive_duplicate, words.offsets) / counts,
        np.minimum(pc.count_substring(texts, "\n").to_numpy() / counts, 1),
        1 - word_bytes / np.maximum(byte_lengths(texts), 1),
        1 / counts,
    ]
    return np.column_stack(columns) * (words.counts > 0)[:, None]


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of duplicate hashes in each text.

    The row index replaces the low bits of each hash, so a single sort finds the duplicates within every text.
    """
    num_texts = len(offsets) - 1
    row_index_mask = np.uint64((1 << num_texts.bit_length()) - 1)
    sorted_keys = np.sort(
        hashes & ~row_index_mask | offsets_to_row_indices(offsets).astype(np.uint64)
    )
    duplicate_rows = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & row_index_mask
    )
    return np.bincount(
        duplicate_rows.astype(np.int64), minlength=num_texts
    ) / np.maximum(np.diff(offsets), 1)
