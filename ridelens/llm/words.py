"""Split batches of texts into dictionary-encoded words, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridelens.llm.arrays import (
    batch_slices_by_size,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from ridelens.llm.memory import working_memory

#: Bytes of text that a task processes per batch. A single text above this limit is still processed whole.
BYTES_AT_A_TIME = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, without normalization."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = byte_lengths(parts.values) > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into alphanumeric words after Unicode normalization and case folding."""
        raw_words = cls.split(texts)
        normalized = pc.replace_substring(
            pc.utf8_lower(pc.utf8_normalize(raw_words.vocabulary, "NFKD")), "ß", "ss"
        )
        parts = cls.split(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " "))
        return cls(
            parts.vocabulary,
            *raw_words.replaced(parts.codes, parts.offsets[:-1], parts.counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def replaced(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each vocabulary entry to a slice of ``values`` and return the texts' flattened values and offsets."""
        word_lengths = lengths[self.codes]
        return (
            values[concat_ranges(starts[self.codes], word_lengths)],
            lengths_to_offsets(word_lengths)[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in every text."""
        return string_hashes(self.vocabulary)[self.codes]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and per-text offsets of all ``width``-word shingles. Shorter texts have no shingles."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    shingle_hashes = hashes
    for shift in range(1, width):
        shingle_hashes = combine_hashes(shingle_hashes[:-1], hashes[shift:])
    return shingle_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(
        counts
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_batch_slices(texts: pa.Array, max_bytes: int | None = None) -> Iterator[slice]:
    """Yield slices that split ``texts`` into size-limited batches, releasing freed memory after each batch."""
    for batch_slice in batch_slices_by_size(
        byte_lengths(texts), max_bytes or BYTES_AT_A_TIME
    ):
        with working_memory():
            yield batch_slice
