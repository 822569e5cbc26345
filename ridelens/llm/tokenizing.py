"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from ridelens.llm.arrays import batch_slices_by_size, lengths_to_offsets
from ridelens.llm.words import TokenizedTexts, byte_lengths

#: Size limit of a worker's word cache. Once it is reached, words not in the current batch are evicted.
MEMORY_BYTES = 64 << 20

# Tokenizer output is memory-heavy, so limit the input per call. The per-text overhead is in equivalent input bytes.
_BYTES_PER_CALL = 256 << 10
_OVERHEAD_BYTES = 16

# To amortize the tokenizer's per-text cost, uncached words are joined into lines, with a terminator after each word.
_WORDS_PER_LINE = 256
_WORD_TERMINATOR = "\n"


class TextEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: The maximum token id that encoding can produce.
        self.highest_id: int = max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text within them."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, lengths = [np.empty(0, np.uint32)], []
        for batch_slice in batch_slices_by_size(
            byte_lengths(texts) + _OVERHEAD_BYTES, _BYTES_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[batch_slice].fill_null("").to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches the result, which is much faster than encoding whole texts.

    The ids match those of :class:`TextEncoder` provided the tokenizer drops whitespace and never merges across it.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__(tokenizer_path)
        self.tokenizer.add_tokens([AddedToken(_WORD_TERMINATOR, normalized=False)])
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts)
        ids = self._ids_of(words.vocabulary.cast(pa.string())).take(words.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._known["word"], value_set=vocabulary)
        cache_hits = self._known.filter(vocab_indices.is_valid())
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_entries = pa.table(
            {"word": new_words, "ids": self._encode_words(new_words)}
        )
        self._known = pa.concat_tables(
            [
                self._known if self._known.nbytes < MEMORY_BYTES else cache_hits,
                new_entries,
            ]
        )
        return (
            pa.concat_tables([cache_hits, new_entries])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, miss_indices)))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        line_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_LINE), len(words)
        ).astype(np.int32)
        terminated_words = pc.binary_join_element_wise(words, _WORD_TERMINATOR, "")
        ids, _ = super().encode(
            pc.binary_join(pa.ListArray.from_arrays(line_offsets, terminated_words), "")
        )
        terminator_indices = np.flatnonzero(
            ids == self.tokenizer.token_to_id(_WORD_TERMINATOR)
        )
        offsets = np.append(
            0, terminator_indices - np.arange(len(terminator_indices))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, terminator_indices))
