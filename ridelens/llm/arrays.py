"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixer."""
    values = values + _GOLDEN_GAMMA
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def combine_hashes(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and its last element."""
    return mix64(prefix_hash * _GOLDEN_GAMMA + next_hash)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of uniformly distributed 64-bit hashes.

    ``sort`` is much faster than ``argsort``, so the indices are packed into the low bits of the hashes. Only the
    few hashes whose remaining bits are equal then need reordering.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])[
        : len(hashes)
    ]
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row from left to right. Empty rows sum to 0."""
    return np.bincount(
        offsets_to_row_indices(offsets), values, len(offsets) - 1
    ).astype(np.float64, copy=False)


def chunk_rows(lengths: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each row every ``chunk_size`` values. Return each chunk's row index and offset within that row."""
    chunk_counts = -(-lengths // chunk_size)
    return (
        offsets_to_row_indices(lengths_to_offsets(chunk_counts)),
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size,
    )


def batch_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))
