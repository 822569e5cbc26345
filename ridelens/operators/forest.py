"""In-memory connected components (union-find) for an edge set small enough for a single task."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right``; return each node's smallest connected node. Start from ``arange(num_nodes)``."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def label_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each node in ``src`` or ``dst`` a ``label``: the representative node of its connected component."""
    edge_batches = [batch for batch in batches if batch.num_rows]
    if edge_batches:
        nodes = pa.concat_arrays(
            [batch[col] for col in ("src", "dst") for batch in edge_batches]
        ).dictionary_encode()
        roots = merge_roots(
            np.arange(len(nodes.dictionary)), *np.split(nodes.indices.to_numpy(), 2)
        )
        yield pa.record_batch(
            {"src": nodes.dictionary, "label": nodes.dictionary.take(roots)}
        )
