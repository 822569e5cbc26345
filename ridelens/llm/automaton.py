"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

States are n-grams seen in training, and the root represents the empty context. Each arc consumes one word. If a
state has no arc for a word, its failure arc backs off by dropping the oldest word, and the lookup is retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT = 0

# The stream is split into lanes of this many symbols that advance in lockstep, so NumPy can vectorize each step.
_SYMBOLS_PER_LANE = 128


@dataclass(frozen=True)
class DirichletSmoothing:
    """Hierarchical Dirichlet smoothing (MacKay and Peto, 1995) over add-half unigram probabilities.

    ``P(w | h) = (c(hw) + mu * P(w | h without its first word)) / (c(h) + mu)``. The strength ``mu = scale * c(h) **
    growth`` approximates the number of distinct words that follow ``h``, according to Heaps' law.
    """

    scale: float = 10.0
    growth: float = 0.7

    def strength(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the smoothing strength ``mu`` for each context count."""
        return self.scale * np.maximum(context_counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order: their last symbols, plus prefix and suffix indices into the (n-1)-grams."""

    last: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with failure arcs, weighted by log10 probabilities. The root has an arc for every symbol."""

    order: int
    symbols: int
    #: Arc lookup keys, encoded as ``state * symbols + symbol``.
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        ngrams_by_order: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_total: float,
        smoothing: DirichletSmoothing,
    ) -> BackoffAutomaton:
        """Build the automaton from the n-grams of each order, starting with unigrams, and their training counts.

        ``unigram_total`` is the sum of the add-half counts of all words, including the single unknown-word token.
        """
        vocab_size, counts = len(counts[0]), list(counts)
        probabilities = (counts[0] + 0.5) / unigram_total
        states = np.array([ROOT])
        arcs = []
        targets = []
        weights = []
        failure_targets = [states]
        failure_weights = [np.zeros(1)]
        for order, (ngrams, count) in enumerate(zip(ngrams_by_order, counts), start=1):
            if order > 1:
                context_counts = counts[order - 2][ngrams.prefix]
                # Hash collisions can inflate counts, so cap each n-gram's count at the count of its prefix.
                count = counts[order - 1] = np.minimum(count, context_counts)
                strength = smoothing.strength(context_counts)
                probabilities = (count + strength * probabilities[ngrams.suffix]) / (
                    context_counts + strength
                )
            # Unseen and highest-order n-grams have no state of their own, so they map to their suffix's state.
            source_states = states[ngrams.prefix]
            states = states[ngrams.suffix]
            if order < len(ngrams_by_order):
                seen = np.flatnonzero(count)
                strength = smoothing.strength(count[seen])
                new_state_ids = sum(map(len, failure_targets)) + np.arange(len(seen))
                failure_targets.append(states[seen])
                failure_weights.append(np.log10(strength / (count[seen] + strength)))
                states[seen] = new_state_ids
            has_arc = (count > 0) | (order == 1)
            arcs.append(source_states[has_arc] * vocab_size + ngrams.last[has_arc])
            targets.append(states[has_arc])
            weights.append(np.log10(probabilities[has_arc]))
        tables = map(
            np.concatenate, (targets, weights, failure_targets, failure_weights)
        )
        return cls(
            len(ngrams_by_order), vocab_size, pd.Index(np.concatenate(arcs)), *tables
        )

    def read(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state. Return the next states and the path weights, including any backoff."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                states[pending] * self.symbols + symbols[pending]
            )
            matched = pending[arc_ids >= 0]
            pending = pending[arc_ids < 0]
            arc_ids = arc_ids[arc_ids >= 0]
            weights[matched] += self.arc_weights[arc_ids]
            states[matched] = self.arc_targets[arc_ids]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return each symbol's weight in a left-to-right pass over the stream, starting at the root.

        A state depends only on the last ``order - 1`` symbols. Each lane therefore starts at the root that many
        symbols early as a warm-up, and reaches the correct state before its own segment begins.
        """
        starts = np.arange(0, len(stream), _SYMBOLS_PER_LANE)
        states = np.full(len(starts), ROOT)
        weights = np.empty(len(stream))
        for step in range(1 - self.order, _SYMBOLS_PER_LANE):
            lanes = slice(*np.searchsorted(starts + step, [0, len(stream)]))
            states[lanes], step_weights = self.read(
                states[lanes], stream[starts[lanes] + step]
            )
            if step >= 0:
                weights[starts[lanes] + step] = step_weights
        return weights
