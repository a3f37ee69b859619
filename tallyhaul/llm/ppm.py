"""Prediction by partial matching (PPM): per-byte code lengths under a static variable-order context tree.

An *n-gram* is a byte and its preceding bytes, packed into an integer with the most recent byte least significant.
Dropping an n-gram's lowest byte gives its context, and dropping a context's highest byte gives its parent node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhaul.llm.ragged import RaggedArray, concat_ranges

MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
START_PADDING_BYTE = 0xFF


def extract_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of ``texts``, with ``order`` bytes of context."""
    ngrams = texts.values.astype(np.min_scalar_type(_ngram_mask(order)))
    for lag in range(1, order + 1):
        lagged_bytes = np.roll(texts.values, lag)
        lagged_bytes[
            concat_ranges(texts.offsets[:-1], np.minimum(texts.lengths, lag))
        ] = START_PADDING_BYTE
        ngrams |= lagged_bytes.astype(ngrams.dtype) << 8 * lag
    return ngrams


@dataclass(frozen=True)
class _Level:
    """N-gram counts and per-context aggregates for one depth of the tree."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    counts_in_parent: np.ndarray


class ContextTree:
    """PPM model of one language, built from the ``counts`` of one or more distinct n-grams of the given order.

    A byte is coded in the longest context in which it was observed. Each longer context first codes an escape, whose
    count is its number of distinct bytes (method C), and those bytes are then excluded from the shorter contexts.
    After the empty context, the model falls back to a uniform distribution over the remaining bytes.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            unique_ngrams, ngram_indices = np.unique(
                ngrams & _ngram_mask(depth), return_inverse=True
            )
            ngram_counts = np.bincount(ngram_indices, counts)
            contexts, node_ids = np.unique(unique_ngrams >> 8, return_inverse=True)
            parent_counts = (
                self._counts(depth - 1, unique_ngrams)
                if depth
                else np.ones(len(unique_ngrams))
            )
            context_sums = (
                np.bincount(node_ids, ngram_counts),
                np.bincount(node_ids),
                np.bincount(node_ids, parent_counts),
            )
            self._levels.append(
                _Level(unique_ngrams, ngram_counts, contexts, *context_sums)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            pending = np.flatnonzero(uncoded)
            node_ids, exists = _search_sorted(
                level.contexts, (ngrams[pending] & _ngram_mask(depth)) >> 8
            )
            pending = pending[exists]
            node_ids = node_ids[exists]
            counts = self._counts(depth, ngrams[pending])
            escapes = level.escapes[node_ids]
            bits[pending] -= np.log2(
                np.where(counts, counts, escapes)
                / (level.totals[node_ids] - excluded[pending] + escapes)
            )
            excluded[pending], uncoded[pending] = (
                level.counts_in_parent[node_ids],
                counts == 0,
            )
        bits[uncoded] += np.log2(256 - excluded[uncoded])
        return bits

    def _counts(self, depth: int, ngrams: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        indices, exists = _search_sorted(level.grams, ngrams & _ngram_mask(depth))
        return level.counts[indices] * exists


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
