"""Exact nearest-neighbour search over sparse non-negative vectors, using an inverted index with block-max pruning."""

from __future__ import annotations

import numpy as np

from tallyhaul.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

VECTORS_PER_BLOCK = 128
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index over sparse vectors, given as ``terms`` and their non-zero ``weights``.

    All posting lists are split into the same blocks of consecutive vectors, and each stores its maximum weight per
    block. These maxima give an upper bound on a query's dot product with any vector in a block.
    """

    def __init__(
        self,
        terms: RaggedArray,
        weights: np.ndarray,
        n_terms: int,
        block_vectors: int = VECTORS_PER_BLOCK,
    ) -> None:
        self._size = len(terms)
        self._blocks = -(-len(terms) // block_vectors)
        vector_ids = terms.owners()
        term_block_ids = terms.values * self._blocks + vector_ids // block_vectors
        order = np.argsort(term_block_ids, kind="stable")
        self._vectors = vector_ids[order]
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._blocks)
        )
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id.

        Blocks are scored in descending order of upper bound, doubling the batch size each iteration, until all
        remaining bounds are below the k-th best score.
        """
        bounds = weights @ self._maxima[terms]
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        batch_size = 2
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        while len(pending):
            scores = self._products(terms, weights, pending[:batch_size])
            hit_ids = np.flatnonzero(scores)
            top_ids = np.concatenate((top_ids, hit_ids))
            top_scores = np.concatenate((top_scores, scores[hit_ids]))
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    bounds[pending] >= top_scores[-1] - _ROUNDING_TOLERANCE
                ]
        return top_ids, top_scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        term_block_ids = (terms[:, None] * self._blocks + blocks).reshape(-1)
        lengths = self._offsets[term_block_ids + 1] - self._offsets[term_block_ids]
        postings = concat_ranges(self._offsets[term_block_ids], lengths)
        partial_scores = self._weights[postings] * weights.repeat(len(blocks)).repeat(
            lengths
        )
        return np.bincount(self._vectors[postings], partial_scores, self._size)
