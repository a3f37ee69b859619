"""Word shingling and MinHash signatures using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhaul.llm.hashing import splitmix64
from tallyhaul.llm.ragged import RaggedArray, lengths_to_offsets

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 1 in 50,000 at the threshold and 1 in 8 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct ASCII-lowercased word shingles. Too few words yield one shingle; no words yield none."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_alike(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def shingle_hashes(self, texts: pa.Array) -> RaggedArray:
        """Return the :meth:`shingles` of each text as 64-bit hashes in ascending order."""
        shingle_sets = [
            self._hashes(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return RaggedArray(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature row per set: the minimum hash in each of ``bands * rows`` bins of the hash space.

        Densification fills each empty bin from the first non-empty bin in its own fixed random probe sequence, so
        two sets still match in that bin with probability equal to their similarity (Shrivastava, 2017).
        """
        bins = self.bands * self.rows
        min_hashes = np.full((len(sets), bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            sets.owners() * bins + (sets.values % bins).astype(np.int64),
            sets.values,
        )
        is_filled = min_hashes != _EMPTY_BIN
        row_indices, empty_bins = np.nonzero(~is_filled & (sets.lengths > 0)[:, None])
        for probes in _densification_probes(bins):
            if not len(row_indices):
                break
            source_bins = probes[empty_bins]
            is_hit = is_filled[row_indices, source_bins]
            min_hashes[row_indices[is_hit], empty_bins[is_hit]] = min_hashes[
                row_indices[is_hit], source_bins[is_hit]
            ]
            row_indices = row_indices[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return min_hashes

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's shingle set ``size``, a 128-bit ``digest`` of the set, and LSH ``buckets``, one per band."""
        sets = self.shingle_hashes(texts)
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(sets))
        for values in self.signatures(sets).reshape(-1, self.rows).T:
            buckets = splitmix64(buckets ^ values)
        return {
            "size": pa.array(sets.lengths),
            "digest": pa.array(
                [xxh3_128_digest(sets[row]) for row in range(len(sets))]
            ),
            "buckets": RaggedArray(
                buckets.view(np.int64), np.arange(len(sets) + 1) * self.bands
            ).to_lists(),
        }

    def _hashes(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return hashes
        hashes = splitmix64(
            np.correlate(
                hashes, _position_multipliers(self.shingle_words)[: len(words)]
            )
        )
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


@cache
def _position_multipliers(words: int) -> np.ndarray:
    return splitmix64(np.arange(words, dtype=np.uint64)) | np.uint64(1)


@cache
def _densification_probes(bins: int) -> np.ndarray:
    """Return the probe table, where row k holds the bin that each empty bin probes on its k-th attempt."""
    return np.argsort(
        splitmix64(np.arange(bins * bins, dtype=np.uint64)).reshape(bins, bins), axis=0
    )
