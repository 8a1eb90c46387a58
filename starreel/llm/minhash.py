"""Word shingling, MinHash signatures and exact Jaccard similarity for a block of texts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from xxhash import xxh32_intdigest

from starreel.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from starreel.llm.words import split_words, window_hashes


class Shingles(NamedTuple):
    """64-bit shingle hashes for multiple texts, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(
        cls, word_hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ) -> Shingles:
        """Shingle each word range. A non-empty range shorter than ``length`` yields one shingle."""
        offsets = sizes_to_offsets(np.maximum(sizes, length))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], sizes)] = word_hashes[
            concat_ranges(starts, sizes)
        ]
        counts = np.maximum(sizes - length + 1, np.minimum(sizes, 1))
        return cls(
            window_hashes(padded, length)[concat_ranges(offsets[:-1], counts)],
            sizes_to_offsets(counts),
        )

    @classmethod
    def sets_of(cls, texts: Sequence[bytes], length: int) -> Shingles:
        """Return the sorted, deduplicated shingles of each text."""
        words = split_words(texts)
        sizes = np.diff(words.offsets)
        hashes, offsets = cls.of_words(
            words.hashes(), words.offsets[:-1], sizes, length
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_indices = run_offsets(offsets_to_parent_indices(offsets), hashes)[:-1]
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def minima(self, n_permutations: int) -> np.ndarray:
        """Return one MinHash signature row per text, with one 32-bit value per permutation."""
        has_shingles = self.sizes > 0
        starts = self.offsets[:-1][has_shingles]
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        signatures = np.zeros((len(has_shingles), n_permutations), np.uint32)
        for seed in range(n_permutations):
            permuted = values * np.uint32(xxh32_intdigest(b"", seed) | 1)
            signatures[has_shingles, seed] = np.minimum.reduceat(permuted, starts)
        return signatures

    def are_similar(
        self, query: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Check whether each candidate's Jaccard similarity to ``query`` reaches ``min_percent``.

        Requires sorted, non-empty shingle sets from :meth:`sets_of`.
        """
        query_hashes = self.hashes[self.offsets[query] : self.offsets[query + 1]]
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_hashes = self.hashes[concat_ranges(self.offsets[candidates], sizes)]
        is_match = (
            query_hashes.take(query_hashes.searchsorted(candidate_hashes), mode="clip")
            == candidate_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_match, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= min_percent * (
            len(query_hashes) + sizes - intersection_sizes
        )
