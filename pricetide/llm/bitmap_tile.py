"""Pairwise comparison of the shingle sets within a tile.

Each set is hashed into a bitmap. A bit set in only one of two bitmaps implies a shingle present in
only one of the sets, so the Hamming distance gives an upper bound on their overlap (Sandes et al.,
"Bitmap Filter", 2020). Exact intersections are computed only for pairs that pass this filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pricetide.llm.shingles import SimilaritySettings

_BITS_PER_SHINGLE = 8


class Tile:
    """Sorted, non-empty sets of similar size. With `sides`, only cross-side pairs are compared."""

    def __init__(
        self,
        sets: list[np.ndarray],
        similarity: SimilaritySettings,
        sides: np.ndarray | None = None,
    ):
        self.sets = sets
        self.similarity = similarity
        self.sides = np.arange(len(sets)) if sides is None else sides
        self.sizes = np.array([len(shingles) for shingles in sets])
        n_bits = 64 * (int(self.sizes.max()) * _BITS_PER_SHINGLE // 64 + 1)
        self.bitmaps = np.stack([_build_bitmap(shingles, n_bits) for shingles in sets])

    def overlap_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size between `row` and each candidate."""
        hamming_distances = np.bitwise_count(
            self.bitmaps[candidates] ^ self.bitmaps[row]
        ).sum(1, np.int64)
        size = self.sizes[row]
        candidate_sizes = self.sizes[candidates]
        return np.minimum(
            (size + candidate_sizes - hamming_distances) // 2,
            np.minimum(size, candidate_sizes),
        )

    def links(self) -> Iterator[tuple[int, int, int]]:
        """Yield each row pair that meets the similarity threshold, with its intersection size."""
        rows = np.arange(len(self.sets))
        for row in rows:
            for candidate in self._candidates(row, rows):
                if overlap := self._linking_overlap(row, candidate):
                    yield row, candidate, overlap

    def connect(self, component_ids: np.ndarray) -> np.ndarray:
        """Return the lowest row index in each row's connected component.

        Rows with equal `component_ids` are already connected. Connected rows are not compared
        again, so a tile of near-duplicates costs one intersection per row.
        """
        _, first_indices, inverse_indices = np.unique(
            component_ids, return_index=True, return_inverse=True
        )
        roots = first_indices[inverse_indices]
        for row in range(len(roots) - 1):
            for candidate in self._candidates(row, roots):
                if roots[row] != roots[candidate] and self._linking_overlap(
                    row, candidate
                ):
                    min_root, max_root = sorted(roots[[row, candidate]])
                    roots[roots == max_root] = min_root
        return roots

    def _candidates(self, row: int, component_ids: np.ndarray) -> np.ndarray:
        is_eligible = (component_ids[row:] != component_ids[row]) & (
            self.sides[row:] != self.sides[row]
        )
        candidates = row + np.flatnonzero(is_eligible)
        bounds = self.overlap_bounds(row, candidates)
        return candidates[
            self.similarity.is_reached(bounds, self.sizes[row], self.sizes[candidates])
        ]

    def _linking_overlap(self, row: int, candidate: int) -> int:
        """Return the exact intersection size if the pair meets the similarity threshold, else 0."""
        merged = np.concatenate([self.sets[row], self.sets[candidate]])
        merged.sort(kind="stable")
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return overlap * self.similarity.is_reached(
            overlap, self.sizes[row], self.sizes[candidate]
        )


def _build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    bits = np.zeros(n_bits, bool)
    bits[shingles % n_bits] = True
    return np.packbits(bits).view(np.uint64)
