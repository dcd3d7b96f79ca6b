"""Hashing, range partitioning and query prefix selection for an LSH forest.

Each tree is a sorted array of long hash keys, where each bit is the sign of a random projection
(Bawa et al., "LSH Forest", 2005). Vectors separated by a small angle share long prefixes, and all
keys with a given prefix form a contiguous range of the array.

A key packs the tree index, the sign bits and some bits of the vector's id hash into one integer.
This gives all trees a single sort order and lets even identical vectors be range partitioned.
"""

from __future__ import annotations

import numpy as np

HASH_BITS = 40
ID_BITS = 16
MAX_TREES = 1 << (62 - HASH_BITS - ID_BITS)


class VectorHasher:
    """Hashes queries, and vectors with norm at most `radius`, for maximum inner product search."""

    def __init__(self, dimensions: int, radius: float, trees: int, seed: int):
        if not 0 < trees <= MAX_TREES:
            raise ValueError(f"A forest has from 1 to {MAX_TREES} trees")
        self.radius, self.trees = radius, trees
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal(
            (dimensions + 1, trees * HASH_BITS), np.float32
        )

    def of_vectors(self, vectors: np.ndarray, id_hashes: np.ndarray) -> np.ndarray:
        """Return each vector's hash key for each tree.

        An extra coordinate maps all vectors onto a sphere, where the largest inner product is the
        smallest angle (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs", 2015).
        """
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self._strings(scaled, extra_coord) | id_hashes[:, None] & (
            (1 << ID_BITS) - 1
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's hash key for each tree."""
        return self._strings(queries / np.abs(queries).max(axis=1, keepdims=True), 0)

    def _strings(
        self, vectors: np.ndarray, extra_coord: np.ndarray | float
    ) -> np.ndarray:
        points = np.empty((len(vectors), len(self.planes)), np.float32)
        points[:, :-1], points[:, -1] = vectors, extra_coord
        signs = np.packbits(points @ self.planes > 0, axis=1)
        packed = np.zeros((len(points), self.trees, 8), np.uint8)
        packed[:, :, : HASH_BITS // 8] = signs.reshape(
            len(points), self.trees, HASH_BITS // 8
        )
        return (
            packed.view("<i8")[:, :, 0] | np.arange(self.trees) << HASH_BITS
        ) << ID_BITS


class ForestPartitioner:
    """Top-level index of the forest, built from the sorted hash keys of a sample of its vectors.

    Partitions the forest into ranges of `range_strings` sampled keys each and estimates prefix
    sizes. Duplicate vectors count once in those estimates, since they could otherwise use up a
    query's entire candidate budget.
    """

    def __init__(self, sample_keys: np.ndarray, range_strings: int):
        sorted_keys = np.sort(sample_keys, axis=None)
        self.bounds = np.unique(sorted_keys[range_strings::range_strings])
        self.strings = (
            np.sort(np.unique(sample_keys >> ID_BITS, axis=0), axis=None) << ID_BITS
        )

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the range containing each key."""
        return np.searchsorted(self.bounds, keys, side="right").astype(np.int32)

    def prefixes(
        self, keys: np.ndarray, budget: int, least: int
    ) -> tuple[np.ndarray, ...]:
        """Return the inclusive key bounds of the prefix to probe for each query and tree.

        Starting from the longest match in any tree, prefixes are shortened in lockstep until they
        cover `budget` sampled keys across all trees and `least` in a single tree.
        """
        max_depths = self._descend(keys).max(axis=1, keepdims=True)
        depths = np.repeat(max_depths, keys.shape[1], axis=1)
        sizes = self._sizes(keys, depths)
        while True:
            shortfall = budget - sizes.sum(axis=1)
            below_min = sizes.max(axis=1) < least
            rows = np.flatnonzero(((shortfall > 0) | below_min) & (depths[:, 0] > 0))
            if not len(rows):
                return _prefix_bounds(keys, depths)
            gains = self._sizes(keys[rows], depths[rows] - 1) - sizes[rows]
            # On the last step, expand only as many trees as are needed to reach the budget.
            should_expand = (
                np.cumsum(gains, axis=1) - gains < shortfall[rows, None]
            ) | below_min[rows, None]
            depths[rows] -= should_expand
            sizes[rows] += gains * should_expand

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's longest common prefix length with a sampled key in the same tree."""
        indices = np.searchsorted(self.strings, keys)
        prev_keys, next_keys = (
            self.strings.take(indices + offset, mode="clip") for offset in (-1, 0)
        )
        _, differing_bits = np.frexp(
            np.minimum(keys ^ prev_keys, keys ^ next_keys) >> ID_BITS
        )
        return np.maximum(HASH_BITS - differing_bits.astype(np.int64), 0)

    def _sizes(self, keys: np.ndarray, depths: np.ndarray) -> np.ndarray:
        lower, upper = _prefix_bounds(keys, depths)
        return np.searchsorted(self.strings, upper, "right") - np.searchsorted(
            self.strings, lower
        )


def _prefix_bounds(
    keys: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    suffix_mask = (1 << (HASH_BITS + ID_BITS - depths)) - 1
    return keys & ~suffix_mask, keys | suffix_mask
