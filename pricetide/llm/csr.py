"""Compressed sparse row (CSR) matrices with row-wise multiplication.

Each output row is a weighted sum of the right matrix's rows, selected by the nonzeros of the left
row (Gustavson, "Two Fast Algorithms for Sparse Matrices", 1978), so the cost scales with the number
of nonzero products rather than the matrix dimensions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricetide.llm.arrays import concat_ranges, lengths_to_offsets, run_starts

# Rows per multiplication batch, chosen so that the working arrays fit in the CPU cache.
_ROWS_AT_ONCE = 16_384


class Csr(NamedTuple):
    """A CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, offsets: np.ndarray, columns: np.ndarray, width: int) -> Csr:
        """Build an incidence matrix, in which every stored value is 1."""
        return cls(offsets, columns, np.ones(len(columns), np.int32), width)

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height, dtype=np.int32), np.diff(self.offsets))

    def transposed(self) -> Csr:
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(offsets, self.rows()[order], self.values[order], self.height)

    def times(self, other: Csr) -> Csr:
        """Return the matrix product, with column indices sorted within each row."""
        batches = [
            self._row_products(self.offsets[start : start + _ROWS_AT_ONCE + 1], other)
            for start in range(0, max(self.height, 1), _ROWS_AT_ONCE)
        ]
        lengths, columns, values = map(np.concatenate, zip(*batches))
        return Csr(lengths_to_offsets(lengths), columns, values, other.width)

    def _row_products(self, offsets: np.ndarray, other: Csr) -> tuple[np.ndarray, ...]:
        """Return the product's row lengths, columns and values for the rows `offsets` delimits."""
        entries = slice(offsets[0], offsets[-1])
        n_rows = len(offsets) - 1
        starts = other.offsets[self.columns[entries]]
        lengths = other.offsets[1:][self.columns[entries]] - starts
        other_entries = concat_ranges(starts, lengths)
        rows = np.repeat(np.repeat(np.arange(n_rows), np.diff(offsets)), lengths)
        columns = other.columns[other_entries]
        products = (
            np.repeat(self.values[entries], lengths) * other.values[other_entries]
        )
        flat_indices = rows * other.width + columns
        order = np.argsort(flat_indices, kind="stable")
        group_starts = np.flatnonzero(run_starts(flat_indices[order]))
        sums = np.add.reduceat(products[order], group_starts, dtype=products.dtype)
        return (
            np.bincount(rows[group_starts], minlength=n_rows),
            columns[order[group_starts]],
            sums,
        )
