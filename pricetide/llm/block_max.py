"""Exact top-k cosine similarity search with a block-max inverted index.

Examples are partitioned into blocks, and the index stores each term's maximum weight per block
(Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). This gives an
upper bound on a query's score in each block. The block with the highest bound is scored first,
and the others are skipped unless they could still change the top k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricetide.llm.arrays import concat_ranges, lengths_to_offsets, run_starts

# A hit is packed into one integer: the cosine, quantized to 2^-38, in the high bits and the
# inverted example index in the low bits. Sorting hits therefore ranks by score and breaks ties by
# example index, regardless of floating-point error in the sums.
_EXAMPLE_BITS = 24
_MAX_EXAMPLE_INDEX = (1 << _EXAMPLE_BITS) - 1
_SCORE_STEPS = 1 << 38
_QUERIES_PER_PRODUCT = 256
_QUERIES_PER_FETCH = 32
_LISTS_PER_BATCH = 16_384
# Terms shared by at least this fraction of query-example pairs are stored in a dense matrix.
_DENSE_SHARE = 1 / 64
# Queries with at least this fraction of the dense terms are multiplied by the full matrix.
_PRODUCT_SHARE = 1 / 16


class SparseRows(NamedTuple):
    """The positive entries of a matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def between(self, first: int, stop: int) -> SparseRows:
        """Return the rows in `[first, stop)`, reindexed from 0."""
        span = slice(
            *np.searchsorted(self.rows, np.array([first, stop], self.rows.dtype))
        )
        return SparseRows(self.rows[span] - first, self.terms[span], self.weights[span])

    def of_rows(self, rows: np.ndarray) -> SparseRows:
        """Return the given rows, reindexed from 0."""
        starts, stops = np.searchsorted(
            self.rows, np.array([rows, rows + 1], self.rows.dtype)
        )
        indices = concat_ranges(starts, stops - starts)
        new_rows = np.arange(len(rows)).repeat(stops - starts)
        return SparseRows(
            new_rows, self.terms.take(indices), self.weights.take(indices)
        )


class _PackedLists:
    """Contiguous array slices, stored as Arrow binary values so each is fetched with one copy."""

    def __init__(self, values: np.ndarray, starts: np.ndarray):
        offsets = np.append(starts, len(values)) * values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
        strings = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        self.dtype = values.dtype
        self.strings = strings.cast(pa.binary())

    def take(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and concatenated values of the given lists."""
        _, offsets, values = self.strings.take(lists).buffers()
        offsets = (
            np.frombuffer(offsets, np.int32, len(lists) + 1) // self.dtype.itemsize
        )
        return offsets, np.frombuffer(values, self.dtype, offsets[-1])


class Block:
    """Posting lists for a block of `examples`.

    The rows of `entries` are local ids (positions in `examples`), which are stored in `seats`.
    Term frequencies have low cardinality, so each list is sorted by weight and its weights are
    run-length encoded. `popularity` is the fraction of queries expected to contain each term. It
    affects only performance.
    """

    def __init__(
        self, examples: np.ndarray, entries: SparseRows, popularity: np.ndarray
    ):
        if examples.max() > _MAX_EXAMPLE_INDEX:
            raise ValueError(
                f"An index holds at most {_MAX_EXAMPLE_INDEX + 1} examples"
            )
        self.examples = examples
        self.levels = np.unique(entries.weights)
        sort_keys = np.searchsorted(self.levels, entries.weights)
        # Store the most frequently read lists together for CPU cache locality.
        ranked_terms = np.argsort(-popularity, kind="stable")
        sort_keys += (np.argsort(ranked_terms) * len(self.levels))[entries.terms]
        order = np.argsort(sort_keys, kind="stable")
        starts = np.flatnonzero(run_starts(sort_keys[order]))
        ranks, codes = np.divmod(sort_keys[order[starts]], len(self.levels))
        lengths = np.diff(starts, append=len(order))
        list_starts = np.flatnonzero(run_starts(ranks))

        id_dtype, code_dtype = map(
            np.min_scalar_type, (len(examples), len(self.levels))
        )
        self.terms = ranked_terms[ranks[list_starts]].astype(np.int32)
        self.run_offsets = np.append(list_starts, len(starts)).astype(np.int32)
        self.run_codes = codes.astype(code_dtype)
        self.run_lengths = lengths.astype(id_dtype)
        self.seats = _PackedLists(
            entries.rows.astype(id_dtype)[order], starts[list_starts]
        )
        pair_rates = (
            popularity[self.terms]
            * np.add.reduceat(lengths, list_starts)
            / len(examples)
        )
        self.dense_lists = np.flatnonzero(pair_rates >= _DENSE_SHARE)

    def postings(
        self, lists: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the offsets, local ids and weights (scaled by `factors`) of the given lists."""
        _, weights, lengths = self._weighted_runs(lists, factors)
        return *self.seats.take(lists), weights.repeat(lengths)

    def totals(self, local_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` by local example id."""
        return np.bincount(local_ids, values, len(self.examples))

    def products(
        self, queries: SparseRows, n_queries: int, n_terms: int
    ) -> Iterator[_DotProducts]:
        """Yield each query's dot products with all examples in the block.

        Dense terms use matrix multiplication; the rest are accumulated from their posting lists.
        """
        # Map each term to a dense matrix row (negative), a posting list (positive), or 0 if absent.
        term_slots = np.zeros(n_terms, np.int32)
        n_dense = len(self.dense_lists)
        term_slots[self.terms] = 1 + np.arange(len(self.terms))
        term_slots[self.terms[self.dense_lists]] = np.arange(n_dense) - n_dense
        for start in range(0, n_queries, _QUERIES_PER_PRODUCT):
            batch = np.zeros((min(_QUERIES_PER_PRODUCT, n_queries - start), n_dense))
            rows, terms, weights = queries.between(start, start + len(batch))
            slots = term_slots.take(terms)
            dense = np.flatnonzero(slots < 0)
            sparse = np.flatnonzero(slots > 0)
            batch[rows[dense], slots[dense]] = weights[dense]
            lists = SparseRows(rows[sparse], slots[sparse] - 1, weights[sparse])
            sums = zip(
                self._list_sums(lists, len(batch)), self._matrix_sums(batch), batch
            )
            yield from (_DotProducts(*parts, self._by_example) for parts in sums)

    def _list_sums(self, lists: SparseRows, n_queries: int) -> Iterator[np.ndarray]:
        """Accumulate posting lists one query at a time, so the arrays stay in the CPU cache."""
        for start in range(0, n_queries, _QUERIES_PER_FETCH):
            batch = lists.between(start, start + _QUERIES_PER_FETCH)
            offsets = np.searchsorted(
                batch.rows, range(min(_QUERIES_PER_FETCH, n_queries - start) + 1)
            )
            id_offsets, local_ids = self.seats.take(batch.terms)
            run_offsets, weights, lengths = self._weighted_runs(
                batch.terms, batch.weights
            )
            for span, runs in zip(
                _offsets_to_slices(id_offsets[offsets]),
                _offsets_to_slices(run_offsets[offsets]),
            ):
                yield self.totals(local_ids[span], weights[runs].repeat(lengths[runs]))

    def _matrix_sums(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        matrix = self._by_term
        queries = queries.astype(np.float32)
        dense_mask = np.count_nonzero(queries, axis=1) >= _PRODUCT_SHARE * len(matrix)
        dense_sums = iter(queries[dense_mask] @ matrix)
        for row, is_dense in zip(queries, dense_mask):
            yield (
                next(dense_sums) if is_dense else np.dot(row[row > 0], matrix[row > 0])
            )

    def _weighted_runs(
        self, lists: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts = self.run_offsets.take(lists)
        n_runs = self.run_offsets[1:].take(lists) - starts
        runs = concat_ranges(starts, n_runs)
        weights = self.levels.take(self.run_codes.take(runs)) * factors.repeat(n_runs)
        return (
            lengths_to_offsets(n_runs),
            weights,
            self.run_lengths.take(runs).astype(np.intp),
        )

    @cached_property
    def _by_example(self) -> np.ndarray:
        matrix = np.zeros((len(self.examples), len(self.dense_lists)))
        for column, list_index in zip(matrix.T, self.dense_lists[:, None]):
            _, local_ids, weights = self.postings(list_index, np.ones(1))
            column[local_ids] = weights
        return matrix

    @cached_property
    def _by_term(self) -> np.ndarray:
        return np.ascontiguousarray(self._by_example.T, np.float32)


class _DotProducts(NamedTuple):
    """One query's dot products within a block, with the dense part in single precision.

    Single precision is twice as fast, and accurate enough to select candidates for `exact`.
    """

    list_sums: np.ndarray
    matrix_sums: np.ndarray
    asked: np.ndarray
    by_example: np.ndarray

    @property
    def error(self) -> float:
        """Upper bound on the relative error of `estimates`, whose summands are all positive."""
        return (len(self.asked) + 2) * 2.0**-23

    def estimates(self) -> np.ndarray:
        """Return approximate dot products with all examples."""
        return self.list_sums + self.matrix_sums

    def exact(self, local_ids: np.ndarray) -> np.ndarray:
        """Return double-precision dot products with the given examples."""
        return (
            self.list_sums.take(local_ids)
            + self.by_example.take(local_ids, axis=0) @ self.asked
        )


class BlockMaxIndex:
    """An index over `blocks`, weighted by `term_weights`, that returns only `eligible` examples.

    Blocks take about as much memory as the examples and can be shared between indexes.
    """

    def __init__(
        self, blocks: Sequence[Block], term_weights: np.ndarray, eligible: np.ndarray
    ):
        self.blocks = blocks
        self.term_weights = term_weights
        self.eligible = eligible

    def top(
        self, queries: SparseRows, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` examples and their cosines per L2-normalized query, padded with 0."""
        hits = np.zeros((n_queries, k), np.int64)
        bounds = self._bounds(queries, n_queries)
        best_block = bounds.argmax(axis=0) if self.blocks else None
        weighted = queries._replace(
            weights=queries.weights * self.term_weights[queries.terms]
        )
        for is_first_pass in (True, False):
            for block_id, bound in enumerate(bounds):
                is_active = ((best_block == block_id) == is_first_pass) & (
                    bound >= _min_competitive_score(hits[:, 0])
                )
                if len(active := np.flatnonzero(is_active)):
                    hits[active] = self._score(
                        block_id, weighted.of_rows(active), hits[active]
                    )
        cosines = (hits[:, ::-1] >> _EXAMPLE_BITS) / _SCORE_STEPS
        return (
            np.where(
                cosines > 0,
                _MAX_EXAMPLE_INDEX - (hits[:, ::-1] & _MAX_EXAMPLE_INDEX),
                0,
            ),
            cosines,
        )

    @cached_property
    def _scales(self) -> list[np.ndarray]:
        """L2 normalization factors for each block's examples, or 0 for ineligible examples."""

        def compute_scales(block: Block) -> np.ndarray:
            sq_norms = np.zeros(len(block.examples))
            for _, local_ids, weights in self._weighted_postings(block):
                sq_norms += block.totals(local_ids, weights * weights)
            return self.eligible[block.examples] / np.sqrt(
                np.where(sq_norms > 0, sq_norms, 1)
            )

        return [compute_scales(block) for block in self.blocks]

    @cached_property
    def _maxima(self) -> list[np.ndarray]:
        """The maximum normalized weight of each posting list in each block, rounded up."""

        def compute_maxima(block: Block, scales: np.ndarray) -> np.ndarray:
            parts = [
                np.maximum.reduceat(weights * scales[local_ids], offsets[:-1])
                for offsets, local_ids, weights in self._weighted_postings(block)
            ]
            return np.concatenate([[], *parts], dtype=np.float32) * np.float32(1 + 1e-6)

        return list(map(compute_maxima, self.blocks, self._scales))

    def _weighted_postings(self, block: Block) -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(block.terms), _LISTS_PER_BATCH):
            lists = np.arange(start, min(start + _LISTS_PER_BATCH, len(block.terms)))
            yield block.postings(lists, self.term_weights[block.terms[lists]])

    def _bounds(self, queries: SparseRows, n_queries: int) -> np.ndarray:
        """Return an upper bound on the cosine for each block and query."""
        bounds = np.zeros((len(self.blocks), n_queries))
        max_weights = np.zeros(len(self.term_weights), np.float32)
        rows, row_starts = np.unique(queries.rows, return_index=True)
        for bound, block, maxima in zip(bounds, self.blocks, self._maxima):
            max_weights[block.terms] = maxima
            bound[rows] = np.add.reduceat(
                queries.weights * max_weights[queries.terms], row_starts
            )
            max_weights[block.terms] = 0
        return bounds

    def _score(
        self, block_id: int, queries: SparseRows, hits: np.ndarray
    ) -> np.ndarray:
        """Score one block and merge the results into each query's sorted `hits`."""
        block = self.blocks[block_id]
        scales = self._scales[block_id]
        k = hits.shape[1]
        tie_breaks = _MAX_EXAMPLE_INDEX - block.examples
        products = block.products(queries, len(hits), len(self.term_weights))
        for query_hits, threshold, sums in zip(
            hits, _min_competitive_score(hits[:, 0]).tolist(), products
        ):
            cosines = sums.estimates()
            margin = 1 - 2 * sums.error
            cosines *= scales
            if not query_hits[0]:
                threshold = max(
                    threshold, _top_k_lower_bound(cosines, k) - 2 / _SCORE_STEPS
                )
            [local_ids] = (cosines >= threshold * margin).nonzero()
            if len(local_ids) > k:
                cosines = cosines.take(local_ids)
                local_ids = local_ids[
                    cosines
                    >= _top_k_lower_bound(cosines, k) * margin - 2 / _SCORE_STEPS
                ]
            if len(local_ids):
                quantized = np.rint(
                    sums.exact(local_ids) * scales.take(local_ids) * _SCORE_STEPS
                )
                new_hits = quantized.astype(
                    np.int64
                ) << _EXAMPLE_BITS | tie_breaks.take(local_ids)
                query_hits[:] = np.sort(np.concatenate([query_hits, new_hits]))[-k:]
        return hits


def cluster_similar_rows(profiles: np.ndarray, size: int) -> list[np.ndarray]:
    """Partition the rows into clusters of at most `size` similar rows, for tight block bounds.

    Each cluster is split along its first principal component (Boley, "Principal Direction
    Divisive Partitioning", 1998), at the point that maximizes the between-cluster variance.
    """
    clusters, pending = [], [np.arange(len(profiles))]
    while pending:
        if len(rows := pending.pop()) <= size:
            clusters += [rows] if len(rows) else []
            continue
        centred = profiles[rows] - profiles[rows].mean(axis=0)
        projected = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        order = np.argsort(projected, kind="stable")
        n_left = np.arange(1, len(rows))
        separation = np.cumsum(projected[order])[:-1] ** 2 / (
            n_left * (len(rows) - n_left)
        )
        split = (
            n_left[separation.argmax()]
            if projected.max() > projected.min()
            else len(rows) // 2
        )
        pending += np.split(rows[order], [split])
    return clusters


def _top_k_lower_bound(values: np.ndarray, k: int) -> float:
    """Return a lower bound on the `k`-th largest value, or 0 if there are fewer than `k`."""
    if n_rows := len(values) // (8 * k):
        values = values[: n_rows * 8 * k].reshape(n_rows, -1).max(axis=0)
    return np.partition(values, -k)[-k] if len(values) >= k else 0.0


def _offsets_to_slices(offsets: np.ndarray) -> Iterator[slice]:
    return (slice(*bounds) for bounds in pairwise(offsets.tolist()))


def _min_competitive_score(worst_hit: np.ndarray) -> np.ndarray:
    """Return a positive cosine threshold below which no example can displace `worst_hit`."""
    quantized = worst_hit >> _EXAMPLE_BITS
    return (quantized + (quantized == 0) - 0.75) / _SCORE_STEPS
