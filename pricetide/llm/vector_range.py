"""Score the vectors in one range of the forest index against the queries that probe it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetide.llm.arrays import run_starts

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_SCORES_PER_BATCH = 1 << 20


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def top_k_in_range(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return the top `k` entries by inner product within each probe's key range.

    Both tables have `id, vector` columns. An entry is in range if its `string` key is between the
    probe's `first` and `last`, inclusive. Entries with the probe's own id are excluded.
    """
    if not len(entries) or not len(probes):
        return NEIGHBOUR_SCHEMA.empty_table()
    entries = _limit_duplicate_vectors(entries, k + 1).sort_by("string")
    ids = entries["id"].to_numpy()
    query_ids = probes["id"].to_numpy()
    vectors, queries = (
        as_matrix(table["vector"]).astype(np.float64) for table in (entries, probes)
    )
    scaled_vectors = _scale_to_unit_ball(vectors, np.abs(vectors).max())
    scaled_queries = _scale_to_unit_ball(
        queries, np.abs(queries).max(axis=1, keepdims=True)
    )

    batches = []
    for probe_rows, start, stop in _batch_probes_by_range(
        entries["string"].to_numpy(), probes
    ):
        query_rows, entry_rows = _find_candidate_pairs(
            scaled_queries[probe_rows], scaled_vectors[start:stop], k + 1
        )
        not_self = query_ids[probe_rows[query_rows]] != ids[start + entry_rows]
        query_rows = probe_rows[query_rows[not_self]]
        entry_rows = start + entry_rows[not_self]
        # Unlike a matrix product, einsum gives identical vectors exactly equal scores.
        scores = np.einsum("ij,ij->i", queries[query_rows], vectors[entry_rows])
        order = np.lexsort((ids[entry_rows], -scores, query_rows))
        top_k = order[_index_in_run(query_rows[order]) < k]
        columns = [query_ids[query_rows[top_k]], ids[entry_rows[top_k]], scores[top_k]]
        batches.append(pa.record_batch(columns, schema=NEIGHBOUR_SCHEMA))
    return pa.Table.from_batches(batches, NEIGHBOUR_SCHEMA).combine_chunks()


def _limit_duplicate_vectors(entries: pa.Table, limit: int) -> pa.Table:
    """Keep the `limit` smallest ids per distinct vector, since ties are broken by the smaller id."""
    entries = entries.sort_by("id")
    vectors = np.ascontiguousarray(as_matrix(entries["vector"]))
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return entries.take(order[_index_in_run(group_ids[order]) < limit])


def _batch_probes_by_range(
    sorted_keys: np.ndarray, probes: pa.Table
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield `(probe_rows, start, stop)` for batches of probes that cover the same entry range."""
    starts = np.searchsorted(sorted_keys, probes["first"].to_numpy())
    stops = np.searchsorted(sorted_keys, probes["last"].to_numpy(), side="right")
    order = np.lexsort((stops, starts))
    for group in np.split(
        order, np.flatnonzero(run_starts(starts[order], stops[order]))[1:]
    ):
        start, stop = starts[group[0]], stops[group[0]]
        if stop > start:
            batch_size = 1 + _SCORES_PER_BATCH // (stop - start)
            yield from (
                (group[i : i + batch_size], start, stop)
                for i in range(0, len(group), batch_size)
            )


def _find_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the (query, vector) indices that may be in the top `k`, allowing for float32 rounding."""
    approx_scores = queries @ vectors.T
    kth = max(len(vectors) - k, 0)
    tolerance = 4 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps
    return np.nonzero(
        approx_scores >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - tolerance
    )


def _scale_to_unit_ball(vectors: np.ndarray, max_abs: np.ndarray | float) -> np.ndarray:
    """Scale the vectors to lie within the unit ball and cast them to float32."""
    scaled = vectors / max_abs
    return (scaled / np.linalg.norm(scaled, axis=1).max()).astype(np.float32)


def _index_in_run(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
