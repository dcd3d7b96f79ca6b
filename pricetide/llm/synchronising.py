"""Find all periodic runs of at least four repeats in integer sequences.

At scale t, a position is synchronising if the first or last of the next t + 1 windows of t symbols
has the minimum hash (Kempa and Kociumaka, "String Synchronizing Sets", 2019). This depends only on
the position's context of 2t symbols, so identical substrings select the same positions. Outside
highly periodic regions, at least one of any t consecutive positions is synchronising.

Four repeats of a period between t and 2t - 1 therefore contain two synchronising positions one
period apart, where the second is the next occurrence of the same context. These pairs give the
candidate periods, with the scale doubling on each pass. The shortest periods are found directly,
and the runs found so far define the highly periodic regions for the next scale. Every candidate is
verified against the original symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pricetide.llm.arrays import concat_ranges, run_starts

MIN_REPEATS = 4

_FIRST_SCALE = 4
_UNSELECTABLE = np.uint64(2**64 - 1)
# Odd multipliers with well-mixed bits, from the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def find_runs(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return rows of `sequence, start, length, period`, sorted by sequence, start and period.

    `symbols` holds concatenated sequences of the given `lengths` and must be non-negative. Each
    run is maximal in both directions and is reported with its smallest period.
    """
    ends = np.cumsum(lengths)
    # Append a unique separator to each sequence so that runs cannot cross sequence boundaries.
    text = np.insert(symbols.astype(np.int64), ends, -1 - np.arange(len(lengths)))
    sequence_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
    runs = _find_short_period_runs(text)

    positions = np.arange(len(text))
    hashes = _mix_hash(text.view(np.uint64))
    scale = 1
    while len(positions):
        context_hashes = _mix_hash(
            hashes * _HASH_MULTIPLIERS[0] + np.roll(hashes, -scale)
        )
        if scale >= _FIRST_SCALE:
            hashes[_find_periodic_windows(runs, positions, scale)] = _UNSELECTABLE
            sync_indices = _synchronising(hashes, scale)
            candidates = _find_candidate_periods(
                positions[sync_indices], context_hashes[sync_indices], scale
            )
            runs = np.vstack([runs, *_verified(text, candidates)])
        scale *= 2
        is_long_enough = (lengths >= MIN_REPEATS * scale)[sequence_ids[positions]]
        positions = positions[is_long_enough]
        hashes = context_hashes[is_long_enough]

    starts, run_lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    run_sequence_ids = sequence_ids[starts]
    sequence_offsets = (ends - lengths)[run_sequence_ids] + run_sequence_ids
    return np.column_stack(
        [run_sequence_ids, starts - sequence_offsets, run_lengths, periods]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(29)
    mixed += _HASH_MULTIPLIERS[0]
    return mixed


def _find_short_period_runs(text: np.ndarray) -> np.ndarray:
    """Return `start, length, period` for runs with a period below `_FIRST_SCALE`."""
    runs_by_period = []
    for period in range(1, _FIRST_SCALE):
        edges = np.diff(text[period:] == text[:-period], prepend=False, append=False)
        starts, stops = np.flatnonzero(edges).reshape(-1, 2).T
        runs = np.column_stack(
            [starts, stops - starts + period, np.full(len(starts), period)]
        )
        runs_by_period.append(runs[runs[:, 1] >= MIN_REPEATS * period])
    runs = np.vstack(runs_by_period)
    # Deduplicate, since multiples of a run's period match the same span.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[run_starts(runs[:, 0], runs[:, 1])]


def _find_periodic_windows(
    runs: np.ndarray, positions: np.ndarray, scale: int
) -> np.ndarray:
    """Return indices into `positions` whose window of `scale` symbols has at least four repeats."""
    starts, lengths, periods = runs.T
    start_indices = np.searchsorted(positions, starts)
    is_present = positions.take(start_indices, mode="clip") == starts
    has_window = is_present & (periods * MIN_REPEATS <= scale) & (lengths >= scale)
    return concat_ranges(start_indices[has_window], lengths[has_window] - scale + 1)


def _synchronising(hashes: np.ndarray, scale: int) -> np.ndarray:
    window_min, width = hashes, 1
    while width < scale:
        window_min = np.minimum(window_min[:-width], window_min[width:])
        width = 2 * width
    window_min = np.minimum(window_min[:-1], hashes[scale:])
    is_min_at_edge = (window_min == hashes[:-scale]) | (window_min == hashes[scale:])
    return np.flatnonzero(is_min_at_edge & (window_min != _UNSELECTABLE))


def _find_candidate_periods(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> list[list[int]]:
    """Return sorted `period, position` pairs where a context next recurs at this scale."""
    order = np.argsort(context_hashes, kind="stable")
    positions, periods = positions[order], np.diff(positions[order])
    is_candidate = (
        ~run_starts(context_hashes[order])[1:]
        & (periods >= scale)
        & (periods < 2 * scale)
    )
    candidates = np.column_stack([periods[is_candidate], positions[:-1][is_candidate]])
    return candidates[np.lexsort(candidates.T[::-1])].tolist()


def _verified(
    text: np.ndarray, candidates: list[list[int]]
) -> Iterator[tuple[int, int, int]]:
    """Extend candidates both ways and yield valid runs, skipping any in the last checked span."""
    checked_until = [0, 0]
    for candidate in candidates:
        if candidate < checked_until:
            continue
        period, position = candidate
        right_length = _common_prefix_length(text[position:], text[position + period :])
        left_length = _common_prefix_length(
            text[:position][::-1], text[: position + period][::-1]
        )
        checked_until = [period, position + right_length]
        if left_length + right_length + period >= MIN_REPEATS * period:
            yield position - left_length, left_length + right_length + period, period


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        stop = min(4 * start + 256, limit)
        mismatches = left[start:stop] != right[start:stop]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = stop
    return limit
