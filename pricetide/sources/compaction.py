"""Select table segments for compaction based on file size."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date

from pricetide.sources.layout import Period, period_start, plan_partitions
from pricetide.sources.manifest import Segment


def find_undersized_segments(
    segments: Iterable[Segment], target_bytes: int, period: Period, min_files: int
) -> list[Segment]:
    """Return segments to merge whose average file size is under half the target.

    A period qualifies only if it has at least `min_files` such files and merging reduces their
    count, so repeated compaction terminates. Larger files are skipped to limit write amplification.
    """
    by_period = defaultdict(list)
    for segment in segments:
        if 2 * segment.n_bytes < segment.n_files * target_bytes:
            by_period[period_start(min(segment.day_rows), period)].append(segment)
    selected = []
    for undersized in by_period.values():
        n_files = sum(segment.n_files for segment in undersized)
        partitions = plan_partitions(
            estimate_bytes_per_day(undersized), target_bytes, period
        )
        if n_files >= min_files and n_files > sum(
            partition.n_files for partition in partitions
        ):
            selected += undersized
    return selected


def find_oversized_segments(
    segments: Iterable[Segment], target_bytes: int
) -> list[Segment]:
    """Return segments whose average file size is more than twice the target."""
    return [
        segment
        for segment in segments
        if segment.n_bytes > 2 * segment.n_files * target_bytes
    ]


def day_rows(segments: Iterable[Segment]) -> Counter[date]:
    """Return the total row count per day across the segments."""
    counts = Counter()
    for segment in segments:
        counts.update(segment.day_rows)
    return counts


def estimate_bytes_per_day(segments: Iterable[Segment]) -> Counter[date]:
    """Estimate bytes per day by prorating each segment's size by its daily row counts."""
    sizes = Counter()
    for segment in segments:
        bytes_per_row = segment.n_bytes / sum(segment.day_rows.values())
        sizes.update(
            {day: n_rows * bytes_per_row for day, n_rows in segment.day_rows.items()}
        )
    return sizes
