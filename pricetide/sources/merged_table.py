"""Merge-on-read tables that streams append to, so a batch's cost depends only on its size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class MergeOnReadTable:
    """A `log` that may contain several rows per key, which `merge` reduces to one at read time.

    `merge` must accept its own output and be unaffected by duplicate rows, like min and max. This
    makes batch replays idempotent. A date-partitioned log must use the "day" period.
    """

    log: KeyedTable
    merge: Callable[[DataFrame], DataFrame]
    writes_before_compaction: int = 64

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self.merge(self.log.read())

    def add(self, df: DataFrame) -> None:
        """Append the rows, then compact affected days that exceed `writes_before_compaction`."""
        days = self.log.append(df)
        manifest = self.log.manifest()
        limit = self.writes_before_compaction
        self.log.rewrite(
            [day for day in days if len(manifest.holding([day])) > limit], self.merge
        )
