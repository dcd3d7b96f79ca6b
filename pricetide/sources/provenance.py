"""Detect which days of an output are stale relative to its source table.

Each output records the source's per-day version stamps. Unlike modification times, these survive
a copy or restore of the warehouse, and unlike file names, they survive compaction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pricetide.sources import filesystem
from pricetide.sources.keyed_table import KeyedTable

_PROVENANCE_FILE = "_made_from.txt"


@contextmanager
def changed_days(
    source: KeyedTable, output: str, recipe: str = ""
) -> Iterator[list[date]]:
    """Yield the stale days to refresh, and mark them up to date if the `with` block succeeds.

    `recipe` is any text describing how the `output` folder is built; changing it invalidates all
    days. The block must re-read the source. Concurrent writes are picked up by the next run.
    """
    spark = source.spark
    path = filesystem.join(output, _PROVENANCE_FILE)
    recipe_hash = hashlib.sha256(recipe.encode()).hexdigest()[:16]
    lines = {
        day: f"{day} {stamp} {recipe_hash}"
        for day, stamp in source.manifest().stamps.items()
    }
    recorded = set(filesystem.read_text(spark, path).splitlines())
    stale_days = sorted(day for day, line in lines.items() if line not in recorded)
    if not recorded <= set(lines.values()):
        # Invalidate first: after a partial failure, these days match neither the old nor new recipe.
        filesystem.write_text(
            spark, path, "\n".join(sorted(recorded & set(lines.values())))
        )
    yield stale_days
    if stale_days:
        filesystem.write_text(spark, path, "\n".join(sorted(lines.values())))
