"""Replace a folder that external consumers read, without exposing partial writes.

A new version is staged in the sibling `_editions` folder and renamed to the target path only
once it is complete. The previous version is archived in `_editions`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from pricetide.sources import filesystem

VERSIONS_FOLDER = "_editions"

_READY, _READY_PARTS = "ready", "ready-parts"


class PublishedFolder:
    """A folder of plain files, overwritten in full or by partition by one job at a time.

    Renaming the staged files to `ready` is the commit point. Two more renames swap them in; if
    the application crashes in between, `sources` finds them and the next job completes the swap.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        parent, _, name = self.path.rpartition("/")
        self._editions = filesystem.join(parent, VERSIONS_FOLDER, name)

    def sources(self) -> list[str]:
        """Return the paths that make up one complete version; empty before the first publish."""
        pending_paths = [
            source for source, target in self._pending() if not self._exists(target)
        ]
        return [self.path, *pending_paths] if self._exists(self.path) else pending_paths

    def replace(self, write: Callable[[str], None]) -> None:
        """Call `write` with a staging path, and publish its output if it succeeds."""
        filesystem.require_replaceable(self.spark, self.path)
        self._publish(write, _READY)

    def replace_parts(self, write: Callable[[str], None]) -> None:
        """Like `replace`, but overwrite only the partitions that `write` produces."""
        self._publish(write, _READY_PARTS)

    def obsolete(self, cutoff: datetime) -> list[str]:
        """Return the paths of versions that were replaced or abandoned before `cutoff`."""
        names = set(filesystem.list_folder(self.spark, self._editions)) - {
            _READY,
            _READY_PARTS,
        }
        paths = (filesystem.join(self._editions, name) for name in sorted(names))
        return [
            path for path in paths if filesystem.modified_at(self.spark, path) < cutoff
        ]

    def _publish(self, write: Callable[[str], None], ready_name: str) -> None:
        self._put_in_place()
        staging = filesystem.NewFolder(self.spark, self._new_name("unfinished"))
        with staging.removed_on_failure():
            data_path = filesystem.join(staging.path, "files")
            write(data_path)
            filesystem.rename(
                self.spark, data_path, filesystem.join(self._editions, ready_name)
            )
        staging.remove()
        self._put_in_place()

    def _pending(self) -> list[tuple[str, str]]:
        """Return (source, target) paths for committed folders that are not yet swapped in."""
        full, parts = (
            filesystem.join(self._editions, name) for name in (_READY, _READY_PARTS)
        )
        if self._exists(full):
            return [(full, self.path)]
        names = (
            name for name in filesystem.list_folder(self.spark, parts) if "=" in name
        )
        return [
            (filesystem.join(parts, name), filesystem.join(self.path, name))
            for name in names
        ]

    def _put_in_place(self) -> None:
        archive_folder = self._new_name("replaced")

        def archive(path: str) -> None:
            if self._exists(path):
                archive_path = filesystem.join(archive_folder, path.rpartition("/")[2])
                filesystem.rename(self.spark, path, archive_path)

        for source, target in self._pending():
            archive(target)
            filesystem.rename(self.spark, source, target)
        archive(filesystem.join(self._editions, _READY_PARTS))

    def _new_name(self, state: str) -> str:
        return filesystem.join(self._editions, f"{state}-{uuid.uuid4().hex}")

    def _exists(self, path: str) -> bool:
        return filesystem.exists(self.spark, path)
