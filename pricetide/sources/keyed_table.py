"""Keyed Parquet tables with optimistic concurrency control for batch and streaming writers.

Plain Parquet has no MERGE, so inserts use an anti-join and updates rewrite the files for the
affected days. Both stage their output in a separate folder and then commit it to the table's
`manifest`. If a concurrent writer has changed the same days, an insert drops the conflicting keys
and an update retries from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricetide.functions import dates
from pricetide.functions.text import quote_identifier
from pricetide.scratch import cached
from pricetide.session import run_concurrently
from pricetide.sources import compaction, filesystem, layout
from pricetide.sources.manifest import (
    MANIFESTS,
    CommitLog,
    Manifest,
    Segment,
    days_in,
    new_write_name,
    unused_folders,
)

# Partition date for all rows of a table that has no date column.
_PLACEHOLDER_DATE = date(1970, 1, 1)
# Weight, in rows, of the default row size in size estimates, since tiny files are mostly metadata.
_DEFAULT_ROW_ESTIMATE = 100_000
_CLUSTERED_GROUP_ROWS = 256 * 1024


class _StagedWrite(NamedTuple):
    """Files not yet committed to a manifest. An empty write has no folder."""

    segments: Sequence[Segment] = ()
    folder: filesystem.NewFolder | None = None

    def discard(self) -> None:
        if self.folder:
            self.folder.remove()


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`. It is created on first write and reads as empty until then.

    Input rows must be unique by key; missing columns are stored as null. `dated_by` optionally
    names a non-null date column determined by the key. If set, no file spans more than one
    `period`, and reads and writes of specific days touch only the files containing those days.

    Files target `file_bytes` and are sorted by day on load. If `clustered_by` is set, rows within
    a period are co-located by that column instead, and each row group has a Bloom filter on it.
    A write compacts a period's small files once their count reaches `max_small_files`.
    """

    spark: SparkSession
    path: str
    ddl: str
    key: Sequence[str]
    dated_by: str | None = None
    period: layout.Period = "month"
    clustered_by: str | None = None
    file_bytes: int = layout.TARGET_FILE_BYTES
    max_small_files: int = 16

    @cached_property
    def schema(self) -> StructType:
        """The table schema, parsed from `ddl`."""
        return StructType.fromDDL(self.ddl)

    def manifest(self) -> Manifest:
        """Return the latest manifest. Reject a plain Parquet folder, which would read as empty."""
        version, content = self._log.latest()
        if not version and filesystem.is_complete(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} has no manifest; insert its rows into a new table"
            )
        return Manifest.parse(version, content)

    def is_written(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._log.versions())

    def days(self) -> list[date]:
        """Return the sorted days that have rows, without opening any data files."""
        return sorted(days_in(self.manifest().segments))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes. A dated table can be filtered to `days`."""
        manifest = self.manifest()
        if days is None:
            return self._read(manifest.segments)
        return self._read(manifest.holding(days)).filter(self._on(days))

    def insert_absent(self, df: DataFrame, within: Column | None = None) -> None:
        """Insert rows whose key is not in the table yet. Existing rows are never modified.

        `within` narrows the key lookup and must be true for every existing row with a matching key.
        """
        snapshot = self.manifest()
        with cached(self._conform(df)) as source_df:
            counts = self._count(source_df)
            if overlapping_segments := snapshot.holding(counts):
                existing_keys_df = self._keys(overlapping_segments, counts, within)
                staged = self._write(
                    source_df.join(existing_keys_df, list(self.key), "left_anti")
                )
            else:
                staged = self._write_counted(source_df, counts)
        self._commit_insert(staged, snapshot)
        self._merge_small(self.manifest().segments, self.max_small_files)

    def insert_reduced(
        self, raw_df: DataFrame, group_col: str, reduce_fn: layout.FileTransform
    ) -> None:
        """Reduce to one row per day and `group_col`, then insert as `insert_absent` does.

        The initial load, often a full history, is sized from raw row counts. Rows are shuffled
        once to the writer tasks, where `reduce_fn` is applied. The files co-locate rows by
        `group_col`, so repeated values compress well both on disk and in downstream shuffles.
        """
        snapshot = self.manifest()
        if snapshot.segments or self.clustered_by:
            self.insert_absent(reduce_fn(raw_df, ()))
        else:
            self._commit_insert(
                self._write_reduced(raw_df, group_col, reduce_fn), snapshot
            )

    def append(self, df: DataFrame) -> set[date]:
        """Append rows without checking for duplicate keys, and return the days written."""
        staged = self._write(df)
        days = days_in(staged.segments)
        while not self._commit(self.manifest(), (), staged, days):
            continue
        return days

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key and keeping all others."""
        with cached(self._conform(df)) as source_df:
            keys_df = source_df.select(*self.key)
            self.rewrite(
                self._count(source_df),
                lambda target_df: target_df.join(
                    keys_df, list(self.key), "left_anti"
                ).unionByName(source_df),
            )
        self._merge_small(self.manifest().segments, self.max_small_files)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the given days of a dated table with `df`, which may be empty."""
        is_other_day = ~self._on(days)
        self.rewrite(
            days,
            lambda target_df: target_df.filter(is_other_day).unionByName(
                self._conform(df)
            ),
        )
        self._merge_small(self.manifest().segments, self.max_small_files)

    def rewrite(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files containing `days` by applying `transform` to their rows.

        `transform` must preserve rows from other days and may be called more than once. Clustered
        tables are rewritten in whole periods to keep each clustering value co-located.
        """
        periods = {
            layout.period_start(day, self.period) for day in days if self.clustered_by
        }
        while True:
            snapshot = self.manifest()
            period_days = (
                d
                for d in snapshot.stamps
                if layout.period_start(d, self.period) in periods
            )
            old_segments = snapshot.holding([*days, *period_days])
            staged = (
                self._write(transform(self._read(old_segments)))
                if days
                else _StagedWrite()
            )
            if self._commit_replacement(snapshot, old_segments, staged, days):
                return

    def compact(self) -> None:
        """Merge small files and split oversized ones, preserving rows and per-day version stamps.

        Compaction is idempotent and safe to run alongside concurrent readers and writers.
        """
        segments = self.manifest().segments
        oversized = compaction.find_oversized_segments(segments, self.file_bytes)
        self._merge_small(
            {*segments, *self._refile(oversized)} - {*oversized}, min_files=2
        )

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, filesystem.join(self.path, MANIFESTS))

    def _commit(
        self,
        current: Manifest,
        old_segments: Collection[Segment],
        staged: _StagedWrite,
        days: Collection[date],
    ) -> bool:
        if current.version and not old_segments and not staged.segments:
            return True
        next_manifest = current.following(old_segments, staged.segments, days)
        return self._log.commit(next_manifest.version, next_manifest.content())

    def _commit_insert(self, staged: _StagedWrite, snapshot: Manifest) -> None:
        """Commit an insert, rechecking keys only in segments added to its days since `snapshot`."""
        while True:
            current = self.manifest()
            conflicting_days = current.changed_since(snapshot) & days_in(
                staged.segments
            )
            if concurrent_segments := set(current.holding(conflicting_days)) - set(
                snapshot.segments
            ):
                staged = self._without(
                    staged, self._keys(concurrent_segments, conflicting_days)
                )
            if self._commit(current, (), staged, days_in(staged.segments)):
                return
            snapshot = current

    def _without(
        self, staged: _StagedWrite, existing_keys_df: DataFrame
    ) -> _StagedWrite:
        df = self._read(staged.segments)
        if df.join(existing_keys_df, list(self.key), "left_semi").isEmpty():
            return staged
        restaged = self._write(df.join(existing_keys_df, list(self.key), "left_anti"))
        staged.discard()
        return restaged

    def _commit_replacement(
        self,
        snapshot: Manifest,
        old_segments: Collection[Segment],
        staged: _StagedWrite,
        days: Collection[date],
    ) -> bool:
        """Commit `staged` in place of `old_segments`; discard it on a segment or day conflict."""
        while True:
            current = self.manifest()
            if set(old_segments) - set(current.segments) or current.changed_since(
                snapshot
            ) & set(days):
                staged.discard()
                return False
            if self._commit(current, old_segments, staged, days):
                return True

    def _merge_small(self, segments: Collection[Segment], min_files: int) -> None:
        """Merge small files repeatedly, as better compression can leave the output undersized."""
        while undersized := compaction.find_undersized_segments(
            segments, self.file_bytes, self.period, min_files
        ):
            segments = {*segments, *self._refile(undersized)} - {*undersized}

    def _refile(self, old_segments: Collection[Segment]) -> Sequence[Segment]:
        """Rewrite segments at the target file size. Return the new ones, or `()` on a conflict."""
        if not old_segments:
            return ()
        sizes = compaction.day_rows(old_segments), compaction.estimate_bytes_per_day(
            old_segments
        )
        partitions = layout.plan_partitions(sizes[1], self.file_bytes, self.period)
        if (
            self.dated_by
            and not self.clustered_by
            and all(p.n_files == 1 for p in partitions)
        ):
            staged = self._concatenate(old_segments, partitions)
        else:
            staged = self._write_counted(self._read(old_segments), *sizes)
        return (
            staged.segments
            if self._commit_replacement(self.manifest(), old_segments, staged, ())
            else ()
        )

    def _concatenate(
        self,
        old_segments: Collection[Segment],
        partitions: Sequence[layout.DatePartition],
    ) -> _StagedWrite:
        """Write one file per partition directly from the existing files that contain its days."""

        def copy_partition(partition: layout.DatePartition, path: str) -> None:
            sources = [
                segment
                for segment in old_segments
                if segment.day_rows.keys() & partition.days
            ]
            layout.write_one_file(
                self._read(sources).filter(self._on(partition.days)), path, partition
            )

        def write_files(path: str) -> None:
            copy_steps = (
                partial(copy_partition, partition, path) for partition in partitions
            )
            run_concurrently(
                self.spark,
                *copy_steps,
                at_most=self.spark.sparkContext.defaultParallelism,
            )

        return self._write_folder(
            partitions, compaction.day_rows(old_segments), write_files
        )

    def _read(self, segments: Collection[Segment]) -> DataFrame:
        folders = (filesystem.join(self.path, segment.folder) for segment in segments)
        return filesystem.read_parquet(self.spark, folders, self.schema)

    def _keys(
        self,
        segments: Collection[Segment],
        days: Collection[date],
        within: Column | None = None,
    ) -> DataFrame:
        predicate = self._on(days) if within is None else self._on(days) & within
        return self._read(segments).filter(predicate).select(*self.key)

    def _on(self, days: Collection[date]) -> Column:
        return dates.is_in_days(self.dated_by, days) if self.dated_by else F.lit(True)

    def _count(self, df: DataFrame) -> dict[date, int]:
        counts = dict(
            df.groupBy(self.dated_by or F.lit(_PLACEHOLDER_DATE)).count().collect()
        )
        if None in counts:
            raise ValueError(f"Rows for {self.path} lack their {self.dated_by}")
        return counts

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)

        def build_cast_expr(field: StructField) -> str:
            name = quote_identifier(field.name)
            value = name if field.name in input_cols else "NULL"
            return f"CAST({value} AS {field.dataType.simpleString()}) AS {name}"

        return df.selectExpr(*map(build_cast_expr, self.schema))

    def _write(self, df: DataFrame) -> _StagedWrite:
        with cached(self._conform(df)) as conformed_df:
            return self._write_counted(conformed_df, self._count(conformed_df))

    def _write_counted(
        self,
        df: DataFrame,
        rows_per_day: Mapping[date, int],
        bytes_per_day: Mapping[date, float] | None = None,
    ) -> _StagedWrite:
        if not rows_per_day:
            return _StagedWrite()
        bytes_per_day = bytes_per_day or self._estimated_bytes(rows_per_day)
        cluster_col = self.clustered_by
        partitions = layout.plan_partitions(
            bytes_per_day, self.file_bytes, self.period, bool(cluster_col)
        )
        distribute_by = [cluster_col] if cluster_col else self.key
        sort_by = [name for name in (cluster_col, self.dated_by) if name] or self.key

        def write_files(path: str) -> None:
            layout_args = self.dated_by, distribute_by, sort_by, self._parquet_options()
            layout.write_partitions(self._conform(df), path, partitions, *layout_args)

        return self._write_folder(partitions, rows_per_day, write_files)

    def _write_reduced(
        self, raw_df: DataFrame, group_col: str, reduce_fn: layout.FileTransform
    ) -> _StagedWrite:
        if not (rows_per_day := self._count(raw_df)):
            return _StagedWrite()
        bytes_per_day = self._estimated_bytes(rows_per_day)
        partitions = layout.plan_partitions(bytes_per_day, self.file_bytes, self.period)

        def reduce_and_conform(
            partitioned_df: DataFrame, partition_cols: Sequence[str]
        ) -> DataFrame:
            return self._conform(reduce_fn(partitioned_df, partition_cols))

        def write_files(path: str) -> None:
            layout.write_transformed_partitions(
                raw_df, path, partitions, self.dated_by, [group_col], reduce_and_conform
            )

        return self._write_folder(partitions, rows_per_day, write_files)

    def _write_folder(
        self,
        partitions: Sequence[layout.DatePartition],
        rows_per_day: Mapping[date, int],
        write_files: Callable[[str], None],
    ) -> _StagedWrite:
        name = new_write_name()

        def build_segment(partition: layout.DatePartition) -> Segment:
            relative_path = filesystem.join(name, partition.folder)
            size = filesystem.folder_size(
                self.spark, filesystem.join(self.path, relative_path)
            )
            return Segment(
                relative_path, *size, {day: rows_per_day[day] for day in partition.days}
            )

        folder = filesystem.NewFolder(self.spark, filesystem.join(self.path, name))
        with folder.removed_on_failure() as path:
            write_files(path)
            return _StagedWrite([*map(build_segment, partitions)], folder)

    def _estimated_bytes(self, rows_per_day: Mapping[date, int]) -> dict[date, float]:
        segments = self.manifest().segments
        n_bytes = (
            sum(segment.n_bytes for segment in segments)
            + _DEFAULT_ROW_ESTIMATE * layout.ESTIMATED_ROW_BYTES
        )
        bytes_per_row = n_bytes / (
            compaction.day_rows(segments).total() + _DEFAULT_ROW_ESTIMATE
        )
        return {day: n_rows * bytes_per_row for day, n_rows in rows_per_day.items()}

    def _parquet_options(self) -> dict[str, object]:
        if not self.clustered_by:
            return {}
        return {
            "parquet.block.row.count.limit": _CLUSTERED_GROUP_ROWS,
            # Each row group uses the smallest of ten candidate Bloom filters that fits its values.
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{self.clustered_by}": 10,
            f"parquet.bloom.filter.enabled#{self.clustered_by}": True,
            # Dictionary encoding suppresses the Bloom filter, and a dictionary costs far more to read.
            f"parquet.enable.dictionary#{self.clustered_by}": False,
        }


def find_obsolete_folders(
    spark: SparkSession, path: str, before: datetime
) -> list[str]:
    """Return table folders not needed by any reader or writer that started at or after `before`."""
    log = CommitLog(spark, filesystem.join(path, MANIFESTS))
    superseded, recent = log.split_at(before)
    manifests = (Manifest.parse(version, log.read(version)) for version in recent)
    referenced = {
        segment.folder for manifest in manifests for segment in manifest.segments
    }
    return [
        *map(log.folder, superseded),
        *unused_folders(spark, path, referenced, before),
    ]
