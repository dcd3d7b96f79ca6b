"""Write date-partitioned data so that the file count depends on data size, not task count.

Rows are first counted per day. Small adjacent days are then combined into one file, and a large
day is split into one bucket per output file. Each file is written by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate, groupby
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.sources import filesystem

TARGET_FILE_BYTES = 64 * 1024 * 1024
# Approximate Parquet size of a price row, used when there is no written data to measure.
ESTIMATED_ROW_BYTES = 16

Period = Literal["month", "day"]
# Sorts or aggregates a DataFrame, given its partitioning columns. Grouping keys must include them.
FileTransform = Callable[[DataFrame, Sequence[str]], DataFrame]

_PARTITION_COLUMN = "from"
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class DatePartition(NamedTuple):
    """A sorted list of days whose rows are stored in one folder of `n_files` files."""

    days: list[date]
    n_files: int

    @property
    def folder(self) -> str:
        """The partition's folder name."""
        return f"{_PARTITION_COLUMN}={self.days[0]}"


def period_start(day: date, period: Period) -> date:
    """Return the first day of the period containing `day`."""
    return day.replace(day=1) if period == "month" else day


def plan_partitions(
    bytes_per_day: Mapping[date, float],
    file_bytes: int,
    period: Period,
    whole_periods: bool = False,
) -> list[DatePartition]:
    """Split each period into partitions of at least `file_bytes`; the last may be smaller.

    With `whole_periods`, each period becomes a single partition regardless of size.
    """
    partitions = []
    for _, period_days in groupby(
        sorted(bytes_per_day), lambda day: period_start(day, period)
    ):
        days = list(period_days)
        pending_days = []
        size = 0.0
        for day in days:
            pending_days.append(day)
            size += bytes_per_day[day]
            if day == days[-1] or (size >= file_bytes and not whole_periods):
                partitions.append(
                    DatePartition(pending_days, max(1, round(size / file_bytes)))
                )
                pending_days, size = [], 0.0
    return partitions


def write_partitions(
    df: DataFrame,
    path: str,
    partitions: Sequence[DatePartition],
    date_column: str | None,
    bucket_by: Sequence[str],
    sort_by: Sequence[str],
    options: Mapping[str, object] | None = None,
) -> None:
    """Write each partition as Parquet to a new folder under `path`.

    Rows are assigned to a partition's files by a hash of `bucket_by`, so a retried task writes the
    same rows. If `date_column` is None, there must be exactly one partition.
    """
    start_dates = [partition.days[0] for partition in partitions]
    bucketed_df = _repartition_by_file(df, partitions, date_column, bucket_by).drop(
        "_file"
    )
    options = {**_NO_SUCCESS_MARKER_OPTIONS, **(options or {})}
    if len(partitions) == 1:
        writer = bucketed_df.drop("_stretch").sortWithinPartitions(*sort_by).write
        path = filesystem.join(path, partitions[0].folder)
    else:
        output_df = bucketed_df.withColumn(
            _PARTITION_COLUMN, dates.day_array(start_dates)[F.col("_stretch")]
        )
        writer = (
            output_df.drop("_stretch")
            .sortWithinPartitions(_PARTITION_COLUMN, *sort_by)
            .write
        )
        writer = writer.partitionBy(_PARTITION_COLUMN)
    writer.options(**options).parquet(path, "append")


def write_transformed_partitions(
    df: DataFrame,
    path: str,
    partitions: Sequence[DatePartition],
    date_column: str | None,
    bucket_by: Sequence[str],
    transform: FileTransform,
) -> None:
    """Apply `transform` to each file's rows and write the partitions, using a single shuffle.

    The row order produced by `transform` is preserved. `partitionBy` would re-sort the rows, so
    the files are written directly to `path`, which must be empty, then moved to their folders.
    """
    spark = df.sparkSession
    bucketed_df = _repartition_by_file(df, partitions, date_column, bucket_by)
    transformed_df = transform(bucketed_df, ["_file"]).drop("_stretch", "_file")
    transformed_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path, "append")
    folders = [
        partition.folder for partition in partitions for _ in range(partition.n_files)
    ]
    for name in filesystem.list_folder(spark, path):
        if name.startswith("part-"):
            task_index = int(name.split("-")[1])
            target_path = filesystem.join(path, folders[task_index], name)
            filesystem.rename(spark, filesystem.join(path, name), target_path)


def write_one_file(df: DataFrame, path: str, partition: DatePartition) -> None:
    """Write a single-file partition in read order, without a shuffle or a sort."""
    writer = df.coalesce(1).write.options(**_NO_SUCCESS_MARKER_OPTIONS)
    writer.parquet(filesystem.join(path, partition.folder), "append")


def _repartition_by_file(
    df: DataFrame,
    partitions: Sequence[DatePartition],
    date_column: str | None,
    bucket_by: Sequence[str],
) -> DataFrame:
    """Add partition (`_stretch`) and file (`_file`) indexes, and shuffle to one task per file."""
    partition_index = dates.count_days_on_or_before(
        date_column, [p.days[0] for p in partitions[1:]]
    )

    def lookup_by_partition(values: Sequence[int]) -> Column:
        return F.expr(f"array({', '.join(map(str, values))})")[F.col("_stretch")]

    file_counts = [partition.n_files for partition in partitions]
    bucket = F.pmod(F.xxhash64(*bucket_by), lookup_by_partition(file_counts))
    file_index = (lookup_by_partition([0, *accumulate(file_counts)]) + bucket).cast(
        "int"
    )
    indexed_df = df.withColumn("_stretch", partition_index).withColumn(
        "_file", file_index
    )
    return indexed_df.repartitionById(sum(file_counts), F.col("_file"))
