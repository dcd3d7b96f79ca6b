"""Warehouse file maintenance. These jobs never modify rows or delete files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import to_amount
from pricetide.jobs.daily import SNAPSHOTS
from pricetide.sources import filesystem
from pricetide.sources.keyed_table import find_obsolete_folders
from pricetide.sources.manifest import MANIFESTS, Manifest
from pricetide.sources.published import VERSIONS_FOLDER, PublishedFolder
from pricetide.sources.snapshots import find_obsolete_months
from pricetide.sources.warehouse import Warehouse

# Maximum depth of tables and published folders below the warehouse root.
_DEPTH = 2


def compact_history(warehouse: Warehouse, target_file_bytes: int) -> DataFrame:
    """Compact history files to about `target_file_bytes` each and return monthly statistics.

    The result has one row per `month_start`. `n_rows`, `n_products`, `n_missing` (null prices) and
    `total` (sum of prices) are computed from the new files. File statistics are in
    `files_before, files_after, bytes_after`.
    """
    table = replace(warehouse.history, file_bytes=target_file_bytes)
    stats_before = _monthly_file_stats(
        warehouse.spark, table.manifest(), "before"
    ).drop("bytes_before")
    table.compact()
    stats_after = _monthly_file_stats(warehouse.spark, table.manifest(), "after")
    by_month = table.read().groupBy(
        dates.month_start("price_date").alias("month_start")
    )
    row_stats = by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("product").alias("n_products"),
        F.count_if(F.isnull("cents")).alias("n_missing"),
        to_amount(F.coalesce(F.sum("cents"), F.lit(0))).alias("total"),
    )
    return row_stats.join(stats_before, "month_start", "left").join(
        stats_after, "month_start", "left"
    )


def list_obsolete_paths(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """List folders that are safe to delete if all running jobs started at or after `cutoff`.

    These contain superseded files and versions, old manifests, and orphans from failed writes.
    """
    spark, cutoff = warehouse.spark, cutoff.astimezone()

    def scan_folder(folder: str, remaining_depth: int) -> Iterator[str]:
        names = filesystem.list_folder(spark, folder)
        if MANIFESTS in names:
            yield from find_obsolete_folders(spark, folder, cutoff)
            return
        for name in filesystem.list_folder(
            spark, filesystem.join(folder, VERSIONS_FOLDER)
        ):
            yield from PublishedFolder(spark, filesystem.join(folder, name)).obsolete(
                cutoff
            )
        for name in names if remaining_depth else ():
            yield from scan_folder(filesystem.join(folder, name), remaining_depth - 1)

    obsolete_snapshots = find_obsolete_months(spark, warehouse.path(SNAPSHOTS), cutoff)
    return [*scan_folder(warehouse.root, _DEPTH), *obsolete_snapshots]


def _monthly_file_stats(
    spark: SparkSession, manifest: Manifest, suffix: str
) -> DataFrame:
    segment_stats = [
        (min(segment.day_rows), segment.n_files, segment.n_bytes)
        for segment in manifest.segments
    ]
    return (
        spark.createDataFrame(segment_stats, "day date, files bigint, bytes bigint")
        .groupBy(dates.month_start("day").alias("month_start"))
        .agg(*[F.sum(name).alias(f"{name}_{suffix}") for name in ("files", "bytes")])
    )
