"""Date-labelled snapshots of the raw history that share files for identical monthly partitions.

Each label has a small manifest that maps the digest of each month's rows to the folder storing
them. Taking a snapshot scans all rows to compute the digests, but writes only the months missing
from the snapshots closest in date. Storage therefore grows with the amount of changed data rather
than by a full copy of the history each day.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.functions import dates
from pricetide.sources import filesystem, layout
from pricetide.sources.manifest import CommitLog, new_write_name, unused_folders

_SCHEMA = "seq bigint, price_date date, product string, price double"
_LABELS_FOLDER = "labels"
_MAX_LABELS_TO_CHECK = 3


def write_snapshot(
    observations: DataFrame,
    run_date: date,
    path: str,
    file_bytes: int = layout.TARGET_FILE_BYTES,
) -> date:
    """Snapshot the rows dated before `run_date` and return the label, the previous day's date.

    An existing snapshot with the same label is replaced only after the new one is fully written.
    Snapshots with other labels are unaffected.
    """
    spark = observations.sparkSession
    label = run_date - timedelta(days=1)
    rows = observations.filter(F.col("price_date") < run_date).to(
        StructType.fromDDL(_SCHEMA)
    )
    daily_counts, digests = _compute_counts_and_digests(rows)
    nearest_labels = sorted(
        list_labels(spark, path), key=lambda other: abs(other - label)
    )
    folders_by_digest = {}
    for other_label in nearest_labels[:_MAX_LABELS_TO_CHECK]:
        folders_by_digest = (
            _get_month_folders(spark, path, other_label) | folders_by_digest
        )

    def is_stored(digest: str) -> bool:
        folder = folders_by_digest.get(digest)
        return bool(folder) and filesystem.exists(spark, filesystem.join(path, folder))

    changed_months = {
        month for month, digest in digests.items() if not is_stored(digest)
    }
    pending_counts = {
        day: n_rows
        for day, n_rows in daily_counts.items()
        if day.replace(day=1) in changed_months
    }
    for month, folder in _write_months(rows, pending_counts, path, file_bytes).items():
        folders_by_digest[digests[month]] = folder
    log = _log(spark, path, label)
    manifest = {digest: folders_by_digest[digest] for digest in digests.values()}
    while not log.commit(log.latest()[0] + 1, manifest):
        continue
    return label


def list_labels(spark: SparkSession, path: str) -> list[date]:
    """Return the snapshot labels in date order."""
    return [
        *map(
            date.fromisoformat,
            filesystem.list_folder(spark, filesystem.join(path, _LABELS_FOLDER)),
        )
    ]


def read_snapshot(spark: SparkSession, path: str, label: date) -> DataFrame:
    """Read one snapshot's observations, returning no rows if it is empty or does not exist."""
    return _read(spark, path, set(_get_month_folders(spark, path, label).values()))


def read_snapshots(
    spark: SparkSession,
    path: str,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read all snapshots as observations with a `snapshot_date`, scanning shared files once.

    If `summarize` is given, return its result instead, summarizing each shared month only once.
    It must apply the same logic independently to each (`snapshot_date`, `price_date`) group.
    """
    folder_refs = [
        {"folder": folder, "snapshot_date": label}
        for label in list_labels(spark, path)
        for folder in _get_month_folders(spark, path, label).values()
    ]
    schema = pa.schema({"folder": pa.string(), "snapshot_date": pa.date32()})
    labels = spark.createDataFrame(pa.Table.from_pylist(folder_refs, schema))
    folder = F.substring_index(F.substring_index(F.input_file_name(), "/", -3), "/", 2)
    rows = _read(spark, path, {ref["folder"] for ref in folder_refs}).withColumn(
        "folder", folder
    )
    if summarize:
        return _summarize_per_folder(rows, labels, summarize)
    return rows.join(F.broadcast(labels), "folder").drop("folder")


def find_obsolete_months(spark: SparkSession, path: str, before: datetime) -> list[str]:
    """Return folders unreferenced since the `before` cutoff, such as those of deleted labels."""
    logs = [_log(spark, path, label) for label in list_labels(spark, path)]
    recent_manifests = (
        log.read(version) for log in logs for version in log.split_at(before)[1]
    )
    referenced_folders = {
        folder for manifest in recent_manifests for folder in manifest.values()
    }
    return unused_folders(spark, path, referenced_folders, before)


def _summarize_per_folder(
    rows: DataFrame, labels: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarize each `folder` under its earliest label and copy the result to its other labels."""
    folders = labels.groupBy("folder").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.collect_list("snapshot_date").alias("all"),
    )
    summary = summarize(
        rows.join(F.broadcast(folders.drop("all")), "folder").drop("folder")
    )
    month = dates.month_start(F.substring_index("folder", "=", -1).cast("date"))
    return (
        summary.withColumn("_month", dates.month_start("price_date"))
        .join(
            F.broadcast(folders.withColumn("_month", month)),
            ["snapshot_date", "_month"],
        )
        .withColumn("snapshot_date", F.explode("all"))
        .select(*summary.columns)
    )


def _compute_counts_and_digests(
    rows: DataFrame,
) -> tuple[dict[date, int], dict[date, str]]:
    """Return the row count per day and an order-independent digest per month."""
    hash64 = F.xxhash64(*rows.columns)
    hash32 = F.hash(*rows.columns)
    # Unlike XOR, a sum distinguishes one copy of a row from three. Split hash64 to avoid overflow.
    hash_parts = (
        F.shiftright(hash64, 32),
        hash64.bitwiseAND(2**32 - 1) - 2**31,
        hash32,
    )
    daily_stats = (
        rows.groupBy("price_date").agg(F.count("*"), *map(F.sum, hash_parts)).collect()
    )
    sums_by_month = defaultdict(list)
    for day, *sums in daily_stats:
        sums_by_month[day.replace(day=1)].append(sums)
    digests = {
        month: f"{month} {[*map(sum, zip(*sums))]}"
        for month, sums in sums_by_month.items()
    }
    return {day: n_rows for day, n_rows, *_ in daily_stats}, digests


def _write_months(
    rows: DataFrame, daily_counts: dict[date, int], path: str, file_bytes: int
) -> dict[date, str]:
    """Write the rows for the days in `daily_counts` and return each month's output folder."""
    if not daily_counts:
        return {}
    daily_bytes = {
        day: n_rows * layout.ESTIMATED_ROW_BYTES for day, n_rows in daily_counts.items()
    }
    months = layout.plan_partitions(
        daily_bytes, file_bytes, "month", whole_periods=True
    )
    name = new_write_name()
    pending_rows = rows.filter(dates.is_in_days("price_date", daily_counts))
    folder = filesystem.NewFolder(rows.sparkSession, filesystem.join(path, name))
    with folder.removed_on_failure():
        layout.write_transformed_partitions(
            pending_rows,
            folder.path,
            months,
            "price_date",
            rows.columns,
            _sort_by_product,
        )
    return {month.days[0].replace(day=1): f"{name}/{month.folder}" for month in months}


def _sort_by_product(rows: DataFrame, _dealt_by: Sequence[str]) -> DataFrame:
    """Cluster rows by product so names still compress beyond the dictionary encoding limit."""
    return rows.sortWithinPartitions(F.hash("product"))


def _log(spark: SparkSession, path: str, label: date) -> CommitLog:
    return CommitLog(spark, filesystem.join(path, _LABELS_FOLDER, str(label)))


def _get_month_folders(spark: SparkSession, path: str, label: date) -> dict[str, str]:
    return _log(spark, path, label).latest()[1]


def _read(spark: SparkSession, path: str, folders: set[str]) -> DataFrame:
    paths = (filesystem.join(path, folder) for folder in folders)
    return filesystem.read_parquet(spark, paths, StructType.fromDDL(_SCHEMA))
