"""The daily job: back up the history, load the day's pages, export prices and queue the report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs.exports import WIDE_EXPORT, WIDE_FILE
from pricetide.jobs.files import current_products
from pricetide.jobs.history import (
    BACKUP,
    IMPORTED,
    PAGE,
    insert_new_prices,
    ensure_history,
)
from pricetide.jobs.ingest import extract_and_report, store_and_export
from pricetide.jobs.outbox import queue_digests
from pricetide.operators.days import with_month_starts
from pricetide.operators.observations import KEY_COLUMNS, first_prices
from pricetide.operators.reports import daily_report
from pricetide.session import run_concurrently
from pricetide.sources import filesystem
from pricetide.sources.csv_files import export_prices
from pricetide.sources.published import PublishedFolder
from pricetide.sources.shop import ShopData
from pricetide.sources.snapshots import read_snapshot, write_snapshot
from pricetide.sources.warehouse import Warehouse

SNAPSHOTS = "snapshots"
WIDE_SNAPSHOTS = "wide_snapshots"

_FIRST_SEQ = -(2**63)


def create_snapshot(
    observations_df: DataFrame, warehouse: Warehouse, run_date: date
) -> date:
    """Snapshot all price history from before the run date and return the snapshot date.

    Includes every raw history row, plus the rows that jobs inserted or repaired in the stored
    history. The latter get the lowest `seq`, so they take precedence on restore.
    """
    changed_df = warehouse.history.read().filter(F.col("source") != IMPORTED)
    overrides_df = changed_df.select(
        F.lit(_FIRST_SEQ).alias("seq"), *KEY_COLUMNS, to_amount("cents").alias("price")
    )
    combined_df = observations_df.unionByName(overrides_df)
    return write_snapshot(
        combined_df, run_date, warehouse.path(SNAPSHOTS), warehouse.file_bytes
    )


def back_up_wide_files(warehouse: Warehouse, snapshot_date: date) -> None:
    """Back up the wide export and the manually maintained wide file, if they exist.

    Each snapshot date is written only once, so reruns preserve the files from before the first load.
    """
    spark = warehouse.spark
    backup_dir = warehouse.path(WIDE_SNAPSHOTS, f"snapshot_date={snapshot_date}")
    if filesystem.is_complete(spark, backup_dir):
        return
    for name in (WIDE_EXPORT, WIDE_FILE):
        for source in PublishedFolder(spark, warehouse.path(name)).sources():
            filesystem.copy_files(spark, source, filesystem.join(backup_dir, name))
    filesystem.write_text(spark, filesystem.join(backup_dir, "_SUCCESS"), "")


def restore_from_snapshot(warehouse: Warehouse, snapshot_date: date) -> None:
    """Insert the snapshot's prices that are missing from the stored history."""
    snapshot_df = read_snapshot(
        warehouse.spark, warehouse.path(SNAPSHOTS), snapshot_date
    )
    if snapshot_df.isEmpty():
        raise FileNotFoundError(f"There is no snapshot labelled {snapshot_date}")
    insert_new_prices(
        first_prices(snapshot_df).withColumn("snapshot_date", F.lit(snapshot_date)),
        BACKUP,
        warehouse,
    )


def queue_daily_report(
    sent_ledger_df: DataFrame, warehouse: Warehouse, run_date: date
) -> None:
    """Queue the daily email digest and also export its unavailable products as a CSV attachment."""
    prices_df = warehouse.prices(with_month_starts([run_date]))
    attachment_path = warehouse.path(
        "outbox", "attachments", f"unavailable_{run_date}.csv"
    )
    export_prices(
        warehouse.prices([run_date]).filter(F.col("cents") == 0), attachment_path
    )
    queue_digests(daily_report(prices_df, [run_date]), sent_ledger_df, warehouse)


def daily_run(
    shop: ShopData, warehouse: Warehouse, run_date: date, wide_products: Sequence[str]
) -> DataFrame:
    """Run all steps for one date and return a one-row summary read back from their outputs."""

    def back_up_and_ensure_history() -> date:
        raw_history_df = shop.table("price_history")
        snapshot_date = create_snapshot(raw_history_df, warehouse, run_date)
        back_up_wide_files(warehouse, snapshot_date)
        ensure_history(raw_history_df, warehouse)
        return snapshot_date

    def extract_page_prices() -> DataFrame:
        tracked_products_df = current_products(shop, warehouse)
        return extract_and_report(
            shop.table("product_pages"), tracked_products_df, warehouse, [run_date]
        )

    snapshot_date, extracted_df = run_concurrently(
        warehouse.spark, back_up_and_ensure_history, extract_page_prices
    )
    store_and_export(extracted_df, warehouse, wide_products)
    queue_daily_report(shop.table("sent_ledger"), warehouse, run_date)

    snapshot_df = read_snapshot(
        warehouse.spark, warehouse.path(SNAPSHOTS), snapshot_date
    )
    inserted_df = warehouse.history.read([run_date]).filter(F.col("source") == PAGE)
    return warehouse.digests.read([run_date]).select(
        "as_of",
        F.lit(snapshot_date).alias("snapshot_date"),
        snapshot_df.agg(F.count("*")).scalar().alias("n_backed_up"),
        inserted_df.agg(F.count("*")).scalar().alias("n_added"),
        "status",
        "n_products",
        "change_pct",
        "risers",
        "fallers",
        "n_unavailable",
        "feed_pending",
    )
