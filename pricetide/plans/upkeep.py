"""Maintenance queries that back up, validate and repair the price history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs import curation, daily, figures, history
from pricetide.operators import backups, identity
from pricetide.operators.days import list_days
from pricetide.operators.observations import KEY_COLUMNS
from pricetide.plans.trial import (
    create_scratch_warehouse,
    latest_date,
    read_prices_by_source,
)
from pricetide.sources.shop import ShopData
from pricetide.sources.snapshots import read_snapshots
from pricetide.sources.warehouse import Warehouse


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create snapshots for two runs and a retry, and summarize each snapshot by day."""
    raw_df = ShopData(spark, data_dir).table("price_history")
    warehouse = Warehouse.scratch(spark)
    last_date = latest_date(raw_df)
    next_date = last_date + timedelta(days=1)
    for run_date in (last_date, next_date, next_date):
        daily.create_snapshot(raw_df, warehouse, run_date)
    return read_snapshots(
        spark, warehouse.path(daily.SNAPSHOTS), backups.snapshot_contents
    )


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report additions, deletions and changes between consecutive backup files."""
    lines_df = ShopData(spark, data_dir).table("backup_lines")
    return backups.backup_differences(backups.parse_long_lines(lines_df))


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore prices that exist only in the backup files to the history table."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    history.restore_prices(
        backups.parse_long_lines(shop.table("backup_lines")), warehouse
    )
    return read_prices_by_source(history.BACKUP, warehouse, "snapshot_date")


def repair_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices in stored rows from later scrapes of the same day."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    history.repair_prices(shop.table("incoming_prices"), warehouse)
    return read_prices_by_source(
        history.REPAIR, warehouse, "replaced_cents", "seq"
    ).select(
        *KEY_COLUMNS,
        to_amount("replaced_cents").alias("old_price"),
        F.col("price").alias("new_price"),
        "seq",
    )


def rekey_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history with mis-decoded keys repaired, and list the keys that gained rows."""
    shop = ShopData(spark, data_dir)
    rekeyed_df = identity.rekey(shop.table("price_history"), shop.table("name_aliases"))
    return identity.rekeyed_prices(
        Warehouse.scratch(spark).publish("rekeyed_history", rekeyed_df)
    )


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving prices and return the published month-to-date metrics they restate."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    figures.store_metrics(warehouse)
    history.load_prices(shop.table("incoming_prices"), warehouse)
    late_days = list_days(read_prices_by_source(history.INCOMING, warehouse))
    return figures.restate_metrics(late_days, warehouse)


def curate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned history from all sources, with provenance, separating misparsed prices."""
    return curation.curate_history(ShopData(spark, data_dir), Warehouse.scratch(spark))
