"""Ingest manually maintained and backup text files, quarantining invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.backups import parse_long_lines
from pricetide.operators.catalog import (
    get_latest_entries,
    diff_catalog,
    parse_catalog,
    tracked_products,
)
from pricetide.scratch import materialize
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def ingest_catalog_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse catalog lines and quarantine invalid ones with a rejection reason."""
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", F.lit("catalog"))
    return _quarantine_invalid_lines(parse_catalog(lines), warehouse)


def ingest_long_csv_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse long-format CSV lines and quarantine invalid ones with a rejection reason."""
    return _quarantine_invalid_lines(parse_long_lines(lines), warehouse)


def ensure_catalog(catalog: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the warehouse catalog with the latest entry per name, unless it already exists."""
    if not warehouse.catalog.is_written():
        entries = get_latest_entries(catalog).withColumn("action", F.lit("unchanged"))
        warehouse.catalog.insert_absent(entries)


def merge_catalog_edition(lines: DataFrame, warehouse: Warehouse) -> None:
    """Merge a new catalog version by inserting, updating and retiring stored products.

    Only changed or moved entries are written. `action` records the latest change to each entry.
    """
    latest_entries = get_latest_entries(ingest_catalog_lines(lines, warehouse))
    warehouse.catalog.upsert(
        materialize(diff_catalog(warehouse.catalog.read(), latest_entries))
    )


def current_products(shop: ShopData, warehouse: Warehouse) -> DataFrame:
    """Return tracked products from the warehouse catalog if it exists, else from the shop's."""
    if not warehouse.catalog.is_written():
        return shop.tracked()
    return tracked_products(warehouse.active_catalog(), shop.table("name_aliases"))


def _quarantine_invalid_lines(parsed: DataFrame, warehouse: Warehouse) -> DataFrame:
    is_invalid = F.col("status") != "ok"
    parsed = materialize(parsed.withColumn("line", F.when(is_invalid, F.col("line"))))
    rejected = parsed.filter(is_invalid).withColumnRenamed("status", "reason")
    warehouse.rejected_lines.insert_absent(rejected)
    return parsed.drop("file_name", "line")
