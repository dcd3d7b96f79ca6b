"""Queries for initial and incremental loads of the price history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs import analytics, daily, history, ingest, series
from pricetide.operators import observations
from pricetide.operators.days import get_max_date
from pricetide.operators.observations import KEY_COLUMNS
from pricetide.plans.trial import (
    create_scratch_warehouse,
    latest_date,
    read_prices_by_source,
)
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored history from the first valid price per day and product."""
    stored = create_scratch_warehouse(ShopData(spark, data_dir)).history.read()
    return stored.select(
        *KEY_COLUMNS,
        to_amount("cents").alias("price"),
        F.col("seq").alias("source_id"),
        "n_rows",
    )


def distinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw history, keeping rows with conflicting values."""
    return observations.deduplicate_observations(
        ShopData(spark, data_dir).table("price_history")
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest incoming observation per day and product."""
    return observations.latest_observations(
        ShopData(spark, data_dir).table("incoming_prices")
    )


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's incoming batch and split its rows into accepted and quarantined."""
    incoming = ShopData(spark, data_dir).table("incoming_prices")
    history.stage_batches(incoming, Warehouse.scratch(spark))
    return observations.batch_quality(incoming)


def append_prices(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Append one day's incoming prices to the stored history (default: the latest day)."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    incoming = shop.table("incoming_prices")
    run_date = run_date or get_max_date(incoming)
    history.load_prices(incoming, warehouse, run_date)
    return _read_stored_day(warehouse, run_date)


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing prices from every complete incoming batch, regardless of age."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    history.load_prices(shop.table("incoming_prices"), warehouse)
    return read_prices_by_source(history.INCOMING, warehouse, "seq")


def ingest_day(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Ingest and export one day's pages (default: the history's partially loaded last day)."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    run_date = run_date or latest_date(shop.table("price_history"))
    pages = shop.table("product_pages")
    ingest.ingest_day(pages, shop.tracked(), warehouse, run_date, shop.wide_products())
    return _read_stored_day(warehouse, run_date)


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the scraped pages for all days in one run, to backfill after an outage."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    return ingest.ingest_all_days(
        shop.table("product_pages"), shop.tracked(), warehouse
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Run the full daily job (default: the day after the history ends)."""
    shop = ShopData(spark, data_dir)
    run_date = run_date or latest_date(shop.table("price_history")) + timedelta(days=1)
    return daily.daily_run(
        shop, Warehouse.scratch(spark), run_date, shop.wide_products()
    )


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all scraped pages and return daily metrics from the updated history."""
    return analytics.load_and_refresh(
        ShopData(spark, data_dir), Warehouse.scratch(spark)
    )


def refreshed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard series, load late-arriving prices and recompute only affected days."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    requests = shop.table("dashboard_requests")
    series.refresh_dashboard(requests, warehouse)
    history.load_prices(shop.table("incoming_prices"), warehouse)
    series.refresh_dashboard(requests, warehouse)
    return warehouse.dashboard_series.read()


def _read_stored_day(warehouse: Warehouse, day: date | None) -> DataFrame:
    origin = F.when(F.col("source") == history.IMPORTED, "stored").otherwise("added")
    return warehouse.history.read([day] if day else []).select(
        *KEY_COLUMNS, to_amount("cents").alias("price"), origin.alias("origin")
    )
