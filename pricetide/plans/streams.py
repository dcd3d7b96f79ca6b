"""Queries that run each streaming job over the currently available input."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs import history
from pricetide.operators.captures import retry_bursts
from pricetide.operators.extraction import daily_readings, price_offers
from pricetide.operators.observations import KEY_COLUMNS, day_prices, filter_known
from pricetide.operators.skew import repartition_for_grouping
from pricetide.plans.trial import (
    create_scratch_warehouse,
    latest_date,
    read_prices_by_source,
)
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loading, prices, scraper


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices from streamed pages and store each exactly once."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    loading.ingest_pages(
        shop.stream("product_pages"), shop.tracked(), warehouse
    ).awaitTermination()
    return read_prices_by_source(history.PAGE, warehouse, "status", "seq")


def stream_append_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming prices to the history table, quarantining invalid records."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    loading.append_prices(shop.stream("incoming_prices"), warehouse).awaitTermination()
    return read_prices_by_source(history.INCOMING, warehouse, "seq")


def concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both streams and the daily load concurrently and return the resulting history."""
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop)
    tracked_df = shop.tracked()
    run_date = latest_date(shop.table("price_history")) + timedelta(days=1)
    loading.load_concurrently(shop, tracked_df, warehouse, run_date)
    stored_df = (
        repartition_for_grouping(warehouse.history.read(), *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("cents").alias("cents"),
            F.count("*").alias("n_rows"),
            F.bool_and(F.col("source") != history.IMPORTED).alias("is_added"),
        )
    )
    # When writers disagree, the stored price depends on commit order, so report it as null.
    is_deterministic = ~F.col("is_added") | F.col("offers_agree")
    return stored_df.join(
        _summarize_candidate_writes(shop, tracked_df, run_date), KEY_COLUMNS, "left"
    ).select(
        *KEY_COLUMNS,
        F.when(is_deterministic, to_amount("cents")).alias("price"),
        "n_rows",
        F.when(F.col("is_added"), F.col("n_offers"))
        .otherwise(0)
        .cast("int")
        .alias("n_offers"),
    )


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's current availability and last known price."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prices.track_current_prices(
        shop.stream("incoming_prices"), warehouse
    ).awaitTermination()
    return warehouse.current_prices.read().drop("newest", "priced")


def stream_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update month-to-date metrics as history rows arrive, with no cutoff for late data."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prices.track_month_to_date(
        shop.stream("price_history"), warehouse
    ).awaitTermination()
    return warehouse.live_figures.read().select(
        "as_of", "status", "n_products", "change_pct"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an incoming price differs from the last stored price by 10% or more."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prices.raise_alerts(
        shop.stream("incoming_prices"), shop.prices(), warehouse
    ).awaitTermination()
    return warehouse.alerts.read()


def stream_capture_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly scraper metrics: pages, URLs, blank responses and data volume."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scraper.track_capture_hours(
        shop.stream("product_pages"), warehouse
    ).awaitTermination()
    return warehouse.capture_hours.read()


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scraper retries and runaway polling of a single URL."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    scraper.track_fetch_slots(
        shop.stream("product_pages"), warehouse
    ).awaitTermination()
    return retry_bursts(warehouse.fetch_slots.read())


def _summarize_candidate_writes(
    shop: ShopData, tracked_df: DataFrame, run_date: date
) -> DataFrame:
    """Count the three writers' candidate prices per key and flag whether they all match."""
    pages_df = shop.table("product_pages")
    streamed_df = daily_readings(pages_df, last_wins=False)
    batch_df = daily_readings(pages_df.filter(F.col("price_date") == run_date))
    candidates_df = filter_known(day_prices(shop.table("incoming_prices")))
    for readings_df in (streamed_df, batch_df):
        candidates_df = candidates_df.unionByName(
            price_offers(readings_df, tracked_df).select(*candidates_df.columns)
        )
    prices_match = F.min("cents") == F.max("cents")
    return candidates_df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_offers"), prices_match.alias("offers_agree")
    )
