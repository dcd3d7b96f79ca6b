"""Queries for per-product time series and the models trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import clusters, forecast, imputation, nowcast, stockout
from pricetide.operators import availability, dashboard, series
from pricetide.operators.observations import first_prices
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price series for each dashboard request."""
    shop = ShopData(spark, data_dir)
    return dashboard.requested_series(shop.prices(), shop.table("dashboard_requests"))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's weekly and monthly price summary for the dashboard."""
    summaries = dashboard.price_summaries(ShopData(spark, data_dir).prices())
    return Warehouse.scratch(spark).publish("price_summaries", summaries)


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history compactly, as one validity range per run of equal prices."""
    spells = series.price_spells(ShopData(spark, data_dir).prices())
    return Warehouse.scratch(spark).publish("price_spells", spells)


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock-out intervals, with the prices before and after."""
    return availability.stockout_spells(ShopData(spark, data_dir).prices())


def promotion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temporary promotions, as distinct from permanent price cuts."""
    return series.promotion_episodes(ShopData(spark, data_dir).prices())


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with the product's 7-day and 30-day moving averages."""
    return series.moving_averages(ShopData(spark, data_dir).prices())


def carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill history gaps of up to two weeks with the last known price."""
    return series.carry_forward(ShopData(spark, data_dir).prices())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to neighbouring prices, which are likely extraction errors."""
    return series.price_outliers(ShopData(spark, data_dir).prices())


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each product's history, distinguishing missed runs from skipped products."""
    return series.history_gaps(ShopData(spark, data_dir).prices())


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly price growth rate of each product."""
    return series.product_trends(ShopData(spark, data_dir).prices())


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week price forecast per product against actual prices."""
    return forecast.backtest_forecast(ShopData(spark, data_dir).prices())


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each product's next-day stock-out risk against actual outcomes."""
    return stockout.backtest_stockout_risk(ShopData(spark, data_dir).prices())


def impute_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, plus a holdout set of known prices to measure accuracy."""
    history = ShopData(spark, data_dir).table("price_history")
    return imputation.backtest_imputation(first_prices(history))


def price_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into five clusters by price trajectory, as a proxy for missing categories."""
    return clusters.cluster_trajectories(
        clusters.build_price_trajectories(ShopData(spark, data_dir).prices())
    )


def month_end_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the month-end change as of each day, with a 90% prediction interval."""
    return nowcast.month_end_nowcast(ShopData(spark, data_dir).prices())
