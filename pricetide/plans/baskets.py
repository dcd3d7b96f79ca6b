"""Queries for basket changes, top movers and price indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import (
    availability,
    basket,
    indexes,
    movers,
    portions,
    spread,
    weeks,
)
from pricetide.sources.shop import ShopData


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basket price change between each request's start and end dates."""
    changes = basket.period_changes(*_load_prices_and_requests(spark, data_dir))
    return changes.select("request_id", *basket.METRIC_COLUMNS)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested period has data and how many products its basket excludes."""
    coverage = basket.period_coverage(*_load_prices_and_requests(spark, data_dir))
    return coverage.drop(*basket.PERIOD_COLUMNS, "list_size")


def panel_basket_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's change on a 1-in-8 product sample, to test if fewer pages suffice."""
    changes = basket.panel_changes(*_load_prices_and_requests(spark, data_dir))
    return changes.drop(*basket.PERIOD_COLUMNS, "list_size")


def period_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the highest and lowest price changes in each requested period."""
    return movers.period_movers(*_load_prices_and_requests(spark, data_dir))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all basket products by price change for each requested period."""
    return movers.ranked_changes(*_load_prices_and_requests(spark, data_dir))


def unavailable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products unpriced at the end of each requested period, with their last known price."""
    return availability.unavailable_products(
        *_load_prices_and_requests(spark, data_dir)
    )


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-to-date basket change for each day."""
    return basket.month_to_date(ShopData(spark, data_dir).prices())


def trailing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's basket change over the trailing day, week, month and year."""
    return basket.trailing_changes(ShopData(spark, data_dir).prices())


def change_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's contribution to each month's change, in percentage points."""
    return basket.monthly_contributions(ShopData(spark, data_dir).prices())


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and Monday-to-Sunday basket change of each numbered week."""
    return weeks.weekly_changes(ShopData(spark, data_dir).prices())


def compare_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baskets of every pair of numbered weeks in the same year."""
    return weeks.compare_weeks(ShopData(spark, data_dir).prices())


def constant_basket_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change for products present in both weeks."""
    return weeks.constant_basket_weeks(ShopData(spark, data_dir).prices())


def portion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost of each product's catalog portion."""
    shop = ShopData(spark, data_dir)
    return portions.portion_costs(shop.prices(), shop.tracked())


def weighted_basket_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's month-to-date change, weighting products by portion."""
    shop = ShopData(spark, data_dir)
    return portions.weighted_month_to_date(shop.prices(), shop.tracked())


def chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a continuous daily index, chain-linked across consecutive days with prices."""
    return indexes.chained_index(ShopData(spark, data_dir).prices())


def multilateral_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index from comparisons between all months, avoiding chain drift."""
    return indexes.multilateral_index(ShopData(spark, data_dir).prices())


def fixed_effects_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily index to all prices jointly, so it does not depend on a base day."""
    return indexes.fixed_effects_index(ShopData(spark, data_dir).prices())


def repricing_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count increased, decreased and unchanged prices per day, with the median changes."""
    return spread.repricing_breadth(ShopData(spark, data_dir).prices())


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the products' month-to-date changes."""
    return spread.change_quantiles(ShopData(spark, data_dir).prices())


def approx_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of priced and out-of-stock products per day, week and month."""
    return spread.product_counts(ShopData(spark, data_dir).table("price_history"))


def _load_prices_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shop = ShopData(spark, data_dir)
    return shop.prices(), shop.table("period_requests")
