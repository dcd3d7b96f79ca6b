"""Basket costs weighted by each product's portion in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import percent_change, to_amount
from pricetide.operators.days import calendar_days
from pricetide.operators.observations import KEY_COLUMNS, filter_priced

# Fixed-point scale: cents times portion thousandths is an exact cost in 1/100,000 currency units.
_COST_SCALE = 100_000


def portion_costs(prices: DataFrame, tracked_products: DataFrame) -> DataFrame:
    """Compute each tracked product's portion cost for every day it was priced."""
    return (
        filter_priced(prices)
        .join(_portions_in_thousandths(tracked_products), "product")
        .select(
            *KEY_COLUMNS,
            to_amount("cents").alias("price"),
            (F.col("thousandths") / 1000).alias("portion"),
            (F.col("cents") * F.col("thousandths") / _COST_SCALE).alias("cost"),
        )
    )


def weighted_month_to_date(prices: DataFrame, tracked_products: DataFrame) -> DataFrame:
    """Compare each day's portion-weighted basket cost with its cost on the first of the month."""
    # Join portions to the month-start prices, which are only about 1/30 of the rows.
    start_prices = (
        filter_priced(prices)
        .filter(dates.is_month_start("price_date"))
        .select(
            F.col("price_date").alias("month"),
            "product",
            F.col("cents").alias("first_cents"),
        )
        .join(
            _portions_in_thousandths(tracked_products).filter(F.col("thousandths") > 0),
            "product",
        )
    )
    start_total, end_total = (
        F.sum((F.col(cents_column) * F.col("thousandths")).cast("decimal(18,0)"))
        for cents_column in ("first_cents", "cents")
    )
    costs = (
        filter_priced(prices)
        .withColumn("month", dates.month_start("price_date"))
        .join(start_prices, ["month", "product"])
        .groupBy(F.col("price_date").alias("as_of"))
        .agg(
            F.count("*").alias("n_products"),
            (start_total / _COST_SCALE).cast("double").alias("start_cost"),
            (end_total / _COST_SCALE).cast("double").alias("end_cost"),
            percent_change(start_total, end_total).alias("change_pct"),
        )
    )
    return calendar_days(prices).join(costs, "as_of", "left").fillna(0, ["n_products"])


def _portions_in_thousandths(tracked_products: DataFrame) -> DataFrame:
    return tracked_products.select(
        "product", (F.col("portion") * 1000).cast("long").alias("thousandths")
    )
