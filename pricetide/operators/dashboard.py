"""Price series and summaries for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import to_amount
from pricetide.operators.observations import filter_known
from pricetide.operators.skew import (
    repartition_for_grouping,
    fits_broadcast,
    salted_join,
)


def requested_series(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the prices of each request's `products` between its `from_date` and `to_date`.

    Both bounds are inclusive, and null means unbounded. The join is salted because a popular
    product's entire series fans out once per request. If the requested products are few enough
    to broadcast, all others are filtered out before the history's first shuffle. Each series is
    joined as a single row, so the product name is not copied, shuffled and sorted per price.
    """
    product_requests = requests.withColumn(
        "product", F.explode(F.array_distinct("products"))
    ).drop("products")
    products = product_requests.select("product").distinct()
    if fits_broadcast(products):
        prices = prices.join(F.broadcast(products), "product", "left_semi")
    # A separate null filter would block pushing the semi-join below the upstream price aggregation.
    point = F.when(F.isnotnull("cents"), F.struct("price_date", "cents"))
    series = (
        repartition_for_grouping(prices, "product")
        .groupBy("product")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .select("product", "points.price_date", "points.cents")
    )
    price_date = F.col("price_date")
    return (
        salted_join(product_requests, series, "product", spread_by="request_id")
        .select(
            *product_requests.columns, F.inline(F.arrays_zip("price_date", "cents"))
        )
        .filter(
            price_date.between(
                F.coalesce("from_date", price_date), F.coalesce("to_date", price_date)
            )
        )
        .select(
            "request_id", "product", "price_date", to_amount("cents").alias("price")
        )
    )


def price_summaries(prices: DataFrame) -> DataFrame:
    """Compute each product's open, close, min, max and mean price per week and per month."""
    period_starts = F.array(
        dates.week_start("price_date"), dates.month_start("price_date")
    )
    grains = F.map_from_arrays(F.lit(["week", "month"]), period_starts)
    is_priced = F.col("cents") != 0
    cents = F.when(is_priced, F.col("cents"))
    priced_date = F.when(is_priced, F.col("price_date"))
    return (
        repartition_for_grouping(filter_known(prices), "product")
        .select("*", F.explode(grains).alias("grain", "period_start"))
        .groupBy("product", "grain", "period_start")
        .agg(
            F.count("*").alias("n_days"),
            F.count(cents).alias("n_priced"),
            to_amount(F.min_by("cents", priced_date)).alias("open_price"),
            to_amount(F.max_by("cents", priced_date)).alias("close_price"),
            to_amount(F.min(cents)).alias("min_price"),
            to_amount(F.max(cents)).alias("max_price"),
            to_amount(F.avg(cents)).alias("mean_price"),
        )
    )
