"""Track unavailable products: those listed without a price, which the history records as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import to_amount
from pricetide.operators.days import list_days, observed_days
from pricetide.operators.observations import KEY_COLUMNS, filter_priced
from pricetide.operators.series import price_runs, with_previous_price


def filter_unavailable(prices: DataFrame) -> DataFrame:
    """Return the date and product keys with price 0. Missing rows and null prices do not count."""
    return prices.filter(F.col("cents") == 0).select(*KEY_COLUMNS)


def unavailable_products(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the products unavailable on each request's end date, with their last non-zero price.

    A request produces rows only if both its start and end date have data.
    """
    end_dates = list_days(requests, "end_date")
    unavailable_at_end = filter_unavailable(prices).filter(
        dates.is_in_days("price_date", end_dates)
    )
    requests_with_start_data = requests.join(
        F.broadcast(observed_days(prices, "start_date")), "start_date", "left_semi"
    )
    return (
        with_previous_price(unavailable_at_end, filter_priced(prices), end_dates)
        .withColumnRenamed("price_date", "end_date")
        .join(requests_with_start_data, "end_date")
        .select(
            "request_id",
            "product",
            F.col("previous_date").alias("last_priced_date"),
            to_amount("previous_cents").alias("last_price"),
        )
    )


def unavailable_counts(prices: DataFrame) -> DataFrame:
    """Count unavailable products per `as_of` date as `n_unavailable`, omitting dates with none."""
    return (
        filter_unavailable(prices)
        .groupBy(F.col("price_date").alias("as_of"))
        .agg(F.count("*").alias("n_unavailable"))
    )


def stockout_spells(prices: DataFrame) -> DataFrame:
    """Return each run of consecutive zero prices, with the product's price before and after it."""
    return (
        price_runs(prices)
        .filter(F.col("cents") == 0)
        .select(
            "product",
            F.col("valid_from").alias("start_date"),
            F.col("last_seen").alias("end_date"),
            "n_days",
            to_amount("previous_cents").alias("price_before"),
            F.col("valid_to").alias("back_date"),
            to_amount("next_cents").alias("price_after"),
        )
    )
