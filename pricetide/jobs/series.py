"""Maintain the dashboard's price series, optimized for single-product lookups.

The history is organized by day, which suits loads and reports but spreads each product across all
files. `price_series` stores the same prices by month, clustered by product. A product lookup reads
about one row group per month, as min/max statistics and Bloom filters prune the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount, to_cents
from pricetide.operators.dashboard import requested_series
from pricetide.operators.observations import filter_known
from pricetide.sources.provenance import changed_days
from pricetide.sources.warehouse import Warehouse


def refresh_series(warehouse: Warehouse) -> None:
    """Incrementally refresh `price_series`, rewriting only months that contain changed days."""
    series = warehouse.price_series
    with changed_days(warehouse.history, series.path) as days:
        series.replace_days(days, filter_known(warehouse.prices(days)))


def read_product_series(
    warehouse: Warehouse, products: Sequence[str], start: date | None, end: date | None
) -> DataFrame:
    """Read `product, price_date, price` for the given products from `price_series`.

    `start` and `end` are inclusive. None leaves that end of the range unbounded.
    """
    series = warehouse.price_series
    days = [day for day in series.days() if (start or day) <= day <= (end or day)]
    product_prices = series.read(days).filter(F.col("product").isin(list(products)))
    return product_prices.select(
        "product", "price_date", to_amount("cents").alias("price")
    )


def refresh_dashboard(requests: DataFrame, warehouse: Warehouse) -> None:
    """Refresh the series and daily totals for all saved dashboard requests.

    Only changed days are recomputed, unless the requests themselves have changed.
    """
    refresh_series(warehouse)
    series = warehouse.dashboard_series
    daily_totals = warehouse.dashboard_days
    with changed_days(
        warehouse.price_series, series.path, _fingerprint_rows(requests)
    ) as days:
        if days:
            prices = warehouse.price_series.read(days)
            series.replace_days(days, requested_series(prices, requests))
    with changed_days(series, daily_totals.path) as days:
        by_day = series.read(days).groupBy(F.col("price_date").alias("as_of"))
        total = to_amount(F.sum(to_cents(F.col("price")))).alias("dashboard_total")
        daily_totals.replace_days(
            days, by_day.agg(F.count("*").alias("n_dashboard_rows"), total)
        )


def _fingerprint_rows(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    hashes = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return str(df.agg(F.sum(hashes)).first()[0])
