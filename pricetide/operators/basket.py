"""Compute the change in basket price between two dates.

A period's basket is the set of products priced on both its start and end date. Only those two
dates are used, with no fallback to a nearby date, and the change is the ratio of two unweighted
sums. Periods are passed as rows, so a single query plan handles any number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import midpoint_cents, percent_change, to_amount
from pricetide.operators.days import (
    calendar_days,
    create_days_df,
    list_days,
    observed_days,
    date_range,
    with_month_starts,
)
from pricetide.operators.observations import filter_priced
from pricetide.operators.skew import repartition_by_input_size

PERIOD_COLUMNS = ["start_date", "end_date"]
METRIC_COLUMNS = [
    "status",
    "n_products",
    "start_total",
    "end_total",
    "change_pct",
    "midpoint",
]
HORIZONS = (1, 7, 30, 365)


def endpoint_prices(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter prices to the periods' start and end dates. Other dates are not read."""
    endpoints = periods.select(F.explode(F.array(*PERIOD_COLUMNS)).alias("price_date"))
    return prices.filter(dates.is_in_days("price_date", list_days(endpoints)))


def price_pairs(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Pair each product's start and end prices for each distinct period."""
    start_prices = _select_endpoint(prices, "start").join(
        periods.select(*PERIOD_COLUMNS).distinct(), "start_date"
    )
    return start_prices.join(_select_endpoint(prices, "end"), ["end_date", "product"])


def period_to_date_pairs(
    prices: DataFrame, period_start_fn: Callable[[str], Column]
) -> DataFrame:
    """Pair each price with the price at the week or month start given by `period_start_fn`."""
    # A non-nullable join key avoids an inferred null filter on the scan, keeping it reusable.
    start_date = F.coalesce(period_start_fn("price_date"), F.lit(date(1970, 1, 1)))
    priced_df = repartition_by_input_size(
        filter_priced(prices).withColumn("start_date", start_date),
        "start_date",
        "product",
    )
    start_prices = priced_df.filter(
        F.datediff("price_date", period_start_fn("price_date")) == 0
    ).select("start_date", "product", F.col("cents").alias("start_cents"))
    end_prices = priced_df.withColumnsRenamed(
        {"price_date": "end_date", "cents": "end_cents"}
    )
    return end_prices.join(start_prices, ["start_date", "product"])


def month_pairs(prices: DataFrame) -> DataFrame:
    """Pair each price with the product's price on the first day of the month."""
    return period_to_date_pairs(prices, dates.month_start)


def basket_totals(pairs: DataFrame, by: Sequence[str] = PERIOD_COLUMNS) -> DataFrame:
    """Aggregate pairs into `n_products` and total `start_cents` and `end_cents` per period."""
    return pairs.groupBy(*by).agg(
        F.count("*").alias("n_products"),
        F.sum("start_cents").alias("start_cents"),
        F.sum("end_cents").alias("end_cents"),
    )


def with_basket_metrics(
    periods: DataFrame, totals: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add `METRIC_COLUMNS` to each period by joining `totals` on their common columns.

    The status is `missing_day` if either date has no rows, `empty_basket` if no product is
    priced on both dates, and `ok` otherwise.
    """
    joined = periods.join(
        totals, [c for c in periods.columns if c in totals.columns], "left"
    )
    for date_column in PERIOD_COLUMNS:
        observed_dates = observed_days(prices, date_column).withColumn(
            f"has_{date_column}", F.lit(True)
        )
        joined = joined.join(F.broadcast(observed_dates), date_column, "left")
    has_data = F.isnotnull("has_start_date") & F.isnotnull("has_end_date")
    return joined.select(*periods.columns, *_metric_columns(has_data))


def period_changes(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS` to each period. `start_date` may be before or after `end_date`."""
    prices = endpoint_prices(prices, periods)
    return with_basket_metrics(
        periods, basket_totals(price_pairs(prices, periods)), prices
    )


def month_to_date_prices(prices: DataFrame, days: Collection[date] | None) -> DataFrame:
    """Return the prices needed for the month-to-date metrics of `days`, or all prices if None."""
    if days is None:
        return prices
    return prices.filter(dates.is_in_days("price_date", with_month_starts(days)))


def month_to_date(prices: DataFrame, days: Collection[date] | None = None) -> DataFrame:
    """Compute month-to-date `METRIC_COLUMNS` per `as_of` date in `days` (default: all dates)."""
    prices = month_to_date_prices(prices, days)
    totals = basket_totals(month_pairs(prices), by=["end_date"])
    return month_to_date_metrics(totals, list_days(prices), days)


def month_to_date_metrics(
    totals: DataFrame,
    observed_dates: Collection[date],
    days: Collection[date] | None,
    *extra_columns: Column | str,
) -> DataFrame:
    """Compute month-to-date metrics from totals per `end_date`, appending `extra_columns`."""
    periods = create_days_df(
        totals.sparkSession, date_range(observed_dates) if days is None else days
    ).withColumns(
        {"start_date": dates.month_start("as_of"), "end_date": F.col("as_of")}
    )
    has_data = dates.is_in_days("start_date", observed_dates) & dates.is_in_days(
        "end_date", observed_dates
    )
    return periods.join(totals, "end_date", "left").select(
        "as_of", *_metric_columns(has_data), *extra_columns
    )


def trailing_changes(
    prices: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """For each date and horizon, compute the basket change from exactly that many days earlier.

    A single window pass over each product covers all horizons, avoiding a join per horizon.
    """
    window = Window.partitionBy("product").orderBy("day_number")
    base_columns = {
        f"base_{h}": F.first("cents").over(window.rangeBetween(-h, -h))
        for h in horizons
    }
    horizon_totals = [
        F.struct(
            F.date_sub("price_date", horizon).alias("start_date"),
            F.count(base_column).alias("n_products"),
            F.sum(base_column).alias("start_cents"),
            F.sum(F.when(F.isnotnull(base_column), F.col("cents"))).alias("end_cents"),
        )
        for horizon, base_column in zip(horizons, base_columns, strict=True)
    ]
    totals = (
        filter_priced(prices)
        .withColumn("day_number", F.unix_date("price_date"))
        .withColumns(base_columns)
        .groupBy("price_date")
        .agg(F.array(*horizon_totals).alias("sums"))
        .select(F.col("price_date").alias("end_date"), F.inline("sums"))
        .filter(F.col("n_products") > 0)
    )
    periods = (
        calendar_days(prices)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .withColumns(
            {
                "start_date": F.date_sub("as_of", "horizon_days"),
                "end_date": F.col("as_of"),
            }
        )
    )
    return with_basket_metrics(periods, totals, prices).select(
        "as_of", "horizon_days", "status", "n_products", "change_pct"
    )


def period_coverage(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Add total, matched and unmatched product counts for each period's start and end date."""
    prices = endpoint_prices(prices, periods)
    daily_counts = prices.groupBy("price_date").agg(
        F.count("*"), F.count_if(F.col("cents") != 0)
    )
    matched_counts = (
        price_pairs(prices, periods)
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("n_matched"))
    )
    coverage = periods.join(matched_counts, PERIOD_COLUMNS, "left")
    for endpoint in ("start", "end"):
        endpoint_counts = daily_counts.toDF(
            f"{endpoint}_date", f"n_{endpoint}", f"n_{endpoint}_priced"
        )
        coverage = coverage.join(
            F.broadcast(endpoint_counts), f"{endpoint}_date", "left"
        )
    count_columns = [name for name in coverage.columns if name not in periods.columns]
    return coverage.fillna(0, count_columns).select(
        *periods.columns,
        "n_start",
        "n_end",
        (F.least("n_start", "n_end") > 0).alias("has_data"),
        "n_matched",
        (F.col("n_start_priced") - F.col("n_matched")).alias("n_start_only"),
        (F.col("n_end_priced") - F.col("n_matched")).alias("n_end_only"),
    )


def panel_changes(
    prices: DataFrame, periods: DataFrame, n_sample_buckets: int = 2
) -> DataFrame:
    """Add each period's price change over all products and over a deterministic sample panel.

    The panel is `n_sample_buckets` of 16 hash buckets of the name, so it is the same on all dates.
    """
    hash_prefixes = [f"{bucket:x}" for bucket in range(n_sample_buckets)]
    in_panel = F.substring(F.md5("product"), 1, 1).isin(hash_prefixes)
    panel_sums = [
        F.sum(F.when(F.col("in_panel"), F.col(c))) for c in ("start_cents", "end_cents")
    ]
    changes = (
        price_pairs(endpoint_prices(prices, periods), periods)
        .withColumn("in_panel", in_panel)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("n_products"),
            F.count_if("in_panel").alias("n_panel"),
            percent_change(F.sum("start_cents"), F.sum("end_cents")).alias(
                "change_pct"
            ),
            percent_change(*panel_sums).alias("panel_change_pct"),
        )
    )
    return periods.join(changes, PERIOD_COLUMNS, "left").fillna(
        0, ["n_products", "n_panel"]
    )


def monthly_contributions(prices: DataFrame) -> DataFrame:
    """Compute each product's basket weight and percentage-point contribution per full month."""
    boundary_dates = [
        day
        for day in list_days(prices)
        if 1 in (day.day, (day + timedelta(days=1)).day)
    ]
    boundary_prices = prices.filter(dates.is_in_days("price_date", boundary_dates))
    pairs = month_pairs(boundary_prices).filter(dates.is_month_end("end_date"))
    base_totals = pairs.groupBy("start_date").agg(F.sum("start_cents").alias("base"))
    change_cents = F.col("end_cents") - F.col("start_cents")
    return pairs.join(
        F.broadcast(base_totals.filter(F.col("base") != 0)), "start_date"
    ).select(
        F.col("start_date").alias("month_start"),
        "product",
        to_amount("start_cents").alias("start_price"),
        to_amount("end_cents").alias("end_price"),
        (F.col("start_cents") / F.col("base")).alias("weight"),
        (change_cents * 100 / F.col("base")).alias("points"),
    )


def _metric_columns(has_data: Column) -> list[Column]:
    status = (
        F.when(~has_data, "missing_day")
        .when(F.isnull("n_products"), "empty_basket")
        .otherwise("ok")
    )
    return [
        status.alias("status"),
        F.coalesce("n_products", F.lit(0)).alias("n_products"),
        to_amount("start_cents").alias("start_total"),
        to_amount("end_cents").alias("end_total"),
        percent_change("start_cents", "end_cents").alias("change_pct"),
        to_amount(midpoint_cents("start_cents", "end_cents")).alias("midpoint"),
    ]


def _select_endpoint(prices: DataFrame, endpoint: str) -> DataFrame:
    return filter_priced(prices).select(
        F.col("price_date").alias(f"{endpoint}_date"),
        "product",
        F.col("cents").alias(f"{endpoint}_cents"),
    )
