"""Estimate the probability that a priced product is out of stock the next day.

The risk is the weekday base rate multiplied by the product's stockout propensity. Propensity is
the ratio of observed to expected stockouts, shrunk toward 1 by a gamma prior whose variance is
estimated across all products, so that a short history carries little weight.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.days import get_max_date
from pricetide.operators.observations import filter_known
from pricetide.operators.series import product_window
from pricetide.scratch import materialize

BACKTEST_DAYS = 28

# A day whose stockout rate exceeds the median by more than this is treated as a scraper outage.
_OUTAGE_EXCESS_THRESHOLD = 0.5

# Prior weight, in examples, used to smooth each weekday's rate toward the overall rate.
_WEEKDAY_PRIOR = 500


def stockout_risk(prices: DataFrame, start_date: date | None) -> DataFrame:
    """Return `product, price_date, runs_out, risk` for each priced product from `start_date` on.

    The model is trained on earlier dates only. `runs_out` is the actual outcome, null if unknown.
    """
    examples = materialize(_build_examples(prices))
    is_training_date = F.col("price_date") < F.lit(start_date)
    training_df = examples.filter(is_training_date & F.isnotnull("runs_out"))
    base_rate, outage_dates = _fit_weekday_rates(training_df)
    product_stats = materialize(
        training_df.filter(~dates.is_in_days("price_date", outage_dates))
        .groupBy("product")
        .agg(
            F.count_if("runs_out").alias("observed"), F.sum(base_rate).alias("expected")
        )
    )
    variance = _estimate_propensity_variance(product_stats)
    propensity = (1 + variance * F.col("observed")) / (1 + variance * F.col("expected"))
    risk = F.least(base_rate * F.coalesce(propensity, F.lit(1.0)), F.lit(1.0))
    return (
        examples.filter(~is_training_date)
        .join(product_stats, "product", "left")
        .select("product", "price_date", "runs_out", risk.alias("risk"))
    )


def backtest_stockout_risk(prices: DataFrame) -> DataFrame:
    """Score the last four weeks of the history, keeping only rows with a known outcome."""
    end_date = get_max_date(prices)
    start_date = end_date and end_date - timedelta(days=BACKTEST_DAYS)
    return stockout_risk(prices, start_date).filter(F.isnotnull("runs_out"))


def _build_examples(prices: DataFrame) -> DataFrame:
    has_next_day = F.lead("price_date").over(product_window()) == F.date_add(
        "price_date", 1
    )
    return (
        filter_known(prices)
        .withColumn(
            "runs_out",
            F.when(has_next_day, F.lead("cents").over(product_window()) == 0),
        )
        .filter(F.col("cents") != 0)
        .select("product", "price_date", "runs_out")
    )


def _fit_weekday_rates(training_df: DataFrame) -> tuple[Column, list[date]]:
    """Return the weekday base rate expression and the outage dates excluded from the fit."""
    daily_counts = (
        training_df.groupBy("price_date")
        .agg(F.count("*").alias("n"), F.count_if("runs_out").alias("lost"))
        .collect()
    )
    median_rate = (
        median(row.lost / row.n for row in daily_counts) if daily_counts else 0.0
    )
    outage_dates = {
        row.price_date
        for row in daily_counts
        if row.lost / row.n > median_rate + _OUTAGE_EXCESS_THRESHOLD
    }
    stockout_counts, example_counts = [0] * 7, [0] * 7
    for row in daily_counts:
        if row.price_date not in outage_dates:
            stockout_counts[row.price_date.weekday()] += row.lost
            example_counts[row.price_date.weekday()] += row.n
    overall_rate = (sum(stockout_counts) + 0.5) / (sum(example_counts) + 1)
    rates = [
        (n_stockouts + _WEEKDAY_PRIOR * overall_rate) / (n_examples + _WEEKDAY_PRIOR)
        for n_stockouts, n_examples in zip(stockout_counts, example_counts, strict=True)
    ]
    return F.get(F.lit(rates), F.weekday("price_date")), sorted(outage_dates)


def _estimate_propensity_variance(product_stats: DataFrame) -> float:
    """Estimate the variance of propensity from the overdispersion of product stockout counts."""
    observed = F.col("observed")
    expected = F.col("expected")
    overdispersion = F.try_divide(
        F.sum((observed - expected) ** 2 - expected), F.sum(expected**2)
    )
    return max(product_stats.agg(overdispersion).first()[0] or 0.0, 0.0)
