"""Forecast each product's price over the next four weeks.

The history is split into four-week blocks ending at the cutoff. A single pooled regression
predicts the next block's prices from a block's last price, accounting for expiring discounts,
overdue adjustments to stale prices, and inflation drift.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.models.regression import OUTLIER_JUMP_THRESHOLD, clip, fit_ridge
from pricetide.operators.days import get_max_date
from pricetide.operators.observations import KEY_COLUMNS, filter_positive
from pricetide.scratch import materialize

HORIZON_DAYS = 28

# A last price at least this far below the block median, in log space, is treated as a discount.
_MIN_DISCOUNT_DEPTH = 0.1
_BASE_FEATURES = ("offer", "gap", "staleness", "momentum", "trend")


def forecast_prices(prices: DataFrame, cutoff: date | None) -> DataFrame:
    """Return `product, price_date, last_price, forecast` for the four weeks after the cutoff.

    Covers products priced in the four weeks up to the cutoff. Rows after the cutoff are not used.
    """
    cutoff_day = F.lit(cutoff).cast("date")
    prices_with_age = filter_positive(prices).withColumn(
        "age", F.datediff(cutoff_day, "price_date")
    )
    blocks = materialize(_aggregate_blocks(prices_with_age))
    examples, features = _with_features(blocks.select("*", F.inline("next_series")))
    examples = examples.withColumn("move", F.log("cents") - F.col("anchor"))
    predicted_log_change = fit_ridge(
        examples.filter(F.abs("move") < OUTLIER_JUMP_THRESHOLD), features, "move"
    )

    days_ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    future, _ = _with_features(
        blocks.filter(F.col("block") == 0).withColumn("day", days_ahead)
    )
    return future.select(
        "product",
        F.date_add(cutoff_day, "day").alias("price_date"),
        to_amount("last_cents").alias("last_price"),
        to_amount(F.exp(F.col("anchor") + clip(predicted_log_change))).alias(
            "forecast"
        ),
    )


def backtest_forecast(prices: DataFrame) -> DataFrame:
    """Forecast the last four weeks from earlier data and include `actual_price` for comparison."""
    max_date = get_max_date(prices)
    cutoff = max_date and max_date - timedelta(days=HORIZON_DAYS)
    actual = filter_positive(prices).filter(F.col("price_date") > F.lit(cutoff))
    return (
        forecast_prices(prices, cutoff)
        .join(actual, KEY_COLUMNS, "left")
        .withColumn("actual_price", to_amount("cents"))
        .select("product", "price_date", "last_price", "actual_price", "forecast")
    )


def _aggregate_blocks(prices_with_age: DataFrame) -> DataFrame:
    """Return end-of-block features and the next block's prices for each product and block."""
    age = F.col("age")
    point = F.struct((HORIZON_DAYS - age % HORIZON_DAYS).alias("day"), "cents")
    last_cents = F.element_at("series", -1)["cents"]
    median_cents = F.get(
        F.sort_array("series.cents"), F.shiftright(F.size("series"), 1)
    )
    last_different_day = F.array_max(
        F.filter("series", lambda p: p["cents"] != F.col("last_cents"))["day"]
    )
    log_discount = F.col("median") - F.log("last_cents")
    is_outlier = F.abs(log_discount) > OUTLIER_JUMP_THRESHOLD
    product_window = Window.partitionBy("product").orderBy("block")
    is_consecutive = F.lead("block").over(product_window) == F.col("block") + 1
    return (
        prices_with_age.filter(age >= 0)
        .repartition("product")
        .groupBy("product", (-F.floor(age / HORIZON_DAYS)).alias("block"))
        .agg(F.sort_array(F.collect_list(point)).alias("series"))
        .withColumns({"last_cents": last_cents, "median": F.log(median_cents)})
        .select(
            "product",
            "block",
            "last_cents",
            F.when(is_outlier, F.col("median"))
            .otherwise(F.log("last_cents"))
            .alias("anchor"),
            clip(
                F.when(
                    ~is_outlier & (log_discount >= _MIN_DISCOUNT_DEPTH), log_discount
                )
            ).alias("offer"),
            clip(
                F.when(~is_outlier & (log_discount < _MIN_DISCOUNT_DEPTH), log_discount)
            ).alias("gap"),
            (1 - F.coalesce(last_different_day, F.lit(0)) / HORIZON_DAYS).alias(
                "staleness"
            ),
            clip(F.col("median") - F.lag("median").over(product_window)).alias(
                "momentum"
            ),
            F.when(is_consecutive, F.lead("series").over(product_window)).alias(
                "next_series"
            ),
        )
        .withColumn("trend", F.avg("momentum").over(product_window))
    )


def _with_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add linear and fast-saturating terms in the horizon `day` and their feature interactions."""
    elapsed_fraction = F.col("day") / HORIZON_DAYS
    horizon_terms = {
        "steady": elapsed_fraction,
        "early": 1 - F.exp(-4 * elapsed_fraction),
    }
    features = horizon_terms | {
        f"{feature}_{name}": F.col(feature) * term
        for feature in _BASE_FEATURES
        for name, term in horizon_terms.items()
    }
    return df.withColumns(features), list(features)
