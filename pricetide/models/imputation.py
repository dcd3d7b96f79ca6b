"""Impute prices that are missing because of stock-outs or extraction failures.

A missing price is interpolated between the product's previous and next known prices. The
interpolation weights are fitted by predicting each known price from its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.models.regression import OUTLIER_JUMP_THRESHOLD, clip, fit_ridge
from pricetide.scratch import materialize

HOLDOUT_EVERY = 20

_FEATURES = ("step", "step_by_time")


def impute_prices(prices: DataFrame, withheld: Column | None = None) -> DataFrame:
    """Return `product, price_date, actual_price, carried_price, estimate` for zero or null prices.

    Positive prices matching `withheld` are held out from training and also imputed, with
    `actual_price` included for comparison. `carried_price` is the baseline: the forward-filled
    price, or the back-filled price if no earlier one exists.
    """
    cents = F.col("cents")
    is_positive = F.coalesce(cents > 0, F.lit(False))
    is_known = is_positive if withheld is None else is_positive & ~withheld
    features_df = _with_neighbours(
        prices.filter(cents.isNull() | (cents >= 0)), is_known
    )
    # Drop known prices whose neighbours are equal: they are the majority and add nothing to the fit.
    features_df = materialize(
        features_df.filter(F.isnull("known") | (F.col("step") != 0))
    )

    examples = features_df.withColumn("move", F.log("known") - F.col("anchor"))
    predicted_log_change = fit_ridge(
        examples.filter(F.abs("move") < OUTLIER_JUMP_THRESHOLD), _FEATURES, "move"
    )
    return features_df.filter(F.isnull("known") & F.isnotnull("carried")).select(
        "product",
        "price_date",
        to_amount(F.when(is_positive, cents)).alias("actual_price"),
        to_amount("carried").alias("carried_price"),
        to_amount(F.exp(F.col("anchor") + clip(predicted_log_change))).alias(
            "estimate"
        ),
    )


def backtest_imputation(first_prices: DataFrame) -> DataFrame:
    """Impute with one in twenty observed prices held out to measure the error."""
    return impute_prices(first_prices, withheld=F.col("seq") % HOLDOUT_EVERY == 0)


def _with_neighbours(prices: DataFrame, is_known: Column) -> DataFrame:
    """Build interpolation features from each row's previous and next known prices."""
    neighbours = {
        f"{side}{suffix}": F.expr(
            f"{window_fn}(known{suffix}) IGNORE NULLS OVER (PARTITION BY product ORDER BY price_date)"
        )
        for side, window_fn in (("before", "lag"), ("after", "lead"))
        for suffix in ("", "_date")
    }
    product_window = (
        Window.partitionBy("product")
        .orderBy("price_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    log_before = F.log(F.coalesce("before", "after"))
    log_after = F.log(F.coalesce("after", "before"))
    # If the neighbours differ implausibly, use the one closer to the product's mean log price.
    has_outlier = F.abs(log_after - log_before) > OUTLIER_JUMP_THRESHOLD
    use_after = has_outlier & (
        F.abs(log_after - F.col("usual")) < F.abs(log_before - F.col("usual"))
    )
    step = F.when(has_outlier, 0.0).otherwise(log_after - log_before)
    elapsed_fraction = F.datediff("price_date", "before_date") / F.datediff(
        "after_date", "before_date"
    )
    return (
        prices.withColumn("known", F.when(is_known, F.col("cents")))
        .withColumn("known_date", F.when(is_known, F.col("price_date")))
        .withColumn("known_log", F.log("known"))
        .withColumns(neighbours | {"usual": F.avg("known_log").over(product_window)})
        .select(
            "product",
            "price_date",
            "cents",
            "known",
            F.coalesce("before", "after").alias("carried"),
            F.when(use_after, log_after).otherwise(log_before).alias("anchor"),
            step.alias("step"),
            (step * F.coalesce(elapsed_fraction, F.lit(0.0))).alias("step_by_time"),
        )
    )
