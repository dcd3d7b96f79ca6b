"""Distribution of price changes and stock-outs across products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import is_valid
from pricetide.operators.basket import month_pairs
from pricetide.operators.observations import filter_positive
from pricetide.operators.series import product_window
from pricetide.operators.skew import rank_within
from pricetide.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95)


def repricing_breadth(prices: DataFrame) -> DataFrame:
    """Count increased, decreased, unchanged and new prices per day, with median up/down ratios.

    The medians are exact, computed from a distributed ranking of the changed prices.
    """
    ratio = F.col("ratio")
    ratio_to_previous = F.col("cents") / F.lag("cents").over(product_window())
    ratios = materialize(
        filter_positive(prices).select("price_date", ratio_to_previous.alias("ratio"))
    )
    counts = ratios.groupBy("price_date").agg(
        F.count_if(ratio > 1).alias("n_up"),
        F.count_if(ratio < 1).alias("n_down"),
        F.count_if(ratio == 1).alias("n_same"),
        F.count_if(ratio.isNull()).alias("n_new"),
    )
    changes = ratios.filter(ratio != 1).withColumn("rose", ratio > 1)
    medians = (
        rank_within(changes, ["price_date", "rose"], ["ratio"])
        .filter(F.abs(F.col("position") * 2 - F.col("group_size") - 1) <= 1)
        .groupBy("price_date")
        .agg(
            F.avg(F.when(ratio > 1, ratio)).alias("median_up"),
            F.avg(F.when(ratio < 1, ratio)).alias("median_down"),
        )
    )
    return counts.join(medians, "price_date", "left")


def change_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate daily percentiles of the products' month-to-date changes.

    Each result is an observed value with a relative rank error of at most `1 / accuracy`.
    """
    change_pct = (F.col("end_cents") / F.col("start_cents") - 1) * 100
    estimates = F.percentile_approx(
        change_pct, [p / 100 for p in percentiles], accuracy
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        month_pairs(prices)
        .groupBy(F.col("end_date").alias("as_of"))
        .agg(F.count("*").alias("n_products"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "change_pct"))
        .select("as_of", "percentile", "n_products", "change_pct")
    )


def product_counts(observations: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct counts of priced and unavailable products per day, week and month.

    The raw rows are scanned once into daily HyperLogLog sketches, which are merged for the longer
    periods. At the default precision the standard error is under one percent.
    """
    price = F.col("price")
    conditions = {
        "n_priced": is_valid(price) & (price != 0),
        "n_unavailable": price == 0,
    }
    # Hash the name first, because sketches ignore empty strings.
    product_hash = F.xxhash64("product")
    daily_sketches = observations.groupBy("price_date").agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(F.when(condition, product_hash), precision_bits).alias(
                name
            )
            for name, condition in conditions.items()
        ],
    )
    period_starts = F.array(
        "price_date", dates.week_start("price_date"), dates.month_start("price_date")
    )
    start_by_grain = F.map_from_arrays(F.lit(["day", "week", "month"]), period_starts)
    return (
        daily_sketches.select(
            "*", F.explode(start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in conditions
            ],
        )
    )
