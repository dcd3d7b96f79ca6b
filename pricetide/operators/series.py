"""Per-product price time series: runs, gaps, smoothing, outliers and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import to_amount
from pricetide.operators.days import observed_days
from pricetide.operators.observations import (
    filter_known,
    filter_positive,
    filter_priced,
)
from pricetide.operators.skew import join_lookup, repartition_by_input_size
from pricetide.scratch import materialize


def product_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product").orderBy("price_date")


def with_previous_price(
    probes: DataFrame, prices: DataFrame, days: Sequence[date]
) -> DataFrame:
    """As-of join each probe row to its product's latest price strictly before its `price_date`.

    Adds `previous_date` and `previous_cents`. Every probe date must be in `days`. Only a product's
    last price between two of those days can match, so only those candidates are unioned and sorted
    with the probes. Each product must have few probe rows per day.
    """
    candidate_prices = (
        filter_known(prices)
        .repartition("product")
        .groupBy(
            "product",
            dates.count_days_on_or_before("price_date", days).alias("stretch"),
        )
        .agg(
            F.max("price_date").alias("price_date"),
            F.max("price_date").alias("previous_date"),
            F.max_by("cents", "price_date").alias("previous_cents"),
        )
        .drop("stretch")
    )
    probes_first_window = Window.partitionBy("product").orderBy(
        "price_date", F.desc_nulls_last("_probe")
    )
    cumulative_window = probes_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        c: F.last(c, True).over(cumulative_window)
        for c in ("previous_date", "previous_cents")
    }
    return (
        probes.withColumn("_probe", F.lit(True))
        .unionByName(candidate_prices, allowMissingColumns=True)
        .withColumns(forward_filled)
        .filter("_probe")
        .drop("_probe")
    )


def price_runs(prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into one row per run, with the adjacent runs' prices.

    Dates without a price do not break a run. `valid_to` is the start of the next run.
    """
    is_unchanged = F.col("cents").eqNullSafe(F.lag("cents").over(product_window()))
    cumulative_window = product_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("product").orderBy("valid_from")
    return (
        filter_known(prices)
        .withColumn("changed_on", F.when(~is_unchanged, F.col("price_date")))
        .withColumn("valid_from", F.max("changed_on").over(cumulative_window))
        .groupBy("product", "valid_from", "cents")
        .agg(F.max("price_date").alias("last_seen"), F.count("*").alias("n_days"))
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(run_window),
                "previous_cents": F.lag("cents").over(run_window),
                "next_cents": F.lead("cents").over(run_window),
            }
        )
    )


def price_spells(prices: DataFrame) -> DataFrame:
    """Return the price history as validity ranges, treating 0 as a regular price."""
    price = to_amount("cents").alias("price")
    return price_runs(prices).select(
        "product", "valid_from", "last_seen", "valid_to", price, "n_days"
    )


def promotion_episodes(
    prices: DataFrame, min_discount_pct: int = 10, max_days: int = 14
) -> DataFrame:
    """Find discounts of at least `min_discount_pct` that are fully reversed within `max_days`."""
    regular_cents = F.col("previous_cents")
    return (
        price_runs(filter_positive(prices))
        .filter(F.col("cents") * 100 <= regular_cents * (100 - min_discount_pct))
        .filter(F.datediff("valid_to", "valid_from") <= max_days)
        .filter(F.col("next_cents") >= regular_cents)
        .select(
            "product",
            F.col("valid_from").alias("start_date"),
            F.col("valid_to").alias("back_date"),
            to_amount(regular_cents).alias("regular_price"),
            to_amount("cents").alias("offer_price"),
            to_amount("next_cents").alias("price_after"),
        )
    )


def moving_averages(prices: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute each product's trailing price count and mean for each span of calendar days."""
    columns = []
    for span in spans:
        trailing_window = _day_range_window(1 - span, 0)
        columns.append(F.count("*").over(trailing_window).alias(f"n_{span}"))
        columns.append(
            to_amount(F.avg("cents").over(trailing_window)).alias(f"mean_{span}")
        )
    return _with_day_number(filter_priced(prices)).select(
        "product", "price_date", to_amount("cents").alias("price"), *columns
    )


def carry_forward(prices: DataFrame, max_age_days: int = 14) -> DataFrame:
    """Forward-fill prices for at most `max_age_days`, stopping at the end of the history."""
    day_after_history = prices.agg(F.date_add(F.max("price_date"), 1)).scalar()
    valid_to = F.coalesce("next_date", day_after_history)
    fill_days = F.least(F.datediff(valid_to, "price_date") - 1, F.lit(max_age_days))
    return (
        repartition_by_input_size(filter_priced(prices), "product")
        .withColumn("next_date", F.lead("price_date").over(product_window()))
        .withColumn("ages", F.sequence(F.lit(0), fill_days))
        .withColumn("age_days", F.explode("ages"))
        .select(
            "product",
            F.date_add("price_date", "age_days").alias("price_date"),
            to_amount("cents").alias("price"),
            F.col("price_date").alias("source_date"),
            "age_days",
        )
    )


def price_outliers(
    prices: DataFrame, radius_days: int = 7, factor: int = 3, min_neighbours: int = 3
) -> DataFrame:
    """Find prices more than `factor` times above or below the median of their positive neighbours."""
    cents = F.col("cents")
    n_neighbours = F.col("n_neighbours")
    window_prices = F.collect_list(F.when(cents > 0, cents)).over(
        _day_range_window(-radius_days, radius_days)
    )
    # Most products never vary by `factor`, so filter them out before the window aggregation.
    volatile_products = materialize(
        filter_priced(prices)
        .groupBy("product")
        .agg((F.max(cents) > F.min(cents) * factor).alias("erratic"))
        .filter("erratic")
    )
    current_idx = F.array_position("nearby", cents) - 1
    neighbours = F.sort_array(F.filter("nearby", lambda _, idx: idx != current_idx))
    lower, upper = (
        F.get("neighbours", F.shiftright(n, 1))
        for n in (n_neighbours - 1, n_neighbours)
    )
    twice_median = lower + upper
    candidates = join_lookup(
        prices, volatile_products, "product", spread_by="price_date", how="left_semi"
    )
    return (
        _with_day_number(filter_priced(candidates))
        .withColumn("nearby", window_prices)
        .filter(
            (cents > F.array_min("nearby") * factor)
            | (cents * factor < F.array_max("nearby"))
        )
        .withColumn("neighbours", neighbours)
        .withColumn("n_neighbours", F.size("nearby") - (cents > 0).cast("int"))
        .filter(n_neighbours >= min_neighbours)
        .filter(
            (cents * 2 > twice_median * factor) | (cents * 2 * factor < twice_median)
        )
        .select(
            "product",
            "price_date",
            to_amount(cents).alias("price"),
            n_neighbours.cast("long"),
            (twice_median / 200).alias("median_price"),
        )
    )


def history_gaps(prices: DataFrame) -> DataFrame:
    """Find date gaps in each product's history. `n_skipped` counts the daily runs that missed it."""
    run_number = F.row_number().over(Window.orderBy("price_date"))
    runs = observed_days(prices, "price_date").withColumn("run", run_number)
    return (
        prices.join(F.broadcast(runs), "price_date")
        .select(
            "product",
            F.date_add(F.lag("price_date").over(product_window()), 1).alias(
                "gap_start"
            ),
            F.date_sub("price_date", 1).alias("gap_end"),
            (F.col("run") - F.lag("run").over(product_window()) - 1)
            .cast("long")
            .alias("n_skipped"),
        )
        .withColumn("n_days", (F.datediff("gap_end", "gap_start") + 1).cast("long"))
        .filter(F.col("n_days") > 0)
        .select("product", "gap_start", "gap_end", "n_days", "n_skipped")
    )


def product_trends(prices: DataFrame) -> DataFrame:
    """Estimate each product's 30-day growth factor by linear regression on its log prices."""
    points = filter_positive(prices).select(
        "product",
        F.unix_date("price_date").cast("double").alias("x"),
        F.log(to_amount("cents")).alias("y"),
    )
    slope = F.regr_slope("y", "x")
    return (
        points.groupBy("product")
        .agg(
            F.count("*").alias("n_days"),
            F.exp(slope * 30).alias("monthly_factor"),
            F.exp(F.avg("y") + slope * (F.max("x") - F.avg("x"))).alias("fitted_price"),
        )
        .filter(F.col("n_days") >= 2)
    )


def _with_day_number(prices: DataFrame) -> DataFrame:
    return repartition_by_input_size(prices, "product").withColumn(
        "day_number", F.unix_date("price_date")
    )


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("product")
        .orderBy("day_number")
        .rangeBetween(start_offset, end_offset)
    )
