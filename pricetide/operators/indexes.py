"""Price indexes over the full history that account for products entering and leaving."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.days import observed_days
from pricetide.operators.observations import filter_positive
from pricetide.operators.series import product_window
from pricetide.operators.skew import repartition_for_grouping
from pricetide.scratch import materialize

BASE_VALUE = 100.0

# Products per dense block when a task computes its partial normal equations.
_BLOCK_ROWS = 1024


def chained_index(prices: DataFrame) -> DataFrame:
    """Compute a daily chained index, linking consecutive priced days by their matched products."""
    return chain_links(index_links(prices))


def chain_links(links: DataFrame) -> DataFrame:
    """Add `index_value`, the base value times the cumulative product of all `index_links`."""
    cumulative_window = Window.orderBy("price_date")
    return links.withColumn(
        "index_value", F.product("link").over(cumulative_window) * BASE_VALUE
    )


def index_links(prices: DataFrame) -> DataFrame:
    """Compute each priced day's `link` ratio to `previous_date` over `n_products` matched products."""
    step_ratios = (
        filter_positive(prices)
        .withColumns(
            {
                "since": F.lag("price_date").over(product_window()),
                "previous_cents": F.lag("cents").over(product_window()),
            }
        )
        .groupBy("price_date", "since")
        .agg(
            F.count("*").alias("n"),
            (F.sum("cents") / F.sum("previous_cents")).alias("ratio"),
        )
    )
    # Only the step with the latest `since` date can start on the previous priced day.
    latest_steps = step_ratios.groupBy("price_date").agg(
        F.max(F.struct("since", "n", "ratio")).alias("step")
    )
    date_window = Window.orderBy("price_date")
    is_linked = F.col("step.since") == F.col("previous_date")
    return latest_steps.withColumn(
        "previous_date", F.lag("price_date").over(date_window)
    ).select(
        "price_date",
        "previous_date",
        F.when(is_linked, F.col("step.n")).otherwise(0).alias("n_products"),
        F.when(is_linked, F.col("step.ratio")).otherwise(1.0).alias("link"),
    )


def multilateral_index(prices: DataFrame) -> DataFrame:
    """Compute a monthly GEKS-Jevons index based on the first month, averaging over all link months."""
    comparisons = _month_comparisons(prices)
    base_month = comparisons.agg(F.min("month")).scalar()
    base_comparisons = comparisons.where(F.col("other") == base_month).select(
        F.col("month").alias("other"), F.col("log_ratio").alias("first_leg")
    )
    indirect_log_ratio = F.col("first_leg") + F.col("log_ratio")
    return (
        comparisons.join(base_comparisons, "other", "left")
        .groupBy(F.col("month").alias("month_start"))
        .agg(
            F.max("n_shared").alias("n_products"),
            (F.exp(F.avg(indirect_log_ratio)) * BASE_VALUE).alias("index_value"),
        )
    )


def _month_comparisons(prices: DataFrame) -> DataFrame:
    """Compute the mean `log_ratio` of prices in `month` to `other`, over `n_shared` products.

    Products sold in the same set of months are pre-aggregated, so month pairs are generated once
    per set instead of once per product.
    """
    monthly_prices = (
        filter_positive(prices)
        .groupBy("product", dates.month_start("price_date").alias("month"))
        .agg(F.log(F.avg("cents")).alias("log_price"))
    )
    months_sold = F.sort_array(
        F.collect_list("month").over(Window.partitionBy("product"))
    )
    levels = materialize(
        monthly_prices.withColumn("sold_in", months_sold)
        .groupBy("sold_in", "month")
        .agg(F.sum("log_price").alias("log_sum"), F.count("*").alias("n"))
        .withColumn("other", F.explode("sold_in"))
        .groupBy("month", "other")
        .agg(
            (F.sum("log_sum") / F.sum("n")).alias("level"), F.sum("n").alias("n_shared")
        )
    )
    other_levels = levels.select("other", "month", "level").toDF(
        "month", "other", "other_level"
    )
    return levels.join(other_levels, ["month", "other"]).select(
        "month",
        "other",
        "n_shared",
        (F.col("level") - F.col("other_level")).alias("log_ratio"),
    )


def fixed_effects_index(prices: DataFrame) -> DataFrame:
    """Compute a daily index from a least-squares fit of log price = product effect + date effect.

    Product effects are eliminated per product on the executors. This leaves one linear equation
    per day regardless of the number of products, and that system is solved exactly. Dates not
    connected to the first date by a chain of shared products get a null index value.
    """
    day_numbers = observed_days(prices).select(F.unix_date("as_of")).collect()
    days = np.array(sorted(day for (day,) in day_numbers), dtype=np.int32)
    entries = _normal_equations(prices, days).toArrow()
    system = np.zeros((len(days), len(days) + 2))
    system[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    overlap = system[:, :-2]
    deviations = system[:, -2]
    counts = system[:, -1]
    overlap = overlap + np.triu(overlap, 1).T

    date_effects = np.full(len(days), np.nan)
    has_prices = counts > 0
    if has_prices.any():
        base_day, *other_days = _find_connected_days(
            overlap, int(np.argmax(has_prices))
        )
        coefficients = (np.diag(counts) - overlap)[np.ix_(other_days, other_days)]
        date_effects[base_day] = 0.0
        date_effects[other_days] = np.linalg.solve(coefficients, deviations[other_days])
    index_columns = {
        "price_date": pa.array(days[has_prices], pa.date32()),
        "n_products": counts[has_prices].astype(np.int64),
        "index_value": pa.array(
            BASE_VALUE * np.exp(date_effects[has_prices]), from_pandas=True
        ),
    }
    return prices.sparkSession.createDataFrame(pa.table(index_columns))


def _normal_equations(prices: DataFrame, days: np.ndarray) -> DataFrame:
    """Build the normal equations as sparse `row, column, value` entries, one matrix row per day.

    The upper triangle of the square block, including the diagonal, counts the products shared by
    each pair of days, weighting each product by the inverse of its day count. Two extra columns
    hold each day's summed deviations from the products' mean log prices and its product count.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((len(days), len(days) + 2))
        for batch in batches:
            for offset in range(0, batch.num_rows, _BLOCK_ROWS):
                series = batch["series"].slice(offset, _BLOCK_ROWS)
                lengths = series.value_lengths().to_numpy()
                day, cents = (field.to_numpy() for field in series.flatten().flatten())
                product_idx = np.repeat(np.arange(len(series)), lengths)
                day_idx = np.searchsorted(days, day)
                log_price = np.log(cents)
                incidence = np.zeros((len(series), len(days)))
                incidence[product_idx, day_idx] = 1.0
                deviation = (
                    log_price
                    - (np.bincount(product_idx, log_price) / lengths)[product_idx]
                )
                system[:, :-2] += incidence.T @ (incidence / lengths[:, None])
                system[:, -2] += np.bincount(day_idx, deviation, len(days))
                system[:, -1] += incidence.sum(axis=0)
        rows, columns = np.nonzero(np.triu(system))
        yield pa.record_batch(
            {"row": rows, "column": columns, "value": system[rows, columns]}
        )

    point = F.struct(F.unix_date("price_date").alias("day"), "cents")
    return (
        repartition_for_grouping(filter_positive(prices), "product")
        .groupBy("product")
        .agg(F.collect_list(point).alias("series"))
        .select("series")
        .mapInArrow(aggregate_partition, "row bigint, column bigint, value double")
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
    )


def _find_connected_days(overlap: np.ndarray, start: int) -> list[int]:
    """Return the sorted indices of days connected to day `start` through shared products."""
    visited = np.arange(len(overlap)) == start
    frontier = visited
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return np.flatnonzero(visited).tolist()
