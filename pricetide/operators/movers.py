"""Rankings of the products with the largest price changes.

Each basket is sorted by exact change descending, then by product. The top and bottom lists are the
first and last rows regardless of the sign of the change, so they overlap in a small basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.money import percent_change, ratio_sort_keys, to_amount
from pricetide.functions.text import display_name, format_template, format_percent
from pricetide.operators.basket import PERIOD_COLUMNS, endpoint_prices, price_pairs
from pricetide.operators.skew import rank_within

DEFAULT_LIST_SIZE = 4

# Display template for a mover, and the separator between list entries.
MOVER_FORMAT = "\n{change}% para {name}"
LIST_SEPARATOR = ", "


def ranked_changes(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every product in each requested period's basket, with its rank as `position`."""
    pairs = price_pairs(endpoint_prices(prices, requests), requests)
    ranked = rank_within(pairs, PERIOD_COLUMNS, _sort_keys("top"))
    return ranked.join(requests, PERIOD_COLUMNS).select(
        "request_id", "product", "position", *_change_columns()
    )


def top_bottom_pairs(pairs: DataFrame, size: int) -> DataFrame:
    """Return the top and bottom `size` price pairs for each period, tagged by `side`.

    `depth` is the rank counted from that side, and `n_listed` is the length of the list.
    """
    threshold = int(
        pairs.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return (
        _top_n_by_window(pairs, size)
        if size <= threshold
        else _top_n_by_distributed_rank(pairs, size)
    )


def top_movers(pairs: DataFrame, size: int = DEFAULT_LIST_SIZE) -> DataFrame:
    """Return the top and bottom `size` products per period, with the largest decrease ranked last."""
    return _truncate_lists(
        top_bottom_pairs(pairs, size).withColumn("list_size", F.lit(size)),
        PERIOD_COLUMNS,
    )


def period_movers(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the top and bottom products for each request's period and `list_size`."""
    requests = requests.fillna(DEFAULT_LIST_SIZE, ["list_size"])
    max_list_size = requests.agg(F.max("list_size")).first()[0] or 0
    pairs = price_pairs(endpoint_prices(prices, requests), requests)
    return _truncate_lists(
        top_bottom_pairs(pairs, max_list_size).join(requests, PERIOD_COLUMNS),
        ["request_id"],
    )


def mover_lists(movers: DataFrame, key: str) -> DataFrame:
    """Collect `risers` and `fallers` per key as ordered arrays of `(product, change_pct)`.

    Products whose change rounds to zero are dropped from the truncated lists and not replaced.
    """
    entry = F.struct("position", F.struct("product", "change_pct").alias("mover"))
    risers, fallers = (
        F.sort_array(F.collect_list(F.when(F.col("side") == side, entry)))["mover"]
        for side in ("top", "bottom")
    )
    nonzero_movers = movers.filter(F.col("change_pct") != 0)
    return nonzero_movers.groupBy(key).agg(
        risers.alias("risers"), fallers.alias("fallers")
    )


def format_movers(movers: Column | str) -> Column:
    """Format an array from `mover_lists` as report text."""
    entries = F.transform(
        movers,
        lambda mover: format_template(
            MOVER_FORMAT,
            change=format_percent(mover["change_pct"]),
            name=display_name(mover["product"]),
        ),
    )
    return F.array_join(entries, LIST_SEPARATOR)


def _top_n_by_window(pairs: DataFrame, size: int) -> DataFrame:
    """Rank with windows, so Spark limits each task to `size` rows per period before the shuffle."""
    period_window = Window.partitionBy("end_date", "start_date")
    top, bottom = (
        pairs.withColumn(
            "depth", F.row_number().over(period_window.orderBy(*_sort_keys(side)))
        )
        .filter(F.col("depth") <= size)
        .withColumns(
            {"side": F.lit(side), "n_listed": F.count("*").over(period_window)}
        )
        for side in ("top", "bottom")
    )
    return top.unionByName(bottom)


def _top_n_by_distributed_rank(pairs: DataFrame, size: int) -> DataFrame:
    """Use distributed ranking for lists that exceed Spark's window group limit threshold."""
    rank_from_bottom = F.col("group_size") - F.col("position") + 1
    rank_by_side = F.create_map(
        F.lit("top"), "position", F.lit("bottom"), rank_from_bottom
    )
    return (
        rank_within(pairs, PERIOD_COLUMNS, _sort_keys("top"))
        .select(
            *pairs.columns,
            F.explode(rank_by_side).alias("side", "depth"),
            F.least("group_size", F.lit(size)).alias("n_listed"),
        )
        .filter(F.col("depth") <= size)
    )


def _truncate_lists(ranked_pairs: DataFrame, key_columns: list[str]) -> DataFrame:
    """Limit `top_bottom_pairs` output to `list_size` rows per side, numbered in basket sort order."""
    position = F.when(F.col("side") == "top", F.col("depth")).otherwise(
        F.least("list_size", "n_listed") - F.col("depth") + 1
    )
    return ranked_pairs.filter(F.col("depth") <= F.col("list_size")).select(
        *key_columns,
        "side",
        position.cast("int").alias("position"),
        "product",
        *_change_columns(),
    )


def _sort_keys(side: str) -> list[Column]:
    keys = ratio_sort_keys("start_cents", "end_cents")
    if side == "top":
        return [*(key.desc() for key in keys), F.asc("product")]
    return [*keys, F.desc("product")]


def _change_columns() -> list[Column]:
    return [
        to_amount("start_cents").alias("start_price"),
        to_amount("end_cents").alias("end_price"),
        percent_change("start_cents", "end_cents").alias("change_pct"),
    ]
