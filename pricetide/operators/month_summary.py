"""Month-to-date summaries for the daily report, computed in a single pass over the prices.

In SQL, totals, risers, fallers and stock-outs would each need a separate scan, or all price pairs
would have to be materialized. Instead, each task pre-aggregates its rows as it streams them,
keeping per-day sums, the top and bottom pairs by change, and zero prices. Only those are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Collection, Iterator
from datetime import date
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.functions import dates
from pricetide.functions.money import percent_change, ratio_sort_keys
from pricetide.operators.basket import month_to_date_metrics, month_to_date_prices
from pricetide.operators.days import list_days
from pricetide.operators.movers import LIST_SEPARATOR
from pricetide.operators.observations import filter_priced

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FACTS_SCHEMA = pa.schema(
    {
        "end_date": pa.date32(),
        "product": pa.string(),
        "start_cents": pa.int64(),
        "end_cents": pa.int64(),
        "n_products": pa.int64(),
    }
)
_SORT_KEYS = [
    ("end_date", "ascending"),
    ("ratio", "descending"),
    ("remainder", "descending"),
    ("product", "ascending"),
]
_BATCHES_PER_CHUNK = 8


def month_summaries(
    prices: DataFrame, days: Collection[date] | None, list_size: int
) -> DataFrame:
    """Return month-to-date `METRIC_COLUMNS` and product lists for `days`, or all days if None.

    `risers` and `fallers` are arrays in the format of `movers.mover_lists`. `unavailable` is a
    string listing the `n_unavailable` products with price 0, and is computed only if selected. All
    four are null for a day with no price pairs and no zero prices.
    """
    prices = month_to_date_prices(prices, days)
    is_subtotal = F.isnotnull("n_products")
    is_unavailable = F.isnull("start_cents")
    ratio, remainder = ratio_sort_keys("start_cents", "end_cents")
    change = percent_change("start_cents", "end_cents").alias("change_pct")
    entry = F.struct(-ratio, -remainder, F.struct("product", change).alias("mover"))
    unavailable_products = F.sort_array(
        F.collect_list(F.when(is_unavailable, F.col("product")))
    )
    daily_aggregates = (
        preaggregate_month_facts(prices, list_size)
        .groupBy("end_date")
        .agg(
            F.sum("n_products").alias("n_products"),
            *[
                F.sum(F.when(is_subtotal, F.col(c))).alias(c)
                for c in ("start_cents", "end_cents")
            ],
            F.sort_array(
                F.collect_list(F.when(~is_subtotal & ~is_unavailable, entry))
            ).alias("ends"),
            F.count_if(is_unavailable).alias("n_unavailable"),
            F.array_join(unavailable_products, LIST_SEPARATOR).alias("unavailable"),
        )
    )

    def slice_movers(start: Column | int) -> Column:
        sliced = F.slice("ends.mover", start, max(list_size, 0))
        return F.filter(sliced, lambda mover: mover.change_pct != 0)

    mover_columns = (
        slice_movers(1).alias("risers"),
        slice_movers(F.greatest(F.size("ends") - list_size + 1, F.lit(1))).alias(
            "fallers"
        ),
    )
    return month_to_date_metrics(
        daily_aggregates,
        list_days(prices),
        days,
        *mover_columns,
        "n_unavailable",
        "unavailable",
    )


def preaggregate_month_facts(prices: DataFrame, list_size: int) -> DataFrame:
    """Pre-aggregate each partition's prices into `end_date, product, start_cents, end_cents` rows.

    A row with `n_products` set is a subtotal of that many prices paired with the first of the
    month. A row with null cents identifies a product with price 0. The remaining rows are the
    partition's top and bottom `list_size` pairs for each day.
    """
    start_prices = filter_priced(prices).where(dates.is_month_start("price_date"))
    start_prices = start_prices.select(
        F.col("price_date").alias("month"), "product", "cents"
    )
    end_prices = prices.select(
        dates.month_start("price_date").alias("month"),
        F.col("price_date").alias("end_date"),
        "product",
        F.col("cents").alias("end_cents"),
    )
    ratio, remainder = ratio_sort_keys("cents", "end_cents")
    joined = end_prices.join(start_prices, ["month", "product"], "left").select(
        "end_date",
        "product",
        F.when(F.col("end_cents") != 0, F.col("cents")).alias("start_cents"),
        "end_cents",
        ratio.alias("ratio"),
        remainder.alias("remainder"),
    )
    return joined.mapInArrow(
        lambda batches: _reduce_batches(batches, list_size),
        from_arrow_schema(_FACTS_SCHEMA),
    )


def _reduce_batches(
    batches: Iterator[pa.RecordBatch], list_size: int
) -> Iterator[pa.RecordBatch]:
    top_bottom: list[pa.Table] = []
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        pairs = table.filter(table["start_cents"].is_valid())
        unavailable = table.filter(pc.equal(table["end_cents"], 0)).select(
            ["end_date", "product"]
        )
        sorted_pairs = (
            pa.concat_tables([*top_bottom, pairs]).combine_chunks().sort_by(_SORT_KEYS)
        )
        top_bottom = [
            sorted_pairs.filter(
                _top_bottom_mask(sorted_pairs["end_date"].to_numpy(), list_size)
            )
        ]
        yield from _to_fact_batches(_sum_by_day(pairs), unavailable)
    yield from _to_fact_batches(*top_bottom)


def _top_bottom_mask(sorted_days: np.ndarray, size: int) -> np.ndarray:
    indices = np.arange(len(sorted_days))
    day_starts, day_stops = (
        sorted_days.searchsorted(sorted_days, side) for side in ("left", "right")
    )
    return (indices - day_starts < size) | (day_stops - indices <= size)


def _sum_by_day(pairs: pa.Table) -> pa.Table:
    encoded_dates = pairs["end_date"].combine_chunks().dictionary_encode()
    day_idx = encoded_dates.indices.to_numpy()
    sums = {"end_date": encoded_dates.dictionary, "n_products": np.bincount(day_idx)}
    for name in ("start_cents", "end_cents"):
        sums[name] = np.zeros(len(encoded_dates.dictionary), np.int64)
        np.add.at(sums[name], day_idx, pairs[name].to_numpy())
    return pa.table(sums)


def _to_fact_batches(*tables: pa.Table) -> list[pa.RecordBatch]:
    """Concatenate tables into `_FACTS_SCHEMA` batches, filling missing columns with nulls."""
    combined = pa.concat_tables(
        [_FACTS_SCHEMA.empty_table(), *tables], promote_options="default"
    )
    return combined.select(_FACTS_SCHEMA.names).to_batches()
