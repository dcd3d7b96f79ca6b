"""Deduplication of raw observations to one price per day and product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricetide.functions.money import is_valid, to_amount, to_cents
from pricetide.operators.skew import repartition_for_grouping

KEY_COLUMNS = ["price_date", "product"]

_BUCKET_COLUMN = "_bucket"
_BUCKETS_PER_DAY = 1024


def first_prices(
    observations: DataFrame, *extra_aggregates: Column, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's first valid price in `cents`, its `seq`, and the key's `n_rows`.

    A first price of 0 is preserved. A key with no valid price gets a row with nulls.
    If the input is already partitioned by columns derived from the key, pass them as `dealt_by` to
    avoid a shuffle. The result then keeps them, and a product's rows are contiguous per partition.
    """
    price = F.col("price")
    valid_seq = F.when(is_valid(price), F.col("seq"))
    # Joins infer this filter for only some consumers. Applying it here lets all reuse one shuffle.
    non_null_keys = observations.filter(
        F.isnotnull("price_date") & F.isnotnull("product")
    )
    deduplicated = _group_by_key(non_null_keys, dealt_by).agg(
        _first_by_seq(to_cents(price), valid_seq, by_sorting=bool(dealt_by)).alias(
            "cents"
        ),
        F.min(valid_seq).alias("seq"),
        F.count("*").alias("n_rows"),
        *extra_aggregates,
    )
    return deduplicated.drop(_BUCKET_COLUMN)


def first_observations(
    observations: DataFrame, dealt_by: Sequence[str] = ()
) -> DataFrame:
    """Return each key's first valid observation, or its first observation if none is valid.

    Subsets of a history can be deduplicated independently without changing its daily prices.
    See `first_prices` for `dealt_by`.
    """
    valid_seq = F.when(is_valid(F.col("price")), F.col("seq"))
    deduplicated = _group_by_key(observations, dealt_by).agg(
        F.coalesce(F.min(valid_seq), F.min("seq")).alias("seq"),
        _first_by_seq(F.col("price"), valid_seq, by_sorting=bool(dealt_by)).alias(
            "price"
        ),
    )
    return deduplicated.drop(_BUCKET_COLUMN)


def day_prices(observations: DataFrame) -> DataFrame:
    """Return one price per day and product, the input to all basket metrics."""
    return first_prices(observations).select(*KEY_COLUMNS, "cents")


def filter_known(prices: DataFrame) -> DataFrame:
    """Keep non-null prices, including the zeros that mean "no price today"."""
    return prices.filter(F.col("cents").isNotNull())


def filter_priced(prices: DataFrame) -> DataFrame:
    """Keep prices eligible for a basket, dropping zeros and nulls."""
    return prices.filter(F.col("cents") != 0)


def filter_positive(prices: DataFrame) -> DataFrame:
    """Keep positive prices, for which the logarithm is defined."""
    return prices.filter(F.col("cents") > 0)


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return each key's latest observation, even if it has no price, and its observation count."""
    return observations.groupBy(*KEY_COLUMNS).agg(
        to_amount(to_cents(F.max_by("price", "seq"))).alias("price"),
        F.max("seq").alias("seq"),
        F.count_distinct("seq").alias("n_observations"),
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate by date, product and unrounded price, treating NaN as null."""
    price = F.when(~F.isnan("price"), F.col("price")).alias("price")
    return (
        repartition_for_grouping(observations, *KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS, price)
        .agg(F.min("seq").alias("first_id"), F.count("*").alias("n_copies"))
        .select("first_id", *KEY_COLUMNS, "price", "n_copies")
    )


def batch_quality(observations: DataFrame) -> DataFrame:
    """Count redeliveries, missing prices, zero prices and conflicts per date.

    Only a missing price causes a batch to be rejected, since it indicates an interrupted run.
    """
    cents = F.col("cents")
    delivery_counts = observations.groupBy(
        "seq", *KEY_COLUMNS, to_cents(F.col("price")).alias("cents")
    ).count()
    product_stats = delivery_counts.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("count") - 1).alias("n_redelivered"),
        F.count_if(cents.isNull()).alias("n_missing"),
        F.count_if(cents == 0).alias("n_zero"),
        (F.min(cents) != F.max(cents)).alias("conflicting"),
    )
    count_columns = ("n_rows", "n_redelivered", "n_missing", "n_zero")
    return product_stats.groupBy("price_date").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.count("*").alias("n_products"),
        F.count_if("conflicting").alias("n_conflicts"),
        (F.sum("n_missing") == 0).alias("accepted"),
    )


def invalid_observations(observations: DataFrame) -> DataFrame:
    """Return the rows without a valid price."""
    return observations.filter(~is_valid(F.col("price")))


def latest_nonzero_prices(observations: DataFrame) -> DataFrame:
    """Return each key's latest valid nonzero price in `cents`, with its `seq`."""
    return (
        filter_priced(observations.withColumn("cents", to_cents(F.col("price"))))
        .groupBy(*KEY_COLUMNS)
        .agg(F.max_by("cents", "seq").alias("cents"), F.max("seq").alias("seq"))
    )


def _group_by_key(observations: DataFrame, dealt_by: Sequence[str]) -> GroupedData:
    if dealt_by:
        # A leading numeric sort key avoids nearly all string comparisons on product names.
        sort_key = F.shiftleft(F.hash("product").cast("long"), 31) + F.unix_date(
            "price_date"
        )
        return observations.withColumn(_BUCKET_COLUMN, sort_key).groupBy(
            _BUCKET_COLUMN, *KEY_COLUMNS, *dealt_by
        )
    # Partition by hash bucket so queries that only need dates do not shuffle product names.
    bucket = F.pmod(F.hash("product"), F.lit(_BUCKETS_PER_DAY))
    partitioned = repartition_for_grouping(
        observations.withColumn(_BUCKET_COLUMN, bucket), "price_date", _BUCKET_COLUMN
    )
    return partitioned.groupBy(*KEY_COLUMNS, _BUCKET_COLUMN)


def _first_by_seq(value: Column, seq: Column, by_sorting: bool) -> Column:
    """Return the `value` with the lowest `seq`.

    `by_sorting` wraps it in a struct to force sort-based aggregation, whose single sort uses half
    the memory of the two hash tables Spark would otherwise build.
    """
    if by_sorting:
        return F.min_by(F.struct(value.alias("value")), seq)["value"]
    return F.min_by(value, seq)
