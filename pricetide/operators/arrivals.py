"""Derive current product state and price change alerts from incoming observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import percent_change, to_amount, to_cents
from pricetide.operators.days import list_days
from pricetide.operators.observations import KEY_COLUMNS, filter_known, filter_positive
from pricetide.operators.series import with_previous_price
from pricetide.operators.skew import SALT_COLUMN, join_lookup, with_salt


def current_prices(observations: DataFrame) -> DataFrame:
    """Return each product's latest availability and its latest non-zero price."""
    reading = F.struct("price_date", "seq", "cents")
    valid_df = filter_known(observations.withColumn("cents", to_cents(F.col("price"))))
    priced_reading = F.when(F.col("cents") != 0, reading)
    return merge_readings(
        valid_df.withColumns({"newest": reading, "priced": priced_reading})
    )


def merge_readings(readings: DataFrame) -> DataFrame:
    """Aggregate each product's `newest` and `priced` readings and derive availability and price.

    Both use max, so the merge is order-independent and idempotent, and results can be re-merged.
    """
    return (
        readings.groupBy("product")
        .agg(F.max("newest").alias("newest"), F.max("priced").alias("priced"))
        .select(
            "product",
            F.col("newest.price_date").alias("last_date"),
            (F.col("newest.cents") != 0).alias("available"),
            to_amount("priced.cents").alias("price"),
            "priced.price_date",
            "newest",
            "priced",
        )
    )


def price_alerts(
    observations: DataFrame, prices: DataFrame, threshold_pct: int = 10
) -> DataFrame:
    """Return observations that differ from the product's prior price by `threshold_pct` or more.

    Only the prices of the observed products are shuffled. The base price is looked up once per
    date, product and salt, regardless of how many observations share that key.
    """
    incoming = filter_positive(
        observations.select(
            "seq", *KEY_COLUMNS, to_cents(F.col("price")).alias("cents")
        )
    )
    incoming = with_salt(incoming.distinct(), spread_by="seq")
    lookup_keys = incoming.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    products = observations.select("product").distinct()
    price_history = join_lookup(
        filter_positive(prices), products, "product", "price_date", "left_semi"
    )
    base_prices = with_previous_price(
        lookup_keys, price_history, list_days(observations)
    )
    cents = F.col("cents")
    base_cents = F.col("previous_cents")
    return (
        incoming.join(
            base_prices.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)),
            [*KEY_COLUMNS, SALT_COLUMN],
        )
        .filter(F.abs(cents - base_cents) * 100 >= base_cents * threshold_pct)
        .select(
            "seq",
            *KEY_COLUMNS,
            to_amount(cents).alias("price"),
            F.col("previous_date").alias("base_date"),
            to_amount(base_cents).alias("base_price"),
            percent_change(base_cents, cents).alias("change_pct"),
        )
    )
