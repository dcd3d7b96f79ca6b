"""Build a curated price history from all sources without modifying them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs.files import ingest_long_csv_lines
from pricetide.jobs.history import quarantine_incomplete_batches
from pricetide.operators.backups import recoverable_prices
from pricetide.operators.days import list_days
from pricetide.operators.identity import rekey
from pricetide.operators.observations import (
    KEY_COLUMNS,
    first_prices,
    latest_nonzero_prices,
)
from pricetide.operators.series import price_outliers
from pricetide.operators.skew import repartition_for_grouping
from pricetide.scratch import discard, materialize
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse

CURATED = "curated_history"

# Sources that can supply the row for a date and product, highest priority first.
_ORIGINS = ("stored", "late", "backup")


def curate_history(shop: ShopData, warehouse: Warehouse) -> DataFrame:
    """Write the history with aliases resolved, gaps filled from all sources and outliers nulled."""
    aliases_df = shop.table("name_aliases")

    def resolve_aliases(df: DataFrame) -> DataFrame:
        return rekey(df, aliases_df).drop("moved_from")

    incoming_df = resolve_aliases(shop.table("incoming_prices"))
    valid_lines_df = ingest_long_csv_lines(
        shop.table("backup_lines"), warehouse
    ).filter("status = 'ok'")
    merged_df = merge_sources(
        stored=first_prices(resolve_aliases(shop.table("price_history"))),
        late=first_prices(quarantine_incomplete_batches(incoming_df, warehouse)),
        backup=recoverable_prices(
            resolve_aliases(valid_lines_df.withColumn("seq", F.col("line_no")))
        ),
        repairs=latest_nonzero_prices(incoming_df),
    )
    # Sorting clusters repeated names and prices, so downstream files and shuffles compress well.
    prices_df = materialize(merged_df.sortWithinPartitions("product", "price_date"))
    curated_df = warehouse.publish(CURATED, quarantine_outliers(prices_df, warehouse))
    discard(prices_df)
    return curated_df


def merge_sources(
    stored: DataFrame, late: DataFrame, backup: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Return `price_date, product, cents, origin` from the highest-priority source for each key.

    A stored price of 0 or null is replaced by its repair, if any, with origin `repaired`. Repairs
    never add keys or change late or backup rows. A single aggregation avoids three joins.
    """
    candidate_dfs = [
        source_df.select(*KEY_COLUMNS, "cents", F.lit(rank).alias("rank"))
        for rank, source_df in enumerate((stored, late, backup))
    ]
    candidate_dfs.append(repairs.select(*KEY_COLUMNS, F.col("cents").alias("repair")))
    is_unpriced = F.coalesce("cents", F.lit(0)) == 0
    is_repaired = (F.col("rank") == 0) & is_unpriced & F.isnotnull("repair")
    origin = F.lit(list(_ORIGINS))[F.col("rank")]
    return (
        repartition_for_grouping(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), candidate_dfs
            ),
            "product",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min("rank").alias("rank"),
            F.min_by("cents", "rank").alias("cents"),
            F.max("repair").alias("repair"),
        )
        .filter(F.isnotnull("rank"))
        .select(
            *KEY_COLUMNS,
            F.when(is_repaired, F.col("repair"))
            .otherwise(F.col("cents"))
            .alias("cents"),
            F.when(is_repaired, "repaired").otherwise(origin).alias("origin"),
        )
    )


def quarantine_outliers(prices_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine outliers (likely misread prices), moving them from `price` to `rejected_price`."""
    quarantine_table = warehouse.rejected_outliers
    outliers_df = price_outliers(prices_df).withColumn(
        "reason", F.lit("far_from_neighbours")
    )
    quarantine_table.replace_days(
        {*quarantine_table.days(), *list_days(prices_df)}, outliers_df
    )
    price_by_date = F.map_from_entries(F.collect_list(F.struct("price_date", "price")))
    rejected_df = (
        quarantine_table.read().groupBy("product").agg(price_by_date.alias("rejected"))
    )
    price = F.when(F.isnull("rejected_price"), to_amount("cents")).alias("price")
    return (
        prices_df.join(rejected_df, "product", "left")
        .withColumn("rejected_price", F.try_element_at("rejected", "price_date"))
        .select(*KEY_COLUMNS, price, "origin", "rejected_price")
    )
