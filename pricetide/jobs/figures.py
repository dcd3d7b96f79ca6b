"""Store month-to-date metrics and restate them for late-arriving prices."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.basket import month_to_date
from pricetide.operators.days import get_dependent_days, date_range, with_month_starts
from pricetide.scratch import materialize
from pricetide.sources.provenance import changed_days
from pricetide.sources.warehouse import Warehouse

HEADLINE_COLUMNS = ("status", "n_products", "change_pct")


def store_metrics(warehouse: Warehouse) -> None:
    """Store month-to-date metrics for days in the history's date range that have none yet."""
    if missing_days := set(date_range(warehouse.history.days())).difference(
        warehouse.daily_figures.days()
    ):
        prices_df = warehouse.prices(with_month_starts(missing_days))
        warehouse.daily_figures.insert_absent(month_to_date(prices_df, missing_days))


def restate_metrics(updated_days: Collection[date], warehouse: Warehouse) -> DataFrame:
    """Recompute and upsert the stored metrics that depend on days whose prices changed.

    Reads only the affected days and the first day of their months. Returns the old and new
    `HEADLINE_COLUMNS` values for each day where they differ.
    """
    affected_days = get_dependent_days(updated_days).intersection(
        warehouse.daily_figures.days()
    )
    prices_df = warehouse.prices(with_month_starts(affected_days))
    previous_df = warehouse.daily_figures.read(affected_days).select(
        "as_of", F.struct(*HEADLINE_COLUMNS).alias("old")
    )
    recomputed_df = materialize(
        month_to_date(prices_df, affected_days).join(previous_df, "as_of")
    )
    warehouse.daily_figures.upsert(recomputed_df)
    restated_df = recomputed_df.filter(
        ~F.struct(*HEADLINE_COLUMNS).eqNullSafe(F.col("old"))
    )
    comparison_columns = [
        column
        for name in HEADLINE_COLUMNS
        for column in (
            F.col(f"old.{name}").alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    return restated_df.select("as_of", *comparison_columns)


def refresh_metrics(warehouse: Warehouse) -> DataFrame:
    """Restate stored metrics whose input prices have changed, then add metrics for new days."""
    with changed_days(warehouse.history, warehouse.daily_figures.path) as days:
        restated_df = restate_metrics(days, warehouse)
        store_metrics(warehouse)
    return restated_df
