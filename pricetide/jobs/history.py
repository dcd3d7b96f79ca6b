"""Load and repair the price history. The first write wins for each date and product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.backups import recoverable_prices
from pricetide.operators.days import list_days
from pricetide.operators.observations import (
    KEY_COLUMNS,
    first_prices,
    invalid_observations,
    latest_nonzero_prices,
)
from pricetide.scratch import materialize
from pricetide.sources.warehouse import Warehouse

# Values of the history table's `source` column.
IMPORTED = "import"
INCOMING = "incoming"
PAGE = "page"
BACKUP = "backup"
REPAIR = "repair"


def insert_new_prices(prices: DataFrame, source: str, warehouse: Warehouse) -> None:
    """Insert prices for new (date, product) keys, tagged with their source."""
    warehouse.history.insert_absent(prices.withColumn("source", F.lit(source)))


def import_history(observations: DataFrame, warehouse: Warehouse) -> None:
    """Import the first valid price for each date and product from a raw history."""

    def deduplicate_prices(
        df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        return first_prices(df, dealt_by=partition_columns).withColumn(
            "source", F.lit(IMPORTED)
        )

    warehouse.history.insert_reduced(
        observations.dropna(subset=KEY_COLUMNS), "product", deduplicate_prices
    )


def ensure_history(observations: DataFrame, warehouse: Warehouse) -> None:
    """Import the raw history unless the history table already exists."""
    if not warehouse.history.is_written():
        import_history(observations, warehouse)


def quarantine_incomplete_batches(
    incoming: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine each daily batch that has a missing price and return the remaining rows."""
    incomplete_days = list_days(invalid_observations(incoming))
    is_incomplete = dates.is_in_days("price_date", incomplete_days)
    if incomplete_days:
        rejected = (
            incoming.filter(is_incomplete)
            .distinct()
            .withColumn("reason", F.lit("incomplete_batch"))
        )
        warehouse.rejected_prices.insert_absent(rejected)
    return incoming.filter(~is_incomplete)


def stage_batches(incoming: DataFrame, warehouse: Warehouse) -> None:
    """Stage complete batches for loading and quarantine incomplete ones."""
    warehouse.accepted_prices.insert_absent(
        quarantine_incomplete_batches(incoming, warehouse).distinct()
    )


def load_prices(
    incoming: DataFrame, warehouse: Warehouse, run_date: date | None = None
) -> None:
    """Insert new keys from complete batches for `run_date`, or for all dates if it is None."""
    if run_date is not None:
        incoming = incoming.filter(F.col("price_date") == run_date)
    insert_new_prices(
        first_prices(quarantine_incomplete_batches(incoming, warehouse)),
        INCOMING,
        warehouse,
    )


def restore_prices(parsed_backups: DataFrame, warehouse: Warehouse) -> None:
    """Backfill prices that exist in a backup but are missing from the history."""
    insert_new_prices(recoverable_prices(parsed_backups), BACKUP, warehouse)


def repair_prices(incoming: DataFrame, warehouse: Warehouse) -> None:
    """Replace stored zero or null prices with the latest nonzero price scraped for the same key.

    This is the only exception to first-write-wins. The old value is kept in `replaced_cents`.
    """
    unpriced = (
        warehouse.prices(list_days(incoming))
        .filter(F.isnull("cents") | (F.col("cents") == 0))
        .withColumnRenamed("cents", "replaced_cents")
    )
    repairs = unpriced.join(latest_nonzero_prices(incoming), KEY_COLUMNS).withColumn(
        "source", F.lit(REPAIR)
    )
    warehouse.history.upsert(materialize(repairs))
