"""Streaming jobs that load data into the price history."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.jobs.history import INCOMING, PAGE, insert_new_prices
from pricetide.jobs.ingest import extract_and_report, store_extracted
from pricetide.operators.extraction import daily_readings, price_offers
from pricetide.operators.observations import (
    first_prices,
    invalid_observations,
    filter_known,
)
from pricetide.scratch import materialize
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import start


def ingest_pages(
    pages: DataFrame,
    tracked_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Store the price from each page's first capture of the day.

    A stream cannot wait for a day's last capture. Keeping the first, both within and across
    batches, makes the history independent of batch boundaries. The tracked products are
    materialized once at startup and are not refreshed.
    """
    tracked_df = materialize(tracked_df)

    def process_batch(batch: DataFrame) -> None:
        insert_new_prices(
            price_offers(daily_readings(batch, last_wins=False), tracked_df),
            PAGE,
            warehouse,
        )

    return start(pages, process_batch, warehouse, "ingest_pages", every)


def append_prices(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Store the first valid price per key. Quarantine invalid rows without blocking valid ones."""

    def process_batch(batch: DataFrame) -> None:
        invalid_df = invalid_observations(batch).withColumn(
            "reason", F.lit("no_valid_price")
        )
        warehouse.rejected_prices.insert_absent(invalid_df.distinct())
        insert_new_prices(filter_known(first_prices(batch)), INCOMING, warehouse)

    return start(incoming, process_batch, warehouse, "append_prices", every)


def load_concurrently(
    shop: ShopData,
    tracked_df: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    files_per_batch: int | None = None,
) -> None:
    """Drain both streams while batch loading the pages for `run_date`, all into one history.

    The first writer to commit a date and product sets its price. The three writers share only
    the warehouse, so they could run as separate applications. If one fails, all are stopped.
    """
    pages = shop.stream("product_pages", files_per_batch)
    incoming = shop.stream("incoming_prices", files_per_batch)
    with ExitStack() as stack:
        page_query = ingest_pages(pages, tracked_df, warehouse)
        stack.callback(page_query.stop)
        price_query = append_prices(incoming, warehouse)
        stack.callback(price_query.stop)
        extracted = extract_and_report(
            shop.table("product_pages"), tracked_df, warehouse, [run_date]
        )
        store_extracted(extracted, warehouse)
        page_query.awaitTermination()
        price_query.awaitTermination()
