"""Streaming queries that monitor scraper activity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions import dates
from pricetide.operators.captures import (
    BURST_GAP_SECONDS,
    capture_facts,
    capture_hours,
    fetch_slots,
)
from pricetide.scratch import cached
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.runner import start


def track_capture_hours(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts hourly aggregates into `capture_hours`."""

    def write_aggregates(captures_df: DataFrame) -> None:
        warehouse.capture_hours.upsert(capture_hours(captures_df))

    return _reaggregate_periods(
        pages, 3600, write_aggregates, warehouse, "capture_hours", every
    )


def track_fetch_slots(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates `fetch_slots`, used to detect retry bursts."""

    def write_aggregates(captures_df: DataFrame) -> None:
        warehouse.fetch_slots.add(fetch_slots(captures_df))

    return _reaggregate_periods(
        pages, BURST_GAP_SECONDS, write_aggregates, warehouse, "fetch_slots", every
    )


def _reaggregate_periods(
    pages: DataFrame,
    period_seconds: int,
    write_aggregates: Callable[[DataFrame], None],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call `write_aggregates` with all logged captures for the periods in each micro-batch.

    The capture log is deduplicated and omits the HTML. Recomputing from it means that late
    and redelivered captures need no special handling.
    """
    capture_log = warehouse.capture_log(name)

    def process_batch(batch_df: DataFrame) -> None:
        facts_df = capture_facts(batch_df).withColumn(
            "period", dates.epoch_slot("fetched_at", period_seconds)
        )
        with cached(facts_df):
            day_by_period = dict(
                facts_df.select("period", "fetch_day").distinct().collect()
            )
            period_filter = F.col("period").isin(list(day_by_period))
            capture_log.insert_absent(facts_df, within=period_filter)
        write_aggregates(
            capture_log.read(set(day_by_period.values())).filter(period_filter)
        )

    return start(pages, process_batch, warehouse, name, every)
