"""Streaming jobs that keep price metrics up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.arrivals import current_prices, price_alerts
from pricetide.operators.basket import month_to_date
from pricetide.operators.days import get_dependent_days, list_days, with_month_starts
from pricetide.operators.observations import day_prices, first_observations
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming.bases import BaselinePrices
from pricetide.streaming.runner import start


def track_current_prices(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `current_prices` up to date, appending one row per product in each batch."""

    def process_batch(batch: DataFrame) -> None:
        warehouse.current_prices.add(current_prices(batch))

    return start(incoming, process_batch, warehouse, "price_readings", every)


def track_month_to_date(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep `live_figures` up to date.

    Each batch recomputes the days it contains, or a whole month if it contains that month's first day.
    """

    def process_batch(batch: DataFrame) -> None:
        warehouse.observation_log.insert_reduced(batch, "product", first_observations)
        affected_days = get_dependent_days(list_days(batch))
        log_df = warehouse.observation_log.read(with_month_starts(affected_days))
        warehouse.live_figures.upsert(
            month_to_date(day_prices(log_df), list_days(log_df))
        )

    return start(observations, process_batch, warehouse, "month_to_date", every)


def raise_alerts(
    incoming: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    threshold_pct: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Insert one row into `alerts` per incoming price that deviates too far from its baseline.

    The baseline is the last prior price in `prices`, which is materialized once at startup. Each
    batch reads one price per product, plus older prices only for months with late-arriving rows.
    """
    baselines = BaselinePrices(prices)

    def process_batch(batch: DataFrame) -> None:
        warehouse.alerts.insert_absent(
            price_alerts(batch, baselines.needed_by(batch), threshold_pct)
        )

    return start(incoming, process_batch, warehouse, "price_alerts", every)
