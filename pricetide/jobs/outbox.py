"""Queue reports in the outbox for a downstream consumer to deliver.

`external_ledger` records sent reports outside the warehouse. It is unioned with the warehouse ledger.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators import reports
from pricetide.operators.days import calendar_days, list_days, with_week_boundaries
from pricetide.operators.weeks import weekly_report
from pricetide.scratch import discard, materialize
from pricetide.sources.warehouse import Warehouse


def queue_messages(
    messages: DataFrame, channel: str, external_ledger: DataFrame, warehouse: Warehouse
) -> None:
    """Queue messages for days not yet sent on the channel.

    The outbox is written before the ledger, so a failure between the two writes loses no
    messages. A retry skips messages that are already in the outbox.
    """
    unsent = reports.filter_unsent(
        messages, _read_ledger(external_ledger, warehouse), channel
    )
    pending = materialize(unsent.withColumn("channel", F.lit(channel)))
    warehouse.outbox.insert_absent(pending)
    warehouse.ledger.insert_absent(pending.select("as_of", "channel").distinct())
    discard(pending)


def queue_feed(
    prices: DataFrame, external_ledger: DataFrame, warehouse: Warehouse
) -> None:
    """Queue the public feed for each unsent day, reading only the required prices."""
    days = _unsent_days(prices, reports.FEED_CHANNEL, external_ledger, warehouse)
    weekly = weekly_report(
        prices.filter(dates.is_in_days("price_date", with_week_boundaries(days)))
    )
    messages = reports.feed_messages(reports.daily_report(prices, days), weekly)
    queue_messages(messages, reports.FEED_CHANNEL, external_ledger, warehouse)


def queue_chat(
    prices: DataFrame, external_ledger: DataFrame, warehouse: Warehouse
) -> None:
    """Queue the chat digest for each unsent day, reading only the required prices."""
    days = _unsent_days(prices, reports.CHAT_CHANNEL, external_ledger, warehouse)
    report = reports.daily_report(prices, days, reports.CHAT_LIST_SIZE)
    queue_messages(
        reports.chat_messages(report), reports.CHAT_CHANNEL, external_ledger, warehouse
    )


def queue_digests(
    report: DataFrame, external_ledger: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert the email digest for each day in a daily report."""
    warehouse.digests.upsert(
        reports.html_digest(report, _read_ledger(external_ledger, warehouse))
    )


def _read_ledger(external_ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    return external_ledger.unionByName(warehouse.ledger.read())


def _unsent_days(
    prices: DataFrame, channel: str, external_ledger: DataFrame, warehouse: Warehouse
) -> list[date]:
    unsent = reports.filter_unsent(
        calendar_days(prices), _read_ledger(external_ledger, warehouse), channel
    )
    return list_days(unsent, "as_of")
