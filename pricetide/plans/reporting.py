"""Report queries and the outbound messages built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.jobs import outbox
from pricetide.operators import days, reports, weeks
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and week boundaries and labels for each report date."""
    return days.report_calendar(ShopData(spark, data_dir).table("price_history"))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline price change, risers, fallers and unavailable products per day."""
    return reports.daily_report(ShopData(spark, data_dir).prices()).select(
        "as_of", "branch", "change_pct", "risers", "fallers", "unavailable", "headline"
    )


def period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change, top movers and out-of-stock count for each requested period."""
    shop = ShopData(spark, data_dir)
    return reports.period_report(shop.prices(), shop.table("period_requests"))


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Monday's report on the previous week, with a week-over-week comparison."""
    return weeks.weekly_report(ShopData(spark, data_dir).prices())


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the public feed's messages for every unsent day."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outbox.queue_feed(shop.prices(), shop.table("sent_ledger"), warehouse)
    return warehouse.outbox.read().drop("channel")


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the chat digest for every unsent day."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outbox.queue_chat(shop.prices(), shop.table("sent_ledger"), warehouse)
    return warehouse.outbox.read().drop("channel")


def html_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each day's email digest, which also indicates whether the feed is still unsent."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    outbox.queue_digests(
        reports.daily_report(shop.prices()), shop.table("sent_ledger"), warehouse
    )
    return warehouse.digests.read().drop("status", "n_products", "risers", "fallers")
