"""Incremental refresh of the dashboard tables. Each step reads only its changed inputs."""

from __future__ import annotations

from bisect import bisect_right
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.jobs.figures import refresh_metrics
from pricetide.jobs.files import current_products
from pricetide.jobs.history import ensure_history
from pricetide.jobs.ingest import extract_and_report, store_extracted
from pricetide.jobs.series import refresh_dashboard
from pricetide.operators.days import create_days_df, list_days, date_range
from pricetide.operators.indexes import chain_links, index_links
from pricetide.operators.weeks import weekly_report_from_metrics, week_figures
from pricetide.session import run_concurrently
from pricetide.sources.provenance import changed_days
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def refresh_weekly_report(warehouse: Warehouse) -> DataFrame:
    """Recompute weeks whose Monday or Sunday prices changed and publish the weekly report."""
    metrics_table = warehouse.week_figures
    with changed_days(warehouse.history, metrics_table.path) as days:
        week_starts = {
            day - timedelta(day.weekday()) for day in days if day.weekday() in (0, 6)
        }
        boundary_prices_df = warehouse.prices(
            week_starts | {monday + timedelta(6) for monday in week_starts}
        )
        metrics_table.replace_days(
            week_starts, week_figures(boundary_prices_df, week_starts)
        )
    all_week_starts = [
        day for day in date_range(warehouse.history.days()) if day.weekday() == 0
    ]
    weeks_df = create_days_df(warehouse.spark, all_week_starts).toDF("week_start")
    metrics_df = weeks_df.join(metrics_table.read(), "week_start", "left").fillna(
        0, ["n_products"]
    )
    return warehouse.publish("weekly_figures", weekly_report_from_metrics(metrics_df))


def refresh_index(warehouse: Warehouse) -> DataFrame:
    """Recompute links for each changed day and the next priced day; publish the chained index."""
    links_table = warehouse.index_links
    with changed_days(warehouse.history, links_table.path) as days:
        affected_days = set(
            list_days(warehouse.prices(days).filter(F.col("cents") > 0))
        )
        priced_days = sorted(set(links_table.days()).difference(days) | affected_days)
        for day in days:
            affected_days.update(priced_days[bisect_right(priced_days, day) :][:1])
        input_days = affected_days | {
            prev_day for prev_day, day in pairwise(priced_days) if day in affected_days
        }
        links_df = index_links(warehouse.prices(input_days)).filter(
            dates.is_in_days("price_date", affected_days)
        )
        links_table.replace_days(affected_days.union(days), links_df)
    return warehouse.publish("chained_index", chain_links(links_table.read()))


def refresh_day_counts(warehouse: Warehouse) -> DataFrame:
    """Recompute product counts for changed days and return `as_of, n_stored` for all days."""
    counts_table = warehouse.day_counts
    with changed_days(warehouse.history, counts_table.path) as days:
        counts_df = warehouse.prices(days).groupBy("price_date").count()
        counts_table.replace_days(days, counts_df.toDF("as_of", "n_stored"))
    return counts_table.read()


def refresh_analytics(
    dashboard_requests_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh the daily and weekly metrics, the price index and the dashboard series.

    Returns one row per calendar day (`as_of`), read back from the output tables.
    """
    counts_df, weekly_df, index_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: refresh_day_counts(warehouse),
        lambda: refresh_weekly_report(warehouse),
        lambda: refresh_index(warehouse),
        lambda: refresh_metrics(warehouse),
        lambda: refresh_dashboard(dashboard_requests_df, warehouse),
    )
    return (
        warehouse.daily_figures.read()
        .join(counts_df, "as_of", "left")
        .select("as_of", "n_stored", "status", "change_pct")
        .join(weekly_df.select("as_of", "week_over_week_pct"), "as_of", "left")
        .join(
            index_df.select(F.col("price_date").alias("as_of"), "index_value"),
            "as_of",
            "left",
        )
        .join(warehouse.dashboard_days.read(), "as_of", "left")
        .fillna(0, ["n_stored", "n_dashboard_rows", "dashboard_total"])
    )


def load_and_refresh(shop: ShopData, warehouse: Warehouse) -> DataFrame:
    """Load all scraped pages, then refresh the metrics, price index and dashboard series."""
    ensure_history(shop.table("price_history"), warehouse)
    tracked_products_df = current_products(shop, warehouse)
    store_extracted(
        extract_and_report(shop.table("product_pages"), tracked_products_df, warehouse),
        warehouse,
    )
    return refresh_analytics(shop.table("dashboard_requests"), warehouse)
