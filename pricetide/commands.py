"""CLI commands that run batch and streaming jobs from a shop's input tables to a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetide.jobs import (
    daily,
    exports,
    figures,
    files,
    history,
    housekeeping,
    ingest,
    outbox,
    publishing,
    series,
)
from pricetide.jobs.analytics import load_and_refresh
from pricetide.jobs.curation import curate_history
from pricetide.jobs.onboarding import create_tables
from pricetide.operators.availability import unavailable_products
from pricetide.operators.reports import period_headline, period_report
from pricetide.sources.shop import COLUMNS, SCHEMAS, ShopData
from pricetide.sources.text_files import read_lines
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loading, prices, scraper


def daily_run(
    shop: ShopData,
    warehouse: Warehouse,
    run_date: date,
    url: str | None = None,
    table: str | None = None,
    wide_table: str | None = None,
    wide_url: str | None = None,
) -> DataFrame:
    """Back up, load the day's pages, export, queue the digest, and optionally publish via JDBC."""
    _validate_database_options(url, table)
    if wide_table or wide_url:
        _validate_database_options(wide_url or url, wide_table)
    summary_df = daily.daily_run(shop, warehouse, run_date, shop.wide_products())
    if wide_table:
        wide_target = publishing.wide_table(shop.spark, wide_url or url, wide_table)
        publishing.publish_wide(
            warehouse.prices([run_date]), shop.wide_products(), wide_target, warehouse
        )
    if url:
        publish(shop, warehouse, run_date, url, table)
    return summary_df


def compare_dates(
    shop: ShopData,
    warehouse: Warehouse,
    start: date,
    end: date,
    movers: int | None = None,
) -> DataFrame:
    """Show the headline, price change and top movers between two dates in the stored history."""
    _ensure_history(shop, warehouse)
    report_df = period_report(
        warehouse.prices([start, end]), _build_period_request(shop, start, end, movers)
    )
    return report_df.select(period_headline(start, end).alias("headline"), "*").drop(
        "request_id"
    )


def list_unavailable(
    shop: ShopData, warehouse: Warehouse, start: date, end: date
) -> DataFrame:
    """Write and show the products that had no price at the end of a stored period."""
    _ensure_history(shop, warehouse)
    unavailable_df = unavailable_products(
        warehouse.prices(), _build_period_request(shop, start, end)
    )
    return warehouse.publish(
        f"unavailable_{start}_{end}", unavailable_df.drop("request_id")
    )


def load_pages(shop: ShopData, warehouse: Warehouse) -> DataFrame:
    """Load scraped pages for all dates to backfill after an outage."""
    _ensure_history(shop, warehouse)
    tracked_products_df = files.current_products(shop, warehouse)
    return ingest.ingest_all_days(
        shop.table("product_pages"), tracked_products_df, warehouse
    )


def load_prices(
    shop: ShopData, warehouse: Warehouse, run_date: date | None = None
) -> None:
    """Load complete batches of incoming prices for one date or all dates."""
    _ensure_history(shop, warehouse)
    history.load_prices(shop.table("incoming_prices"), warehouse, run_date)


def repair_prices(shop: ShopData, warehouse: Warehouse) -> None:
    """Fill missing prices in stored rows from later scrapes of the same day."""
    _ensure_history(shop, warehouse)
    history.repair_prices(shop.table("incoming_prices"), warehouse)


def restore(shop: ShopData, warehouse: Warehouse, path: str | None = None) -> None:
    """Restore missing prices from long-format CSV backups."""
    _ensure_history(shop, warehouse)
    lines_df = read_lines(shop.spark, path) if path else shop.table("backup_lines")
    history.restore_prices(files.ingest_long_csv_lines(lines_df, warehouse), warehouse)


def recover(shop: ShopData, warehouse: Warehouse, snapshot_date: date) -> None:
    """Restore missing prices from a daily snapshot."""
    daily.restore_from_snapshot(warehouse, snapshot_date)


def refresh_figures(shop: ShopData, warehouse: Warehouse) -> DataFrame:
    """Refresh the stored month-to-date metrics and show those that were restated."""
    _ensure_history(shop, warehouse)
    return figures.refresh_metrics(warehouse)


def merge_catalog(
    shop: ShopData, warehouse: Warehouse, path: str | None = None
) -> DataFrame:
    """Merge a new version of the catalog file into the stored catalog."""
    files.ensure_catalog(shop.table("product_catalog"), warehouse)
    lines_df = read_lines(shop.spark, path) if path else shop.table("catalog_lines")
    files.merge_catalog_edition(lines_df, warehouse)
    return warehouse.catalog.read().groupBy("action").count()


def merge_wide_file(
    shop: ShopData,
    warehouse: Warehouse,
    url: str | None = None,
    wide_table: str | None = None,
) -> None:
    """Merge new dates from runs or a database into the wide CSV and export it in long format."""
    _validate_database_options(url, wide_table)
    if url:
        wide_df = publishing.wide_table(shop.spark, url, wide_table).read()
        exports.add_to_wide_file(wide_df, warehouse)
    else:
        exports.merge_into_wide_file(shop.wide_table("wide_runs"), warehouse)


def queue_messages(shop: ShopData, warehouse: Warehouse) -> None:
    """Queue unsent feed and chat messages for all dates."""
    _ensure_history(shop, warehouse)
    outbox.queue_feed(warehouse.prices(), shop.table("sent_ledger"), warehouse)
    outbox.queue_chat(warehouse.prices(), shop.table("sent_ledger"), warehouse)


def publish(
    shop: ShopData, warehouse: Warehouse, run_date: date, url: str, table: str
) -> None:
    """Publish one day's stored prices to a long-format database table."""
    _ensure_history(shop, warehouse)
    publishing.publish_day(
        warehouse, run_date, publishing.long_table(shop.spark, url, table)
    )


def publish_pages(
    shop: ShopData,
    warehouse: Warehouse,
    run_date: date,
    url: str,
    table: str,
    wide_table: str,
    wide_url: str | None = None,
) -> DataFrame:
    """Publish prices from one day's pages to the wide and long database tables and CSV files."""
    stores = publishing.Stores(
        publishing.wide_table(shop.spark, wide_url or url, wide_table),
        publishing.long_table(shop.spark, url, table),
        warehouse,
    )
    pages_df = shop.table("product_pages")
    tracked_products_df = files.current_products(shop, warehouse)
    publishing.publish_pages(
        pages_df, tracked_products_df, run_date, shop.wide_products(), stores
    )
    published_df = publishing.store_contents(stores)
    return published_df.filter(published_df.price_date == run_date)


def show_series(
    shop: ShopData,
    warehouse: Warehouse,
    products: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write and show the selected products' price series as they appear on the dashboard."""
    _ensure_history(shop, warehouse)
    series.refresh_series(warehouse)
    series_df = series.read_product_series(warehouse, products, start, end)
    return warehouse.publish("chosen_series", series_df).orderBy(
        "product", "price_date"
    )


def compact(
    shop: ShopData, warehouse: Warehouse, file_mib: int | None = None
) -> DataFrame:
    """Compact small files in the history table while allowing concurrent reads and writes."""
    file_bytes = file_mib * 1024 * 1024 if file_mib else warehouse.file_bytes
    return housekeeping.compact_history(warehouse, file_bytes).orderBy("month_start")


def list_obsolete(shop: ShopData, warehouse: Warehouse, before: datetime) -> None:
    """Print the directories not needed by any job started at or after the cutoff time."""
    for path in housekeeping.list_obsolete_paths(warehouse, before):
        print(path)


def load_together(
    shop: ShopData, warehouse: Warehouse, run_date: date, files_per_batch: int = 0
) -> None:
    """Process the page and price stream backlogs while concurrently loading the day's pages."""
    _ensure_history(shop, warehouse)
    tracked_products_df = files.current_products(shop, warehouse)
    loading.load_concurrently(
        shop, tracked_products_df, warehouse, run_date, files_per_batch
    )


def stream_pages(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Extract and store prices from pages as they arrive."""
    _ensure_history(shop, warehouse)
    pages_df = shop.stream("product_pages", files_per_batch)
    return loading.ingest_pages(
        pages_df, files.current_products(shop, warehouse), warehouse, every
    )


def stream_prices(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Store incoming prices as they arrive."""
    _ensure_history(shop, warehouse)
    return loading.append_prices(
        shop.stream("incoming_prices", files_per_batch), warehouse, every
    )


def watch_prices(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Track each product's availability and last known price."""
    incoming_df = shop.stream("incoming_prices", files_per_batch)
    return prices.track_current_prices(incoming_df, warehouse, every)


def watch_figures(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Update month-to-date metrics as raw history rows arrive."""
    observations_df = shop.stream("price_history", files_per_batch)
    return prices.track_month_to_date(observations_df, warehouse, every)


def watch_jumps(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Raise an alert for each incoming price that deviates sharply from the last stored price."""
    _ensure_history(shop, warehouse)
    incoming_df = shop.stream("incoming_prices", files_per_batch)
    return prices.raise_alerts(incoming_df, warehouse.prices(), warehouse, every=every)


def watch_scraper(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Update the scraper's hourly counts as pages arrive."""
    pages_df = shop.stream("product_pages", files_per_batch)
    return scraper.track_capture_hours(pages_df, warehouse, every)


def watch_retries(
    shop: ShopData,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Track the fetch counts used to detect scraper retry bursts."""
    pages_df = shop.stream("product_pages", files_per_batch)
    return scraper.track_fetch_slots(pages_df, warehouse, every)


def _build_period_request(
    shop: ShopData, start: date, end: date, movers: int | None = None
) -> DataFrame:
    request_df = shop.spark.createDataFrame(
        [(1, start, end, movers)], SCHEMAS["period_requests"]
    )
    return request_df.toDF(*COLUMNS["period_requests"])


def _validate_database_options(url: str | None, table: str | None) -> None:
    if bool(url) != bool(table):
        raise ValueError("A database needs both an address and a table name")


def _ensure_history(shop: ShopData, warehouse: Warehouse) -> None:
    history.ensure_history(shop.table("price_history"), warehouse)


COMMANDS = (
    create_tables,
    daily_run,
    compare_dates,
    list_unavailable,
    load_pages,
    load_and_refresh,
    load_prices,
    repair_prices,
    restore,
    recover,
    refresh_figures,
    merge_catalog,
    merge_wide_file,
    queue_messages,
    publish,
    publish_pages,
    show_series,
    curate_history,
    compact,
    list_obsolete,
    load_together,
    stream_pages,
    stream_prices,
    watch_prices,
    watch_figures,
    watch_jumps,
    watch_scraper,
    watch_retries,
)
