"""Queries over scraped product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.dates import is_in_days
from pricetide.functions.money import to_amount
from pricetide.jobs.ingest import extract_and_report
from pricetide.models.locator import locate_prices, extract_redesign_prices
from pricetide.operators import extraction
from pricetide.operators.days import list_days
from pricetide.sources import filesystem
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit and shelf prices of every scraped page, or the reason each is missing."""
    return extraction.page_prices(ShopData(spark, data_dir).table("product_pages"))


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tracked product's price per scrape date, or the reason it is missing."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return extract_and_report(
        shop.table("product_pages"), shop.tracked(), warehouse
    ).select(
        "price_date",
        "product",
        "pricing",
        to_amount("cents").alias("price"),
        "status",
        "seq",
    )


def extraction_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products whose page lacks the price element, so their catalog rows can be fixed."""
    shop = ShopData(spark, data_dir)
    extracted = extraction.extract_prices(shop.table("product_pages"), shop.tracked())
    return extraction.extraction_failures(extracted)


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's catalog price coverage and number of wasted fetches."""
    shop = ShopData(spark, data_dir)
    return extraction.scrape_health(shop.table("product_pages"), shop.tracked())


def pack_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect increases and decreases in pack size."""
    return extraction.pack_size_changes(
        ShopData(spark, data_dir).table("product_pages")
    )


def learned_price_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the redesigned site's prices with a trained model, tested on the last four days."""
    shop = ShopData(spark, data_dir)
    new_pages = shop.table("redesigned_pages")
    old_pages = shop.table("product_pages")
    return extract_redesign_prices(new_pages, old_pages, shop.tracked(), shop.prices())


def located_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices with the price locator model, as a fallback for changed markup."""
    shop = ShopData(spark, data_dir)
    pages_by_site = {"current": shop.table("product_pages")}
    if filesystem.exists(spark, shop.path("redesigned_pages")):
        pages_by_site["redesigned"] = shop.table("redesigned_pages")
    days = [day for pages in pages_by_site.values() for day in list_days(pages)]
    return locate_prices(
        pages_by_site,
        shop.tracked(),
        shop.prices().filter(is_in_days("price_date", days)),
    )
