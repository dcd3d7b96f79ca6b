"""Queries for product catalog maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.jobs import files
from pricetide.operators import catalog, identity
from pricetide.operators.similar_names import similar_names
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's normalized product key and whether it is the canonical row."""
    return catalog.product_keys(*_load_catalog_and_aliases(ShopData(spark, data_dir)))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows that cannot be priced, conflict, or never appear in the price history."""
    shop = ShopData(spark, data_dir)
    return catalog.catalog_issues(
        *_load_catalog_and_aliases(shop),
        shop.table("product_pages"),
        shop.table("price_history"),
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next version of the catalog file into the stored catalog."""
    shop = ShopData(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    files.ensure_catalog(shop.table("product_catalog"), warehouse)
    files.merge_catalog_edition(shop.table("catalog_lines"), warehouse)
    merged = warehouse.catalog.read().drop("line_no")
    return merged.withColumn("portion", F.col("portion").cast("double"))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of product keys at edit distance 1 or 2, as candidates for new aliases."""
    return similar_names(
        catalog.with_product_key(*_load_catalog_and_aliases(ShopData(spark, data_dir)))
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog rows that refer to the same product across renames and URL changes."""
    return identity.identity_groups(
        *_load_catalog_and_aliases(ShopData(spark, data_dir))
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias chain to its final name, or flag it as a cycle."""
    return identity.resolve_aliases(ShopData(spark, data_dir).table("name_aliases"))


def _load_catalog_and_aliases(shop: ShopData) -> tuple[DataFrame, DataFrame]:
    return shop.table("product_catalog"), shop.table("name_aliases")
