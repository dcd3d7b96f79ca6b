"""Shared helpers for queries that run a job against scratch storage."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs.history import import_history
from pricetide.operators.days import get_max_date
from pricetide.operators.observations import KEY_COLUMNS
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse

DATABASE_URL_SETTING = "spark.pricetide.jdbc.url"


def create_scratch_warehouse(shop: ShopData) -> Warehouse:
    """Create a scratch warehouse seeded with the shop's full price history."""
    warehouse = Warehouse.scratch(shop.spark)
    import_history(shop.table("price_history"), warehouse)
    return warehouse


def read_prices_by_source(
    source: str, warehouse: Warehouse, *extra_cols: str
) -> DataFrame:
    """Read the stored prices from one source, with the requested provenance columns."""
    df = warehouse.history.read().filter(F.col("source") == source)
    return df.select(*KEY_COLUMNS, to_amount("cents").alias("price"), *extra_cols)


def latest_date(df: DataFrame) -> date:
    """Return the latest date in `df`, for use as the default run date."""
    max_date = get_max_date(df)
    if max_date is None:
        raise ValueError("The table is empty, so a run date must be given")
    return max_date


def trial_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new in-memory Derby database.

    Executors in other processes cannot reach that database, so a cluster must configure a URL.
    """
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors reach"
        )
    return f"jdbc:derby:memory:pricetide{uuid.uuid4().hex};create=true"
