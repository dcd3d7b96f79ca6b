"""Bootstrap a shop's input tables from its existing CSV files and saved pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.jobs.files import ingest_catalog_lines, ingest_long_csv_lines
from pricetide.operators.wide import clean_prices
from pricetide.sources import filesystem
from pricetide.sources.csv_files import read_wide_csv
from pricetide.sources.shop import COLUMNS, SCHEMAS, ShopData
from pricetide.sources.text_files import read_lines, read_saved_pages
from pricetide.sources.warehouse import Warehouse


def create_tables(
    shop: ShopData,
    warehouse: Warehouse,
    long_csv: str,
    wide_csv: str,
    catalog_csv: str,
    pages: str | None = None,
) -> None:
    """Create input tables from CSV files, quarantining invalid input. Existing tables are kept."""
    spark = shop.spark
    is_valid = F.col("status") == "ok"
    history = ingest_long_csv_lines(read_lines(spark, long_csv), warehouse).filter(
        is_valid
    )
    catalog = ingest_catalog_lines(read_lines(spark, catalog_csv), warehouse).filter(
        is_valid
    )
    observation_columns = {"seq": F.col("line_no"), "price": to_amount("cents")}
    source_tables = {
        "price_history": history.withColumns(observation_columns),
        "product_catalog": catalog,
    }
    if pages:
        source_tables["product_pages"], misnamed_files = read_saved_pages(spark, pages)
        warehouse.rejected_files.insert_absent(misnamed_files)

    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame([], schema)
        if name in source_tables:
            df = source_tables[name].select(*COLUMNS[name]).toDF(*df.columns)
        _write_if_absent(df, shop.path(name))
    wide_runs, _ = read_wide_csv(spark, wide_csv)
    _write_if_absent(clean_prices(wide_runs), shop.path("wide_runs"))


def _write_if_absent(df: DataFrame, path: str) -> None:
    if not filesystem.has_complete_data(df.sparkSession, path):
        df.write.parquet(path, mode="errorifexists")
