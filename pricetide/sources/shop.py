"""The shop's input tables.

The source files use Spanish column names. They are renamed here, in one place, so that the rest
of the library uses consistent names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.operators.catalog import tracked_products
from pricetide.operators.observations import KEY_COLUMNS, day_prices
from pricetide.operators.wide import product_columns
from pricetide.sources import filesystem
from pricetide.sources.warehouse import Warehouse

SCHEMAS = {
    "price_history": "id bigint, fecha date, producto string, precio double",
    "incoming_prices": (
        "seq bigint, fecha date, producto string, precio double, received_at timestamp"
    ),
    "product_pages": "seq bigint, fecha date, url string, html string, fetched_at timestamp",
    "redesigned_pages": "seq bigint, fecha date, url string, html string, fetched_at timestamp",
    "product_catalog": (
        "line_no bigint, producto string, cantidad_g_ml string, url string,"
        " tipo_producto string, porcion decimal(6,3)"
    ),
    "catalog_lines": "line_no bigint, line string",
    "name_aliases": "raw_name string, fixed_name string",
    "backup_lines": "line_no bigint, file_name string, line string",
    "period_requests": "request_id bigint, dia1 date, dia2 date, cantidad int",
    "dashboard_requests": "request_id bigint, productos array<string>, desde date, hasta date",
    "sent_ledger": "fecha date, canal string",
}

# The library's names for the columns above, in the same order.
COLUMNS = {
    "price_history": ("seq", "price_date", "product", "price"),
    "incoming_prices": ("seq", "price_date", "product", "price", "received_at"),
    "product_pages": ("seq", "price_date", "url", "html", "fetched_at"),
    "redesigned_pages": ("seq", "price_date", "url", "html", "fetched_at"),
    "product_catalog": ("line_no", "name", "quantity_raw", "url", "pricing", "portion"),
    "catalog_lines": ("line_no", "line"),
    "name_aliases": ("raw_name", "fixed_name"),
    "backup_lines": ("line_no", "file_name", "line"),
    "period_requests": ("request_id", "start_date", "end_date", "list_size"),
    "dashboard_requests": ("request_id", "products", "from_date", "to_date"),
    "sent_ledger": ("as_of", "channel"),
}


class WithWarehouse(NamedTuple):
    """A data folder whose history, and catalog if one is stored, are read from a warehouse."""

    folder: str
    warehouse: str


class ShopData:
    """Reader for a folder that stores each input table as a `NAME.parquet` file or folder."""

    def __init__(self, spark: SparkSession, folder: str | WithWarehouse):
        self.spark = spark
        self.stored = None
        if isinstance(folder, WithWarehouse):
            folder, self.stored = folder.folder, Warehouse(spark, folder.warehouse)
            if not self.stored.history.is_written():
                raise FileNotFoundError(f"{self.stored.root} holds no history")
        self.folder = str(folder)

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in `SCHEMAS`, using the library's column names."""
        if self.stored and name == "price_history":
            seq = F.coalesce("seq", F.lit(0))
            price = to_amount("cents")
            return (
                self.stored.history.read()
                .select(seq, *KEY_COLUMNS, price)
                .toDF(*COLUMNS[name])
            )
        if (
            self.stored
            and name == "product_catalog"
            and self.stored.catalog.is_written()
        ):
            return self.stored.active_catalog().select(*COLUMNS[name])
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .toDF(*COLUMNS[name])
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table from the folder as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams treat a plain path as a folder; a glob pattern can also match a single file.
        pattern = filesystem.join(self.folder, f"{{{name}.parquet}}")
        return reader.parquet(pattern).toDF(*COLUMNS[name])

    def wide_table(self, name: str) -> DataFrame:
        """Read a table with `id`, `fecha` and one column per product, inferring its schema."""
        return self.spark.read.parquet(self.path(name))

    def prices(self) -> DataFrame:
        """Return the daily price history: `price_date, product, cents`."""
        return (
            self.stored.prices()
            if self.stored
            else day_prices(self.table("price_history"))
        )

    def tracked(self) -> DataFrame:
        """Return the catalog's tracked products: `product, line_no, url, pricing, portion`."""
        return tracked_products(
            self.table("product_catalog"), self.table("name_aliases")
        )

    def wide_products(self) -> list[str]:
        """Return the product column names of the wide table."""
        return product_columns(self.wide_table("wide_runs"))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return filesystem.join(self.folder, f"{name}.parquet")
