"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.sources.shop import COLUMNS, SCHEMAS

INPUT_TABLES = (*SCHEMAS, "wide_runs", "wide_file")

day = date.fromisoformat


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema. Dates may be ISO strings."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def coerce(value, field):
        return (
            day(value)
            if field.type == pa.date32() and isinstance(value, str)
            else value
        )

    columns = {
        field.name: [coerce(row[i], field) for row in rows]
        for i, field in enumerate(schema)
    }
    return pa.table(columns, schema)


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl))


def create_shop_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame for an input table with the schema that `ShopData.table` returns."""
    return create_df(spark, rows, SCHEMAS[table_name]).toDF(*COLUMNS[table_name])


def prices_of(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of daily prices from `(date, product, cents)` tuples."""
    return create_df(spark, rows, "price_date date, product string, cents bigint")


def build_product_page(unit_price: str, shelf_price: str = "$1") -> str:
    """Build a minimal HTML product page with a unit price and a shelf price."""
    return (
        f'<div id="productInfoContainer"><div><span class="atg_store_newPrice">{shelf_price}</span></div>'
        f'<br><span class="unit">{unit_price}</span></div>'
    )


def write_table(path: Path, rows: list[tuple], ddl: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, ddl), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return conn


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing doubles to nine digits."""
    assert _schema_signature(actual) == _schema_signature(expected)
    actual = actual.cast(expected.schema)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        _sort_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
