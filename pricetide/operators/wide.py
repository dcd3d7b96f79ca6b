"""Operators for the wide format: `id`, `fecha` and one price column per product.

This format is used by spreadsheets and the legacy database. Product names become column names,
so it only suits a selected list of products; use the long format at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_iso_date
from pricetide.functions.money import PRICE_LIMIT, to_amount, to_cents
from pricetide.functions.text import quote_identifier
from pricetide.operators.days import observed_days
from pricetide.operators.observations import KEY_COLUMNS, filter_known

ROW_COLUMNS = ("id", "fecha")


def product_columns(wide_df: DataFrame) -> list[str]:
    """Return the product column names of a wide table, in order."""
    return [name for name in wide_df.columns if name not in ROW_COLUMNS]


def clean_prices(wide_df: DataFrame) -> DataFrame:
    """Cast prices to double, replacing NaN, non-numeric and out-of-range values with null."""

    def clean_price_sql(name: str) -> str:
        price = f"try_cast({name} AS double)"
        return f"if(abs({price}) <= {PRICE_LIMIT}D, {price}, NULL) AS {name}"

    return wide_df.selectExpr(
        *[
            name if name in ROW_COLUMNS else clean_price_sql(quote_identifier(name))
            for name in wide_df.columns
        ]
    )


def split_by_date_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose `fecha` starts with a valid date (parsed) and the rest (unchanged)."""
    parsed_date = parse_iso_date(F.col("fecha"))
    return df.withColumn("fecha", parsed_date).filter(F.isnotnull("fecha")), df.filter(
        parsed_date.isNull()
    )


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot to `run_id, product, price_date, price`, keeping zero and null prices."""
    unpivoted = clean_prices(wide_df).unpivot(
        list(ROW_COLUMNS), None, "product", "price"
    )
    return unpivoted.select(
        F.col("id").alias("run_id"),
        "product",
        F.col("fecha").alias("price_date"),
        "price",
    )


def to_wide(prices: DataFrame, products: Sequence[str]) -> DataFrame:
    """Pivot to one row per observed date, with `fecha` and a price column per given product."""
    pivoted = (
        prices.filter(F.col("product").isin(list(products)))
        .groupBy(F.col("price_date").alias("fecha"))
        .pivot("product", list(products))
        .agg(F.max(to_amount("cents")))
    )
    return observed_days(prices, "fecha").join(pivoted, "fecha", "left")


def first_complete_runs(runs: DataFrame) -> DataFrame:
    """Return each date's first run with all prices valid, which is the row the wide store keeps."""
    # Use one predicate per column: a single predicate over all of them makes the optimizer infer
    # a constraint for every subset of the columns that is renamed later.
    predicates = [
        f"abs({quote_identifier(name)}) <= {PRICE_LIMIT}D"
        for name in product_columns(runs)
    ]
    complete_runs = runs.filter(" AND ".join(predicates))
    first_per_day = complete_runs.groupBy("fecha").agg(F.min("id").alias("id"))
    return complete_runs.join(
        F.broadcast(first_per_day), list(ROW_COLUMNS), "left_semi"
    )


def filter_new_dates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming wide rows whose date is not in the stored table."""
    stored_days = F.broadcast(stored.select("fecha").distinct())
    return incoming.join(stored_days, "fecha", "left_anti").select(
        *map(quote_identifier, incoming.columns)
    )


def merge_history(stored: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate the stored rows and append the first complete run of each new date."""
    return append_new_dates(stored, first_complete_runs(runs))


def append_new_dates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate the stored rows and append the incoming rows for new dates.

    Columns are matched by name, and those missing on either side are filled with null.
    """
    new_rows = filter_new_dates(incoming, stored)
    return (
        clean_prices(stored).distinct().unionByName(new_rows, allowMissingColumns=True)
    )


def reconcile(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return mismatches between the wide store and the long-format prices of the same products."""
    wide_prices = to_long(first_complete_runs(runs)).select(
        *KEY_COLUMNS, to_cents(F.col("price")).alias("wide")
    )
    long_prices = filter_known(prices).filter(
        F.col("product").isin(product_columns(runs))
    )
    issue = (
        F.when(F.isnull("cents"), "only_wide")
        .when(F.isnull("wide"), "only_long")
        .otherwise("differs")
    )
    return (
        wide_prices.join(long_prices, KEY_COLUMNS, "full")
        .filter(~F.col("wide").eqNullSafe(F.col("cents")))
        .select(
            *KEY_COLUMNS,
            issue.alias("issue"),
            to_amount("wide").alias("wide_price"),
            to_amount("cents").alias("long_price"),
        )
    )


def describe_columns(wide_df: DataFrame) -> DataFrame:
    """Profile each column: position, type, row and null counts and, for prices, min and max."""
    type_names = {
        "bigint": "integer",
        "int": "integer",
        "date": "date",
        "double": "float",
    }

    def cell_struct_sql(name: str) -> str:
        column = quote_identifier(name)
        price = "CAST(NULL AS double)" if name in ROW_COLUMNS else column
        return f"struct({column} IS NULL AS is_null, {price} AS price)"

    cells = wide_df.selectExpr(
        f"posexplode(array({', '.join(map(cell_struct_sql, wide_df.columns))}))"
    )
    statistics = cells.groupBy((F.col("pos") + 1).alias("position")).agg(
        F.count("*").alias("n_rows"),
        F.count_if("col.is_null").alias("n_null"),
        F.min("col.price").alias("min_price"),
        F.max("col.price").alias("max_price"),
    )
    metadata = {
        "column_name": [name.lower() for name in wide_df.columns],
        "position": pa.array(range(1, len(wide_df.columns) + 1), pa.int32()),
        "kind": [type_names.get(dtype, dtype) for _, dtype in wide_df.dtypes],
    }
    metadata_df = wide_df.sparkSession.createDataFrame(pa.table(metadata))
    return (
        metadata_df.join(statistics, "position", "left")
        .fillna(0, ["n_rows", "n_null"])
        .select(*metadata_df.columns, "n_rows", "n_null", "min_price", "max_price")
    )
