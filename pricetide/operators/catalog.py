"""Parsing, product keys, validation and change detection for the manually maintained catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.delimited import split_fields
from pricetide.functions.evaluation import evaluate_once
from pricetide.functions.text import display_name, product_key
from pricetide.operators.skew import join_lookup, salted_join

# Catalog values for products priced per unit of measure and per item.
PRICING_PER_MEASURE = "kilo"
PRICING_PER_ITEM = "unidad"

# The catalog file's header and the only accepted format for the portion field.
CATALOG_HEADER = "producto;cantidad_g_ml;url;tipo_producto;porcion"
PORTION_PATTERN = r"\A[0-9]{1,3}(\.[0-9]{1,3})?\z"

VALUE_COLUMNS = ["quantity_raw", "url", "pricing", "portion"]


def parse_catalog(lines: DataFrame, header: str = CATALOG_HEADER) -> DataFrame:
    """Parse the raw lines of a catalog file, adding `name`, `VALUE_COLUMNS` and `status`.

    Headers and empty lines are skipped. The status is `bad_fields`, `no_name`, `bad_portion` or
    `ok`, and the parsed columns are null unless it is `ok`.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    *text_fields, portion = (F.get("fields", index) for index in range(5))
    status = (
        F.when(F.isnull("fields"), "bad_fields")
        .when(text_fields[0].isNull(), "no_name")
        .when(~portion.rlike(PORTION_PATTERN), "bad_portion")
        .otherwise("ok")
    )
    parsed_columns = zip(
        ["name", *VALUE_COLUMNS],
        [*text_fields, portion.try_cast("decimal(6,3)")],
        strict=True,
    )
    return (
        lines.filter(~text.isin("", header))
        .withColumn("fields", evaluate_once(split_fields(text, ";", 5)))
        .withColumn("status", status)
        .select(
            *lines.columns,
            *[
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in parsed_columns
            ],
            "status",
        )
    )


def with_product_key(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the `product` key after applying at most one alias. `repaired` flags aliased lines."""
    alias_lookup = aliases.withColumnRenamed("raw_name", "name")
    return join_lookup(catalog, alias_lookup, "name", spread_by="line_no").select(
        *catalog.columns,
        product_key(F.coalesce("fixed_name", "name")).alias("product"),
        F.isnotnull("fixed_name").alias("repaired"),
    )


def tracked_products(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return `product, line_no, url, pricing, portion` from each product's last priceable line."""
    return (
        with_product_key(catalog, aliases)
        .filter(F.isnotnull("name") & _is_priceable())
        .groupBy("product")
        .agg(F.max(F.struct("line_no", "url", "pricing", "portion")).alias("line"))
        .select("product", "line.*")
    )


def product_keys(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each named line's product key, display name, and `repaired` and `tracked` flags."""
    tracked_lines = tracked_products(catalog, aliases).select(
        "line_no", F.lit(True).alias("tracked")
    )
    return (
        with_product_key(catalog, aliases)
        .filter(F.isnotnull("name"))
        .join(tracked_lines, "line_no", "left")
        .select(
            "line_no",
            "product",
            display_name("product").alias("display_name"),
            "repaired",
            F.isnotnull("tracked").alias("tracked"),
        )
    )


def catalog_issues(
    catalog: DataFrame, aliases: DataFrame, pages: DataFrame, history: DataFrame
) -> DataFrame:
    """Find unpriceable and duplicate catalog lines, returning one row per line and `issue`."""
    lines = with_product_key(catalog, aliases)
    stored_products = (
        history.select("product").distinct().withColumn("stored", F.lit(True))
    )
    captured_urls = pages.select("url").distinct().withColumn("captured", F.lit(True))
    product_stats = lines.groupBy("product").agg(F.count("*").alias("n_lines"))
    url_stats = lines.groupBy("url").agg(
        (F.min("product") != F.max("product")).alias("shared")
    )
    lookups = {
        "product": product_stats.join(stored_products, "product", "left"),
        "url": url_stats.join(captured_urls, "url", "left"),
    }
    by_product, by_url = (
        salted_join(lines, lookups[key], key, "line_no") for key in lookups
    )
    line_issues = _flag_issues(
        catalog,
        no_name=F.isnull("name"),
        no_url=F.isnull("url"),
        bad_pricing=F.isnull("pricing") | ~_is_priceable(),
        no_portion=F.isnull("portion") | (F.col("portion") <= 0),
    )
    product_issues = _flag_issues(
        by_product,
        repeated_product=F.col("n_lines") > 1,
        never_stored=F.isnull("stored"),
    )
    url_issues = _flag_issues(
        by_url,
        shared_url=F.isnotnull("product") & F.col("shared"),
        never_captured=F.isnull("captured"),
    )
    return line_issues.unionByName(product_issues).unionByName(url_issues)


def get_latest_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate by exact `name`, keeping the last line's `line_no` and `VALUE_COLUMNS`."""
    return (
        lines.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.max(F.struct("line_no", *VALUE_COLUMNS)).alias("entry"))
        .select("name", "entry.*")
    )


def diff_catalog(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the entries changed by `snapshot`, with `action` `inserted`, `updated` or `retired`.

    A retired entry keeps its stored values. `stored` holds each entry's most recent `action`. An
    entry that only changed position keeps that action and gets its new `line_no`, so that all
    active entries take their line numbers from the same snapshot.
    """
    old_entries = stored.select(
        "name",
        F.col("line_no").alias("old_line_no"),
        F.struct(*VALUE_COLUMNS).alias("old"),
        F.col("action").alias("old_action"),
    )
    new_entries = snapshot.select(
        "name", "line_no", F.struct(*VALUE_COLUMNS).alias("new")
    )
    is_active = F.coalesce(F.col("old_action") != "retired", F.lit(False))
    action = (
        F.when(F.isnull("new"), F.when(is_active, "retired"))
        .when(~is_active, "inserted")
        .when(~F.col("old").eqNullSafe(F.col("new")), "updated")
        .when(~F.col("old_line_no").eqNullSafe(F.col("line_no")), F.col("old_action"))
    )
    return (
        old_entries.join(new_entries, "name", "full")
        .withColumns({"entry": F.coalesce("new", "old"), "action": action})
        .filter(F.isnotnull("action"))
        .select(
            "name",
            F.coalesce("line_no", "old_line_no").alias("line_no"),
            "entry.*",
            "action",
        )
    )


def _is_priceable() -> Column:
    return F.col("pricing").isin(PRICING_PER_MEASURE, PRICING_PER_ITEM)


def _flag_issues(lines: DataFrame, **checks: Column) -> DataFrame:
    issues = F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    return lines.select("line_no", F.explode(issues).alias("issue")).dropna()
