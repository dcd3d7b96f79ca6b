"""Entity resolution for products across renames, name corrections and URL changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.money import to_amount
from pricetide.functions.text import product_key
from pricetide.operators.catalog import with_product_key
from pricetide.operators.components import connected_components
from pricetide.operators.observations import KEY_COLUMNS, first_prices
from pricetide.operators.skew import join_lookup, salted_join, with_group_aggregates
from pricetide.scratch import materialize


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each alias chain to its `final_name` and `hops`, or to status `loop` if cyclic.

    Uses pointer jumping: each self-join doubles the hops covered. Acyclic chains occur in every
    length up to the longest, so once an iteration resolves none, only cyclic chains remain.
    """
    chains = aliases.select(
        "raw_name", F.col("fixed_name").alias("target"), F.lit(1).alias("hops")
    )
    aliased_names = aliases.select(
        F.col("raw_name").alias("target"), F.lit(True).alias("open")
    )
    chains = materialize(
        join_lookup(chains, aliased_names, "target", "raw_name").fillna(False, ["open"])
    )
    prev_n_unresolved = None
    n_unresolved = chains.filter("open").count()
    while n_unresolved and n_unresolved != prev_n_unresolved:
        next_segment = F.struct("target", "hops", "open").alias("rest")
        segment_lookup = chains.select(F.col("raw_name").alias("target"), next_segment)
        chains = materialize(
            join_lookup(chains, segment_lookup, "target", spread_by="raw_name").select(
                "raw_name",
                F.coalesce("rest.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("rest.hops", F.lit(0))).alias("hops"),
                F.coalesce("rest.open", F.lit(False)).alias("open"),
            ),
            replacing=chains,
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = chains.filter("open").count()
    is_resolved = ~F.col("open")
    return chains.select(
        "raw_name",
        F.when(is_resolved, "ok").otherwise("loop").alias("status"),
        F.when(is_resolved, F.col("target")).alias("final_name"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def build_rekey_mapping(aliases: DataFrame) -> DataFrame:
    """Map each stored `product` key that an alias corrects to its `new_product` key."""
    return (
        aliases.select(product_key("raw_name"), product_key("fixed_name"))
        .toDF("product", "new")
        .filter(F.col("product") != F.col("new"))
        .groupBy("product")
        .agg(F.min("new").alias("new_product"))
    )


def rekey(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Remap product keys by a single alias hop. `moved_from` holds a remapped row's old key."""
    is_rekeyed = F.isnotnull("new_product")
    return (
        join_lookup(
            observations, build_rekey_mapping(aliases), "product", spread_by="seq"
        )
        .withColumn("moved_from", F.when(is_rekeyed, F.col("product")))
        .withColumn("product", F.coalesce("new_product", "product"))
        .select(*observations.columns, "moved_from")
    )


def rekeyed_prices(rekeyed: DataFrame) -> DataFrame:
    """Return the price and row counts for each date and product that `rekey` mapped rows to."""
    target_products = (
        rekeyed.filter(F.isnotnull("moved_from")).select("product").distinct()
    )
    target_observations = join_lookup(
        rekeyed, target_products, "product", spread_by="seq", how="left_semi"
    )
    return (
        first_prices(target_observations, F.count("moved_from").alias("n_moved"))
        .filter(F.col("n_moved") > 0)
        .select(*KEY_COLUMNS, to_amount("cents").alias("price"), "n_moved", "n_rows")
    )


def identity_groups(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group catalog lines that are transitively connected by a shared product key or URL.

    `group_id` is the group's minimum `line_no`. `current_product` comes from its last named line.
    """
    lines = with_product_key(catalog, aliases).select("line_no", "product", "url")
    # Each line adds an edge from the first line of its product to the first line of its URL, so
    # lines that share a key cost one edge each and need no pairwise self-join.
    first_line = F.min("line_no").alias("first")
    by_product, by_url = (
        with_group_aggregates(lines, key, "line_no", first_line).select(
            "line_no", key, F.coalesce("first", "line_no").alias(node_column)
        )
        for key, node_column in (("product", "node"), ("url", "other"))
    )
    edges = materialize(by_product.join(by_url, "line_no").drop("url"))
    roots = connected_components(edges.select("node", "other"))
    grouped_lines = salted_join(edges, roots, "node", "line_no", "left").select(
        "line_no", F.coalesce("root", "node").alias("group_id"), "product"
    )
    named_line_no = F.when(F.isnotnull("product"), F.col("line_no"))
    return with_group_aggregates(
        grouped_lines,
        "group_id",
        "line_no",
        F.count("*").alias("n_lines"),
        F.max_by("product", named_line_no).alias("current_product"),
    ).select("line_no", "group_id", "n_lines", "current_product")
