"""K-means clustering of products by their monthly price trajectories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.observations import filter_positive
from pricetide.operators.skew import repartition_for_grouping, rank_within
from pricetide.scratch import cached, materialize

Centers = dict[int, list[float]]


def build_price_trajectories(prices: DataFrame) -> DataFrame:
    """Return `product, growth, path` for products that have a price in every month.

    `path` holds the mean-centered log monthly medians, so it is independent of the price level.
    """
    medians = materialize(
        repartition_for_grouping(filter_positive(prices), "product")
        .groupBy("product", dates.month_start("price_date").alias("month"))
        .agg(F.median("cents").alias("median"))
    )
    n_months = medians.agg(F.count_distinct("month")).scalar()
    return (
        repartition_for_grouping(medians, "product")
        .groupBy("product")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "median")))["median"].alias(
                "medians"
            ),
            F.avg(F.log("median")).alias("level"),
        )
        .filter(F.size("medians") == n_months)
        .select(
            "product",
            (F.element_at("medians", -1) / F.element_at("medians", 1)).alias("growth"),
            F.transform("medians", lambda price: F.log(price) - F.col("level")).alias(
                "path"
            ),
        )
    )


def cluster_trajectories(
    trajectories: DataFrame, n_clusters: int = 5, min_stable_fraction: float = 0.99
) -> DataFrame:
    """Cluster trajectories with k-means and return `product, growth, cluster_no`.

    Stops once at least `min_stable_fraction` of the trajectories are nearest their assigned center.
    Initializing from growth quantiles instead of random centers makes the result deterministic
    and never worse than those buckets. Each iteration that reassigns a trajectory reduces the
    within-cluster sum of squares, which guarantees convergence.
    """
    if min_stable_fraction > 1:
        raise ValueError("No more than all paths can be settled")
    ranked = rank_within(materialize(trajectories), [], ["growth", "product"])
    cluster = _quantile_bucket(n_clusters)
    with cached(ranked):
        centers, _ = _compute_centers(ranked, cluster, previous=cluster)
        while centers:
            nearest = _nearest_center(centers)
            centers, stable_fraction = _compute_centers(
                ranked, nearest, previous=cluster
            )
            if stable_fraction >= min_stable_fraction:
                break
            cluster = nearest
    return ranked.select("product", "growth", cluster.alias("cluster_no"))


def _quantile_bucket(n_buckets: int) -> Column:
    """Return the zero-based bucket of each `position`, with larger buckets first as in `ntile`."""
    row_index = F.col("position") - 1
    bucket_size = F.floor(F.col("group_size") / n_buckets)
    n_larger = F.col("group_size") % n_buckets
    return F.floor(
        F.greatest(
            row_index / (bucket_size + 1),
            F.try_divide(row_index - n_larger, bucket_size),
        )
    ).cast("int")


def _compute_centers(
    trajectories: DataFrame, cluster: Column, previous: Column
) -> tuple[Centers, float]:
    """Return each cluster's mean trajectory and the fraction of unchanged assignments."""
    stats = (
        trajectories.select(
            cluster.alias("cluster"), previous.alias("previous"), "path"
        )
        .select("cluster", "previous", F.posexplode("path"))
        .groupBy("cluster", "pos")
        .agg(
            F.avg("col").alias("mean"),
            F.count("*").alias("n"),
            F.count_if(F.col("cluster") == F.col("previous")).alias("kept"),
        )
        .collect()
    )
    centers: Centers = {}
    for row in sorted(stats):
        centers.setdefault(row.cluster, []).append(row.mean)
    return centers, sum(row.kept for row in stats) / max(sum(row.n for row in stats), 1)


def _nearest_center(centers: Centers) -> Column:
    def squared_distance_sql(center: list[float]) -> str:
        coordinates = ", ".join(f"{value!r}D" for value in center)
        squared_diffs = (
            f"zip_with(path, array({coordinates}), (a, b) -> (a - b) * (a - b))"
        )
        return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"

    candidates = ", ".join(
        f"struct({squared_distance_sql(center)} AS distance, {cluster_id} AS number)"
        for cluster_id, center in centers.items()
    )
    return F.expr(f"array_min(array({candidates})).number")
