"""Connected components of a graph with integer node IDs.

Each edge points from a `node` to a smaller `root`. Edges are rewired iteratively until each
component is a star centered on its minimum node. Iterations alternate the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
collapse a path in about log2(length) iterations. Each task also contracts its own edges locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.skew import salted_join, with_group_aggregates
from pricetide.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's minimum."""
    src, dst = (F.col(name).cast("long") for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(F.greatest(src, dst), F.least(src, dst))
    edges = materialize(_contract_batches(edges.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = materialize(
            _contract_batches(_small_star(_large_star(edges))), replacing=edges
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "node")
    )
    violation_flags = endpoints.groupBy("node").agg(
        ((F.min("is_root") == 0) & (F.count("*") > 1)).alias("yes")
    )
    return violation_flags.filter("yes").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `root` with that root's minimum neighbor, if it has a smaller one."""
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
    joined = salted_join(edges, parents, "root", spread_by="node", how="left")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_group_aggregates(edges, "node", "root", F.min("root").alias("lowest"))
        .select(src.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace the edges of each Arrow batch with a star forest that has the same components."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
            nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
            src, dst = np.split(endpoint_indices, 2)
            parent = np.arange(len(nodes))
            while (src != dst).any():
                np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                src, dst = parent[src], parent[dst]
            non_root_mask = nodes != nodes[parent]
            yield pa.record_batch(
                {"node": nodes[non_root_mask], "root": nodes[parent][non_root_mask]}
            )

    return edges.mapInArrow(contract, "node bigint, root bigint")
