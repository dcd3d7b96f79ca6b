"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, with the smallest id representing each class.
2. Representatives that share a rare shingle (see `shingles`) are grouped under a leader document
   and banded by size into cells. Every matching pair shares at least one cell. Pages that share
   only a template, and too little of it to match, are not assigned to any cell.
3. Each cell is partitioned into tiles of bounded size, whose sets `bitmap_tile` compares.

No step introduces false negatives, so the result equals that of an all-pairs comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pricetide.llm.bitmap_tile import Tile
from pricetide.llm.shingles import (
    SimilaritySettings,
    build_shingle_profiles,
    build_shingle_sets,
)
from pricetide.operators.components import connected_components
from pricetide.operators.skew import salted_join, with_group_aggregates
from pricetide.scratch import materialize, settle


@dataclass(frozen=True)
class TilingSettings:
    """Partitioning settings, which affect performance but never the result.

    A slice of a cell holds about `slice_docs` short documents or `slice_shingles` shingles of
    long ones. In a multi-slice cell, the leader and about `anchors` other members are replicated
    to every slice.
    """

    chunk_bytes: int = 6 * 1024 * 1024
    slice_docs: int = 512
    slice_shingles: int = 512 * 1024
    anchors: int = 8

    def slices(self, members: Column) -> Column:
        """Return an aggregate counting the slices needed for a cell's rows matching `members`."""
        fraction = 1 / self.slice_docs + F.col("n_shingles") / self.slice_shingles
        # Integer sums are order-independent, so the total is deterministic across task retries.
        millionths = F.ceil(F.least(fraction, F.lit(1)) * 1_000_000)
        return F.ceil(F.sum(F.when(members, millionths).otherwise(0)) / 1_000_000)


class JaccardJoin:
    """Finds near duplicates in `docs` (`doc_id, text`), as pairs or as connected components.

    A text that is null or has no words has an empty shingle set and matches nothing. Rows with a
    null id are ignored. Rows that share an id are treated as one document with the maximum text.
    The threshold is inclusive, long texts are not truncated, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        tiling: TilingSettings = TilingSettings(),
    ):
        self.similarity, self.tiling = similarity, tiling
        self.profiles = materialize(
            build_shingle_profiles(docs, similarity, tiling.chunk_bytes)
        )
        self.classes = materialize(
            self.profiles.filter(F.isnotnull("keys"))
            .groupBy("digest", "n_shingles", "n_unique")
            .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
        )

    def membership(self) -> DataFrame:
        """Return `doc_id, n_shingles, class_id` for each document.

        `class_id` is the smallest id with an identical shingle set.
        """
        return self._label(self.classes.select("digest", "doc_id"), "class_id")

    def pairs(self) -> DataFrame:
        """Return `left_id, right_id, n_shared, similarity` per matching pair of representatives."""
        similarity = self.similarity

        def find_tile_pairs(key: tuple, members: pa.Table) -> pa.Table:
            members = members.sort_by("doc_id")
            tile = _build_cross_tile(key, members, similarity)
            ids = members["doc_id"].to_numpy()
            left, right, n_shared = np.array([*tile.links()], np.int64).reshape(-1, 3).T
            jaccard = n_shared / (tile.sizes[left] + tile.sizes[right] - n_shared)
            names = ["left_id", "right_id", "n_shared", "similarity"]
            return pa.table([ids[left], ids[right], n_shared, jaccard], names)

        schema = "left_id bigint, right_id bigint, n_shared bigint, similarity double"
        return (
            _deal_to_tiles(self._with_text(self._cells()), F.lit(False), self.tiling)
            .applyInArrow(find_tile_pairs, schema)
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return `doc_id, n_shingles, component_id` for each document.

        `component_id` is the smallest id in the document's connected component.

        This avoids enumerating all pairs. Components are first found within each slice; pairs
        already in the cell's largest component are then skipped when comparing across slices. A
        huge cluster of near duplicates therefore takes time linear in its size.
        """
        slice_components = materialize(self._connect_within_slices())
        edges = slice_components.select("doc_id", "root")
        multi_slice_members = slice_components.filter(F.isnotnull("text"))
        if not multi_slice_members.isEmpty():
            edges = edges.union(self._connect_across_slices(multi_slice_members))
        roots = connected_components(edges.distinct()).toDF("doc_id", "root")
        labels = self.classes.join(roots, "doc_id", "left")
        return self._label(
            labels.select("digest", F.coalesce("root", "doc_id")), "component_id"
        )

    def _label(self, labels: DataFrame, name: str) -> DataFrame:
        """Look up each document's label by digest, falling back to its own id."""
        documents = self.profiles.select("doc_id", "n_shingles", "digest")
        labelled = salted_join(
            documents, labels.toDF("digest", name), "digest", "doc_id", "left"
        )
        return labelled.select(
            "doc_id", "n_shingles", F.coalesce(name, "doc_id").alias(name)
        )

    def _gatherings(self) -> DataFrame:
        """Return `leader, doc_id, n_shingles` for the candidates that pass the positional filter.

        In a matching pair, the first common key always occurs early enough in the smaller set to
        allow a match of equal size. Such a set is a "host" for that key. Other sets containing the
        key are candidates only if some host is small enough to match them.
        """
        size = F.col("n_shingles")
        max_match_size = F.col("reach")
        position = F.col("n_unique") + F.col("rank")
        postings = self.classes.select(
            "*", F.posexplode("keys").alias("rank", "key")
        ).select(
            "doc_id",
            size,
            "key",
            self.similarity.largest_partner(size, position).alias("reach"),
        )
        is_host = max_match_size >= size
        key_stats = (
            postings.groupBy("key")
            .agg(
                F.min(F.when(is_host, F.col("doc_id"))).alias("leader"),
                F.min(F.when(is_host, size)).alias("smallest_host"),
                F.max(F.when(is_host, max_match_size)).alias("largest_guest"),
                F.count("*").alias("n_holders"),
            )
            .filter("n_holders > 1 AND leader IS NOT NULL")
        )
        return (
            salted_join(postings, key_stats, "key", spread_by="doc_id")
            .filter(
                (max_match_size >= F.col("smallest_host"))
                & (size <= F.col("largest_guest"))
            )
            .select("leader", "doc_id", "n_shingles")
            .distinct()
        )

    def _cells(self) -> DataFrame:
        """Return `cell, doc_id, n_shingles, n_members, n_slices` for cells with candidate pairs."""
        # Matching sets fall in the same or adjacent bands, so replicate each set to the next band.
        band = F.floor(F.log(100.1 / self.similarity.percent, "n_shingles"))
        members = materialize(
            self._gatherings()
            .select(
                "*", F.posexplode(F.array(band, band + 1)).alias("is_visitor", "band")
            )
            .select(
                F.struct("leader", "band").alias("cell"),
                "doc_id",
                "n_shingles",
                "is_visitor",
            )
        )
        sizes = (
            members.groupBy("cell")
            .agg(
                F.count("*").alias("n_members"),
                F.min("is_visitor").alias("only_visitors"),
                self.tiling.slices(F.lit(True)).alias("n_slices"),
            )
            .filter("n_members > 1 AND only_visitors = 0")
        )
        return salted_join(members, sizes, "cell", "doc_id").drop(
            "is_visitor", "only_visitors"
        )

    def _with_text(self, members: DataFrame) -> DataFrame:
        texts = self.profiles.filter(F.isnotnull("text")).select("doc_id", "text")
        return members.join(texts, "doc_id")

    def _connect_within_slices(self) -> DataFrame:
        """Find connected components per slice, returning `cell, doc_id, n_shingles, root, text`.

        `text` is set once for each member of a multi-slice cell and is null otherwise. Anchors sort
        first in every slice, so that all slices assign the same root to a large component.
        """
        similarity = self.similarity

        def find_slice_components(members: pa.Table) -> pa.Table:
            members = members.sort_by(
                [("is_anchor", "descending"), ("doc_id", "ascending")]
            )
            sets = build_shingle_sets(
                members["text"].combine_chunks(), similarity.words
            )
            roots = Tile(sets, similarity).connect(np.arange(len(sets)))
            return (
                members.select(["cell", "doc_id", "n_shingles"])
                .append_column("root", members["doc_id"].take(roots))
                .append_column(
                    "text", pc.if_else(members["goes_on"], members["text"], None)
                )
            )

        slice_id = _salt("n_slices")
        is_leader = F.col("doc_id") == F.col("cell.leader")
        is_anchor = is_leader | (_salt("n_members") < self.tiling.anchors)
        slices = F.when(is_anchor, _index_range(F.col("n_slices"))).otherwise(
            F.array(slice_id)
        )
        keep_text = (F.col("n_slices") > 1) & (F.col("slice") == slice_id)
        members = self._with_text(self._cells())
        template = members.selectExpr(
            "cell", "doc_id", "n_shingles", "doc_id AS root", "text"
        )
        return (
            members.withColumn("slice", F.explode(slices))
            .withColumns({"is_anchor": is_anchor, "goes_on": keep_text})
            .groupBy("cell", "slice")
            .applyInArrow(find_slice_components, template.schema)
        )

    def _connect_across_slices(self, members: DataFrame) -> DataFrame:
        """Return `doc_id, root` edges that merge components with a match across slices."""
        similarity = self.similarity

        def merge_tile_components(key: tuple, members: pa.Table) -> pa.Table:
            roots = members["root"].to_numpy()
            merged_roots = roots[
                _build_cross_tile(key, members, similarity).connect(roots)
            ]
            return pa.table({"doc_id": roots, "root": merged_roots}).filter(
                roots != merged_roots
            )

        largest_roots = (
            members.groupBy("cell", "root")
            .count()
            .groupBy("cell")
            .agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
        )
        joined = materialize(
            salted_join(members, largest_roots, "cell", spread_by="doc_id")
        )
        tiles = _deal_to_tiles(joined, F.col("root") == F.col("largest"), self.tiling)
        return tiles.applyInArrow(merge_tile_components, "doc_id bigint, root bigint")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Among rows that share an id, only the one compared by `JaccardJoin` can be kept. Rows with a
    null id are not compared and are always kept.
    """

    def find_canonical_ids() -> DataFrame:
        components = JaccardJoin(docs, similarity).components()
        return components.filter("doc_id = component_id").select("doc_id")

    canonical_ids = settle(find_canonical_ids)
    deduplicated = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row"))
    )
    return deduplicated.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _deal_to_tiles(
    members: DataFrame, is_settled: Column, tiling: TilingSettings
) -> GroupedData:
    """Group members by `cell` and slice pair, skipping pairs where both slices are `is_settled`."""
    with_counts = with_group_aggregates(
        members,
        "cell",
        "doc_id",
        tiling.slices(~is_settled).alias("n_open"),
        tiling.slices(is_settled).alias("n_settled"),
    ).filter(F.col("n_open") > 0)
    n_open = F.col("n_open")
    n_total = F.col("n_open") + F.col("n_settled")
    slice_id = F.when(is_settled, n_open + _salt("n_settled")).otherwise(
        _salt("n_open")
    )
    return (
        with_counts.withColumn("slice", slice_id)
        .withColumn(
            "partner",
            F.explode(_index_range(F.when(is_settled, n_open).otherwise(n_total))),
        )
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .groupBy("cell", "low", "high")
    )


def _build_cross_tile(
    key: tuple, members: pa.Table, similarity: SimilaritySettings
) -> Tile:
    _, low, high = key
    sets = build_shingle_sets(members["text"].combine_chunks(), similarity.words)
    return Tile(sets, similarity, None if low == high else members["slice"].to_numpy())


def _salt(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "cell"), F.col(count))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
