"""Approximate nearest neighbour search by inner product, using a distributed hash-prefix forest.

Each vector is hashed once. The hash codes of all trees are range-partitioned, and each query is
routed only to the ranges that contain its prefixes. Prefix length is tuned on a sample of queries
against brute-force results. The top candidates from all ranges are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.arrays import concat_ranges, to_list_array, unnest
from pricetide.llm.prefix_forest import ForestPartitioner, VectorHasher
from pricetide.llm.sharing import broadcast_value
from pricetide.llm.vector_range import NEIGHBOUR_SCHEMA, as_matrix, top_k_in_range
from pricetide.scratch import materialize, settle


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings for the hash-prefix forest.

    Query prefixes are shortened until a sample of `tuning_queries` reaches `target_recall`.
    Each of the `trees` holds a copy of every vector. A sample of at most `guide_vectors` determines
    range boundaries and prefix lengths. Each task searches about `range_vectors` vectors for up to
    about `block_queries` queries.
    """

    trees: int = 10
    target_recall: float = 0.95
    tuning_queries: int = 128
    guide_vectors: int = 131_072
    range_vectors: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return `query_id, rank, vec_id, score` for each query's `k` approximate nearest neighbours.

    Both inputs have columns `vec_id, embedding`. Every vector is indexed. The score is the exact
    inner product in double precision, with ties broken by the smaller id. A query never matches
    its own id, and gets fewer than `k` rows only if there are fewer other vectors of its dimension.

    Rows are ignored if the id is null, or the vector is null, zero, or contains a null or
    non-finite value. Rows are deduplicated by id, using a hash of the vector as the tie-breaker.
    If either input is empty, the result is empty.
    """

    def search_forest(corpus: _VectorSet, query_set: _VectorSet) -> DataFrame:
        forest = _Forest(corpus, settings)
        probes = forest.probes(query_set.rows, k, forest.tuned_budget(query_set, k))
        return _visit(forest.entries(), probes, query_set.size, k, settings)

    return settle(lambda: _search_by_dimension(vectors, queries, k, search_forest))


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the result that `find_nearest_neighbours` approximates, by blockwise brute force."""

    def search_brute_force(corpus: _VectorSet, query_set: _VectorSet) -> DataFrame:
        n_ranges = F.lit(math.ceil(corpus.size / settings.range_vectors))
        zero = F.lit(0)
        entries = corpus.rows.withColumns({"range": _salt(n_ranges), "string": zero})
        probes = query_set.rows.withColumns({"first": zero, "last": zero})
        probes = probes.withColumn("range", _explode_range(n_ranges))
        return _visit(entries, probes, query_set.size, k, settings)

    return _search_by_dimension(vectors, queries, k, search_brute_force)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(approximate, join_keys, "left")
    hit_rate = joined.agg(F.avg(F.isnotnull("rank").cast("int"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


class _VectorSet(NamedTuple):
    """A non-empty set of `id, vector` rows of the same dimension. `radius` is the maximum norm."""

    rows: DataFrame
    size: int
    dimensions: int
    radius: float


class _Forest:
    """An index of hashed vectors with a broadcast range partitioner (`guide`)."""

    def __init__(self, vectors: _VectorSet, settings: ForestSettings):
        hasher = VectorHasher(
            vectors.dimensions, vectors.radius, settings.trees, settings.seed
        )

        def add_hash_codes(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = as_matrix(batch["vector"]).astype(np.float64)
            codes = hasher.of_vectors(values, batch["lot"].to_numpy()).ravel()
            return batch.append_column(
                "strings", to_list_array(codes, [hasher.trees] * len(batch))
            )

        with_id_hash = vectors.rows.withColumn("lot", F.xxhash64("id"))
        self.hashed = materialize(
            _map_vector_batches(
                with_id_hash, add_hash_codes, "lot bigint, strings array<bigint>"
            )
        )
        sample = _sample_by_id_hash(
            self.hashed.select("id", "strings"), vectors.size, settings.guide_vectors
        )
        codes_per_range = math.ceil(settings.range_vectors * len(sample) / vectors.size)
        self.guide = broadcast_value(
            with_id_hash.sparkSession,
            ForestPartitioner(as_matrix(sample["strings"]), codes_per_range),
        )
        self.hasher, self.settings = hasher, settings

    def tuned_budget(self, queries: _VectorSet, k: int) -> int:
        """Return the first search budget at which a sample of queries reaches the target recall."""
        sample = _sample_by_id_hash(
            queries.rows, queries.size, self.settings.tuning_queries
        ).sort_by("id")
        ground_truth, partitioner, budget = (
            self._true_neighbours(sample, k),
            self.guide.value,
            1,
        )
        query_codes = self.hasher.of_queries(as_matrix(sample["vector"]))
        query_indices = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        while len(ground_truth) and budget < len(partitioner.strings):
            lower, upper = (
                bounds[query_indices]
                for bounds in partitioner.prefixes(query_codes, budget, k + 1)
            )
            neighbour_codes = as_matrix(ground_truth["strings"])
            is_found = ((lower <= neighbour_codes) & (neighbour_codes <= upper)).any(
                axis=1
            )
            if is_found.mean() >= self.settings.target_recall:
                break
            budget += 1 + budget // 4
        return budget

    def entries(self) -> DataFrame:
        """Return an `id, vector, range, string` index entry for each vector and tree."""
        partitioner = self.guide

        def assign_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
            row_indices, codes = unnest(batch["strings"])
            return _replicate_rows(
                batch,
                row_indices,
                range=partitioner.value.range_of(codes),
                string=codes,
            )

        return _map_vector_batches(
            self.hashed, assign_ranges, "range int, string bigint"
        )

    def probes(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return `id, vector, range, first, last` for each query prefix and range it overlaps."""
        partitioner, hasher = self.guide, self.hasher

        def route_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
            codes = hasher.of_queries(as_matrix(batch["vector"]))
            lower, upper = map(
                np.ravel, partitioner.value.prefixes(codes, budget, k + 1)
            )
            starts = partitioner.value.range_of(lower)
            ends = partitioner.value.range_of(upper)
            ranges = concat_ranges(starts, ends - starts + 1).astype(np.int32)
            prefix_indices = np.repeat(np.arange(len(lower)), ends - starts + 1)
            row_indices = prefix_indices // hasher.trees
            return _replicate_rows(
                batch,
                row_indices,
                range=ranges,
                first=lower[prefix_indices],
                last=upper[prefix_indices],
            )

        return _map_vector_batches(
            queries, route_queries, "range int, first bigint, last bigint"
        )

    def _true_neighbours(self, sample: pa.Table, k: int) -> pa.Table:
        """Return `query_id, strings` for the sample's exact neighbours, using one full scan."""

        def with_zero_columns(table: pa.Table, *names: str) -> pa.Table:
            zeros = dict.fromkeys(names, np.zeros(len(table), np.int64))
            return pa.table({name: table[name] for name in ("id", "vector")} | zeros)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probes = with_zero_columns(sample, "first", "last")
            top_k_batches = []
            for batch in batches:
                table = pa.Table.from_batches([*top_k_batches, batch])
                neighbours = top_k_in_range(
                    with_zero_columns(table, "string"), probes, k
                )
                row_indices = pc.index_in(neighbours["vec_id"], table["id"])
                top_k_batches = table.take(row_indices.unique()).to_batches()
            if top_k_batches:
                yield from neighbours.append_column(
                    "strings", table["strings"].take(row_indices)
                ).to_batches()

        schema = from_arrow_schema(NEIGHBOUR_SCHEMA).add(self.hashed.schema["strings"])
        candidates = self.hashed.mapInArrow(scan_partition, schema).withColumn(
            "rank", _rank()
        )
        return (
            candidates.where(F.col("rank") <= k).select("query_id", "strings").toArrow()
        )


def _search_by_dimension(
    vectors: DataFrame, queries: DataFrame, k: int, search: Callable[..., DataFrame]
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = materialize(
        _filter_valid_vectors(vectors, is_query=False).union(
            _filter_valid_vectors(queries, is_query=True)
        )
    )
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    dim_stats = valid_vectors.groupBy("is_query", F.size("vector")).agg(
        F.count("*"), F.max(norm)
    )
    vector_sets = corpus_by_dim, queries_by_dim = {}, {}
    for is_query, dim, size, radius in dim_stats.collect():
        df = valid_vectors.where(
            (F.col("is_query") == is_query) & (F.size("vector") == dim)
        )
        vector_sets[is_query][dim] = _VectorSet(df.drop("is_query"), size, dim, radius)
    results = (
        search(corpus_by_dim[dim], queries_by_dim[dim])
        for dim in corpus_by_dim.keys() & queries_by_dim.keys()
    )
    empty_df = vectors.sparkSession.createDataFrame(NEIGHBOUR_SCHEMA.empty_table())
    return _select_top_k(reduce(DataFrame.union, results, empty_df), k)


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        df.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long"))
        .agg(F.min_by("embedding", F.xxhash64("embedding")), F.lit(is_query))
        .toDF("id", "vector", "is_query")
    )


def _visit(
    entries: DataFrame,
    probes: DataFrame,
    n_queries: int,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Cogroup entries and probes by range and return each query's top `k` within each range.

    Ranges with many probes are salted into blocks, with their entries replicated to each block.
    """
    group_keys = ["range"]
    if n_queries > settings.block_queries:
        probes = materialize(probes)
        group_keys = ["range", "block"]
        n_blocks = (
            F.ceil(F.count("*") / settings.block_queries).cast("int").alias("n_blocks")
        )
        block_counts = F.broadcast(materialize(probes.groupBy("range").agg(n_blocks)))
        entries = entries.join(block_counts, "range").withColumn(
            "block", _explode_range(F.col("n_blocks"))
        )
        probes = probes.join(block_counts, "range").withColumn(
            "block", _salt(F.col("n_blocks"))
        )
    return (
        entries.groupBy(*group_keys)
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        .cogroup(probes.toDF(*probes.columns).groupBy(*group_keys)).applyInArrow(
            lambda entry_group, probe_group: top_k_in_range(
                entry_group, probe_group, k
            ),
            from_arrow_schema(NEIGHBOUR_SCHEMA),
        )
    )


def _rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    return (
        candidates.repartition("query_id")
        .dropDuplicates(["query_id", "vec_id"])
        .select("query_id", _rank().alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def _sample_by_id_hash(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Collect the `size` rows with the smallest id hashes, pre-filtering to keep the sort small."""
    id_hash = F.xxhash64("id")
    candidates = df.where(id_hash / 2.0**64 + 0.5 <= (2 * size + 100) / n_rows)
    return candidates.orderBy(id_hash).limit(size).toArrow()


def _map_vector_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must return `id, vector`, then the columns in `ddl`."""
    schema = f"id bigint, vector {dict(df.dtypes)['vector']}, {ddl}"
    return df.mapInArrow(lambda batches: map(func, batches), schema)


def _replicate_rows(
    batch: pa.RecordBatch, indices: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(indices) for name in ("id", "vector")} | columns
    )


def _salt(count: Column) -> Column:
    return F.pmod(F.hash("id"), count)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
