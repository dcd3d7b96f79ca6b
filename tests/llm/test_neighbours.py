from __future__ import annotations

import numpy as np
import pytest

from pricetide.llm import neighbours, queries
from pricetide.llm.neighbours import (
    ForestSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from pricetide.llm.prefix_forest import ForestPartitioner, VectorHasher
from tests.llm.corpus import with_colliding_columns
from tests.support import create_df, collect_sorted_rows


def create_vectors_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, list(rows), "vec_id bigint, embedding array<double>")
    )


def brute_force_top_k(embeddings, query_id, k):
    scores = np.round(embeddings @ embeddings[query_id], 9)
    return [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]


def test_sample_neighbours_have_exact_scores_and_high_recall(
    spark, sample_dir, sample_tables
):
    table = sample_tables["embeddings"].sort_by("vec_id")
    embeddings = np.array(
        [row["embedding"] for row in table.to_pylist() if row["vec_id"] < 10**9]
    )
    actual = (
        queries.embedding_neighbours(spark, sample_dir).toPandas().sort_values("rank")
    )
    assert sorted(set(actual.query_id)) == list(range(0, len(embeddings), 20))
    hits = 0
    for query_id, group in actual.groupby("query_id"):
        assert (
            group["rank"].tolist() == list(range(1, 21))
            and group.score.is_monotonic_decreasing
        )
        assert group.score.tolist() == pytest.approx(
            embeddings[group.vec_id] @ embeddings[query_id], abs=1e-14
        )
        hits += len(
            set(group.vec_id) & set(brute_force_top_k(embeddings, query_id, 20))
        )
    assert hits / len(actual) >= 0.9


def test_recall_across_range_partitions_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(3000, 16)) * rng.uniform(0.1, 10, (3000, 1))
    embeddings[::3] = embeddings[0]
    vectors = create_vectors_df(spark, enumerate(embeddings.tolist()))
    search_args = (vectors, vectors.where("vec_id % 10 = 0"), 5)
    settings = ForestSettings(range_vectors=500, block_queries=50, guide_vectors=1000)
    exact = find_exact_neighbours(*search_args, settings)
    assert collect_sorted_rows(exact, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 3000, 10)
        for rank, vec_id in enumerate(brute_force_top_k(embeddings, query_id, 5), 1)
    ]
    assert recall(find_nearest_neighbours(*search_args, settings), exact) >= 0.9
    assert recall(exact.where("rank <= 2"), exact) == pytest.approx(0.4)


def test_forest_finds_neighbours_within_candidate_budget():
    rng = np.random.default_rng(2)
    embeddings = np.repeat(rng.normal(size=(500, 32)), 10, axis=0)
    embeddings += rng.normal(0, 0.1, embeddings.shape)
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    hasher = VectorHasher(32, 1.0, trees=16, seed=0)
    hashes = hasher.of_vectors(embeddings, np.arange(len(embeddings)))

    def find_candidates(query, budget):
        lower, upper = partitioner.prefixes(
            hasher.of_queries(query[None]), budget, least=1
        )
        return np.flatnonzero(((lower <= hashes) & (hashes <= upper)).any(axis=1))

    partitioner = ForestPartitioner(hashes, range_strings=1000)
    for cluster, query in enumerate(embeddings[::10]):
        rows = find_candidates(query, budget=160)
        assert len(rows) <= 160 and set(range(10 * cluster, 10 * cluster + 10)) <= set(
            rows
        )
    assert len(find_candidates(embeddings[0], budget=16 * 5000)) == 5000


def test_duplicate_vectors_are_split_evenly_across_range_partitions():
    hashes = VectorHasher(4, 2.0, trees=2, seed=0).of_vectors(
        np.ones((5000, 4)), np.arange(5000)
    )
    assert set(
        np.bincount(ForestPartitioner(hashes, 500).range_of(hashes.ravel()))
    ) == {500}


def test_search_cost_scales_near_linearly_on_clustered_vectors(spark, monkeypatch):
    visit, calls = neighbours._visit, []
    monkeypatch.setattr(
        neighbours, "_visit", lambda *args: calls.append(args) or visit(*args)
    )
    monkeypatch.setattr(neighbours, "settle", lambda build: build())

    def count_shuffled_and_scored_rows(n_rows):
        rng = np.random.default_rng(n_rows)
        embeddings = np.repeat(rng.normal(size=(n_rows // 10, 32)), 10, axis=0)
        embeddings += rng.normal(0, 0.1, embeddings.shape)
        embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
        vectors = create_vectors_df(spark, enumerate(embeddings.tolist()))
        settings = ForestSettings(range_vectors=500, block_queries=100)
        actual = find_nearest_neighbours(
            vectors, vectors.where("vec_id % 5 = 0"), 5, settings
        )
        exact = {
            (q, n)
            for q in range(0, n_rows, 5)
            for n in brute_force_top_k(embeddings, q, 5)
        }
        assert len(
            exact & set(collect_sorted_rows(actual, "query_id", "vec_id"))
        ) >= 0.9 * len(exact)
        entries, probes = (df.drop("vector").toPandas() for df in calls[-1][:2])
        hashes = np.sort(entries.string)
        n_candidates = hashes.searchsorted(probes["last"]) - hashes.searchsorted(
            probes["first"]
        )
        return np.array([len(entries) + len(probes), n_candidates.sum()])

    assert all(
        count_shuffled_and_scored_rows(6000) < 5 * count_shuffled_and_scored_rows(1500)
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [9.0, None], [9.0, np.nan], [-np.inf, 1.0], [9.0]]
    vectors = create_vectors_df(
        spark, [*valid, *enumerate(invalid, 5), (None, [9.0, 9.0])]
    )
    actual = find_nearest_neighbours(
        vectors, vectors.where("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert collect_sorted_rows(actual) == [(1, 1, 2, 2), (1, 2, 3, 2), (1, 3, 4, -1)]
    assert find_nearest_neighbours(vectors, vectors.limit(0), 3).isEmpty()
    assert find_nearest_neighbours(vectors.limit(0), vectors, 3).isEmpty()
