from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm import jaccard_join, queries
from pricetide.llm.bitmap_tile import Tile
from pricetide.llm.jaccard_join import JaccardJoin, TilingSettings, drop_near_duplicates
from pricetide.llm.shingles import SimilaritySettings, build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_sql_statement,
)
from tests.support import assert_tables_equal, collect_sorted_rows

SMALL_TILES = TilingSettings(chunk_bytes=8000, slice_docs=12, anchors=2)


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(3)
        ).split()
    return " ".join(words)


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir, sample_tables):
    expected = run_sql_statement(
        "near_duplicate_groups", documents=sample_tables["documents"]
    )
    assert_tables_equal(
        queries.near_duplicate_groups(spark, sample_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(words=2, percent=85)]
)
def test_pairs_and_components_match_brute_force_with_small_tiles(spark, similarity):
    rng = random.Random(6)
    texts = [
        apply_random_edits(generate_text(1, 70), rng, rng.randrange(6))
        for _ in range(90)
    ]
    texts += [
        f"{generate_text(2, 40)} {generate_text(seed, rng.randrange(12))}"
        for seed in range(10, 50)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 60])
        for start in range(0, 340, 4)
    ]
    texts += [*EDGE_CASE_TEXTS, "A b", "a  B", "a b c", "x " * 9, "x " * 5]
    rng.shuffle(texts)
    shingle_sets = [get_shingles(text, similarity.words) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    expected_pairs = [
        (left_id, right_id, n_shared)
        for left_id, right_id in combinations(sorted(set(canonical_ids)), 2)
        if (n_shared := len(shingle_sets[left_id] & shingle_sets[right_id]))
        and 100 * n_shared
        >= similarity.percent * len(shingle_sets[left_id] | shingle_sets[right_id])
    ]
    components = canonical_ids
    for left_id, right_id, _ in expected_pairs:
        low, high = sorted([components[left_id], components[right_id]])
        components = [
            low if component == high else component for component in components
        ]

    join = JaccardJoin(
        create_documents_df(spark, enumerate(texts)), similarity, SMALL_TILES
    )
    assert (
        collect_sorted_rows(join.pairs(), "left_id", "right_id", "n_shared")
        == expected_pairs
    )
    assert collect_sorted_rows(join.membership()) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), canonical_ids)
    )
    assert collect_sorted_rows(join.components(), "doc_id", "component_id") == list(
        enumerate(components)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(7)
    tile_row_counts = []
    assign_to_tiles = jaccard_join._deal_to_tiles

    def count_and_assign(*args):
        tile_row_counts.append(
            sum(row["count"] for row in assign_to_tiles(*args).count().collect())
        )
        return assign_to_tiles(*args)

    monkeypatch.setattr(jaccard_join, "_deal_to_tiles", count_and_assign)
    docs_df = create_documents_df(
        spark,
        [(n, apply_random_edits(generate_text(1, 150), rng, 1)) for n in range(2000)],
    )
    components_df = JaccardJoin(
        docs_df, tiling=TilingSettings(slice_docs=50)
    ).components()
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 2000)
    ]
    assert tile_row_counts == [0]


@pytest.mark.parametrize("n_pages", [2000, 8000])
def test_pages_sharing_only_boilerplate_are_pruned_before_tiling(spark, n_pages):
    pages = [
        f"{generate_text(1, 84)} {generate_text(n + 10, 20, 10**9)}"
        for n in range(n_pages)
    ]
    near_duplicates = [f"{page} more" for page in pages[::100]]
    join = JaccardJoin(
        create_documents_df(spark, enumerate([*pages, *near_duplicates]))
    )
    expected_pairs = [(100 * n, n_pages + n) for n in range(len(near_duplicates))]
    assert collect_sorted_rows(join.pairs(), "left_id", "right_id") == expected_pairs
    assert join._cells().count() == 2 * len(expected_pairs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    words = generate_text(1, 11).split()
    long_text = generate_text(2, 200_000)
    threshold_rows = [
        (1, " ".join(words[:8])),
        (2, " ".join(words[:7])),
        (3, " ".join(words[:6])),
    ]
    duplicate_rows = [
        (4, "a"),
        (4, "b"),
        (4, "b"),
        (5, "b"),
        (6, "a"),
        (None, "a"),
        (None, "a"),
    ]
    empty_rows = [(7, None), (8, None), (9, " ")]
    docs_df = create_documents_df(
        spark,
        [
            *threshold_rows,
            *duplicate_rows,
            *empty_rows,
            (10, long_text),
            (11, f"new {long_text}"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in rows] == [None, None, 1, 3, 4, 6, 7, 8, 9, 10]
    assert (4, "b") in rows


def test_empty_table(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert join.components().isEmpty() and join.pairs().isEmpty()


@given(st.lists(st.text("aAb \n\u00a0", max_size=40), min_size=1), st.integers(1, 5))
def test_bitmaps_never_underestimate_overlap(texts, shingle_size):
    hashed_sets = build_shingle_sets(pa.array(["a", *texts]), shingle_size)
    exact_sets = [get_shingles(text, shingle_size) for text in ["a", *texts]]
    assert list(map(len, hashed_sets)) == list(map(len, exact_sets))
    hashed_sets, exact_sets = [hashes for hashes in hashed_sets if len(hashes)], [
        shingles for shingles in exact_sets if shingles
    ]
    tile = Tile(hashed_sets, SimilaritySettings(shingle_size))
    for i, shingles in enumerate(exact_sets):
        overlaps = [len(shingles & other) for other in exact_sets]
        assert [
            len(np.intersect1d(hashed_sets[i], other)) for other in hashed_sets
        ] == overlaps
        assert (tile.overlap_bounds(i, np.arange(len(exact_sets))) >= overlaps).all()
