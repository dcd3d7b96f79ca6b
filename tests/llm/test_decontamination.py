"""Tests for benchmark decontamination. The benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from pricetide.llm import decontamination, queries
from pricetide.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, get_executed_plan, collect_sorted_rows


def create_benchmark_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, list(rows), "item_id bigint, text string")
    )


def brute_force_window_match(text, item):
    words, item = (
        re.findall(r"\w+", (raw_text or "").lower()) for raw_text in (text, item)
    )
    width = min(len(item), 13)
    max_substitutions = 2 if width == 13 else int(width >= 7)
    windows = [
        (
            start,
            sum(
                map(
                    str.__ne__,
                    words[start : start + width],
                    item[offset : offset + width],
                )
            ),
        )
        for start in range(len(words) - width + 1)
        for offset in range(len(item) - width + 1)
    ]
    if width and (
        matches := [window for window in windows if window[1] <= max_substitutions]
    ):
        starts, substitutions = zip(*matches)
        return (
            min(starts),
            max(starts) + width - 1,
            len(set(starts)),
            min(substitutions),
        )
    return None


@pytest.mark.parametrize("crowd", [0, 1, 32])
def test_overlaps_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(decontamination, "_CROWD", crowd)
    rng = random.Random(4)
    items = [
        generate_text(seed, size, 12) for seed, size in enumerate([*range(1, 15), 25])
    ]
    items += ["a " * 20, None, ""]

    def make_contaminated_text(seed):
        words = rng.choice(items[:-2]).split()
        words = words[rng.choice([0, 0, 1, 5]) :] or words
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "other"
        padding = [
            generate_text(seed + offset, rng.choice([0, 3, 15]), 12)
            for offset in (100, 1000)
        ]
        return f"{padding[0]}\n{', '.join(words).upper()}! {padding[1]}"

    texts = [*map(make_contaminated_text, range(300)), *EDGE_CASE_TEXTS]
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := brute_force_window_match(text, item))
    ]
    assert {row[-1] for row in expected} == {0, 1, 2}
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert collect_sorted_rows(overlaps_df) == expected


def test_detects_short_items_and_scripts_without_spaces(spark):
    chinese = "下列哪一项是光合作用的主要产物"
    thai = "ข้อใดคือคำตอบ"
    items = [
        chinese,
        thai,
        "What is the capital of Peru",
        generate_text(1, 12),
        "année 2024",
    ]
    texts = [
        f"问题：{chinese.replace('主', '次')}？",
        f"x{thai}x",
        items[2].upper(),
        "Année 2024年",
    ]
    texts.append(" ".join(["other", *items[3].split()[1:]]))
    clean_texts = [
        "下列哪一项是呼吸过程的最终产物",
        "What is the capital of Chile",
        "années 2024",
    ]
    docs_df = create_documents_df(spark, enumerate([*texts, *clean_texts]))
    items = create_benchmark_df(spark, enumerate(items))
    overlaps = collect_sorted_rows(
        find_overlaps(docs_df, items), "doc_id", "item_id", "substitutions"
    )
    assert overlaps == [(0, 0, 1), (1, 1, 0), (2, 2, 0), (3, 4, 0), (4, 3, 1)]


def test_common_phrase_produces_no_candidate_pairs(spark, monkeypatch):
    phrase = "which of the following is the best way to say"
    original_hits = decontamination._hits
    hit_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_hits",
        lambda *args: hit_dfs.append(original_hits(*args)) or hit_dfs[-1],
    )
    items = [(n, f"{phrase} {generate_text(n, 9, 10**9)}") for n in range(500)]
    rows = [
        (
            n,
            f"{generate_text(n + 1000, 5)} {phrase} {generate_text(n + 1000, 9, 10**9)}",
        )
        for n in range(1000)
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert overlaps_df.isEmpty() and [df.count() for df in hit_dfs] == [0, 0]


def test_finds_sample_contamination_without_python_udfs_or_cross_joins(
    spark, sample_dir, sample_tables, monkeypatch
):
    plans = []
    materialize = decontamination.materialize

    def record_plan(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", record_plan)
    overlaps_df = record_plan(queries.benchmark_overlaps(spark, sample_dir))
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for item in sample_tables["benchmark"].to_pylist()
        for doc in sample_tables["documents"].to_pylist()
        if item["text"] in (doc["text"] or "")
    }
    assert (
        exact_matches
        and set(collect_sorted_rows(overlaps_df, "doc_id", "item_id")) == exact_matches
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    item = generate_text(1, 20)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (3, f"{generate_text(2, 200_000)} {item}")]
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, [(None, item), (None, item)])
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_overlaps(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()
    assert find_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(window=8, substitutions=1, masks=("1111",))
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(substitutions=3)
