"""Check fuzzy matching, alias resolution and connected components against brute-force results."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pricetide.operators.components import connected_components
from pricetide.operators.identity import resolve_aliases
from pricetide.operators.similar_names import similar_names
from tests.support import create_df, collect_sorted_rows, create_shop_df


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def names_and_pairs():
    rng, alphabet = random.Random(5), "abñ_🍞"
    names = {"", *(f"serie_larga_{n}" for n in range(5, 45))}
    for length in (1, 2, 3, 4, 5, 6, 7, 9, 12, 16, 23) * 2:
        base = rng.choices(alphabet, k=length)
        for n_edits in (0, 1, 1, 2, 2, 2, 2, 2, 3):
            name = list(base)
            for _ in range(n_edits):
                pos = rng.randint(0, len(name))
                name[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            names.add("".join(name))
    candidates = [
        (a, b) for a, b in combinations(sorted(names), 2) if abs(len(a) - len(b)) <= 2
    ]
    return sorted(names), [
        (a, b, d) for a, b in candidates if (d := edit_distance(a, b)) <= 2
    ]


@pytest.mark.parametrize(
    "crowded_above", [1, 4, 10_000], ids=["deletions", "both", "pieces"]
)
def test_each_blocking_strategy_finds_all_similar_pairs(
    spark, names_and_pairs, crowded_above
):
    names, expected_pairs = names_and_pairs
    products_df = create_df(
        spark, [(name,) for name in [*names, *names, None]], "product string"
    )
    assert (
        collect_sorted_rows(similar_names(products_df, crowded_above)) == expected_pairs
    )


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    chain = [(f"n{i}", f"n{i + 1}") for i in range(37)]
    cycles = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("self", "self")]
    assert collect_sorted_rows(
        resolve_aliases(create_shop_df(spark, "name_aliases", chain + cycles))
    ) == sorted(
        [(f"n{i}", "ok", "n37", 37 - i) for i in range(37)]
        + [(name, "loop", None, None) for name, _ in cycles]
    )


def test_connected_components_are_merged_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(6)
    nodes = rng.sample(range(-50, 500), 120)
    chain = nodes[:50]
    star = nodes[50:110]
    ring = nodes[110:]
    edges = [*zip(chain, chain[1:]), *[(max(star), leaf) for leaf in star]]
    edges += [*zip(ring, ring[1:] + ring[:1])] * 2
    rng.shuffle(edges)
    actual = collect_sorted_rows(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    )
    components = (chain, star, ring)
    assert actual == sorted(
        (node, min(c)) for c in components for node in c if node != min(c)
    )
