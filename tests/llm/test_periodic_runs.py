"""Periodic run detection tests. The repetitive texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.llm import synchronising
from pricetide.llm.periodic_runs import find_periodic_runs
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import get_executed_plan, collect_sorted_rows

# Nested repeats interleaved with arbitrary symbols.
SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=9),
    lambda inner: st.builds(
        lambda a, b, n: (a * n + b)[:700], inner, inner, st.integers(1, 6)
    ),
    max_leaves=8,
)


def brute_force_periodic_runs(words, min_repeats=4, min_words=6):
    """Return `(start, length, period)` for each run by checking every possible period."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(np.r_[True, codes[period:] != codes[:-period], True])
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: r[::2]
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def reference_collapse_runs(words, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def assert_finds_all_runs(sequences):
    symbols = np.array([symbol for seq in sequences for symbol in seq], np.int64)
    actual = synchronising.find_runs(symbols, np.array([*map(len, sequences)]))
    expected = [
        [n, *run]
        for n, seq in enumerate(sequences)
        for run in brute_force_periodic_runs(seq, 4, 0)
    ]
    assert actual.tolist() == expected


@settings(max_examples=300)
@given(st.lists(SEQUENCES, min_size=1, max_size=4))
def test_runs_match_brute_force_on_nested_repeats(sequences):
    assert_finds_all_runs(sequences)


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_runs_require_four_full_repeats_for_every_period(alphabet):
    rng, sequences = random.Random(alphabet), []
    for period in range(1, 140):
        unit = [*(rng.randrange(alphabet) for _ in range(period - 1)), alphabet]
        rotation = rng.randrange(period)
        repeats = (unit[rotation:] + unit[:rotation]) * 4
        sequences += [repeats, repeats[:-1], [99, *repeats, 98]]
    assert_finds_all_runs(sequences)


def test_long_run_has_no_interior_synchronising_positions(monkeypatch):
    select, results = synchronising._synchronising, []
    monkeypatch.setattr(
        synchronising,
        "_synchronising",
        lambda *args: results.append(select(*args)) or results[-1],
    )
    runs = synchronising.find_runs(np.zeros(100_000, np.int64), np.array([100_000]))
    assert runs.tolist() == [[0, 0, 100_000, 1]] and len(results) == 13
    for level, positions in enumerate(results):
        assert all(positions + (8 << level) > 100_000)


@pytest.mark.parametrize("limits", [(4, 6), (5, 12)])
def test_finds_and_collapses_runs_in_edge_case_and_duplicate_rows(spark, limits):
    inner = "a a a a a a b "
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x\n" * 6,
        "X x " * 4,
        f"so {inner * 5}end",
        "é é\t" * 13,
    ]
    rows = [*enumerate(texts), (None, inner), (0, inner * 4), (0, inner * 4)]
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        runs = brute_force_periodic_runs(words, *limits)
        collapsed = reference_collapse_runs(words, runs)
        n_dropped = len(words) - len(split_words(collapsed))
        expected.append((doc_id, len(words), runs, n_dropped, collapsed))
    actual = find_periodic_runs(create_documents_df(spark, rows), *limits)
    assert list(map(tuple, actual.collect())) == expected
    assert "Exchange" not in get_executed_plan(actual)


def test_detects_long_period_in_large_document(spark):
    unit = generate_text(1, 150_001)
    [row] = find_periodic_runs(
        create_documents_df(spark, [(1, f"first {' '.join([unit] * 4)} last")])
    ).collect()
    assert row.runs == [(1, 600_004, 150_001)] and row.collapsed == f"first {unit} last"


def test_empty_input_invalid_utf8_and_invalid_min_repeats(spark):
    assert find_periodic_runs(create_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        find_periodic_runs(create_documents_df(spark, [(1, None)]))
    ) == [(1, 0, [], 0, "")]
    malformed_df = create_documents_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"\xff " * 6).cast("string")
    )
    assert collect_sorted_rows(find_periodic_runs(malformed_df), "collapsed") == [
        ("�",)
    ]
    with pytest.raises(ValueError, match="fewer than 4"):
        find_periodic_runs(malformed_df, min_repeats=3)
