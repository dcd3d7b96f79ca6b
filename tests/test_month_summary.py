"""Tests that the daily report runs in one pass, keeping only sums, top movers and zero prices."""

from __future__ import annotations

import random
from datetime import date

import pytest

from pricetide import scratch
from pricetide.operators.basket import month_pairs, month_to_date
from pricetide.operators.month_summary import preaggregate_month_facts, month_summaries
from pricetide.operators.movers import mover_lists, top_movers
from pricetide.operators.reports import daily_report
from tests.support import get_executed_plan, prices_of, collect_sorted_rows

DAYS = [
    date(2024, month, day)
    for month, day in [(1, 1), (1, 2), (1, 31), (2, 2), (3, 1), (3, 2)]
]
# A small set of amounts forces many ties. Ratios of the largest are indistinguishable as doubles.
AMOUNTS = [None, 0, -200, 100, 200, 300, 600, 10**11, 10**11 - 1, 10**11 - 2]
N_TASKS = 3


@pytest.fixture
def rows():
    rng = random.Random(3)
    names = [f"{prefix}{i}" for prefix in "aZñ￮🙂" for i in range(60)]
    return [(day, name, rng.choice(AMOUNTS)) for day in DAYS for name in names]


@pytest.fixture
def prices(spark, configure, rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    return prices_of(spark, rows).repartition(N_TASKS)


@pytest.mark.parametrize("size", [0, 4, 150])
def test_summaries_match_separate_queries(prices, size):
    summaries_df = month_summaries(prices, None, size).cache()
    expected_metrics_df = month_to_date(prices)
    assert collect_sorted_rows(
        summaries_df, *expected_metrics_df.columns
    ) == collect_sorted_rows(expected_metrics_df)
    expected_movers_df = mover_lists(top_movers(month_pairs(prices), size), "end_date")
    actual_movers_df = summaries_df.filter("size(risers) + size(fallers) > 0")
    assert collect_sorted_rows(
        actual_movers_df, "as_of", "risers", "fallers"
    ) == collect_sorted_rows(expected_movers_df)
    summaries_df.unpersist()


def test_preaggregation_keeps_only_sums_top_movers_and_zero_prices(
    prices, rows, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    n_zeros = sum(cents == 0 for *_, cents in rows)
    assert preaggregate_month_facts(prices, 4).count() <= n_zeros + N_TASKS * len(
        DAYS
    ) * (1 + 2 * 4)


def test_report_avoids_materialization_and_prunes_unused_unavailable_column(
    spark, prices, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    report_df = daily_report(prices)
    assert get_executed_plan(report_df).count("MapInArrow") == 1
    collect_list_counts = [
        get_executed_plan(df).count("collect_list")
        for df in (report_df, report_df.drop("unavailable"))
    ]
    assert collect_list_counts == [4, 2]
    assert len(report_df.collect()) == 62 and not [*tmp_path.iterdir()]
    assert daily_report(prices_of(spark, [])).isEmpty()
