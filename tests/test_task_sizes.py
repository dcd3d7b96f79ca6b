"""Tests that partition counts scale with input size to limit per-task sort and aggregation work."""

from __future__ import annotations

import re
from datetime import timedelta

import numpy as np
import pytest

from pricetide.models import clusters
from pricetide.operators import basket, dashboard, indexes, series, skew
from pricetide.sources.filesystem import input_bytes
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    prices_of,
    collect_sorted_rows,
    create_shop_df,
)
from tests.tiny_shop import FIRST

N_TASKS = 20


@pytest.fixture
def prices(spark):
    """Return synthetic daily prices for two products over 70 days."""
    return prices_of(
        spark, [(FIRST + timedelta(n // 2), "ab"[n % 2], n) for n in range(140)]
    )


@pytest.fixture
def large(spark, prices, tmp_path, monkeypatch):
    """Return `prices` read from Parquet, with the task size lowered to require `N_TASKS` tasks."""
    prices.coalesce(1).write.parquet(str(tmp_path / "prices"))
    stored_df = spark.read.parquet(str(tmp_path / "prices"))
    monkeypatch.setattr(skew, "TASK_INPUT_BYTES", input_bytes(stored_df) // N_TASKS)
    return stored_df


def assert_same_rows_from_more_tasks(operator, prices, large):
    assert operator(large).rdd.getNumPartitions() == N_TASKS
    assert (
        collect_sorted_rows(operator(large))
        == collect_sorted_rows(operator(prices))
        != []
    )


def test_month_pairs_partitions_scale_with_input_size(prices, large, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows_from_more_tasks(basket.month_pairs, prices, large)


def test_series_are_joined_to_requests_as_one_row_per_product(
    spark, prices, monkeypatch
):
    series_row_counts = []

    def spy_salted_join(left_df, right_df, *args, **kwargs):
        series_row_counts.append(right_df.count())
        return skew.salted_join(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(dashboard, "salted_join", spy_salted_join)
    last_date = FIRST + timedelta(69)
    request_rows = [
        (1, ["a", "a", "c", None], None, FIRST),
        (2, ["b"], last_date, None),
        (3, [], None, None),
    ]
    null_prices_df = prices_of(
        spark, [(last_date + timedelta(1), "b", None), (FIRST, "c", None)]
    )
    requests_df = create_shop_df(spark, "dashboard_requests", request_rows)
    result_df = dashboard.requested_series(prices.union(null_prices_df), requests_df)
    assert collect_sorted_rows(result_df) == [
        (1, "a", FIRST, 0),
        (2, "b", last_date, 1.39),
    ]
    assert series_row_counts == [3]


def test_forward_fill_partitions_scale_with_input_size(prices, large):
    assert_same_rows_from_more_tasks(series.carry_forward, prices, large)


@pytest.mark.parametrize(
    ("n_shares", "n_tasks"), [(150, 150), (500, 200), (4000, 1000)]
)
def test_shuffle_partitions_are_capped_while_tasks_stay_small(
    prices, monkeypatch, n_shares, n_tasks
):
    monkeypatch.setattr(skew, "input_bytes", lambda _: n_shares * skew.TASK_INPUT_BYTES)
    assert f", {n_tasks}), REPARTITION" in get_executed_plan(
        skew.repartition_for_grouping(prices, "product")
    )


def test_price_summary_partitions_scale_with_input_size(prices, large):
    assert_same_rows_from_more_tasks(dashboard.price_summaries, prices, large)


def test_fixed_effects_index_partitions_scale_with_input_size(prices, large):
    plan = get_executed_plan(indexes._normal_equations(large, np.arange(0)))
    assert re.search(rf"hashpartitioning\(product#\d+, {N_TASKS}\)", plan)
    assert_tables_equal(
        *(indexes.fixed_effects_index(df).toArrow() for df in (large, prices))
    )


def test_moving_average_partitions_scale_with_input_size(prices, large):
    assert_same_rows_from_more_tasks(series.moving_averages, prices, large)


def test_median_partitions_scale_with_input_size(prices, large, monkeypatch):
    partition_counts = []
    original_materialize = clusters.materialize

    def spy_materialize(medians_df):
        partition_counts.append(medians_df.rdd.getNumPartitions())
        return original_materialize(medians_df)

    expected = collect_sorted_rows(
        clusters.build_price_trajectories(prices), "product", "growth"
    )
    monkeypatch.setattr(clusters, "materialize", spy_materialize)
    assert (
        collect_sorted_rows(
            clusters.build_price_trajectories(large), "product", "growth"
        )
        == expected
        != []
    )
    assert partition_counts == [N_TASKS]
