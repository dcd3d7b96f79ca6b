"""Tests for shuffle volume and the amount of data held by each task and by the driver."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pricetide.jobs import curation
from pricetide.operators import observations, skew
from pricetide.operators.similar_names import similar_names
from pricetide.plans import loading, products, streams, upkeep
from pricetide.sources.snapshots import read_snapshots, write_snapshot
from tests.support import (
    create_df,
    get_executed_plan,
    prices_of,
    collect_sorted_rows,
    create_shop_df,
)
from tests.tiny_shop import FIRST


@pytest.fixture
def written(monkeypatch):
    """Record the output path and physical plan of each Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, *args):
        writes.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return writes


@pytest.fixture
def raw(spark):
    """Return synthetic observations for two products over 70 days, two per product per day."""
    rows = [(n, FIRST + timedelta(n // 4), "ab"[n % 2], float(n)) for n in range(280)]
    return create_shop_df(spark, "price_history", rows)


def test_name_blocking_keys_are_never_broadcast(spark, written):
    names_df = create_df(spark, [(f"aaab_{n}",) for n in range(5)], "product string")
    pairs_df = similar_names(names_df, crowded_above=2)
    assert len(pairs_df.collect()) == 10
    assert not any(
        "Broadcast" in plan
        for plan in [get_executed_plan(pairs_df), *dict(written).values()]
    )


def test_grouping_partitions_scale_with_input_size(spark, raw, tmp_path, monkeypatch):
    input_dir = tmp_path / "100% año"
    raw.coalesce(1).write.parquet(str(input_dir))
    [file_size] = (file.stat().st_size for file in input_dir.glob("*.parquet"))
    monkeypatch.setattr(skew, "TASK_INPUT_BYTES", file_size // 20)
    assert (
        skew.repartition_for_grouping(
            spark.read.parquet(str(input_dir)), "seq"
        ).rdd.getNumPartitions()
        == 20
    )


@pytest.mark.parametrize(
    "query",
    [
        loading.load_and_refresh,
        upkeep.late_rows_restatement,
        streams.stream_month_to_date,
        loading.refreshed_dashboard,
        loading.ingest_day,
        loading.first_price,
        loading.ingest_backfill,
    ],
)
def test_full_history_write_uses_one_shuffle_and_one_sort(spark, shop, written, query):
    query(spark, shop.folder)
    plan = next(
        plan for path, plan in written if re.search("/(history|observation_log)/", path)
    )
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "HashAggregate")
    ] == [1, 1, 0]


def test_stored_history_is_shuffled_before_counting_keys(spark, shop):
    plan_above_scan = get_executed_plan(
        streams.concurrent_loads(spark, shop.folder)
    ).partition("FileScan")[0]
    assert (
        plan_above_scan.count("Exchange") == 1
        and "Aggregate" not in plan_above_scan.partition("Exchange")[2]
    )


def test_compaction_merges_small_files_without_shuffle_or_sort(raw, warehouse, written):
    prices_df = observations.day_prices(raw)
    replace(warehouse.history, period="day").insert_absent(prices_df)
    written.clear()
    warehouse.history.compact()
    assert written and not any(re.search("Exchange|Sort", plan) for _, plan in written)
    assert len(warehouse.prices().inputFiles()) == 3
    assert collect_sorted_rows(warehouse.prices()) == collect_sorted_rows(prices_df)


@pytest.mark.parametrize(
    "query",
    [
        loading.distinct_history,
        products.impute_missing_prices,
        products.carry_forward_prices,
        products.dashboard_rollup,
        products.moving_average,
        products.price_path_clusters,
    ],
)
def test_raw_history_scans_avoid_map_side_aggregation(spark, shop, written, query):
    plans = [get_executed_plan(query(spark, shop.folder)), *dict(written).values()]
    scan_stages = [
        stage for plan in plans for stage in plan.split("Exchange") if "precio" in stage
    ]
    assert scan_stages and not any(
        "Aggregate" in stage.partition("FileScan")[0] for stage in scan_stages
    )


def test_daily_prices_are_aggregated_only_after_shuffle(shop):
    aggregate_stage, scan_stage = get_executed_plan(shop.prices()).split("Exchange")
    assert "Aggregate" in aggregate_stage and "Aggregate" not in scan_stage


def test_merge_sources_keeps_each_product_in_one_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    prices_df = prices_of(
        spark, [(FIRST + timedelta(n), "a", n + 1) for n in range(40)]
    )
    merged_df = curation.merge_sources(prices_df, prices_df, prices_df, prices_df)
    assert max(map(len, merged_df.rdd.glom().collect())) == 40
