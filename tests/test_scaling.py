"""Scalability tests for salting, distributed ranking, pruning and partial aggregation."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetide import scratch
from pricetide.operators.skew import (
    join_lookup,
    rank_within,
    salted_join,
    with_group_aggregates,
)
from pricetide.operators.components import connected_components
from pricetide.plans import baskets, pages, reporting
from pricetide.session import DEFAULTS, apply_defaults
from pricetide.sources.keyed_table import KeyedTable
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse
from tests.support import data_dir, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark, configure):
    """Return skewed rows (half with key 0, some with null keys) and force shuffle joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(60).selectExpr("id AS key", "concat('label ', id) AS label")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, labels, how):
    salted_df = salted_join(skewed, labels, "key", "id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(labels, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(skewed, labels):
    assert max_partition_fraction(skewed.join(labels, "key")) > 0.5
    assert max_partition_fraction(salted_join(skewed, labels, "key", "id")) < 0.3


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(skewed, labels, limit, broadcast):
    joined_df = join_lookup(skewed, labels, "key", "id", limit_bytes=limit)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(labels, "key", "left")
    )


def test_group_aggregates_match_window_aggregates(skewed):
    expected_total = F.when(
        F.isnotnull("key"), F.sum("id").over(Window.partitionBy("key"))
    )
    actual_df = with_group_aggregates(skewed, "key", "id", F.sum("id").alias("total"))
    assert collect_sorted_rows(actual_df, "id", "total") == collect_sorted_rows(
        skewed.select("id", expected_total)
    )


def test_distributed_ranking_matches_window_ranking(skewed):
    non_null_df = skewed.dropna()
    window = Window.partitionBy("key")
    expected_df = non_null_df.select(
        "id",
        F.row_number().over(window.orderBy(F.desc("id"))),
        F.count("*").over(window),
    )
    ranked_df = rank_within(non_null_df, ["key"], [F.desc("id")])
    assert collect_sorted_rows(
        ranked_df, "id", "position", "group_size"
    ) == collect_sorted_rows(expected_df)


def test_failed_task_attempts_leave_no_partial_output(skewed, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    table = KeyedTable(
        skewed.sparkSession, str(tmp_path / "t"), "id bigint, key bigint", ["id"]
    )
    table.insert_absent(flaky_df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(scratch.materialize(flaky_df))
        == collect_sorted_rows(skewed)
    )


def test_period_queries_push_down_date_filters_and_apply_top_n_before_shuffle(spark):
    plan = get_executed_plan(baskets.period_movers(spark, data_dir("sf0.001")))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "precio" in line
    ]
    assert scans and all("In(fecha" in scan for scan in scans)
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        reporting.weekly_report,
        baskets.compare_weeks,
        baskets.constant_basket_weeks,
        baskets.change_contributions,
    ],
)
def test_weekly_and_monthly_queries_scan_only_period_boundaries(
    spark, configure, query
):
    configure("spark.sql.maxMetadataStringLength", "400")
    plan = get_executed_plan(query(spark, data_dir("sf0.001")))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "precio" in line
    ]
    assert scans and all("In(fecha" in scan for scan in scans)


def test_large_single_day_write_is_parallelized_without_aqe(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(spark, tmp_path, file_bytes=8000)
    df = spark.range(4000).selectExpr(
        "DATE '2024-01-01' AS price_date", "id AS product"
    )
    warehouse.history.insert_absent(df)
    rows_per_file_df = warehouse.history.read().groupBy(F.input_file_name()).count()
    assert max(n_rows for _, n_rows in rows_per_file_df.collect()) < 1000


def test_html_is_read_once_and_never_shuffled(spark):
    plan_lines = get_executed_plan(
        pages.scrape_health(spark, data_dir("sf0.001"))
    ).splitlines()
    [parser_index] = [i for i, line in enumerate(plan_lines) if "MapInArrow" in line]
    [scan_index] = [
        i for i, line in enumerate(plan_lines) if "FileScan" in line and "html" in line
    ]
    assert not any("Exchange" in line for line in plan_lines[parser_index:scan_index])


def test_intermediate_results_are_written_to_shared_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.shared_folder(spark).removeprefix("file:") in f for f in files
    )


def test_connected_components_deletes_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    edges_df = spark.range(300).selectExpr("id", "id + 1 AS next").repartition(8)
    roots_df = connected_components(edges_df)
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [(0, 300)]
    assert [*tmp_path.iterdir()] == [
        tmp_path / Path(roots_df.inputFiles()[0]).parents[1].name
    ]


def test_scratch_cleanup_deletes_only_its_own_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    input_df = scratch.materialize(spark.range(3))
    result_df = scratch.settle(
        lambda: scratch.settle(lambda: scratch.materialize(input_df)).limit(2)
    )
    assert (input_df.count(), result_df.count(), len([*tmp_path.iterdir()])) == (
        3,
        2,
        2,
    )


def test_read_and_materialize_do_not_modify_session_config(spark):
    session = spark.newSession()
    config_before = session.conf.getAll, spark.sparkContext.getCheckpointDir()
    scratch.materialize(ShopData(session, data_dir("sf0.001")).table("sent_ledger"))
    assert (session.conf.getAll, spark.sparkContext.getCheckpointDir()) == config_before


def test_defaults_do_not_override_explicit_config(spark, configure):
    key = "spark.sql.files.openCostInBytes"
    assert spark.conf.get(key) == DEFAULTS[key]
    configure(key, "123")
    assert apply_defaults(spark).conf.get(key) == "123"
