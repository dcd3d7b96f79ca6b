"""Tests that file counts scale with table size, regardless of the number of tasks or batches."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.jobs import history, housekeeping
from pricetide.sources.layout import ESTIMATED_ROW_BYTES, plan_partitions
from pricetide.sources.snapshots import read_snapshots
from pricetide.sources.warehouse import Warehouse
from tests.support import prices_of, collect_sorted_rows
from tests.tiny_shop import FIRST, SECOND


def generate_observations(spark, n_rows, day_offset_expr):
    """Generate synthetic prices that compress poorly, spread across many partitions."""
    columns = (
        f"DATE '{FIRST}' + int({day_offset_expr})",
        "hex(xxhash64(id))",
        "id / 100",
    )
    df = spark.range(n_rows, numPartitions=32).selectExpr("id", *columns)
    return df.toDF("seq", "price_date", "product", "price")


def get_file_counts(table):
    return [segment.n_files for segment in table.manifest().segments]


@given(st.dictionaries(st.dates(FIRST, FIRST + timedelta(99)), st.integers(1, 500)))
def test_planned_files_are_near_target_size_except_last_in_month(bytes_per_day):
    partitions = plan_partitions(bytes_per_day, 100, "month")
    assert [day for partition in partitions for day in partition.days] == sorted(
        bytes_per_day
    )
    last_days = {day.month: day for day in sorted(bytes_per_day)}.values()
    for days, n_files in partitions:
        file_size = sum(map(bytes_per_day.get, days)) / n_files
        assert days[0].month == days[-1].month and file_size < 150
        assert file_size >= 75 or days[-1] in last_days


def test_parallel_import_writes_one_file_per_small_month(spark, configure, warehouse):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    history.import_history(generate_observations(spark, 9000, "id % 90"), warehouse)
    assert len([*Path(warehouse.history.path).rglob("*.parquet")]) == 3
    assert warehouse.history.days() == [FIRST + timedelta(n) for n in range(90)]


def test_large_day_is_bucketed_and_small_days_share_a_file(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, file_bytes=1000 * ESTIMATED_ROW_BYTES)
    history.import_history(
        generate_observations(spark, 6500, "if(id < 6000, 0, 1 + id % 20)"), warehouse
    )
    assert get_file_counts(warehouse.history) == [6, 1]
    assert len(warehouse.prices([SECOND]).inputFiles()) == 1


def test_insert_rejects_null_price_date(spark, warehouse):
    with pytest.raises(ValueError, match="price_date"):
        warehouse.history.insert_absent(prices_of(spark, [(None, "a", 1)]))


@pytest.mark.parametrize(("period", "target"), [("day", 60_000), ("month", 30_000)])
def test_compaction_reaches_target_size_and_is_idempotent(
    spark, warehouse, period, target
):
    prices_df = generate_observations(spark, 12_000, "id % 30").withColumnRenamed(
        "price", "cents"
    )
    replace(warehouse.history, period=period).insert_absent(prices_df)
    rows_before = collect_sorted_rows(warehouse.history.read())
    [stats] = housekeeping.compact_history(warehouse, target).collect()
    assert (stats.n_rows, stats.files_before) == (12_000, 30 if period == "day" else 1)
    assert 1 < stats.bytes_after / target / 2 <= stats.files_after
    assert stats.files_after <= 1 + 2 * stats.bytes_after / target
    files = [
        Path(file.removeprefix("file:"))
        for file in warehouse.history.read().inputFiles()
    ]
    assert (len(files), sum(file.stat().st_size for file in files)) == stats[-2:]
    assert collect_sorted_rows(warehouse.history.read()) == rows_before

    compacted_manifest = warehouse.history.manifest()
    replace(warehouse.history, file_bytes=target).compact()
    assert warehouse.history.manifest() == compacted_manifest


def test_file_count_stays_bounded_after_many_batches(spark, warehouse):
    for batch_id in range(100):
        batch_df = prices_of(spark, [(FIRST + timedelta(batch_id), "a", batch_id)])
        history.insert_new_prices(batch_df, history.PAGE, warehouse)
    assert len(warehouse.prices([FIRST]).inputFiles()) == 1
    months = [
        min(segment.day_rows).month for segment in warehouse.history.manifest().segments
    ]
    assert max(map(months.count, months)) < warehouse.history.max_small_files
    assert collect_sorted_rows(warehouse.prices(), "cents") == [
        (batch_id,) for batch_id in range(100)
    ]
