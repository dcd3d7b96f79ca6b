"""Tests that small micro-batches read, shuffle and write only a small amount of data."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricetide.operators.arrivals import current_prices, price_alerts
from pricetide.scratch import materialize
from pricetide.sources.shop import SCHEMAS, ShopData
from pricetide.streaming import prices, scraper
from pricetide.streaming.bases import BaselinePrices
from tests.support import (
    get_executed_plan,
    prices_of,
    collect_sorted_rows,
    create_shop_df,
    write_table,
)
from tests.tiny_shop import FIRST, NOW, SECOND


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends a file to an input table and runs a stream to completion."""

    def run(start_stream, table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        write_table(table_dir / f"{rows[0][0]}.parquet", rows, SCHEMAS[table])
        start_stream(
            ShopData(spark, tmp_path).stream(table), warehouse
        ).awaitTermination()

    return run


def test_single_price_update_writes_one_row(deliver, warehouse):
    log_dir = Path(warehouse.current_prices.log.path)
    initial_rows = [(n, FIRST, f"p{n}", 1.0, NOW) for n in range(5000)]
    deliver(prices.track_current_prices, "incoming_prices", initial_rows)
    before = set(log_dir.rglob("*.parquet"))
    deliver(
        prices.track_current_prices, "incoming_prices", [(5000, SECOND, "p7", 2.0, NOW)]
    )
    after = set(log_dir.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 1
    )
    assert collect_sorted_rows(
        warehouse.current_prices.read().groupBy("price").count()
    ) == [(1, 4999), (2, 1)]


def test_many_small_writes_are_compacted(spark, warehouse):
    table = replace(warehouse.current_prices, writes_before_compaction=2)
    row_counts = []
    for row in [(1, SECOND, "a", 5.0), (2, SECOND, "a", 0.0), (3, FIRST, "a", 7.0)]:
        table.add(
            current_prices(create_shop_df(spark, "incoming_prices", [(*row, NOW)]))
        )
        row_counts.append(table.log.read().count())
    assert row_counts == [1, 2, 1]
    assert collect_sorted_rows(table.read(), "last_date", "available", "price") == [
        (SECOND, False, 5)
    ]


@pytest.mark.parametrize("table", ["capture_hours", "fetch_slots"])
def test_new_capture_recomputes_only_affected_period_and_table(
    deliver, warehouse, monkeypatch, table
):
    def make_capture(seq, hour):
        return seq, FIRST, "u", "", datetime(2024, 1, 1, hour)

    aggregate = getattr(scraper, table)
    input_counts = []
    monkeypatch.setattr(
        scraper, table, lambda df: input_counts.append(df.count()) or aggregate(df)
    )
    start_stream = getattr(scraper, f"track_{table}")
    deliver(
        start_stream, "product_pages", [make_capture(hour, hour) for hour in range(24)]
    )
    deliver(start_stream, "product_pages", [make_capture(24, 5)])
    assert input_counts == [24, 2]
    assert collect_sorted_rows(getattr(warehouse, table).read(), "n_captures") == [
        (1,)
    ] * 23 + [(2,)]
    output_dirs = {path.name for path in Path(warehouse.root).iterdir()}
    assert output_dirs == {table, "capture_logs", "checkpoints"}


def test_alerts_semi_join_history_with_batch_before_shuffle(spark):
    columns = (
        "DATE '2024-01-01' AS price_date",
        "concat('p', id) AS product",
        "100L AS cents",
    )
    history_df = materialize(spark.range(5000).selectExpr(*columns))
    batch_df = create_shop_df(spark, "incoming_prices", [(1, SECOND, "p7", 2.0, NOW)])
    alerts_df = price_alerts(batch_df, history_df)
    plan_above_scan, _ = get_executed_plan(alerts_df).split("FileScan")
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]
    assert collect_sorted_rows(alerts_df, "change_pct") == [(100,)]


def test_alert_batch_reads_older_partitions_only_for_months_with_late_rows(spark):
    history_rows = [
        (f"2024-{month:02}-10", "often", 100 * month) for month in range(1, 7)
    ]
    history_rows += [("2024-01-31", "seldom", 100), ("2024-03-05", "seldom", 0)]
    baselines = BaselinePrices(
        prices_of(spark, [*history_rows, ("2024-06-01", "seldom", 900)])
    )

    def get_months_and_baselines(*arrivals):
        rows = [(seq, *arrival, 50.0, NOW) for seq, arrival in enumerate(arrivals)]
        batch_df = create_shop_df(spark, "incoming_prices", rows)
        baseline_df = baselines.needed_by(batch_df)
        older_files = set(baseline_df.inputFiles()) - set(baselines.latest.inputFiles())
        alerts = collect_sorted_rows(
            price_alerts(batch_df, baseline_df), "seq", "base_price"
        )
        return sorted(Path(file).parent.name[-5:-3] for file in older_files), [
            price for _, price in alerts
        ]

    assert baselines.latest.count() == 2
    assert get_months_and_baselines(
        ("2024-06-11", "often"), ("2024-06-02", "seldom")
    ) == ([], [6, 9])
    assert get_months_and_baselines(
        ("2024-04-10", "often"), ("2024-04-01", "seldom")
    ) == (["04"], [3, 1])
    assert get_months_and_baselines(
        ("2024-06-01", "seldom"), ("2024-02-01", "new")
    ) == (["06"], [1])
