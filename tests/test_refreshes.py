"""Tests that refreshes and snapshots are incremental and match a full recompute."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import UTC, date, datetime

import duckdb
import pytest

from pricetide.jobs import analytics, history, series
from pricetide.operators.basket import month_to_date
from pricetide.operators.dashboard import requested_series
from pricetide.operators.indexes import chained_index
from pricetide.operators.weeks import weekly_report
from pricetide.sources import keyed_table, snapshots
from pricetide.sources.provenance import changed_days
from tests.support import (
    assert_tables_equal,
    day,
    prices_of,
    collect_sorted_rows,
    create_shop_df,
)

MONTHS = [date(2024, month, 1) for month in (1, 2, 3)]


@pytest.fixture
def load(spark, warehouse):
    return lambda *rows: history.insert_new_prices(
        prices_of(spark, list(rows)), history.PAGE, warehouse
    )


@pytest.fixture
def requests(spark):
    return create_shop_df(spark, "dashboard_requests", [(1, ["a", "b"], None, None)])


def count_scanned_rows(df):
    """Run the query and return the Parquet scan's output row count after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_single_day_load_reads_and_rewrites_only_affected_month(
    warehouse, load, requests, monkeypatch
):
    load(
        *(
            (month_start.replace(day=n), "a", 100 + n)
            for month_start in MONTHS
            for n in (1, 5, 20)
        )
    )
    analytics.refresh_analytics(requests, warehouse)
    tables = (warehouse.price_series, warehouse.dashboard_series)
    segments_before = [set(table.manifest().segments) for table in tables]
    load(("2024-02-11", "a", 500))

    original_read = keyed_table.KeyedTable._read
    months_read = set()

    def spy_read(table, segments):
        if table in (warehouse.history, *tables):
            months_read.update(min(segment.day_rows).month for segment in segments)
        return original_read(table, segments)

    monkeypatch.setattr(keyed_table.KeyedTable, "_read", spy_read)
    refreshed_df = analytics.refresh_analytics(requests, warehouse).filter(
        "as_of = DATE '2024-02-11'"
    )
    assert collect_sorted_rows(refreshed_df, "n_stored", "dashboard_total") == [
        (1, 5)
    ] and months_read == {2}
    for table, old_segments in zip(tables, segments_before):
        [new_segment] = set(table.manifest().segments) - old_segments
        assert min(new_segment.day_rows) == MONTHS[1]


def test_refresh_matches_full_recompute_with_late_repaired_and_missing_prices(
    spark, warehouse, load, requests
):
    mondays_and_sundays = [
        day(f"2024-{d}") for d in ("01-22", "01-28", "01-29", "03-04", "03-10")
    ]
    load(
        *(
            (d, name, 100 + d.day * ord(name))
            for d in mondays_and_sundays
            for name in "ab"
        )
    )
    analytics.refresh_analytics(requests, warehouse)
    load(("2024-02-04", "a", 7), ("2024-03-01", "b", 9), ("2023-12-31", "a", 0))
    updates = [
        ("2024-01-28", "a", None),
        ("2024-01-28", "b", 0),
        ("2024-03-10", "a", 1),
    ]
    warehouse.history.upsert(prices_of(spark, updates))
    analytics.refresh_analytics(requests, warehouse)

    prices_df = warehouse.prices()
    for stored_df, recomputed_df in [
        (
            spark.read.parquet(warehouse.path("derived", "chained_index")),
            chained_index(prices_df),
        ),
        (
            spark.read.parquet(warehouse.path("derived", "weekly_figures")),
            weekly_report(prices_df),
        ),
        (warehouse.daily_figures.read(), month_to_date(prices_df)),
        (warehouse.dashboard_series.read(), requested_series(prices_df, requests)),
    ]:
        assert_tables_equal(recomputed_df.toArrow(), stored_df.toArrow())


def test_changed_requests_trigger_full_dashboard_refresh(
    spark, warehouse, load, requests
):
    load(*((month_start, name, 100) for month_start in MONTHS for name in "ac"))
    series.refresh_dashboard(requests, warehouse)
    new_requests_df = create_shop_df(
        spark, "dashboard_requests", [(2, ["c"], MONTHS[1], None)]
    )
    series.refresh_dashboard(new_requests_df, warehouse)
    assert collect_sorted_rows(warehouse.dashboard_series.read()) == [
        (2, "c", d, 1) for d in MONTHS[1:]
    ]
    assert collect_sorted_rows(warehouse.dashboard_days.read()) == [
        (d, 1, 1) for d in MONTHS[1:]
    ]


def test_failed_refresh_with_new_config_invalidates_previous_state(warehouse, load):
    def run_refresh(config_version, should_fail=False):
        with changed_days(
            warehouse.history, warehouse.path("output"), config_version
        ) as stale_days:
            if should_fail:
                raise OSError("stopped")
            return stale_days

    load((MONTHS[0], "a", 1))
    assert [run_refresh("old"), run_refresh("old")] == [MONTHS[:1], []]
    with pytest.raises(OSError, match="stopped"):
        run_refresh("new", should_fail=True)
    assert run_refresh("old") == MONTHS[:1]


def test_single_product_read_skips_most_row_groups(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_table, "_CLUSTERED_GROUP_ROWS", 1000)
    warehouse.price_series = replace(warehouse.price_series, file_bytes=100_000)
    columns = (
        f"DATE '{MONTHS[0]}' + int(id % 60) AS price_date",
        "id div 60 AS product",
    )
    warehouse.history.insert_absent(
        spark.range(60_000).selectExpr(*columns, "id AS cents")
    )
    series.refresh_series(warehouse)

    product_df = series.read_product_series(warehouse, ["500"], None, None)
    assert collect_sorted_rows(product_df, "price") == [
        (cents / 100,) for cents in range(30_000, 30_060)
    ]
    # Min/max statistics alone would leave one row group to scan in each of the ten files.
    assert len(product_df.inputFiles()) == 10 and count_scanned_rows(product_df) <= 4000
    file_glob = f"{warehouse.price_series.path}/*/*/*.parquet"
    column_chunks = duckdb.sql(
        f"FROM parquet_metadata('{file_glob}') WHERE path_in_schema = 'product'"
    ).df()
    assert (
        len(column_chunks) >= 60
        and column_chunks.bloom_filter_length.between(1, 10_000).all()
    )
    assert (
        len(
            series.read_product_series(warehouse, ["500"], MONTHS[1], None).inputFiles()
        )
        == 5
    )


def test_snapshots_reuse_files_for_unchanged_months(spark, tmp_path):
    path, expected_by_label = str(tmp_path), {}

    def snapshot_and_list_written_months(rows, run_date):
        files_before = set(tmp_path.rglob("*.parquet"))
        raw_df = create_shop_df(spark, "price_history", rows)
        expected_by_label[snapshots.write_snapshot(raw_df, day(run_date), path)] = (
            collect_sorted_rows(raw_df)
        )
        return sorted(
            file.parent.name[-5:-3]
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )

    january, february, march = [
        (n, month_start, "a", 1.0) for n, month_start in enumerate(MONTHS)
    ]
    rows = [january, february, march]
    assert snapshot_and_list_written_months(rows, "2024-03-02") == ["01", "02", "03"]
    assert snapshot_and_list_written_months(rows[::-1], "2024-03-03") == []
    assert snapshot_and_list_written_months(
        [*rows, (3, "2024-03-03", "a", None)], "2024-03-04"
    ) == ["03"]
    assert snapshot_and_list_written_months(
        [*rows, january, january], "2024-03-05"
    ) == ["01"]
    assert snapshot_and_list_written_months(
        [(*february[:3], None), march], "2024-03-06"
    ) == ["02"]
    assert snapshot_and_list_written_months([], "2024-03-07") == []

    deleted_label = day("2024-03-03")
    shutil.rmtree(tmp_path / "labels" / str(deleted_label))
    [obsolete_dir] = snapshots.find_obsolete_months(spark, path, datetime.now(UTC))
    shutil.rmtree(obsolete_dir)
    for label, expected in (expected_by_label | {deleted_label: []}).items():
        assert (
            collect_sorted_rows(snapshots.read_snapshot(spark, path, label)) == expected
        )
