"""Tests that streams match their reference SQL across micro-batches, restarts and replays."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricetide.jobs import history
from pricetide.operators.captures import retry_bursts
from pricetide.plans.trial import read_prices_by_source
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse
from pricetide.streaming import loading, prices, runner, scraper
from tests.support import assert_tables_equal, data_dir, connect_duckdb

# Stream name -> (input table, whether rows may arrive out of order, start function).
STREAMS = {
    "pages": (
        "product_pages",
        False,
        lambda stream, wh, shop: loading.ingest_pages(stream, shop.tracked(), wh),
    ),
    "prices": (
        "incoming_prices",
        False,
        lambda stream, wh, _: loading.append_prices(stream, wh),
    ),
    "current": (
        "incoming_prices",
        True,
        lambda stream, wh, _: prices.track_current_prices(stream, wh),
    ),
    "figures": (
        "price_history",
        True,
        lambda stream, wh, _: prices.track_month_to_date(stream, wh),
    ),
    "alerts": (
        "incoming_prices",
        True,
        lambda stream, wh, shop: prices.raise_alerts(stream, shop.prices(), wh),
    ),
    "hours": (
        "product_pages",
        True,
        lambda stream, wh, _: scraper.track_capture_hours(stream, wh),
    ),
    "slots": (
        "product_pages",
        True,
        lambda stream, wh, _: scraper.track_fetch_slots(stream, wh),
    ),
}

# SQL query name -> (stream expected to match it, function that reads the stream's output).
RESULTS = {
    "ingest_stream": (
        "pages",
        lambda wh: read_prices_by_source(history.PAGE, wh, "status", "seq"),
    ),
    "stream_append_prices": (
        "prices",
        lambda wh: read_prices_by_source(history.INCOMING, wh, "seq"),
    ),
    "stream_current_prices": ("current", lambda wh: wh.current_prices.read()),
    "stream_month_to_date": ("figures", lambda wh: wh.live_figures.read()),
    "stream_price_alerts": ("alerts", lambda wh: wh.alerts.read()),
    "stream_capture_hours": ("hours", lambda wh: wh.capture_hours.read()),
    "stream_retry_bursts": ("slots", lambda wh: retry_bursts(wh.fetch_slots.read())),
}


def build_overlapping_batches(table: pa.Table, out_of_order: bool) -> list[pa.Table]:
    """Split the table into two batches, with some rows of the first duplicated in the second."""
    table = table.sort_by(table.column_names[0])
    indices = list(range(table.num_rows))
    split_index = len(indices) * 4 // 5
    first_indices, second_indices = (
        (indices[1::2], indices[::2])
        if out_of_order
        else (indices[:split_index], indices[split_index:])
    )
    return [table.take(first_indices), table.take(second_indices + first_indices[::3])]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run each stream on two batches, with a crash and a replay in between.

    Return a mapping from stream name to a future holding its warehouse.
    """
    sample_shop = ShopData(spark, data_dir("sf0.001"))
    batch_counts = {}

    def start_and_crash_once(stream, process_batch, warehouse, *args, **kwargs):
        def process_then_crash(batch_df):
            process_batch(batch_df)
            batch_counts[warehouse.root] = batch_counts.get(warehouse.root, 0) + 1
            if batch_counts[warehouse.root] == 1:
                raise OSError("stopped before the batch was committed")

        return runner.start(stream, process_then_crash, warehouse, *args, **kwargs)

    def run_stream(
        base_dir: Path, table_name: str, out_of_order: bool, start_query
    ) -> Warehouse:
        warehouse = Warehouse(spark, base_dir / "warehouse")
        input_dir = base_dir / f"{table_name}.parquet"
        input_dir.mkdir()
        if not out_of_order:
            history.import_history(sample_shop.table("price_history"), warehouse)

        def process_available_files() -> None:
            stream = ShopData(spark, base_dir).stream(table_name, files_per_batch=1)
            start_query(stream, warehouse, sample_shop).awaitTermination()

        first_batch, second_batch = build_overlapping_batches(
            pq.read_table(f"{sample_shop.folder}/{table_name}.parquet"), out_of_order
        )
        pq.write_table(first_batch, input_dir / "first.parquet")
        with pytest.raises(StreamingQueryException, match="stopped before"):
            process_available_files()
        pq.write_table(second_batch, input_dir / "second.parquet")
        process_available_files()
        process_available_files()
        assert batch_counts[warehouse.root] == 3
        return warehouse

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        for module in (loading, prices, scraper):
            patch.setattr(module, "start", start_and_crash_once)
        return {
            name: pool.submit(run_stream, tmp_path_factory.mktemp(name), *stream_spec)
            for name, stream_spec in STREAMS.items()
        }


def test_invalid_prices_are_quarantined_exactly_once(finished):
    expected = connect_duckdb(data_dir("sf0.001")).sql(
        "SELECT DISTINCT seq FROM incoming_prices WHERE precio IS NULL OR isnan(precio)"
    )
    quarantined_df = finished["prices"].result().rejected_prices.read().select("seq")
    assert_tables_equal(quarantined_df.toArrow(), expected.to_arrow_table())
