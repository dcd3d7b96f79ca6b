"""Tests that jobs are idempotent and can resume after a failure.

The malformed lines and dates in these tests are synthetic.
"""

from __future__ import annotations

import shutil

import pytest

from pricetide.jobs import daily, figures, files, history, outbox
from pricetide.sources.keyed_table import KeyedTable
from pricetide.sources.snapshots import read_snapshots
from pricetide.sources.warehouse import Warehouse
from tests.support import create_df, prices_of, collect_sorted_rows, create_shop_df
from tests.tiny_shop import FIRST, SECOND, THIRD


def inject_failure(monkeypatch, target, attr_name):
    def raise_error(*args, **kwargs):
        raise OSError("stopped")

    monkeypatch.setattr(target, attr_name, raise_error)


def test_refresh_restates_metrics_and_adds_new_days(spark, warehouse):
    def insert_and_refresh(*rows):
        history.insert_new_prices(prices_of(spark, list(rows)), history.PAGE, warehouse)
        return collect_sorted_rows(
            figures.refresh_metrics(warehouse), "as_of", "old_status", "new_change_pct"
        )

    assert insert_and_refresh((SECOND, "a", 110)) == []
    assert insert_and_refresh((FIRST, "a", 100), (THIRD, "a", 120)) == [
        (SECOND, "missing_day", 10)
    ]
    assert collect_sorted_rows(warehouse.daily_figures.read(), "change_pct") == [
        (0,),
        (10,),
        (20,),
    ]


def test_load_and_repair_are_idempotent(shop, warehouse):
    incoming_df = shop.table("incoming_prices")
    history.import_history(shop.table("price_history"), warehouse)
    for _ in range(2):
        history.load_prices(incoming_df, warehouse)
        history.repair_prices(incoming_df, warehouse)
    stored_rows = collect_sorted_rows(
        warehouse.history.read(),
        "price_date",
        "product",
        "cents",
        "source",
        "replaced_cents",
    )
    assert stored_rows == [
        (FIRST, "arroz", 10_000, "import", None),
        (FIRST, "yerba", 900, "repair", 0),
        (SECOND, "arroz", 15_000, "incoming", None),
    ]
    assert collect_sorted_rows(warehouse.rejected_prices.read(), "seq") == [(5,), (6,)]


def test_snapshot_restores_imported_loaded_and_repaired_prices(
    spark, shop, warehouse, tmp_path
):
    history.import_history(shop.table("price_history"), warehouse)
    history.load_prices(shop.table("incoming_prices"), warehouse, SECOND)
    history.repair_prices(shop.table("incoming_prices"), warehouse)
    label = daily.create_snapshot(shop.table("price_history"), warehouse, THIRD)

    new_warehouse = Warehouse(spark, tmp_path / "emptied")
    shutil.copytree(
        warehouse.path(daily.SNAPSHOTS), new_warehouse.path(daily.SNAPSHOTS)
    )
    with pytest.raises(FileNotFoundError):
        daily.restore_from_snapshot(new_warehouse, THIRD)
    daily.restore_from_snapshot(new_warehouse, label)
    assert collect_sorted_rows(new_warehouse.prices()) == collect_sorted_rows(
        warehouse.prices()
    )


def test_load_filters_by_run_date_and_creates_table(shop, warehouse):
    history.load_prices(shop.table("incoming_prices"), warehouse, SECOND)
    assert collect_sorted_rows(warehouse.prices()) == [(SECOND, "arroz", 15_000)]


def test_batches_are_staged_or_quarantined_as_a_unit(shop, warehouse):
    history.stage_batches(shop.table("incoming_prices"), warehouse)
    assert collect_sorted_rows(warehouse.accepted_prices.read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (
        collect_sorted_rows(warehouse.rejected_prices.read(), "reason")
        == [("incomplete_batch",)] * 2
    )


def test_catalog_merge_is_idempotent(command, shop, warehouse, tmp_path):
    edition_path = tmp_path / "edition.csv"
    edition_path.write_bytes(
        "Arroz;-;arroz;kilo;1.0\r\nYerba;;yerba;kilo;1\r\nTé;-;t;unidad;2\r\nx;y\r\n".encode()
    )
    for _ in range(2):
        command("merge-catalog", "--path", str(edition_path))
        assert collect_sorted_rows(
            warehouse.catalog.read(), "name", "quantity_raw", "action"
        ) == [
            ("Arroz", "-", "unchanged"),
            ("Sal", "-", "retired"),
            ("Té", "-", "inserted"),
            ("Yerba", None, "updated"),
        ]
    assert collect_sorted_rows(warehouse.rejected_lines.read().drop("file_name")) == [
        (4, "x;y", "bad_fields")
    ]
    tracked_df = files.current_products(shop, warehouse)
    assert collect_sorted_rows(tracked_df, "product") == [
        ("arroz",),
        ("té",),
        ("yerba",),
    ]


def test_catalog_merge_reinserts_retired_product(spark, warehouse):
    warehouse.catalog.insert_absent(
        create_df(spark, [("Sal", "retired")], "name string, action string")
    )
    files.merge_catalog_edition(
        create_shop_df(spark, "catalog_lines", [(1, "Sal;;;;")]), warehouse
    )
    assert collect_sorted_rows(warehouse.catalog.read(), "name", "action") == [
        ("Sal", "inserted")
    ]


def test_restore_from_files_uses_latest_valid_price(command, warehouse, tmp_path):
    backups = {
        "long2024-01-02.csv": "fecha,producto,precio\n2024-01-02,sal,1\n2024-01-02,té,2\n",
        "long2024-01-03.csv": "2024-01-02,sal,3\n2024-01-02,té,dos\n2024-01-01,yerba,4\n",
    }
    backup_dir = tmp_path / "backups"
    backup_dir.mkdir()
    for name, text in backups.items():
        (backup_dir / name).write_bytes(text.encode())
    for _ in range(2):
        command("restore", "--path", str(backup_dir))
    restored_df = warehouse.history.read().filter("source = 'backup'")
    assert collect_sorted_rows(restored_df, "product", "cents", "snapshot_date") == [
        ("sal", 300, THIRD),
        ("té", 200, SECOND),
    ]
    assert collect_sorted_rows(warehouse.rejected_lines.read(), "line", "reason") == [
        ("2024-01-02,té,dos", "bad_price")
    ]
    assert {
        file.name: file.read_bytes().decode() for file in backup_dir.iterdir()
    } == backups


def test_ledger_is_updated_only_after_messages_are_queued(
    spark, warehouse, monkeypatch
):
    def enqueue(*rows):
        messages_df = create_df(
            spark, list(rows), "as_of date, position int, text string"
        )
        sent_df = create_shop_df(
            spark, "sent_ledger", [(FIRST, "feed"), (SECOND, "chat")]
        )
        outbox.queue_messages(messages_df, "feed", sent_df, warehouse)

    original_insert = KeyedTable.insert_absent
    for failing_table in (warehouse.outbox, warehouse.ledger):

        def insert_or_fail(table, df, failing_table=failing_table):
            if table is failing_table:
                raise OSError("stopped")
            original_insert(table, df)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(KeyedTable, "insert_absent", insert_or_fail)
            enqueue((FIRST, 1, "sent before"), (SECOND, 1, "due"))
        assert warehouse.ledger.read().isEmpty()

    enqueue((SECOND, 1, "due"))
    enqueue((SECOND, 1, "reworded"), (SECOND, 2, "one more"))
    assert collect_sorted_rows(warehouse.outbox.read(), "as_of", "text") == [
        (SECOND, "due")
    ]
    assert collect_sorted_rows(warehouse.ledger.read()) == [(SECOND, "feed")]
