"""Tests that the warehouse stays correct across subsequent job runs."""

from __future__ import annotations

import shutil
from pathlib import Path

from pricetide.jobs import daily, files, history
from pricetide.sources.shop import SCHEMAS
from tests.support import collect_sorted_rows, create_shop_df, write_table
from tests.tiny_shop import FIRST, SECOND

WIDE_COLUMNS = ["arroz", "yerba"]


def test_digest_lists_all_unavailable_products(shop, warehouse):
    names = [f"p{i:06}" for i in range(100_001)]
    rows = [(seq, SECOND, name, 0.0) for seq, name in enumerate(names)]
    rows.append((-1, FIRST, "arroz", 100.0))
    write_table(Path(shop.path("price_history")), rows, SCHEMAS["price_history"])
    daily.daily_run(shop, warehouse, SECOND, WIDE_COLUMNS)
    assert ", ".join([*names, "yerba"]) in warehouse.digests.read().first().html


def test_current_products_uses_last_line_of_new_catalog_edition(spark, shop, warehouse):
    catalog_df = create_shop_df(
        spark, "product_catalog", [(1, "pan", "-", "kept", "kilo", 1)]
    )
    files.ensure_catalog(catalog_df, warehouse)
    edition_lines = [(5, "Pan;-;other;kilo;1"), (9, "pan;-;kept;kilo;1")]
    files.merge_catalog_edition(
        create_shop_df(spark, "catalog_lines", edition_lines), warehouse
    )
    assert collect_sorted_rows(
        files.current_products(shop, warehouse), "line_no", "url"
    ) == [(9, "kept")]
    assert ("pan", "unchanged") in collect_sorted_rows(
        warehouse.catalog.read(), "name", "action"
    )
