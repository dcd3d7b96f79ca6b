"""Tests for the history curation job. The corrupted names, lines and prices are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from pricetide.jobs.curation import CURATED
from pricetide.sources.shop import SCHEMAS
from tests.support import collect_sorted_rows, write_table
from tests.tiny_shop import FIRST, NOW

DAYS = [FIRST + timedelta(offset) for offset in range(8)]
BACKUP_LINES = [
    f"{DAYS[0]},té,1",
    f"{DAYS[4]},té,2",
    f"{DAYS[5]},tÃ©,13".lower(),
    f"{DAYS[6]},té,uno",
]
TABLES = {
    "name_aliases": [("TÃ©", "Té")],
    "price_history": [
        (1, DAYS[0], "tã©", 10.0),
        (2, DAYS[0], "té", 99.0),
        (3, DAYS[1], "té", 0.0),
        (4, DAYS[2], "té", 1200.0),
        (5, DAYS[3], "té", None),
    ],
    "incoming_prices": [
        (1, DAYS[1], "tã©", 11.0, NOW),
        (2, DAYS[1], "sal", None, NOW),
        (3, DAYS[4], "té", 0.0, NOW),
        (4, DAYS[4], "té", 12.0, NOW),
    ],
    "backup_lines": [
        (n, f"long{DAYS[7]}.csv", line) for n, line in enumerate(BACKUP_LINES)
    ],
}


def test_curation_merges_all_sources_and_is_idempotent(spark, shop, warehouse, command):
    for name, rows in TABLES.items():
        write_table(Path(shop.path(name)), rows, SCHEMAS[name])
    for _ in range(2):
        command("curate-history")
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("derived", CURATED))
    ) == [
        (DAYS[0], "té", 10, "stored", None),
        (DAYS[1], "té", 11, "repaired", None),
        (DAYS[2], "té", None, "stored", 1200),
        (DAYS[3], "té", None, "stored", None),
        (DAYS[4], "té", 0, "late", None),
        (DAYS[5], "té", 13, "backup", None),
    ]
    assert collect_sorted_rows(
        warehouse.rejected_outliers.read(), "price", "median_price"
    ) == [(1200, 11)]
    assert collect_sorted_rows(warehouse.rejected_prices.read(), "seq") == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.rejected_lines.read(), "reason") == [
        ("bad_price",)
    ]
    assert not warehouse.history.is_written()
