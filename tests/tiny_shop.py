"""Test dataset of three products over three days, small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pricetide.sources.shop import SCHEMAS
from tests.support import day, build_product_page, write_table

FIRST = day("2024-01-01")
SECOND = day("2024-01-02")
THIRD = day("2024-01-03")
NOW = datetime(2024, 1, 3)
RUNS_SCHEMA = "id bigint, fecha date, arroz double, yerba double"

TABLES = {
    "price_history": [
        (1, FIRST, "arroz", 100.0),
        (2, FIRST, "arroz", 5.0),
        (3, FIRST, "yerba", 0.0),
    ],
    "product_catalog": [
        (n, name, "-", name.lower(), "kilo", 1)
        for n, name in enumerate(["Arroz", "Yerba", "Sal"])
    ],
    "product_pages": [
        (1, SECOND, "arroz", build_product_page("$110"), NOW),
        (2, SECOND, "yerba", None, NOW),
        (3, THIRD, "arroz", build_product_page("$120"), NOW),
    ],
    "incoming_prices": [
        (1, FIRST, "arroz", 7.0, NOW),
        (2, FIRST, "yerba", 8.0, NOW),
        (3, FIRST, "yerba", 9.0, NOW),
        (4, SECOND, "arroz", 150.0, NOW),
        (4, SECOND, "arroz", 150.0, NOW),
        (5, THIRD, "arroz", 1.0, NOW),
        (6, THIRD, "yerba", None, NOW),
    ],
}


def write_tiny_shop(output_dir: Path) -> None:
    """Write all input tables. Those not in `TABLES` are empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", TABLES.get(name, []), schema)
    write_table(output_dir / "wide_runs.parquet", [(1, FIRST, 100.0, 0.0)], RUNS_SCHEMA)
