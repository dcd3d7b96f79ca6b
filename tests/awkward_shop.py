"""Edge cases for the sample tables: rounding ties, boundary values, unusual names, malformed lines.

All rows, including the malformed text, are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricetide.sources.shop import SCHEMAS
from tests.support import INPUT_TABLES, create_arrow_table

EDGE_CASE_NAMES = [
    "",
    " padded ",
    'say_"hi",_ok',
    "two\nlines",
    "back\\slash",
    "<b>&amp;",
    "🍞",
    "ｚ",
    "Kiwi",
]
EDGE_CASE_PRICES = [
    1.005,
    -2.675,
    0.004,
    1e9,
    -1e9,
    1e9 + 0.01,
    inf,
    nan,
    None,
    0.0,
    0.01,
    7.125,
    8.0,
]

_DAYS = [
    "2020-01-01",
    "2020-01-06",
    "2020-01-12",
    "2020-01-31",
    "2021-01-01",
    "2021-01-26",
]
_NOON = datetime(2021, 1, 26, 12, tzinfo=UTC)
_URL = "https://shop.example/odd"
_PRICE_HTML_TEMPLATE = '<div id="productInfoContainer"><span class="unit atg_store_newPrice">{}</span></div>'


def _edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows by table name, without the leading ID column."""
    keys = [(day, name) for day in _DAYS for name in EDGE_CASE_NAMES] * 2
    history = [
        (*key, EDGE_CASE_PRICES[i % len(EDGE_CASE_PRICES)])
        for i, key in enumerate(keys)
    ]
    raw_prices = [
        "$,5",
        "$1,005",
        "$0,00",
        "$1.000.000.000",
        "$1.000.000.000,01",
        "$1,2,3",
        "$7,",
    ]
    fetch_interval = timedelta(minutes=30)
    return {
        "price_history": history,
        "incoming_prices": [
            *[
                ("2021-01-26", name, 3.335, _NOON)
                for name in (*EDGE_CASE_NAMES, "brand_new")
            ],
            ("2019-11-01", "before_the_history", 5.0, _NOON),
            ("2020-01-01", "only_zero", 0.004, _NOON),
            ("2021-01-02", "never_valid", inf, _NOON),
        ],
        "product_pages": [
            *[
                (
                    _NOON.date() + timedelta(days=i % 6),
                    _URL,
                    _PRICE_HTML_TEMPLATE.format(text),
                    _NOON + i * fetch_interval,
                )
                for i, text in enumerate(raw_prices)
            ],
            ("2021-01-28", _URL + "/é", "", _NOON),
            (
                "2021-01-28",
                _URL + "/é",
                None,
                _NOON + fetch_interval + timedelta(microseconds=1),
            ),
        ],
        "product_catalog": [
            *[
                (name, "-", _URL, ("kilo", "unidad")[i % 2], 999)
                for i, name in enumerate(EDGE_CASE_NAMES)
            ],
            ("No address", None, None, "kilo", None),
            (None, None, None, None, None),
        ],
        "catalog_lines": [
            (line,)
            for line in (
                "\r",
                ";;;;",
                '"";1;u;kilo;1',
                '"open;1;u;kilo;1',
                '"closed"late;1;u;kilo;1',
                '5" tube;;;;',
                '"a;""b""";"";u;kilo;"1.5"\r',
                "two returns;1;u;kilo;1\r\r",
                "too precise;1;u;kilo;1.2345",
                "too many;1;u;kilo;1;",
                "line\nfeed;1;u;kilo;1",
            )
        ],
        "backup_lines": [
            *[
                ("backup/prices_long2019-12-08.csv", line)
                for line in (
                    "2019-12-02,tie,-1.005",
                    "2019-12-02,limit,1000000000.00",
                    "2019-12-02,beyond,1000000000.001",
                    "2019-12-02,shouted,NAN",
                    "2019-12-02,exponent,1e3",
                    "2019-12-02,spaced, 1",
                    '"2019-12-02","a,""b""","2"',
                    '2019-12-02,"",1',
                    '2019-12-02,"cut,1',
                    "2019-02-29,no_such_day,1",
                    "2019-2-3,short_date,1",
                    ",no_date,1",
                )
            ],
            ("backup/prices_long2019-02-30.csv", "2019-12-02,undated_file,1"),
            ("backup/2019-12-09.csv.old", "2019-12-02,other_ending,1"),
        ],
        "period_requests": [
            ("2020-01-06", "2020-01-12", 150),
            ("2020-01-12", "2020-01-01", -1),
        ],
        "dashboard_requests": [
            ([None, *EDGE_CASE_NAMES, *EDGE_CASE_NAMES], None, None)
        ],
    }


def write_edge_case_shop(sample_dir: str, output_dir: Path) -> None:
    """Copy the sample tables to `output_dir` with the edge-case rows appended."""
    extra_rows = {
        name: [(10**9 + i, *row) for i, row in enumerate(rows)]
        for name, rows in _edge_case_rows().items()
    }
    extra_rows["name_aliases"] = [
        ("Itself", "Itself"),
        ("Ｚ", "🍞"),
        ("ｚ", "Kiwi"),
        ("To loop", "Itself"),
    ]
    for name in INPUT_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name in extra_rows:
            extra_table = create_arrow_table(extra_rows[name], SCHEMAS[name]).cast(
                table.schema
            )
            table = pa.concat_tables([table, extra_table])
        pq.write_table(table, output_dir / f"{name}.parquet")
