from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetide.llm.queries import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import create_arrow_table, data_dir

# Synthetic URLs that cover edge cases of the URL rules.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/?x",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:8080/en/",
    "http://a.net?/es/",
    "x://net/fr/\n#http://example.com/en/",
]


@pytest.fixture(scope="session")
def sample_tables(spark) -> dict[str, pa.Table]:
    """Return the sample tables with edge-case rows appended."""
    extra_rows = {
        "documents": [(text, None, None, None) for text in EDGE_CASE_TEXTS * 2],
        "pages": list(
            zip(
                EDGE_CASE_URLS, [None, "", "<p>é</p>", "<p>é</p>", *EDGE_CASE_TEXTS[4:]]
            )
        ),
        "embeddings": [
            (None,),
            ([0.0] * 64,),
            ([1.0] * 63 + [None],),
            ([float("nan")] * 64,),
        ],
    }
    tables = {}
    for name, schema in SCHEMAS.items():
        rows = [
            (10**9 + 20 * i, *row) for i, row in enumerate(extra_rows.get(name, []))
        ]
        extra_table = create_arrow_table(rows, schema)
        base_table = pq.read_table(
            f"{data_dir('sf0.01')}/{name}.parquet", columns=extra_table.column_names
        )
        tables[name] = pa.concat_tables(
            [base_table.cast(extra_table.schema), extra_table]
        )
    return tables


@pytest.fixture(scope="session")
def sample_dir(sample_tables, tmp_path_factory) -> str:
    output_dir: Path = tmp_path_factory.mktemp("corpus")
    for name, table in sample_tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=300)
    return str(output_dir)
