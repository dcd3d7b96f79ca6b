"""Tests that malformed pages do not fail a job. The corrupted pages are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pricetide.plans import loading, streams
from pricetide.sources.shop import SCHEMAS
from tests.support import create_arrow_table, build_product_page, collect_sorted_rows
from tests.tiny_shop import NOW, SECOND

OVERSIZED_ENTITY = f"&#{'1' * 5000};"
BAD_PAGES = [
    build_product_page("Promoción $110").encode("latin-1"),
    f"{build_product_page('$110')}Jamó".encode()[:-1],
    build_product_page(f"{OVERSIZED_ENTITY} $110").encode(),
    build_product_page(f"&#{'0' * 5000}36;110").encode(),
    build_product_page("$110")
    .replace('"unit"', f'"{OVERSIZED_ENTITY} unit" id="{OVERSIZED_ENTITY}"')
    .encode(),
]
HTML_FRAGMENTS = [
    b"<",
    b">",
    b"&#",
    b"&#x",
    b"9" * 4400,
    b"<h1>",
    b'<span class="',
    b'">',
    b"$",
    b"</div>",
]
PAGE_BYTES_STRATEGY = st.lists(
    st.binary(max_size=4) | st.sampled_from(HTML_FRAGMENTS), max_size=30
).map(b"".join)


def test_batch_and_streaming_jobs_handle_malformed_pages(spark, shop):
    rows = [(seq, SECOND, "arroz", page, NOW) for seq, page in enumerate(BAD_PAGES)]
    pages = create_arrow_table(
        rows, SCHEMAS["product_pages"].replace("html string", "html binary")
    )
    pages = pages.set_column(3, "html", pages["html"].chunk(0).view(pa.string()))
    pq.write_table(pages, Path(shop.path("product_pages")))
    assert collect_sorted_rows(loading.daily_run(spark, shop.folder), "change_pct") == [
        (10,)
    ]
    assert collect_sorted_rows(streams.ingest_stream(spark, shop.folder), "price") == [
        (110,)
    ]
