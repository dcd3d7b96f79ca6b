"""WARC and capture index tests. The pages, URLs and corrupt archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricetide import scratch
from pricetide.llm import queries, warc
from pricetide.llm.capture_index import (
    SORT_COLUMNS,
    build_capture_index,
    with_capture_history,
    merge_runs,
    url_key,
)
from pricetide.llm.warc import list_archives, read_warc, write_warc
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import create_df, get_executed_plan, collect_sorted_rows


def write_test_warc(spark, output_dir, rows, **options):
    pages = create_df(
        spark, rows, "page_id bigint, url string, html string, seconds bigint"
    )
    captured_at = F.timestamp_seconds("seconds")
    return write_warc(
        with_colliding_columns(pages), str(output_dir), captured_at, **options
    )


def test_every_page_is_archived_as_response_or_revisit(
    spark, sample_dir, sample_tables
):
    expected, first_id_by_payload = [], {}
    for page in sample_tables["pages"].sort_by("page_id").to_pylist():
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_ref))
    assert (
        collect_sorted_rows(
            queries.archived_captures(spark, sample_dir).drop("url_key")
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_html = generate_text(1, 300_000)
    rows = [
        (2, "x://a/\r\nWARC-Type: revisit", warc_like_html, 5),
        (1, "x://b", warc_like_html, 9),
        (1, "x://b", warc_like_html, 9),
        (None, None, warc_like_html, None),
        (3, "x://c", None, 1),
        (4, "", "", 1),
        (5, "x://é", long_html, 1),
    ]
    output_dir = tmp_path / "crawl 100%"
    write_test_warc(spark, output_dir, rows, min_revisit_bytes=1)
    records = read_warc(list_archives(spark, str(output_dir)))
    seconds = F.unix_seconds("captured_at")
    assert collect_sorted_rows(
        records.select("page_id", "url", seconds, "refers_to", "payload")
    ) == [
        (None, "about:blank", 0, None, warc_like_html.encode()),
        (1, "x://b", 9, None, warc_like_html.encode()),
        (1, "x://b", 9, None, warc_like_html.encode()),
        (2, "x://a/%0D%0AWARC-Type:%20revisit", 5, 1, None),
        (3, "x://c", 1, None, b""),
        (4, "", 1, None, b""),
        (5, "x://é", 1, None, long_html.encode()),
    ]

    def read_headers(page_id):
        row = records.filter(F.col("page_id") == page_id).first()
        member = (output_dir / Path(row.file).name).read_bytes()[row.offset :][
            : row.length
        ]
        version, *lines = (
            gzip.decompress(member).decode().partition("\r\n\r\n")[0].split("\r\n")
        )
        assert version == "WARC/1.1"
        return dict(line.split(": ", 1) for line in lines)

    assert read_headers(2)["WARC-Refers-To"] == read_headers(1)["WARC-Record-ID"]
    with pytest.raises(FileExistsError):
        write_test_warc(spark, output_dir, rows)


def test_archives_round_trip_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./to", tmp_path.as_uri()
    )
    monkeypatch.setattr(scratch, "shared_folder", lambda _: "viewfs://far/to/scratch")
    # The gzip member of the last page does not end with a zero byte.
    rows = [
        (1, "x://a", "é\0\n", 0),
        (2, "x://b", "é\0\n", 0),
        (3, "x://c", "x" * 2**24, 0),
    ]
    records = read_warc(write_test_warc(spark, "viewfs://far/to/crawl", rows))
    assert collect_sorted_rows(
        records.select("page_id", "refers_to", F.length("payload"))
    ) == [
        (1, None, 4),
        (2, 1, None),
        (3, None, 2**24),
    ]
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("crawl/*.warc.gz")
    ]
    assert b"".join(contents).count(b"WARC/1.1\r\n") == 3
    assert build_capture_index(
        write_test_warc(spark, "viewfs://far/to/empty", [])
    ).isEmpty()


@pytest.mark.parametrize("few", [True, False])
def test_pages_are_shuffled_only_when_revisits_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, configure, few
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    write, plans = warc._stream_archives, []
    monkeypatch.setattr(warc, "fits_broadcast", lambda _: few)
    monkeypatch.setattr(
        warc,
        "_stream_archives",
        lambda *args: plans.append(get_executed_plan(args[0])) or write(*args),
    )
    archives = write_test_warc(
        spark, tmp_path / "crawl", [(n, "x://a", "same", 0) for n in range(3)]
    )
    assert collect_sorted_rows(read_warc(archives), "refers_to") == [
        (None,),
        (0,),
        (0,),
    ]
    assert ("hashpartitioning" not in plans[0]) == few


def test_index_is_sorted_and_splits_hot_key_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(8)
    hosts = ["hot.org"] * 20 + ["é.org", "\uff5e.org", "😀.org"]
    hosts += [f"h{n}.com" for n in range(30)]
    rows = [
        (n, f"x://{rng.choice(hosts)}/", str(n % 9), rng.randrange(99))
        for n in range(900)
    ]
    index = build_capture_index(
        write_test_warc(spark, tmp_path / "crawl", rows), range_captures=60
    )
    captures = index.withColumn("part", F.spark_partition_id()).collect()
    assert sorted(capture.page_id for capture in captures) == list(range(900))
    assert len({capture.file for capture in captures}) > 1
    assert captures == sorted(
        captures, key=lambda capture: [capture[name] for name in SORT_COLUMNS]
    )
    assert captures == sorted(captures, key=lambda capture: capture.position)
    assert (
        len({capture.part for capture in captures if capture.url_key == "org,hot)/"})
        > 3
    )


def test_capture_history_is_chronological_and_flags_changes(spark, tmp_path):
    rows = [
        (1, "x://a", "new", 30),
        (2, "x://A/", "old", 10),
        (3, "x://www.a", "old", 20),
    ]
    index = build_capture_index(
        write_test_warc(spark, tmp_path / "crawl", [*rows, (4, "x://b", "old", 5)])
    )
    assert collect_sorted_rows(
        with_capture_history(index), "page_id", "capture_no", "n_captures", "changed"
    ) == [
        (1, 3, 3, True),
        (2, 1, 3, None),
        (3, 2, 3, False),
        (4, 1, 1, None),
    ]


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert build_capture_index(write_test_warc(spark, tmp_path / "crawl", [])).isEmpty()


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-3],
        lambda data: gzip.compress(gzip.decompress(data).replace(b"Hi", b"Ho")),
    ],
    ids=["cut off", "altered"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage):
    archives = write_test_warc(spark, tmp_path / "crawl", [(1, "x://a", "Hi", 0)])
    [file] = (tmp_path / "crawl").iterdir()
    file.write_bytes(damage(file.read_bytes()))
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(archives).collect()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@www.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://example.com": "com,example)/",
        "http://m.example.com:8080/a/?": "com,example,m:8080)/a/",
        "": ")/",
    }
    urls = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls.select("url", url_key("url")).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(value for run in runs for value in run)
