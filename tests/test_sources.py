from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from pricetide.jobs import history
from pricetide.sources import snapshots, text_files
from pricetide.sources.keyed_table import KeyedTable
from tests.support import (
    day,
    get_executed_plan,
    prices_of,
    collect_sorted_rows,
    create_shop_df,
)

JAN, FEB = day("2024-01-31"), day("2024-02-01")
PRICES_SCHEMA = "price_date date, product string, cents bigint"
RUNS_SCHEMA = "id bigint, fecha date, arroz double, `yerba 0.5` double"


def with_failing_column(df, column):
    return df.withColumn(
        column, F.raise_error("disk full").cast(df.schema[column].dataType)
    )


@pytest.mark.parametrize("layout", [("price_date", "month"), ("price_date", "day"), ()])
def test_inserts_keep_existing_rows_and_upserts_replace_them(spark, tmp_path, layout):
    table = KeyedTable(
        spark, str(tmp_path / "t"), PRICES_SCHEMA, ["price_date", "product"], *layout
    )
    assert table.read().isEmpty()
    table.insert_absent(
        prices_of(spark, [(JAN, "a", None), (JAN, "b", 0), ("2024-01-05", "b", 5)])
    )
    table.insert_absent(prices_of(spark, [(JAN, "a", 1), (FEB, "a", 2)]))
    table.upsert(prices_of(spark, [(JAN, "b", 3), (JAN, "c", 4)]))
    assert collect_sorted_rows(table.read()) == [
        (day("2024-01-05"), "b", 5),
        (JAN, "a", None),
        (JAN, "b", 3),
        (JAN, "c", 4),
        (FEB, "a", 2),
    ]


def test_insert_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    def get_table(name):
        return KeyedTable(spark, str(tmp_path / name), PRICES_SCHEMA, ["product"])

    prices_df = prices_of(spark, [(JAN, "a", 1)])
    get_table("whole").insert_absent(prices_df)
    # Output from completed tasks is staged here until the job commits.
    shutil.copytree(
        tmp_path / "whole", tmp_path / "killed/_temporary/0/task_2024_0001_m_000000"
    )
    get_table("killed").insert_absent(prices_df)
    assert collect_sorted_rows(get_table("killed").read()) == [(JAN, "a", 1)]


def test_reading_parquet_directory_without_manifest_raises(spark, warehouse):
    prices_of(spark, [(JAN, "a", 1)]).write.parquet(warehouse.history.path)
    with pytest.raises(FileExistsError, match="no manifest"):
        warehouse.prices()


def test_single_day_read_prunes_partitions_and_files(spark, warehouse):
    history.insert_new_prices(
        prices_of(spark, [(JAN, "a", 1), (FEB, "a", 2)]), history.PAGE, warehouse
    )
    single_day_df = warehouse.prices([FEB])
    assert collect_sorted_rows(single_day_df) == [(FEB, "a", 2)]
    assert [Path(file).parent.name for file in single_day_df.inputFiles()] == [
        "from=2024-02-01"
    ]
    assert "EqualTo(price_date,2024-02-01)" in get_executed_plan(single_day_df)


def test_snapshot_overwrite_is_atomic_and_preserves_other_snapshots(spark, tmp_path):
    def create_history_df(price):
        return create_shop_df(
            spark, "price_history", [(1, "2024-01-30", "a", price), (2, JAN, "a", None)]
        )

    path = str(tmp_path / "snapshots")
    snapshots.write_snapshot(create_history_df(1.0), JAN, path)
    snapshots.write_snapshot(create_history_df(1.0), FEB, path)
    snapshots.write_snapshot(create_history_df(2.0), FEB, path)
    with pytest.raises(Exception, match="disk full"):
        snapshots.write_snapshot(
            with_failing_column(create_history_df(3.0).repartition(2), "price"),
            FEB,
            path,
        )
    assert collect_sorted_rows(
        snapshots.read_snapshots(spark, path), "snapshot_date", "seq", "price"
    ) == [
        (day("2024-01-30"), 1, 1.0),
        (JAN, 1, 2.0),
        (JAN, 2, None),
    ]


def test_lines_are_numbered_in_order_across_splits_and_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = ["" if n % 50 == 7 else f"línea {n}" for n in range(400)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines[:300]).encode())
    (tmp_path / "b.csv").write_bytes("\n".join(lines[300:]).encode())
    actual = collect_sorted_rows(text_files.read_lines(spark, str(tmp_path)))
    assert [(n, Path(file).name, line) for n, file, line in actual] == [
        (n + 1, "a.csv" if n < 300 else "b.csv", line) for n, line in enumerate(lines)
    ]


def test_saved_pages_are_read_in_full_and_invalid_paths_are_rejected(spark, tmp_path):
    url = "https://shop.example/p/té verde?a=1+2%"
    html = "<p>uno\r\ndos</p>\n"
    rejection_reasons = {
        "index.html": "bad_name",
        f"{JAN}/1_a.htm": "bad_name",
        "2024-02-30/2_a.html": "bad_date",
        f"{JAN}/{'9' * 20}_a.html": "bad_seq",
        f"{JAN}/3_a%zz.html": "bad_url",
    }
    for name in (f"{JAN}/12_{quote(url, safe='')}.html", *rejection_reasons):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(html.encode())
    pages_df, rejected_df = text_files.read_saved_pages(spark, str(tmp_path))
    assert collect_sorted_rows(pages_df.drop("fetched_at")) == [(12, JAN, url, html)]
    assert dict(collect_sorted_rows(rejected_df)) == {
        f"file:{tmp_path}/{quote(name)}": reason
        for name, reason in rejection_reasons.items()
    }
