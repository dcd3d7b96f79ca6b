"""Tests that concurrent writes to a table all succeed without losing or duplicating keys."""

from __future__ import annotations

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tests.support import prices_of, collect_sorted_rows
from tests.tiny_shop import FIRST, SECOND

# Attempts to insert two keys, blocking on stdin just before its first commit.
CONCURRENT_WRITER_SCRIPT = """
import sys
from pricetide.session import build_session
from pricetide.sources.manifest import CommitLog
from pricetide.sources.warehouse import Warehouse
from tests.support import prices_of

commit = CommitLog.commit
def wait_then_commit(*arguments):
    CommitLog.commit = commit
    print("written", flush=True)
    input()
    return commit(*arguments)

CommitLog.commit = wait_then_commit
spark = build_session({"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1"})
rows = prices_of(spark, [("2024-01-01", "both", 2), ("2024-01-01", "theirs", 2)])
Warehouse(spark, sys.argv[1]).history.insert_absent(rows)
"""


@pytest.fixture
def table(warehouse):
    return warehouse.history


@pytest.fixture
def insert(spark, table):
    return lambda *rows: table.insert_absent(prices_of(spark, list(rows)))


def stored(table):
    return collect_sorted_rows(table.read(), "product", "cents")


def test_concurrent_threads_insert_each_key_once(table, insert):
    def load(writer_id):
        for day in (FIRST, SECOND):
            insert(
                *((day, f"p{n}", writer_id) for n in range(writer_id, writer_id + 3))
            )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(load, range(3)))
    expected = [(day, f"p{n}") for day in (FIRST, SECOND) for n in range(5)]
    assert collect_sorted_rows(table.read(), "price_date", "product") == expected


def test_concurrent_application_skips_already_committed_keys(warehouse, table, insert):
    args = [sys.executable, "-c", CONCURRENT_WRITER_SCRIPT, warehouse.root]
    popen_kwargs = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE, "text": True}
    with subprocess.Popen(
        args, cwd=Path(__file__).parents[1], **popen_kwargs
    ) as process:
        assert "written\n" in process.stdout
        insert((FIRST, "both", 1), (FIRST, "ours", 1))
        process.communicate("go on\n", timeout=300)
    assert stored(table) == [("both", 1), ("ours", 1), ("theirs", 2)]
