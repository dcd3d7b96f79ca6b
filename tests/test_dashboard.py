"""Tests that dashboard queries shuffle only the prices of requested products."""

from __future__ import annotations

import re

from pricetide.operators import dashboard
from pricetide.plans.products import dashboard_history
from tests.support import get_executed_plan, collect_sorted_rows


def test_unrequested_products_are_dropped_before_the_first_shuffle(spark, awkward_shop):
    plan = get_executed_plan(dashboard_history(spark, awkward_shop))
    history_scan = re.search(r"FileScan parquet \[[^]]*precio", plan)
    assert "LeftSemi" in plan[: history_scan.start()].rpartition("Exchange")[2]


def test_results_match_with_and_without_broadcast(spark, awkward_shop, monkeypatch):
    expected = collect_sorted_rows(dashboard_history(spark, awkward_shop))
    monkeypatch.setattr(dashboard, "fits_broadcast", lambda products_df: False)
    assert (
        expected
        and collect_sorted_rows(dashboard_history(spark, awkward_shop)) == expected
    )
