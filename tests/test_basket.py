"""Tests for basket metrics, movers, price indexes and reports, using worked examples."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.operators import basket, indexes, movers, reports, weeks
from pricetide.operators.observations import day_prices
from pricetide.operators.wording import SPANISH_TEMPLATES, ReportTemplates
from tests.support import day, create_df, prices_of, collect_sorted_rows, create_shop_df

FIRST, MIDDLE = "2024-01-01", "2024-01-15"
ABSENT = object()
TWO_DAYS = {
    "pan_frances": (20_000, 25_000),
    "arroz": (10_000, 11_000),
    "yerba": (40_000, 40_000),
    "leche_<b>": (5_000, 4_500),
    "asado": (0, 90_000),
    "huevo_<i>": (30_000, 0),
    "sal": (700, None),
    "cafe": (8_000, ABSENT),
    "vino": (ABSENT, 12_000),
}


def history(spark, days, cents_by_product):
    rows = [
        (d, name, cents)
        for name, values in cents_by_product.items()
        for d, cents in zip(days, values, strict=True)
    ]
    return prices_of(spark, [row for row in rows if row[2] is not ABSENT])


def create_requests_df(spark, *rows):
    return create_shop_df(
        spark, "period_requests", [(n, *row) for n, row in enumerate(rows)]
    )


@pytest.fixture
def prices(spark):
    return history(spark, [FIRST, MIDDLE], TWO_DAYS)


@pytest.fixture
def two_weeks(spark):
    days = [FIRST, "2024-01-07", "2024-01-08", "2024-01-14", MIDDLE]
    prices_by_product = {
        "arroz": (100, 104, 105, 110, 100),
        "yerba": (400, 406, 410, 420, 400),
    }
    return history(spark, days, prices_by_product).withColumn(
        "cents", F.col("cents") * 100
    )


def test_period_metrics_and_statuses(spark, prices):
    edge_case_rows = [
        ("2024-02-01", "asado", 0),
        ("2024-03-01", "arroz", 5),
        ("2024-03-01", "yerba", -5),
    ]
    periods = [
        (FIRST, MIDDLE),
        (MIDDLE, FIRST),
        (FIRST, FIRST),
        (FIRST, "2024-01-16"),
        (None, MIDDLE),
        (MIDDLE, "2024-02-01"),
        ("2024-03-01", MIDDLE),
    ]
    changes_df = basket.period_changes(
        prices.union(prices_of(spark, edge_case_rows)),
        create_requests_df(spark, *[(*p, 4) for p in periods]),
    )
    assert collect_sorted_rows(changes_df, "request_id", *basket.METRIC_COLUMNS) == [
        (0, "ok", 4, 750, 805, 7.33, 777.5),
        (1, "ok", 4, 805, 750, -6.83, 777.5),
        (2, "ok", 7, 1137, 1137, 0, 1137),
        (3, "missing_day", 0, None, None, None, None),
        (4, "missing_day", 0, None, None, None, None),
        (5, "empty_basket", 0, None, None, None, None),
        (6, "ok", 2, 0, 510, None, 255),
    ]


@settings(max_examples=6)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=3, max_size=12
    ),
    st.integers(1, 100),
    st.integers(1, 5),
)
def test_change_pct_is_invariant_to_scale_and_partitioning(
    spark, pairs, factor, n_partitions
):
    pairs = [*pairs, (1, 2)]
    start, end = map(sum, zip(*[pair for pair in pairs if all(pair)], strict=True))
    expected = (Decimal(end - start) * 100 / start).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    scaled_cents = {f"p{n}": (a * factor, b * factor) for n, (a, b) in enumerate(pairs)}
    prices_df = history(spark, [FIRST, MIDDLE], scaled_cents).repartition(n_partitions)
    assert collect_sorted_rows(
        basket.month_to_date(prices_df, [day(MIDDLE)]), "change_pct"
    ) == [(float(expected),)]


def test_deduplication_keeps_first_valid_observation_regardless_of_row_order(spark):
    rows = [
        (3, "a", 9.0),
        (2, "a", 0.0),
        (1, "a", float("nan")),
        (4, "b", None),
        (5, "A", 1.0),
    ]
    raw_df = create_shop_df(
        spark, "price_history", [(seq, FIRST, *rest) for seq, *rest in rows]
    )
    assert collect_sorted_rows(
        day_prices(raw_df.repartition(3)), "product", "cents"
    ) == [
        ("A", 100),
        ("a", 0),
        ("b", None),
    ]


@pytest.mark.parametrize(
    "window_limit", ["1000", "1"], ids=["short lists", "long lists"]
)
def test_top_and_bottom_movers_use_the_same_ranking(
    spark, prices, configure, window_limit
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", window_limit)
    tied_prices_df = prices.union(history(spark, [FIRST, MIDDLE], {"azucar": (3, 3)}))
    requests_df = create_requests_df(
        spark, *[(FIRST, MIDDLE, size) for size in (2, 9, None, 0)]
    )
    actual = {}
    for request_id, side, position, product in collect_sorted_rows(
        movers.period_movers(tied_prices_df, requests_df),
        "request_id",
        "side",
        "position",
        "product",
    ):
        actual.setdefault((request_id, side), []).append(product)
        assert position == len(actual[request_id, side])
    ranking = ["pan_frances", "arroz", "azucar", "yerba", "leche_<b>"]
    assert actual == {
        (0, "top"): ranking[:2],
        (0, "bottom"): ranking[-2:],
        (1, "top"): ranking,
        (1, "bottom"): ranking,
        (2, "top"): ranking[:4],
        (2, "bottom"): ranking[-4:],
    }


def test_weeks_are_compared_by_their_midpoints(two_weeks):
    report = collect_sorted_rows(weeks.weekly_report(two_weeks))
    assert report[-1] == (day(MIDDLE), 2, 1, 2, 2, 2.91, 522.5, 505, 3.47, "rose")
    assert report[0] == (day(FIRST), 52, 51, 0, 0, None, None, None, None, None)
    comparisons = collect_sorted_rows(
        weeks.compare_weeks(two_weeks).dropna(), "week1", "week2", "difference_pct"
    )
    assert comparisons == [(1, 1, 0), (1, 2, -3.35), (2, 1, 3.47), (2, 2, 0)]


def test_weekly_changes_selects_week_by_number(spark, two_weeks):
    requests_df = create_df(spark, [(2024, 2)], "week_year int, week_no int")
    actual = collect_sorted_rows(
        weeks.weekly_changes(two_weeks, requests_df), "start_date", "change_pct"
    )
    assert actual == [(day("2024-01-08"), 2.91)]


def test_feed_follows_schedule_and_uses_fallback_text_for_empty_lists(two_weeks):
    feed_df = reports.feed_messages(
        reports.daily_report(two_weeks), weeks.weekly_report(two_weeks)
    )
    by_day = {}
    for as_of, _, kind, text in collect_sorted_rows(
        feed_df, "as_of", "position", "kind", "text"
    ):
        by_day.setdefault(as_of.day, {})[kind] = text
    assert list(by_day[1]) == ["new_month"]
    assert list(by_day[2]) == ["no_data"]
    assert list(by_day[7]) == ["headline", "risers", "fallers"]
    assert list(by_day[8]) == ["weekly_change", "headline", "risers", "fallers"]
    assert list(by_day[15]) == [
        "week_over_week",
        "weekly_change",
        "headline",
        "risers",
        "fallers",
    ]
    assert (
        by_day[15]["week_over_week"] == "Semana 2 contra la 1: la canasta subió 3.47%."
    )
    assert by_day[15]["risers"] == SPANISH_TEMPLATES.no_risers.format(month="Enero")


def test_digest_includes_all_lists_and_escapes_product_names(spark, prices):
    report_df = reports.daily_report(
        prices, [day("2024-01-02"), day(MIDDLE)], list_size=2
    )
    ledger_df = create_shop_df(
        spark, "sent_ledger", [(MIDDLE, "feed")] * 2 + [("2024-01-02", "chat")]
    )
    (_, no_data_html), (_, html) = collect_sorted_rows(
        reports.html_digest(report_df, ledger_df), "as_of", "html"
    )
    assert SPANISH_TEMPLATES.feed_pending in no_data_html and "<h2>" not in no_data_html
    for fragment in (
        "7.33%",
        "\n25.00% para pan frances, \n10.00% para arroz",
        "huevo_&lt;i&gt;",
    ):
        assert fragment in html
    assert "<pre>\n-10.00% para leche &lt;b&gt;</pre>" in html
    assert (
        SPANISH_TEMPLATES.feed_sent in html and "<b>" not in html and "<i>" not in html
    )


def test_daily_report_accepts_custom_templates(spark, prices):
    templates = ReportTemplates(month_to_date="{change} by day {day}")
    report_df = reports.daily_report(prices, [day(MIDDLE)], wording=templates)
    assert collect_sorted_rows(
        report_df, "headline", "unavailable", "n_unavailable"
    ) == [("7.33% by day 15", "huevo_<i>", 1)]


def test_fixed_effects_index_matches_least_squares_fit(spark):
    rng = random.Random(4)
    observations = [
        (d, p, rng.randint(50, 500))
        for d in range(8)
        for p in range(12)
        if rng.random() < 0.6
    ]
    design_matrix = np.zeros((len(observations), 8 + 12))
    for row, (d, p, _) in enumerate(observations):
        design_matrix[row, [d, 8 + p]] = 1
    day_effects = np.linalg.lstsq(
        design_matrix, np.log([obs[2] for obs in observations])
    )[0][:8]

    edge_cases = [(-1, 0, 0), (-1, 1, None), (20, 99, 5), (21, 99, 6), (22, 0, -4)]
    rows = [
        (day(FIRST) + timedelta(days=d), f"p{p}", cents)
        for d, p, cents in observations + edge_cases
    ]
    index_rows = collect_sorted_rows(
        indexes.fixed_effects_index(prices_of(spark, rows))
    )
    assert [row[2] for row in index_rows[:8]] == pytest.approx(
        100 * np.exp(day_effects - day_effects[0]), rel=1e-10
    )
    assert [row[1:] for row in index_rows[8:]] == [(1, None), (1, None)]


def test_indexes_handle_complete_product_turnover(spark):
    rows = [
        (FIRST, "a", 100),
        ("2024-02-01", "a", 150),
        ("2024-03-01", "b", 7),
        ("2024-04-01", "a", 200),
    ]
    prices_df = prices_of(spark, rows)
    chained = collect_sorted_rows(
        indexes.chained_index(prices_df), "price_date", "n_products", "index_value"
    )
    assert [row[1:] for row in chained] == [(0, 100), (1, 150), (0, 150), (0, 150)]
    monthly = [
        row[2] for row in collect_sorted_rows(indexes.multilateral_index(prices_df))
    ]
    assert monthly == pytest.approx([100, 150, None, 200])
