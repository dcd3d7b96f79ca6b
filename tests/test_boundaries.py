"""Boundary tests with hand-computed expected values. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import timedelta

from pricetide.operators import series
from pricetide.operators.catalog import parse_catalog
from tests.support import prices_of, collect_sorted_rows, create_shop_df
from tests.tiny_shop import FIRST


def create_price_series_df(spark, **series_by_product):
    rows = [
        (FIRST + timedelta(days=offset), product, cents)
        for product, cents_by_offset in series_by_product.items()
        for offset, cents in cents_by_offset.items()
    ]
    return prices_of(spark, rows)


def test_parse_catalog_assigns_line_statuses(spark):
    expected = {
        ";-;u;kilo;1": "no_name",
        '"";-;u;kilo;0,5': "no_name",
        "Sal;-;u;kilo;0,5": "bad_portion",
        "Sal;-;u;kilo;1000": "bad_portion",
        "Sal;-;u;kilo;0.1234": "bad_portion",
        "Sal;-;u;kilo;-1": "bad_portion",
        "Sal;-;u;kilo;999.999": "ok",
        "Sal;-;u;kilo;": "ok",
        "Sal;-;u;kilo": "bad_fields",
    }
    lines_df = create_shop_df(spark, "catalog_lines", list(enumerate(expected)))
    assert (
        dict(collect_sorted_rows(parse_catalog(lines_df), "line", "status")) == expected
    )


def test_promotion_requires_ten_percent_drop_and_full_recovery_within_two_weeks(spark):
    prices_df = create_price_series_df(
        spark,
        just_enough={0: 1000, 1: 900, 15: 1000},
        too_shallow={0: 1000, 1: 901, 15: 1000},
        too_long={0: 1000, 1: 900, 16: 1000},
        not_undone={0: 1000, 1: 900, 15: 999},
        still_running={0: 1000, 1: 900},
    )
    assert collect_sorted_rows(series.promotion_episodes(prices_df), "product") == [
        ("just_enough",)
    ]


def test_forward_fill_stops_after_two_weeks_or_at_end_of_history(spark):
    filled_df = series.carry_forward(
        create_price_series_df(spark, a={0: 100, 3: 0, 17: 200, 18: None})
    )
    actual = [
        ((date - FIRST).days, price)
        for date, price in collect_sorted_rows(filled_df, "price_date", "price")
    ]
    assert actual == [*((offset, 1) for offset in range(15)), (17, 2), (18, 2)]


def test_outlier_requires_over_3x_deviation_and_three_neighbours_within_a_week(spark):
    neighbours = {0: 300, 8: 300, 14: 300}
    prices_df = create_price_series_df(
        spark,
        high={**neighbours, 7: 901},
        low={**neighbours, 7: 99},
        triple={**neighbours, 7: 900},
        third={**neighbours, 7: 100},
        lonely={0: 300, 8: 300, 15: 300, 7: 901},
    )
    assert collect_sorted_rows(series.price_outliers(prices_df), "product") == [
        ("high",),
        ("low",),
    ]
