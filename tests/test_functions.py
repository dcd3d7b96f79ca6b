from __future__ import annotations

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from pricetide.functions import dates, money, text
from pricetide.functions.delimited import split_fields
from tests.support import day, create_df


def evaluate(spark, expression, ddl, rows):
    """Evaluate a column expression for each row and return the values in input order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in create_df(spark, rows, ddl).select(expression).collect()
    ]


def assert_maps(spark, function, input_type, expected):
    values = evaluate(spark, function(F.col("x")), f"x {input_type}", expected)
    assert dict(zip(expected, values, strict=True)) == expected


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


def test_to_cents_matches_decimal_rounding(spark):
    rng = random.Random(1)
    prices = [
        rng.randint(-(10**n), 10**n) / 1000 for n in (3, 6, 12) for _ in range(400)
    ]
    expected = [
        int(Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        for p in prices
    ]
    assert evaluate(spark, money.to_cents(F.col("x")), "x double", prices) == expected


def test_only_prices_within_the_limit_are_valid(spark):
    invalid = dict.fromkeys([None, math.nan, math.inf, -math.inf, 1e9 + 0.001, 1e300])
    assert_maps(
        spark, money.to_cents, "double", {1e9: 10**11, -1e9: -(10**11), **invalid}
    )


def test_parses_amounts_from_price_text(spark):
    expected = {
        "Precio por 1 Kg: $1.234,56": 123_456,
        "$12.50": 125_000,
        "$10,00 antes $20,00": 1_000,
        "$ 5 o $6": 600,
        "$,5": 50,
        "$7,": 700,
        "$0,005": 1,
        "$0,004" + "9" * 60: 0,
        "$1.000.000.000": 10**11,
        **dict.fromkeys(
            ["$ 100", "sin precio", "$1,2,3", "$.", "$,", "$١٢", "$" + "9" * 60, None]
        ),
    }
    assert_maps(
        spark,
        lambda x: money.parse_amount_cents(money.extract_amount_token(x)),
        "string",
        expected,
    )


def test_changes_and_midpoints_are_rounded_exactly(spark):
    rng = random.Random(2)
    pairs = [
        (800, 801),
        (800, 799),
        (-800, 801),
        (10**17, 10**17 + 5 * 10**12),
        (1, -(10**11)),
    ]
    pairs += [
        (rng.choice([-1, 1]) * rng.randint(1, 400), rng.randint(-400, 400))
        for _ in range(500)
    ]
    expression = F.array(money.percent_change("a", "b"), money.midpoint_cents("a", "b"))
    assert evaluate(spark, expression, "a bigint, b bigint", [*pairs, (0, 5)]) == [
        *[
            [
                round_half_away_from_zero(Fraction(b - a, a) * 10_000) / 100,
                round_half_away_from_zero(Fraction(a + b, 2)),
            ]
            for a, b in pairs
        ],
        [None, 3],
    ]


def test_ratio_sort_keys_preserve_order_beyond_double_precision(spark):
    limit = 10**11
    pairs = [
        (a, b)
        for a in (limit, limit - 1, limit - 2, -limit, 3, -7)
        for b in (limit - 1, limit - 2, 1, -1)
    ]
    keys = evaluate(
        spark, F.struct(*money.ratio_sort_keys("a", "b")), "a bigint, b bigint", pairs
    )
    ratios = [Fraction(b, a) for a, b in pairs]
    assert len(set(map(float, ratios))) < len(set(ratios))
    for key, ratio in zip(keys, ratios, strict=True):
        assert [tuple(key) < tuple(other) for other in keys] == [
            ratio < other for other in ratios
        ]


def test_calendar_matches_python_over_leap_years_and_week_53(spark):
    days = [day("2019-12-20") + timedelta(days=n) for n in range(1900)]
    week_start = dates.numbered_week_start(F.year("x"), dates.numbered_week("x"))
    expression = F.struct(
        dates.numbered_week("x"),
        dates.iso_week("x", 1),
        dates.is_month_end("x"),
        week_start,
    )
    assert [tuple(row) for row in evaluate(spark, expression, "x date", days)] == [
        (
            int(d.strftime("%W")),
            (d - timedelta(days=7)).isocalendar().week,
            (d + timedelta(days=1)).day == 1,
            d - timedelta(days=d.weekday()),
        )
        for d in days
    ]


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2021-02-29",
        "2020-2-3",
        "17/06/2020",
        " 2020-01-01",
        "0000-01-01",
        "",
        None,
    ]
    expected = {"2020-02-29 10:00": day("2020-02-29"), **dict.fromkeys(invalid)}
    assert_maps(spark, dates.parse_iso_date, "string", expected)


def test_count_days_on_or_before_is_inclusive(spark):
    reference_days = [day(f"2024-01-{n:02}") for n in (9, 2, 5, 5)]
    days = [day(f"2024-01-{n:02}") for n in range(1, 11)]
    counts = evaluate(
        spark, dates.count_days_on_or_before("x", reference_days), "x date", days
    )
    assert counts == [0, 1, 1, 1, 2, 2, 2, 2, 3, 3]


def test_hours_and_days_are_utc_in_any_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    timestamp = datetime(2021, 1, 1, 23, 45, tzinfo=UTC)
    expression = F.struct(dates.utc_day("x"), F.unix_seconds(dates.utc_hour("x")))
    [actual] = evaluate(spark, expression, "x timestamp", [timestamp])
    assert tuple(actual) == (timestamp.date(), timestamp.replace(minute=0).timestamp())


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a; "ñ\\', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "x;" * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(records)
    actual = evaluate(
        spark,
        split_fields(F.col("x"), ";", 3),
        "x string",
        buffer.getvalue().splitlines(),
    )
    assert actual == [[field or None for field in record] for record in records]


def test_split_fields_rejects_malformed_quotes_and_wrong_field_counts(spark):
    expected = {
        'a"b,c': ['a"b', "c"],
        **dict.fromkeys(['"a,b', '"a"x,b', '"a"",b', "a", "a,b,", '"a,b"']),
    }
    assert_maps(spark, lambda x: split_fields(x, ",", 2), "string", expected)


def test_names_keep_accents_and_are_not_trimmed(spark):
    assert_maps(
        spark, text.product_key, "string", {" Ñoquis  DE Papa\t": "_ñoquis__de_papa\t"}
    )
    assert_maps(spark, text.display_name, "string", {"pan__x_": "pan  x "})


def test_report_formats(spark):
    percents = {-1234.5: "-1234.50", 0.0: "0.00", 1e13: "10000000000000.00"}
    assert_maps(spark, text.format_percent, "double", percents)
    assert_maps(
        spark, text.change_direction, "double", {-0.01: "fell", 0.0: "rose", None: None}
    )
    assert_maps(spark, text.escape_html, "string", {'<a>&lt;"': '&lt;a&gt;&amp;lt;"'})
