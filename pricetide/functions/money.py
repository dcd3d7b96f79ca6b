"""Exact monetary arithmetic.

Amounts are converted to bigint cents on read, so sums are independent of row order and rounding
is free of floating-point error. They are converted to doubles only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_LIMIT = 1e9

# Matches a plain decimal number whose absolute value is at most PRICE_LIMIT.
_NUMERAL_WITHIN_LIMIT = r"\A-?0*([0-9]{1,9}(\.[0-9]+)?|1000000000(\.0+)?)\z"

# The shop formats amounts like $1.234,56.
SHOP_AMOUNT_PATTERN = r"\$([0-9.,]+)"


def is_valid(price: Column) -> Column:
    """Check that a raw price is not null, not NaN and within `PRICE_LIMIT`."""
    return F.coalesce(F.abs(price) <= PRICE_LIMIT, F.lit(False))


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents, rounding half away from zero. Return null if invalid."""
    scaled = price * 100
    nearest = F.rint(scaled)
    # Only prices close to a half-cent boundary need the slower decimal cast.
    rounded = F.when(F.abs(scaled - nearest) < 0.49, nearest.cast("long")).otherwise(
        _decimal_to_cents(price)
    )
    return F.when(is_valid(price), rounded)


def parse_numeral_cents(text: Column) -> Column:
    """Parse a number like `-1234.567` to integer cents, or null if malformed or out of range."""
    return F.when(text.rlike(_NUMERAL_WITHIN_LIMIT), _decimal_to_cents(text))


def extract_amount_token(text: Column) -> Column:
    """Extract the first run of digits, dots and commas right after a `$`, or an empty string."""
    return F.regexp_extract(text, SHOP_AMOUNT_PATTERN, 1)


def parse_amount_cents(token: Column) -> Column:
    """Parse a token like `1.234,56` (dot thousands separator, decimal comma) to integer cents.

    Returns null if the token has no digits, has multiple commas or exceeds `PRICE_LIMIT`.
    """
    normalized = F.translate(token, ",.", ".")
    padded = F.concat(
        F.lit("0"), normalized, F.when(normalized.endswith("."), "0").otherwise("")
    )
    return F.when(token.rlike("[0-9]"), parse_numeral_cents(padded))


def to_amount(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return _to_column(cents) / 100


def divide_rounded(numerator: Column, denominator: Column) -> Column:
    """Divide and round to an integer, half away from zero. Return null for a zero divisor."""
    dividend = numerator.cast("decimal(36,0)")
    divisor = denominator.cast("decimal(36,0)")
    doubled_quotient = F.when(
        divisor != 0, F.call_function("div", dividend * 2, divisor)
    )
    return F.call_function(
        "div", doubled_quotient + F.signum(doubled_quotient).cast("long"), F.lit(2)
    )


def percent_change(start: Column | str, end: Column | str) -> Column:
    """Return the percent change between two integer amounts, rounded exactly to two decimals."""
    start, end = _to_column(start), _to_column(end)
    return divide_rounded((end - start).cast("decimal(30,0)") * 10_000, start) / 100


def midpoint_cents(start: Column | str, end: Column | str) -> Column:
    """Return the mean of two amounts, rounded to integer cents."""
    return divide_rounded(_to_column(start) + _to_column(end), F.lit(2))


def ratio_sort_keys(start: Column | str, end: Column | str) -> list[Column]:
    """Return two sort keys that order price pairs by their exact ratio.

    A single double lacks the precision to distinguish all ratios of large prices. The ratio to
    seven decimals as a scaled integer, followed by the remainder as a double, is precise enough
    and sorts much faster than a decimal.
    """
    start = _to_column(start)
    scaled_end = _to_column(end) * 10_000_000
    return [F.call_function("div", scaled_end, start), (scaled_end % start) / start]


def _decimal_to_cents(value: Column) -> Column:
    return (value.try_cast("decimal(12,2)") * 100).cast("long")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
