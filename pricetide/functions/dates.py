"""Date expressions that are independent of the system clock, time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names used in reports.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def is_month_start(day: Column | str) -> Column:
    """Check whether the date is the first day of its month."""
    return F.dayofmonth(day) == 1


def is_month_end(day: Column | str) -> Column:
    """Check whether the date is the last day of its month."""
    return is_month_start(F.date_add(day, 1))


def is_monday(day: Column | str) -> Column:
    """Check whether the date is a Monday."""
    return F.weekday(day) == 0


def month_name(day: Column | str) -> Column:
    """Return the capitalized Spanish month name."""
    return F.element_at(F.split(F.lit(" ".join(MONTH_NAMES)), " "), F.month(day))


def iso_week(day: Column | str, weeks_back: int = 0) -> Column:
    """Return the ISO week number (1 to 53) of the date `weeks_back` weeks before `day`."""
    return F.weekofyear(F.date_sub(day, 7 * weeks_back))


def numbered_week(day: Column | str) -> Column:
    """Return the week number, with week 1 starting on the year's first Monday and 0 before it."""
    return F.floor((F.dayofyear(day) - F.weekday(day) + 6) / 7).cast("int")


def numbered_week_start(year: Column, week: Column) -> Column:
    """Return the Monday of the given week, using the `numbered_week` convention."""
    first_monday = week_start(F.make_date(year, F.lit(1), F.lit(7)))
    return F.date_add(first_monday, (week - 1) * 7)


def parse_iso_date(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any trailing time. Return null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def epoch_slot(timestamp: Column | str, interval_seconds: int) -> Column:
    """Return the number of whole intervals between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / interval_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_slot(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_slot(timestamp, 3_600) * 3_600)


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the file scan."""
    literals = _date_literals(days)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def day_array(days: Iterable[date]) -> Column:
    """Return the distinct dates as a sorted array literal."""
    return F.expr(f"array({_date_literals(days)})").cast("array<date>")


def count_days_on_or_before(column: str, days: Iterable[date]) -> Column:
    """Count the distinct `days` on or before the column's date using binary search."""
    sorted_days = sorted(set(days))

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_earlier = f"`{column}` < {_date_literals([sorted_days[mid]])}"
        return f"if({is_earlier}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.expr(build_search_expr(0, len(sorted_days)))


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
