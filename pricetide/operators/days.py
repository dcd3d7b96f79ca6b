"""Calendar tables and date lists, which stay small because they have one entry per day."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import dates


def observed_days(df: DataFrame, output_column: str = "as_of") -> DataFrame:
    """Return the distinct `price_date` values as `output_column`."""
    return df.select(F.col("price_date").alias(output_column)).distinct()


def calendar_days(df: DataFrame) -> DataFrame:
    """Build an `as_of` date spine from the earliest to the latest `price_date`."""
    range_df = df.agg(
        F.sequence(F.min("price_date"), F.max("price_date")).alias("days")
    )
    return range_df.select(F.explode("days").alias("as_of"))


def calendar_mondays(df: DataFrame) -> DataFrame:
    """Return an `as_of` row for each Monday from the earliest to the latest `price_date`."""
    return calendar_days(df).filter(dates.is_monday("as_of"))


def list_days(df: DataFrame, column: str = "price_date") -> list[date]:
    """Collect a column's distinct dates into a sorted list, for use in file-pruning filters."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def date_range(days: Collection[date]) -> list[date]:
    """Return every date from the earliest to the latest of `days`, inclusive."""
    ordinals = range(min(days).toordinal(), max(days).toordinal() + 1) if days else ()
    return [date.fromordinal(ordinal) for ordinal in ordinals]


def create_days_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with the given dates in an `as_of` column."""
    return spark.range(1, numPartitions=1).select(
        F.explode(dates.day_array(days)).alias("as_of")
    )


def get_max_date(df: DataFrame) -> date | None:
    """Return the latest `price_date`, or None if there are no rows."""
    return df.agg(F.max("price_date")).first()[0]


def with_month_starts(days: Iterable[date]) -> set[date]:
    """Return `days` plus their month starts, the dates needed for month-to-date metrics."""
    return {required_day for day in days for required_day in (day, day.replace(day=1))}


def with_week_boundaries(days: Iterable[date]) -> set[date]:
    """Return each Monday in `days` plus the start and end of the two prior weeks it reports on."""
    mondays = [day for day in days if day.weekday() == 0]
    return {
        monday - timedelta(days=offset)
        for monday in mondays
        for offset in (0, 1, 7, 8, 14)
    }


def days_of_months(month_starts: Iterable[date]) -> set[date]:
    """Return every date in the months that begin on `month_starts`."""
    return {
        month_start + timedelta(days=offset)
        for month_start in month_starts
        for offset in range(monthrange(month_start.year, month_start.month)[1])
    }


def get_dependent_days(days: Collection[date]) -> set[date]:
    """Return the dates whose month-to-date metrics depend on prices from `days`."""
    return set(days) | days_of_months(day for day in days if day.day == 1)


def report_calendar(df: DataFrame) -> DataFrame:
    """Build a date dimension with the reporting dates and labels for each day of the history."""
    observed_dates = observed_days(df).withColumn("observed", F.lit(True))
    week_start = dates.week_start("as_of")
    return (
        calendar_days(df)
        .join(F.broadcast(observed_dates), "as_of", "left")
        .select(
            "as_of",
            F.col("observed").isNotNull().alias("has_data"),
            dates.month_start("as_of").alias("month_start"),
            F.last_day("as_of").alias("month_end"),
            F.date_add(F.last_day("as_of"), 1).alias("next_month_start"),
            dates.is_month_start("as_of").alias("is_month_start"),
            dates.is_month_end("as_of").alias("is_month_end"),
            dates.is_monday("as_of").alias("is_monday"),
            dates.month_name("as_of").alias("month_name"),
            dates.iso_week("as_of").alias("iso_week"),
            dates.iso_week("as_of", weeks_back=1).alias("previous_iso_week"),
            week_start.alias("week_start"),
            F.date_sub(week_start, 7).alias("last_week_start"),
            F.date_sub(week_start, 1).alias("last_week_end"),
            dates.numbered_week("as_of").alias("numbered_week"),
        )
    )
