"""Weekly basket metrics.

A week's basket contains the products priced on both its Monday and its Sunday. Weeks are compared
by the midpoints of their Monday and Sunday totals.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.money import midpoint_cents, percent_change, to_amount
from pricetide.functions.text import change_direction
from pricetide.operators.basket import (
    basket_totals,
    period_to_date_pairs,
    period_changes,
)
from pricetide.operators.days import (
    calendar_mondays,
    create_days_df,
    list_days,
    date_range,
)


def week_pairs(prices: DataFrame, mondays: Collection[date]) -> DataFrame:
    """Pair prices on the given Mondays with the following Sundays. Other dates are not read."""
    sundays = [monday + timedelta(days=6) for monday in mondays]
    boundary_prices = prices.filter(
        dates.is_in_days("price_date", [*mondays, *sundays])
    )
    return period_to_date_pairs(boundary_prices, dates.week_start).filter(
        F.weekday("end_date") == 6
    )


def week_figures(
    prices: DataFrame, mondays: Collection[date] | None = None
) -> DataFrame:
    """Return `week_start, n_products, change_pct, midpoint_cents` for `mondays` (default: all)."""
    mondays = _list_mondays(prices) if mondays is None else mondays
    weeks = create_days_df(prices.sparkSession, mondays).toDF("start_date")
    return weeks.join(
        basket_totals(week_pairs(prices, mondays)), "start_date", "left"
    ).select(
        F.col("start_date").alias("week_start"),
        F.coalesce("n_products", F.lit(0)).alias("n_products"),
        percent_change("start_cents", "end_cents").alias("change_pct"),
        midpoint_cents("start_cents", "end_cents").alias("midpoint_cents"),
    )


def weekly_changes(prices: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Return dates and basket metrics per `week_year, week_no` (default: the full history).

    Week 1 starts on the year's first Monday.
    """
    if weeks is None:
        weeks = calendar_mondays(prices).select(
            F.year("as_of").alias("week_year"),
            dates.numbered_week("as_of").alias("week_no"),
        )
    monday = dates.numbered_week_start(F.col("week_year"), F.col("week_no"))
    periods = weeks.withColumns(
        {"start_date": monday, "end_date": F.date_add(monday, 6)}
    )
    return period_changes(prices, periods)


def weekly_report(prices: DataFrame) -> DataFrame:
    """For each Monday, report the previous week's intra-week and week-over-week changes."""
    return weekly_report_from_metrics(week_figures(prices))


def weekly_report_from_metrics(metrics: DataFrame) -> DataFrame:
    """Build the weekly report from `week_figures` output, which must include weeks without data."""
    week_window = Window.orderBy("week_start")
    last_midpoint, prior_midpoint = (
        F.lag("midpoint_cents", offset).over(week_window) for offset in (1, 2)
    )
    report = metrics.select(
        F.col("week_start").alias("as_of"),
        dates.iso_week("week_start", weeks_back=1).alias("week_no"),
        dates.iso_week("week_start", weeks_back=2).alias("prior_week_no"),
        F.lag("n_products", 1, 0).over(week_window).alias("n_products"),
        F.lag("n_products", 2, 0).over(week_window).alias("prior_n_products"),
        F.lag("change_pct").over(week_window).alias("change_pct"),
        to_amount(last_midpoint).alias("midpoint"),
        to_amount(prior_midpoint).alias("prior_midpoint"),
        percent_change(prior_midpoint, last_midpoint).alias("week_over_week_pct"),
    )
    return report.withColumn("direction", change_direction(F.col("week_over_week_pct")))


def compare_weeks(prices: DataFrame) -> DataFrame:
    """Compare each year's numbered weeks (at most 53) pairwise, with `week2` as the baseline."""
    week_metrics = F.struct(
        dates.numbered_week("week_start").alias("no"), "change_pct", "midpoint_cents"
    )
    year = F.year("week_start")
    return (
        week_figures(prices)
        .select(
            year.alias("week_year"),
            week_metrics.alias("week"),
            F.collect_list(week_metrics).over(Window.partitionBy(year)).alias("bases"),
        )
        .withColumn("base", F.explode("bases"))
        .select(
            "week_year",
            F.col("week.no").alias("week1"),
            F.col("base.no").alias("week2"),
            F.col("week.change_pct").alias("change1_pct"),
            F.col("base.change_pct").alias("change2_pct"),
            to_amount("week.midpoint_cents").alias("midpoint1"),
            to_amount("base.midpoint_cents").alias("midpoint2"),
            percent_change("base.midpoint_cents", "week.midpoint_cents").alias(
                "difference_pct"
            ),
        )
    )


def constant_basket_weeks(prices: DataFrame) -> DataFrame:
    """Compute week-over-week change on products in both weeks, so stock-outs do not affect it."""
    cost = F.col("start_cents") + F.col("end_cents")
    mondays = _list_mondays(prices)
    product_costs = (
        week_pairs(prices, mondays)
        .withColumn("days_back", F.explode(F.lit([7, 14])))
        .groupBy(F.date_add("start_date", "days_back").alias("as_of"), "product")
        .agg(
            F.max(F.when(F.col("days_back") == 7, cost)).alias("last"),
            F.max(F.when(F.col("days_back") == 14, cost)).alias("prior"),
        )
    )
    in_both_weeks = F.isnotnull("last") & F.isnotnull("prior")
    prior_total, last_total = (
        F.sum(F.when(in_both_weeks, F.col(week))) for week in ("prior", "last")
    )
    changes = product_costs.groupBy("as_of").agg(
        F.count_if(in_both_weeks).alias("n_common"),
        F.count_if(F.isnull("prior")).alias("n_entered"),
        F.count_if(F.isnull("last")).alias("n_left"),
        percent_change(prior_total, last_total).alias("change_pct"),
    )
    return (
        create_days_df(prices.sparkSession, mondays)
        .join(changes, "as_of", "left")
        .fillna(0, ["n_common", "n_entered", "n_left"])
    )


def _list_mondays(prices: DataFrame) -> list[date]:
    return [day for day in date_range(list_days(prices)) if day.weekday() == 0]
