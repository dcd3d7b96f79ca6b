"""Builders for the daily report and its messages and digest. This module does not send them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.functions.text import escape_html, format_template, format_percent
from pricetide.operators.availability import unavailable_counts
from pricetide.operators.basket import endpoint_prices, period_changes
from pricetide.operators.month_summary import month_summaries
from pricetide.operators.movers import (
    DEFAULT_LIST_SIZE,
    mover_lists,
    format_movers,
    period_movers,
)
from pricetide.operators.wording import SPANISH_TEMPLATES, ReportTemplates

FEED_CHANNEL = "feed"
CHAT_CHANNEL = "chat"
CHAT_LIST_SIZE = 6

_SIDES = ("risers", "fallers")


def daily_report(
    prices: DataFrame,
    days: Collection[date] | None = None,
    list_size: int = DEFAULT_LIST_SIZE,
    wording: ReportTemplates = SPANISH_TEMPLATES,
) -> DataFrame:
    """Report month-to-date change, movers and unavailable products for `days` (default: all).

    `branch` is `no_data`, `month_end` or `month_to_date`. The lists are null when there is no data,
    and empty when there is data but no entries.
    """
    has_data = F.col("status") != "missing_day"
    branch = (
        F.when(~has_data, "no_data")
        .when(dates.is_month_end("as_of"), "month_end")
        .otherwise("month_to_date")
    )
    list_columns = {side: F.coalesce(format_movers(side), F.lit("")) for side in _SIDES}
    list_columns["unavailable"] = F.coalesce("unavailable", F.lit(""))
    list_columns["n_unavailable"] = F.coalesce("n_unavailable", F.lit(0))
    return (
        month_summaries(prices, days, list_size)
        .select(
            "as_of",
            branch.alias("branch"),
            "status",
            "n_products",
            "change_pct",
            *[
                F.when(has_data, value).alias(name)
                for name, value in list_columns.items()
            ],
        )
        .withColumn("headline", _headline(wording))
    )


def period_report(prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the daily report's metrics and mover lists for each requested period and list size."""
    movers = mover_lists(period_movers(prices, requests), "request_id")
    unavailable = unavailable_counts(endpoint_prices(prices, requests))
    has_data = F.col("status") != "missing_day"
    list_columns = {side: F.coalesce(format_movers(side), F.lit("")) for side in _SIDES}
    list_columns["n_unavailable"] = F.coalesce("n_unavailable", F.lit(0))
    return (
        period_changes(prices, requests)
        .join(movers, "request_id", "left")
        .join(unavailable, F.col("as_of") == F.col("end_date"), "left")
        .select(
            "request_id",
            "status",
            "change_pct",
            *[
                F.when(has_data, value).alias(name)
                for name, value in list_columns.items()
            ],
        )
    )


def period_headline(
    start: date, end: date, wording: ReportTemplates = SPANISH_TEMPLATES
) -> Column:
    """Build the headline for the `period_report` row covering `start` to `end`."""
    period_bounds = {"start": F.lit(str(start)), "end": F.lit(str(end))}
    return F.when(
        F.col("status") == "missing_day",
        format_template(wording.no_period_data, **period_bounds),
    ).otherwise(
        format_template(wording.period, change=_change_text(wording), **period_bounds)
    )


def filter_unsent(df: DataFrame, ledger: DataFrame, channel: str) -> DataFrame:
    """Keep rows whose `as_of` date is not recorded in the ledger for `channel`."""
    return df.join(_sent_days(ledger, channel), "as_of", "left_anti")


def feed_messages(
    report: DataFrame, weekly: DataFrame, wording: ReportTemplates = SPANISH_TEMPLATES
) -> DataFrame:
    """Build the ordered public feed messages for each day of a daily report.

    A day without data gets only a notice. The first of a month, which has no change yet, gets a
    greeting instead of the daily metrics. Mondays also include the weekly report.
    """
    has_data = F.col("branch") != "no_data"
    is_new_month = has_data & dates.is_month_start("as_of")
    is_regular_day = has_data & ~is_new_month
    direction = F.when(F.col("direction") == "fell", wording.fell).otherwise(
        wording.rose
    )
    week_values = {
        "week": F.col("week_no"),
        "prior_week": F.col("prior_week_no"),
        "direction": direction,
    }

    def build_weekly_message(kind: str, template: str, figure: Column) -> Column:
        text = format_template(template, change=_percent_text(figure), **week_values)
        return _build_message(has_data & figure.isNotNull(), kind, text, figure=figure)

    weekly_metrics = weekly.drop("n_products").withColumnRenamed(
        "change_pct", "week_pct"
    )
    return _explode_messages(
        report.join(weekly_metrics, "as_of", "left"),
        _build_message(~has_data, "no_data", F.col("headline")),
        _build_message(
            is_new_month, "new_month", _fill_date_template(wording.new_month)
        ),
        build_weekly_message(
            "week_over_week", wording.week_over_week, F.col("week_over_week_pct")
        ),
        build_weekly_message("weekly_change", wording.weekly_change, F.col("week_pct")),
        *_daily_messages(is_regular_day, wording),
    )


def chat_messages(
    report: DataFrame, wording: ReportTemplates = SPANISH_TEMPLATES
) -> DataFrame:
    """Build each report day's chat digest: a greeting, then the metrics or a no-data notice."""
    has_data = F.col("branch") != "no_data"
    return _explode_messages(
        report,
        _build_message(F.lit(True), "greeting", _fill_date_template(wording.greeting)),
        _build_message(~has_data, "no_data", F.col("headline")),
        *_daily_messages(has_data, wording),
    )


def html_digest(
    report: DataFrame, ledger: DataFrame, wording: ReportTemplates = SPANISH_TEMPLATES
) -> DataFrame:
    """Add the email digest to a daily report: `html`, its escaped parts, and `feed_pending`."""
    lists_html = format_template(
        wording.digest_lists,
        risers=F.col("risers_html"),
        fallers=F.col("fallers_html"),
        n_unavailable=F.col("n_unavailable"),
        unavailable=escape_html(F.col("unavailable")),
    )
    html = _fill_date_template(
        wording.digest,
        headline=escape_html(F.col("headline")),
        lists=F.coalesce(lists_html, F.lit("")),
        feed=F.when(F.col("feed_pending"), wording.feed_pending).otherwise(
            wording.feed_sent
        ),
    )
    digest_columns = {
        "month_name": dates.month_name("as_of"),
        **{f"{side}_html": escape_html(F.col(side)) for side in _SIDES},
        "feed_pending": F.isnull("sent"),
    }
    return (
        report.join(_sent_days(ledger, FEED_CHANNEL), "as_of", "left")
        .withColumns(digest_columns)
        .withColumn("html", html)
        .drop("sent")
    )


def _sent_days(ledger: DataFrame, channel: str) -> DataFrame:
    days = ledger.filter(F.col("channel") == channel).select("as_of").distinct()
    return F.broadcast(days.withColumn("sent", F.lit(True)))


def _fill_date_template(template: str, **values: Column) -> Column:
    return format_template(
        template, day=F.dayofmonth("as_of"), month=dates.month_name("as_of"), **values
    )


def _percent_text(figure: Column) -> Column:
    return F.concat(format_percent(figure), F.lit("%"))


def _change_text(wording: ReportTemplates) -> Column:
    return F.coalesce(_percent_text(F.col("change_pct")), F.lit(wording.no_change))


def _headline(wording: ReportTemplates) -> Column:
    change = _change_text(wording)
    return (
        F.when(F.col("branch") == "no_data", _fill_date_template(wording.no_data))
        .when(
            F.col("branch") == "month_end",
            _fill_date_template(wording.month_end, change=change),
        )
        .otherwise(_fill_date_template(wording.month_to_date, change=change))
    )


def _daily_messages(condition: Column, wording: ReportTemplates) -> list[Column]:
    change = F.col("change_pct")
    messages = [
        _build_message(
            condition & change.isNotNull(), "headline", F.col("headline"), figure=change
        )
    ]
    templates = (
        (wording.risers, wording.no_risers),
        (wording.fallers, wording.no_fallers),
    )
    for side, (template, empty_template) in zip(_SIDES, templates, strict=True):
        movers = F.col(side)
        text = F.when(movers == "", _fill_date_template(empty_template)).otherwise(
            _fill_date_template(template, movers=movers)
        )
        messages.append(_build_message(condition, side, text, movers=movers))
    return messages


def _build_message(
    condition: Column,
    kind: str,
    text: Column,
    figure: Column | None = None,
    movers: Column | None = None,
) -> Column:
    """Return a message struct where `condition` is true, and null otherwise."""
    message = F.struct(
        F.lit(kind).alias("kind"),
        F.lit(figure).cast("double").alias("figure"),
        F.lit(movers).cast("string").alias("movers"),
        text.alias("text"),
    )
    return F.when(condition, message)


def _explode_messages(report: DataFrame, *messages: Column) -> DataFrame:
    exploded = report.select("as_of", F.posexplode(F.array_compact(F.array(*messages))))
    return exploded.select("as_of", (F.col("pos") + 1).alias("position"), "col.*")
