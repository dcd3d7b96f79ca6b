"""Daily nowcasts of the basket's month-end price change.

The rest of the month is extrapolated from the drift in recent months. The prediction interval is
estimated from nowcast errors in completed months, normalized by the number of days remaining.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.basket import month_pairs
from pricetide.operators.days import calendar_days

# Prior standard deviation of the basket's daily log change, needed until there are completed
# months, and the prior's weight expressed as a number of observed days.
_PRIOR_DAILY_SPREAD = 0.003
_PRIOR_DAYS = 15

# A price change beyond this factor within a month is treated as an extraction error.
_OUTLIER_FACTOR = 3


def month_end_nowcast(
    prices: DataFrame, coverage: float = 0.9, lookback_months: int = 6
) -> DataFrame:
    """Estimate the month-end change and its prediction interval for every day in the history.

    The columns are `as_of, status, days_left, change_pct, nowcast_pct, low_pct, high_pct,
    final_pct`. Days with a month-to-date change are `ok`. Other days use the month's last known
    change (`carried`), or zero if there is none (`no_base`), with a correspondingly wider interval.

    `coverage` is the target fraction of days on which the interval contains the outcome. Only
    `final_pct`, the actual outcome included for evaluation, uses prices dated after `as_of`.
    """
    month_window = Window.partitionBy("month_number")
    lookback_window = Window.orderBy("month_number").rangeBetween(-lookback_months, -1)
    horizon_days = F.datediff(F.last_day("as_of"), "known_on")
    elapsed_days = F.dayofmonth("known_on") - 1

    def lookback_sum(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(lookback_window), F.lit(0))

    is_final = horizon_days == 0
    is_last_day = F.col("days_left") == 0
    drift = (lookback_sum(F.when(is_last_day, F.col("steady"))) + F.col("steady")) / (
        lookback_sum(F.when(is_last_day, elapsed_days)) + elapsed_days + _PRIOR_DAYS
    )
    expected = F.when(is_final, F.col("change")).otherwise(
        F.col("lasting") + drift * horizon_days
    )
    is_scored = ~is_final & F.isnotnull("change")
    daily_squared_error = F.when(
        is_scored, (F.col("final") - F.col("expected")) ** 2 / horizon_days
    )
    daily_variance = (
        lookback_sum(daily_squared_error) + _PRIOR_DAYS * _PRIOR_DAILY_SPREAD**2
    ) / (F.count(daily_squared_error).over(lookback_window) + _PRIOR_DAYS)
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
        daily_variance * horizon_days
    )
    return (
        _forward_fill_changes(
            calendar_days(prices).join(_log_changes(prices), "as_of", "left")
        )
        .withColumn("expected", expected)
        .withColumn(
            "final", F.max(F.when(is_final, F.col("change"))).over(month_window)
        )
        .withColumn("margin", margin)
        .select(
            "as_of",
            "status",
            "days_left",
            _log_change_to_percent(F.col("change")).alias("change_pct"),
            _log_change_to_percent(F.col("expected")).alias("nowcast_pct"),
            _log_change_to_percent(F.col("expected") - F.col("margin")).alias(
                "low_pct"
            ),
            _log_change_to_percent(F.col("expected") + F.col("margin")).alias(
                "high_pct"
            ),
            _log_change_to_percent(F.col("final")).alias("final_pct"),
        )
    )


def _forward_fill_changes(daily_changes: DataFrame) -> DataFrame:
    """Forward-fill `lasting` and `steady` within each month, with their source date in `known_on`."""
    month_to_date_window = Window.partitionBy(dates.month_start("as_of")).orderBy(
        "as_of"
    )
    known_on = F.max(F.when(F.isnotnull("change"), F.col("as_of"))).over(
        month_to_date_window
    )
    status = (
        F.when(F.isnotnull("change"), "ok")
        .when(known_on.isNull(), "no_base")
        .otherwise("carried")
    )
    filled_columns = (
        F.coalesce(
            F.last(name, ignorenulls=True).over(month_to_date_window), F.lit(0.0)
        ).alias(name)
        for name in ("lasting", "steady")
    )
    return daily_changes.select(
        "as_of",
        "change",
        *filled_columns,
        status.alias("status"),
        F.coalesce(known_on, dates.month_start("as_of")).alias("known_on"),
        F.datediff(F.last_day("as_of"), "as_of").alias("days_left"),
        (F.year("as_of") * 12 + F.month("as_of")).alias("month_number"),
    )


def _log_changes(prices: DataFrame) -> DataFrame:
    """Compute three month-to-date log changes for each day.

    `change` is the published value. `lasting` excludes the current day's outliers, which do not
    persist to month end, but keeps the first day's, which remain in the base. `steady` excludes
    both to measure the underlying price drift.
    """
    start = F.col("start_cents")
    end = F.col("end_cents")

    def log_change(included_end: Column) -> Column:
        included_start = F.when(included_end.isNotNull(), start)
        return F.log(F.try_divide(F.sum(included_end), F.sum(included_start)))

    ratio = end / start
    adjusted_end = F.when(ratio > _OUTLIER_FACTOR, start).otherwise(end)
    inlier_end = F.when(ratio.between(1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR), end)
    return (
        month_pairs(prices)
        .groupBy(F.col("end_date").alias("as_of"))
        .agg(
            log_change(end).alias("change"),
            log_change(adjusted_end).alias("lasting"),
            F.coalesce(log_change(inlier_end), F.lit(0.0)).alias("steady"),
        )
        .dropna()
    )


def _log_change_to_percent(log_change: Column) -> Column:
    return F.round(F.expm1(log_change) * 100, 2)
