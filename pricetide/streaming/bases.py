"""Baseline prices to compare incoming prices against, partitioned to minimize reads per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions import dates
from pricetide.operators.days import list_days
from pricetide.operators.observations import KEY_COLUMNS, filter_positive
from pricetide.operators.series import product_window
from pricetide.scratch import cached, materialize, create_scratch_folder
from pricetide.sources.keyed_table import KeyedTable


class BaselinePrices:
    """A snapshot of the positive daily prices, materialized in the shared scratch folder.

    `latest` holds each product's latest price, the only baseline needed for later-dated rows.
    Every other price is the baseline through the date of the next one, and `earlier` stores it
    under each month that interval overlaps. A late-arriving row thus only needs its own month.
    """

    def __init__(self, prices: DataFrame):
        spark = prices.sparkSession
        self.earlier = KeyedTable(
            spark,
            create_scratch_folder(spark),
            "month date, price_date date, product string, cents bigint, until date",
            key=["month", *KEY_COLUMNS],
            dated_by="month",
        )
        first_month = dates.month_start(F.date_add("price_date", 1))
        months = F.sequence(
            first_month, dates.month_start("until"), F.expr("INTERVAL 1 MONTH")
        )
        valid_to = F.lead("price_date").over(product_window())
        with cached(
            filter_positive(prices).select(
                *KEY_COLUMNS, "cents", valid_to.alias("until")
            )
        ) as intervals:
            self.latest = materialize(intervals.filter(F.isnull("until")).drop("until"))
            superseded_df = intervals.filter(F.isnotnull("until"))
            self.earlier.append(superseded_df.withColumn("month", F.explode(months)))

    def needed_by(self, incoming: DataFrame) -> DataFrame:
        """Return daily prices that include each incoming row's last prior price for its product."""
        latest_dates = self.latest.select(
            "product", F.col("price_date").alias("newest")
        )
        keys = incoming.select(*KEY_COLUMNS).distinct()
        late_days = list_days(
            keys.join(latest_dates, "product").filter("price_date <= newest")
        )
        if not late_days:
            return self.latest
        overlaps = (F.col("price_date") < late_days[-1]) & (
            F.col("until") >= late_days[0]
        )
        earlier_df = self.earlier.read(
            {day.replace(day=1) for day in late_days}
        ).filter(overlaps)
        return self.latest.unionByName(earlier_df.select(*self.latest.columns))
