"""Scraper activity metrics derived from page capture timestamps and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions import dates

BURST_GAP_SECONDS = 30 * 60


def capture_facts(pages: DataFrame) -> DataFrame:
    """Return deduplicated capture metadata: `seq, url, fetched_at, fetch_day, html_bytes`."""
    return pages.select(
        "seq",
        "url",
        "fetched_at",
        dates.utc_day("fetched_at").alias("fetch_day"),
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("html_bytes"),
    ).distinct()


def capture_hours(captures: DataFrame) -> DataFrame:
    """Count captures, distinct URLs, empty responses and bytes per UTC hour."""
    return captures.groupBy(dates.utc_hour("fetched_at").alias("hour_start")).agg(
        F.count("*").alias("n_captures"),
        F.count_distinct("url").alias("n_urls"),
        F.count_if(F.col("html_bytes") == 0).alias("n_blank"),
        F.sum("html_bytes").alias("html_bytes"),
    )


def fetch_slots(captures: DataFrame) -> DataFrame:
    """Aggregate each URL's captures into tumbling windows (slots) of `BURST_GAP_SECONDS`.

    A gap within a slot is too short to end a burst, so burst detection stays exact, and even a
    continuously polled URL produces only 48 rows per day.
    """
    slot = dates.epoch_slot("fetched_at", BURST_GAP_SECONDS).alias("slot")
    return captures.groupBy("fetch_day", "url", slot).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count("*").alias("n_captures"),
    )


def merge_slots(counts: DataFrame) -> DataFrame:
    """Merge `fetch_slots` snapshots into the latest state per slot. Counts only ever increase."""
    return counts.groupBy("fetch_day", "url", "slot").agg(
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
        F.max("n_captures").alias("n_captures"),
    )


def retry_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each URL's fetches on `BURST_GAP_SECONDS`, keeping bursts of two or more."""
    url_window = Window.partitionBy("url").orderBy("slot")
    gap_micros = F.unix_micros("first_fetch") - F.unix_micros(
        F.lag("last_fetch").over(url_window)
    )
    return (
        slots.withColumn("after_pause", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", F.count_if("after_pause").over(url_window))
        .groupBy("url", "burst")
        .agg(
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("n_captures").alias("n_captures"),
        )
        .filter(F.col("n_captures") >= 2)
        .drop("burst")
    )
