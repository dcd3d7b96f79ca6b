"""Definitions of all job outputs, stored under a single root folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.functions.text import quote_identifier
from pricetide.operators.arrivals import merge_readings
from pricetide.operators.captures import merge_slots
from pricetide.operators.observations import KEY_COLUMNS
from pricetide.scratch import create_scratch_folder
from pricetide.sources import filesystem
from pricetide.sources.keyed_table import KeyedTable
from pricetide.sources.layout import TARGET_FILE_BYTES
from pricetide.sources.merged_table import MergeOnReadTable
from pricetide.sources.published import PublishedFolder

_OBSERVATION_SCHEMA = "seq bigint, price_date date, product string, price double"
_READING_TYPE = "struct<price_date: date, seq: bigint, cents: bigint>"
_METRICS_SCHEMA = (
    "as_of date, status string, n_products bigint, start_total double, end_total double,"
    " change_pct double, midpoint double"
)


class Warehouse:
    """The output tables of one deployment, with a target file size of `file_bytes`."""

    def __init__(
        self, spark: SparkSession, root: str, file_bytes: int = TARGET_FILE_BYTES
    ):
        self.spark = spark
        self.root = str(root)
        self.file_bytes = file_bytes

        # One price per date and product. The other columns record lineage: `source` is the
        # input type and `seq` the source row; the rest apply only to some input types.
        self.history = self._table(
            "history",
            "price_date date, product string, cents bigint, source string, seq bigint,"
            " n_rows bigint, status string, snapshot_date date, replaced_cents bigint",
            key=KEY_COLUMNS,
            dated_by="price_date",
        )
        self.catalog = self._table(
            "catalog",
            "name string, line_no bigint, quantity_raw string, url string, pricing string,"
            " portion decimal(6,3), action string",
            key=["name"],
        )

        # Tables derived from the history, refreshed incrementally for changed days.
        self.daily_figures = self._daily_table("daily_figures", _METRICS_SCHEMA)
        self.day_counts = self._daily_table("day_counts", "as_of date, n_stored bigint")
        self.week_figures = self._daily_table(
            "week_figures",
            "week_start date, n_products bigint, change_pct double, midpoint_cents bigint",
        )
        self.index_links = self._daily_table(
            "index_links",
            "price_date date, previous_date date, n_products bigint, link double",
        )
        self.price_series = self._table(
            "price_series",
            "price_date date, product string, cents bigint",
            key=KEY_COLUMNS,
            dated_by="price_date",
            clustered_by="product",
        )
        self.dashboard_series = self._table(
            "dashboard_series",
            "request_id bigint, product string, price_date date, price double",
            key=["request_id", *KEY_COLUMNS],
            dated_by="price_date",
            clustered_by="request_id",
        )
        self.dashboard_days = self._daily_table(
            "dashboard_days",
            "as_of date, n_dashboard_rows bigint, dashboard_total double",
        )

        # Validation results: accepted and quarantined input.
        self.accepted_prices = self._table(
            "accepted_prices",
            f"{_OBSERVATION_SCHEMA}, received_at timestamp",
            key=["seq"],
            dated_by="price_date",
        )
        self.rejected_prices = self._table(
            "quarantine/prices",
            f"{_OBSERVATION_SCHEMA}, received_at timestamp, reason string",
            key=["seq"],
            dated_by="price_date",
        )
        self.rejected_lines = self._table(
            "quarantine/lines",
            "file_name string, line_no bigint, line string, reason string",
            key=["file_name", "line_no", "line"],
        )
        self.rejected_files = self._table(
            "quarantine/files", "file_name string, reason string", key=["file_name"]
        )
        self.rejected_outliers = self._table(
            "quarantine/outliers",
            "price_date date, product string, price double, n_neighbours bigint,"
            " median_price double, reason string",
            key=KEY_COLUMNS,
            dated_by="price_date",
        )
        self.extraction_problems = self._table(
            "extraction_problems",
            "price_date date, product string, pricing string, url string, status string",
            key=KEY_COLUMNS,
            dated_by="price_date",
        )

        # Reports pending delivery, and the dates already sent to each channel.
        self.outbox = self._table(
            "outbox/messages",
            "channel string, as_of date, position int, kind string, figure double, movers string,"
            " text string",
            key=["channel", "as_of", "position"],
        )
        self.digests = self._table(
            "outbox/digests",
            "as_of date, month_name string, status string, n_products bigint, change_pct double,"
            " risers string, fallers string, risers_html string, fallers_html string,"
            " n_unavailable bigint, feed_pending boolean, html string",
            key=["as_of"],
            dated_by="as_of",
        )
        self.ledger = self._table(
            "ledger", "as_of date, channel string", key=["as_of", "channel"]
        )

        # Streaming state and output tables.
        self.observation_log = self._table(
            "observation_log", _OBSERVATION_SCHEMA, key=["seq"], dated_by="price_date"
        )
        self.live_figures = self._table("live_figures", _METRICS_SCHEMA, key=["as_of"])
        readings = self._table(
            "price_readings",
            f"product string, newest {_READING_TYPE}, priced {_READING_TYPE}",
            key=["product"],
        )
        self.current_prices = MergeOnReadTable(readings, merge_readings)
        self.alerts = self._table(
            "alerts",
            f"{_OBSERVATION_SCHEMA}, base_date date, base_price double, change_pct double",
            key=["seq"],
            dated_by="price_date",
        )
        self.capture_hours = self._table(
            "capture_hours",
            "hour_start timestamp, n_captures bigint, n_urls bigint, n_blank bigint,"
            " html_bytes bigint",
            key=["hour_start"],
        )
        slots = self._table(
            "fetch_slots",
            "fetch_day date, url string, slot bigint, first_fetch timestamp, last_fetch timestamp,"
            " n_captures bigint",
            key=["url", "slot"],
            dated_by="fetch_day",
            period="day",
        )
        self.fetch_slots = MergeOnReadTable(slots, merge_slots)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, for a trial run of a job."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return filesystem.join(self.root, *parts)

    def prices(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the stored history as `price_date, product, cents`, optionally limited to `days`."""
        return self.history.read(days).select(*KEY_COLUMNS, "cents")

    def active_catalog(self) -> DataFrame:
        """Read the stored catalog, excluding retired entries."""
        return self.catalog.read().filter("action != 'retired'")

    def wide_history(self, products: Sequence[str]) -> KeyedTable:
        """Return the wide table, with one row per date and one price column per product."""
        price_ddl = "".join(
            f", {quote_identifier(product)} double" for product in products
        )
        return self._table(
            "wide_history",
            f"id bigint, fecha date{price_ddl}",
            key=["fecha"],
            dated_by="fecha",
        )

    def capture_log(self, stream_name: str) -> KeyedTable:
        """Return the log of captures seen by a stream, each with its time bucket as `period`."""
        return self._table(
            f"capture_logs/{stream_name}",
            "seq bigint, url string, fetched_at timestamp, fetch_day date, html_bytes bigint,"
            " period bigint",
            key=["seq"],
            dated_by="fetch_day",
            period="day",
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a derived plain Parquet table once the write is complete, and read it back."""
        path = self.path("derived", name)
        PublishedFolder(self.spark, path).replace(df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def _table(self, name: str, ddl: str, **options) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), ddl, file_bytes=self.file_bytes, **options
        )

    def _daily_table(self, name: str, ddl: str) -> KeyedTable:
        """Define a table keyed by the date in its first column."""
        date_column = ddl.split()[0]
        return self._table(name, ddl, key=[date_column], dated_by=date_column)
