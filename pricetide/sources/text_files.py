"""Read UTF-8 text files as DataFrames: catalog lines, backup lines and saved pages."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_iso_date
from pricetide.operators.skew import rank_within
from pricetide.sources import filesystem


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` recursively as `line_no, file_name, line`, numbering lines in path order.

    Lines may end in LF or CRLF. Large files are still read and numbered in parallel.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    return rank_within(lines, [], ["file", "block", "place"]).select(
        F.col("position").alias("line_no"), logical_file("file"), "line"
    )


def read_saved_pages(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read pages saved as `YYYY-MM-DD/SEQ_URL.html`, and return the pages and the rejected files.

    The URL in the name is percent-encoded. Pages have the `product_pages` columns, with the file
    modification time as `fetched_at`. Rejected files have a `file_name` and a `reason`:
    `bad_name`, `bad_date`, `bad_seq` or `bad_url`. An empty file is a page with no content, such
    as an empty response from the shop. Files whose names start with `.` or `_` are ignored.
    """
    pattern = r"/([0-9-]{10})/([0-9]+)_([^/]+)\.html\z"
    # Spark returns the path as a URI, so the embedded URL is double-encoded.
    day, seq, url = (
        F.regexp_extract("file_name", pattern, group) for group in (1, 2, 3)
    )
    files = read_whole_files(spark, path).select(
        seq.try_cast("long").alias("seq"),
        parse_iso_date(day).alias("price_date"),
        F.try_url_decode(F.try_url_decode(url)).alias("url"),
        F.col("text").alias("html"),
        F.col("written_at").alias("fetched_at"),
        "file_name",
    )
    reason = (
        F.when(~F.col("file_name").rlike(pattern), "bad_name")
        .when(F.isnull("price_date"), "bad_date")
        .when(F.isnull("seq"), "bad_seq")
        .when(F.isnull("url"), "bad_url")
    )
    rejected_df = files.select("file_name", reason.alias("reason")).dropna()
    return files.filter(reason.isNull()).drop("file_name"), rejected_df


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` recursively as one `file_name, written_at, text` row per file; names are URIs.

    Spark's scan returns no row for an empty file. The folder listing is therefore reconciled with
    the names from a metadata-only scan, which opens no files, and the missing files are added.
    Their names are collected to the driver, where Spark already holds the full listing.
    """
    metadata = ("_metadata.file_path", "_metadata.file_modification_time")
    text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # A URI without a host appears as `file:///a` in the listing but as `file:/a` in the scan.
    listed_df = filesystem.listed_files(files_df).select(
        F.regexp_replace("file_name", ":///", ":/")
    )
    skipped_uris = listed_df.subtract(files_df.select(metadata[0])).toArrow().column(0)
    mtimes = [
        filesystem.modified_at(spark, unquote(uri)) for uri in skipped_uris.to_pylist()
    ]
    written_at = pa.array(mtimes, pa.timestamp("us", "UTC"))
    empty_files = pa.table({"file_name": skipped_uris, "written_at": written_at})
    empty_files_df = spark.createDataFrame(empty_files).withColumn("text", F.lit(""))
    return empty_files_df.union(text_df.select(*metadata, "value"))


def logical_file(path_column: str) -> Column:
    """Derive `file_name` from a path, treating a folder of Spark `part-` files as one file."""
    return F.regexp_replace(path_column, r"/part-[0-9]{5}[^/]*\z", "").alias(
        "file_name"
    )
