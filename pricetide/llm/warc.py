"""Read and write pages as WARC 1.1 archives.

Each record is a separate gzip member, so it can be fetched by offset and length. Tasks stream
files on mounted filesystems directly. Other URIs, such as `s3a://` or `hdfs://`, go through Spark
to use its connectors and credentials; in that case a task holds an entire archive in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from io import BytesIO
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.arrays import slice_by_bytes
from pricetide.operators.skew import fits_broadcast, salted_join
from pricetide.scratch import discard, materialize
from pricetide.session import get_shuffle_partitions
from pricetide.sources import filesystem

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31
_READ_BYTES = 32 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_FILE_SCHEME = "file:"
# Approximate row size and maximum rows per file when writing archives through Spark.
_CHUNK_BYTES = 1024 * 1024
_CHUNKS_PER_ARCHIVE = 32


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `pages` (`page_id, url, html`) to a new `folder`.

    Returns the `file` path of each archive. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the lowest page ID is written as a response and the others as revisits that
    refer to it. Rows that share the lowest ID or have a null ID are also written as responses.

    A null `html` defaults to an empty payload, a null `url` to `about:blank`, and a null timestamp
    to the Unix epoch. Spaces and control characters in URLs are percent-encoded. Page IDs are
    stored in the extension fields `WARC-Page-ID` and `WARC-Refers-To-Page-ID`. Large pages are not
    segmented, and empty input produces no archives.
    """
    if filesystem.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    folder = filesystem.qualify_path(pages.sparkSession, folder)
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit(_PLACEHOLDER_URL))).alias("url"),
        F.coalesce(F.unix_seconds(captured_at), F.lit(0)).alias("time"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    headers = materialize(
        captures.where(
            F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
        ).drop("payload")
    )
    originals = (
        headers.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url", "time")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    revisits = materialize(
        salted_join(
            headers.select("page_id", "digest"),
            originals,
            "digest",
            spread_by="page_id",
        )
        .where("page_id != original.page_id")
        .dropDuplicates(["page_id", "digest"])
        .drop("n"),
        replacing=headers,
    )
    # Broadcast the revisits when they are small enough, to avoid shuffling the pages.
    revisit_lookup = F.broadcast(revisits) if fits_broadcast(revisits) else revisits
    write = (
        _stream_archives if folder.startswith(_FILE_SCHEME) else _write_through_spark
    )
    archives = write(
        captures.join(revisit_lookup, ["page_id", "digest"], "left"),
        folder,
        compression_level,
    )
    discard(revisits)
    return archives


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.warc.gz` files under `folder` in a `file` column."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("file"))


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records of each `file` in `archives` using `RECORD_SCHEMA`.

    A response's size and digest are computed from the bytes read. A revisit has no payload and
    reports those of its original. A truncated archive or a digest mismatch raises an error.
    """
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            for row in _read_archive(**archive.as_py()):
                rows.append(row)
                buffered_bytes += 1024 + len(row["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    spark = archives.sparkSession
    is_mounted = F.col("file").rlike(f"^({_FILE_SCHEME}|/)")
    files = archives.where(is_mounted).select(
        "file", F.lit(None).cast("binary").alias("content")
    )
    files = files.repartition(get_shuffle_partitions(spark), "file")
    if remote_files := archives.where(~is_mounted).select("file").collect():
        # Escape special characters because Spark treats paths as glob patterns.
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for (file,) in remote_files]
        files = files.union(
            spark.read.load(paths, "binaryFile").select("path", "content")
        )
    return files.mapInArrow(read_partition, from_arrow_schema(schema))


def _stream_archives(captures: DataFrame, folder: str, level: int) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _compress_records(batches, level)
        if first_member := next(members, None):
            file = f"{folder}/part-{TaskContext.get().partitionId():06}.warc.gz"
            _write_archive(file, chain([first_member], members))
            yield pa.record_batch({"file": [file]})

    return materialize(captures.mapInArrow(write_partition, "file string"))


def _write_through_spark(captures: DataFrame, folder: str, level: int) -> DataFrame:
    """Write archives with Spark's text writer, which preserves bytes but appends a row separator.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. Each row omits that byte and the NUL separator restores it. If a chunk ends with a
    larger member, an empty member is appended so that the last byte is zero.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _compress_records(batches, level)
        while chunk := bytearray(next(members, b"")):
            while len(chunk) < _CHUNK_BYTES and (member := next(members, None)):
                chunk += member
            if chunk[-1]:
                chunk += zlib.compress(b"", level, _GZIP_WBITS)
            yield pa.record_batch({"chunk": [bytes(chunk[:-1])]})

    def rename_part_file(name: str) -> None:
        path = filesystem.join(folder, name)
        filesystem.rename(spark, path, f"{path.removesuffix('.txt')}.warc.gz")

    spark = captures.sparkSession
    chunks = captures.mapInArrow(chunk_partition, "chunk binary").select(
        F.col("chunk").cast("string")
    )
    writer = chunks.write.option("maxRecordsPerFile", _CHUNKS_PER_ARCHIVE)
    writer.text(folder, compression="none", lineSep="\0")
    part_files = [
        name for name in filesystem.list_folder(spark, folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(rename_part_file, part_files))
    return list_archives(spark, folder)


def _compress_records(batches: Iterator[pa.RecordBatch], level: int) -> Iterator[bytes]:
    slices = (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["payload"])
    )
    records = (
        _format_record(**row)
        for batch_slice in slices
        for row in batch_slice.to_pylist()
    )
    return (zlib.compress(record, level, _GZIP_WBITS) for record in records)


def _format_record(
    page_id: int | None,
    url: str,
    time: int,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> bytes:
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url, time),
        "WARC-Date": _date(time),
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": _date(original["time"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _record_id(digest: bytes, page_id: int | None, url: str, time: int) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {time} {page_id} {digest.hex()}').urn}>"


def _date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _resolve_filesystem(file: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a filesystem and path, adding the percent-encoding PyArrow needs."""
    return FileSystem.from_uri(quote(file, safe="/:@"))


def _write_archive(file: str, members: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it, so a failed task leaves no partial archive."""
    fs, path = _resolve_filesystem(file)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
        stream.writelines(members)
    fs.move(temp_path, path)


def _open_mounted(file: str) -> BinaryIO:
    fs, path = _resolve_filesystem(file)
    return fs.open_input_stream(path, compression=None)


def _read_archive(file: str, content: bytes | None) -> Iterator[dict]:
    with _open_mounted(file) if content is None else BytesIO(content) as stream:
        try:
            for offset, length, record in _iter_gzip_members(stream):
                if row := record and _parse_record(record):
                    yield row | {"file": file, "offset": offset, "length": length}
        except (ValueError, KeyError, zlib.error) as error:
            raise ValueError(f"{file} is damaged: {error}") from error


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the record at {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        length -= len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def _parse_record(record: bytes) -> dict | None:
    fields, body = _split_headers_and_body(record)
    if body[int(fields["content-length"]) :] != _BLANK_LINE:
        raise ValueError("a gzip member does not hold exactly one record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers = {}
    payload = body.removesuffix(_BLANK_LINE)
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers_and_body(payload)
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest and declared_digest[1]
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} fails its digest"
            )
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,19}", text) else None
