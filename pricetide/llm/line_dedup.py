"""Deduplicate lines that appear in many documents.

Only line hashes are sorted, never text. They are range-partitioned with document id and position
as secondary keys, which spreads even the most frequent line across partitions to avoid skew. The
first document for each hash in sort order keeps the line. The result is a run-length encoded keep
bitmap for each changed document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import run_starts, slice_by_bytes
from pricetide.llm.columns import row_key
from pricetide.operators.skew import salted_join
from pricetide.scratch import materialize

_LINE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_lines int, position int, line_hash binary"
)


def dedup_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove duplicate lines from `text`, keeping every row of `docs`. See `build_keep_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs)).select(
        "row.*"
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return `doc_id, text_hash, n_dropped, keep` for each document with lines to drop.

    `keep` lists the runs of retained lines as zero-based `start` and `length`.

    Text is split on line feeds. A line's deduplication key is the line, ASCII-lowercased and
    trimmed of ASCII whitespace. A key of at least `min_chars` code points that appears under at
    least `min_docs` distinct ids is kept only for the largest id, which retains all its
    occurrences. Rows that share an id count as one document. Rows with a null id or text are
    ignored. Texts and lines are compared in full at any length. Empty input returns no rows.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    sort_keys = ("line_hash", F.desc("doc_id"), "position")

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_duplicate_candidates(batch, min_docs) for batch in batches)

    # Range boundaries are sampled, so materialize to keep the partitions stable across reads.
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    candidates = materialize(
        sorted_lines.mapInArrow(find_candidates, _LINE_SCHEMA), replacing=lines
    )
    boundary_lines = candidates.filter(F.isnotnull("line_hash"))
    canonical_docs = (
        boundary_lines.groupBy("line_hash")
        .agg(
            F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("holders")
        )
        .filter(F.col("holders") >= min_docs)
    )
    boundary_duplicates = salted_join(
        boundary_lines, canonical_docs, "line_hash", spread_by="doc_id"
    ).filter(F.col("doc_id") != F.col("keeper"))
    return (
        candidates.filter(F.isnull("line_hash"))
        .unionByName(boundary_duplicates.select(*candidates.columns))
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .select(
            "doc_id",
            "text_hash",
            F.size("dropped").cast("long").alias("n_dropped"),
            _runs_between(F.col("dropped"), F.col("n_lines")).alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return `row, n_lines, n_dropped` for every row of `docs`, including duplicates.

    `row` is a struct of all input columns, with only the retained lines in `text`. Rows without a
    bitmap are unchanged. A null or empty text counts as one line.
    """
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    keyed_bitmaps = bitmaps.select(
        F.struct("doc_id", "text_hash").alias("key"), "n_dropped", "keep"
    )
    text = F.coalesce("row.text", F.lit(""))
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    deduped_text = F.nvl2("keep", _rebuild_text(text, F.col("keep")), F.col("row.text"))
    return keyed_docs.join(keyed_bitmaps, "key", "left").select(
        F.col("row").withField("text", deduped_text).alias("row"),
        (n_newlines.cast("long") + 1).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        key_bytes = (
            keys.take(eligible_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "text_hash": batch["text_hash"].take(doc_indices),
                "n_lines": pc.list_value_length(lines).take(doc_indices),
                "position": (
                    eligible_indices - lines.offsets.to_numpy()[doc_indices]
                ).astype(np.int32),
                "line_hash": pa.array(
                    map(xxhash.xxh3_128_digest, key_bytes), pa.binary()
                ),
            }
        )

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            hash_slice(batch[rows])
            for batch in batches
            for rows in slice_by_bytes(batch["text"])
        )

    return (
        docs.filter(F.isnotnull("doc_id") & F.isnotnull("text"))
        .select(
            F.col("doc_id").cast("long"),
            row_key()["text_hash"].alias("text_hash"),
            "text",
        )
        .mapInArrow(hash_lines, _LINE_SCHEMA)
    )


def _find_duplicate_candidates(batch: pa.RecordBatch, min_docs: int) -> pa.RecordBatch:
    """Return a sorted batch's confirmed duplicates (null hash) and boundary lines (hash retained).

    The first and last hash may continue in an adjacent batch, so their lines are resolved later.
    """
    run_ids = batch["line_hash"].dictionary_encode().indices.to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    canonical_ids = doc_ids[run_starts(run_ids)][run_ids]
    n_docs = np.bincount(run_ids[run_starts(run_ids, doc_ids)])[run_ids]
    is_boundary = (run_ids == run_ids[0]) | (run_ids == run_ids[-1])
    is_duplicate = (n_docs >= min_docs) & (doc_ids != canonical_ids)
    hashes = pc.if_else(is_boundary, batch["line_hash"], None)
    marked = batch.drop_columns("line_hash").append_column("line_hash", hashes)
    return marked.filter(is_boundary | is_duplicate)


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda low, high: F.struct(
            (low + 1).alias("start"), (high - low - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run["length"] > 0)


def _rebuild_text(text: Column, keep_runs: Column) -> Column:
    def select_lines(lines: Column) -> Column:
        return F.flatten(
            F.transform(
                keep_runs, lambda run: F.slice(lines, run.start + 1, run.length)
            )
        )

    # Wrap the split in a single-element array so it is evaluated once rather than once per run.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), select_lines)[0], "\n"
    )
