"""Align the tokens that two tokenizers, A and B, produce for the same text.

Model distillation and vocabulary transfer need to know which tokens cover the same bytes. Each
tokenization is a token-by-byte incidence matrix, and the product `A @ B.T` has an entry for each
pair of overlapping tokens. Token boundaries shared by both tokenizers split a text into groups.
The same product over token-by-group matrices links all tokens within a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    concat_ranges,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from pricetide.llm.columns import sanitize_text
from pricetide.llm.csr import Csr
from pricetide.llm.sharing import broadcast_value
from pricetide.llm.token_bytes import AnyTokenizer, load_tokenizer, add_prefix_space
from pricetide.operators.skew import join_lookup
from pricetide.scratch import materialize

LinkKind = Literal["overlap", "end", "group"]

# Optional output columns, in addition to the counts. Arrays have one element per link.
DETAILS = {
    "groups": "string",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_places": "array<int>",
    "b_places": "array<int>",
    "shared_bytes": "array<int>",
}

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_SLICE_BYTES = 512 * 1024


def align_tokens(
    docs: DataFrame,
    tokenizer_a_path: str | Path,
    tokenizer_b_path: str | Path,
    links: LinkKind = "overlap",
    details: Sequence[str] = tuple(DETAILS),
) -> DataFrame:
    """Align each `doc_id, text` row, returning `doc_id, n_a, n_b, n_groups, n_links` and `details`.

    `links` selects whether tokens are linked when their bytes `overlap`, when they `end` at the
    same offset, or when they share a `group` (the Cartesian product of its A and B tokens). Links
    are in text order, and `a_places` and `b_places` are zero-based token positions within a text.
    `groups` lists the A and B token ids of each group, e.g. `a1,a2|b1;a3|b2,b3`.

    Texts that are null, empty, or do not round-trip byte for byte through both tokenizers get zero
    counts and empty details. Invalid UTF-8 bytes are treated as U+FFFD. Long texts are not split
    and need about 100 times their size in memory. Each input row produces exactly one output row,
    regardless of its id or any duplicates, and empty input produces empty output.
    """
    if links not in get_args(LinkKind):
        raise ValueError(f"Links are one of {get_args(LinkKind)}, not {links!r}")
    column_types = dict.fromkeys(("doc_id", *_COUNTS), "bigint") | {
        name: DETAILS[name] for name in details
    }
    tokenizers = broadcast_value(
        docs.sparkSession,
        (
            _AlignmentTokenizer(load_tokenizer(tokenizer_a_path)),
            _AlignmentTokenizer(load_tokenizer(tokenizer_b_path)),
        ),
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                alignment = _Alignment(
                    *_tokenize(batch["text"][row_slice], tokenizers.value), links
                )
                columns = [*alignment.counts(), *map(alignment.detail, details)]
                yield pa.record_batch(
                    [batch["doc_id"][row_slice], *columns], list(column_types)
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        align_batches, ", ".join(map(" ".join, column_types.items()))
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links per token id pair across all rows, returning `a_id, b_id, count, is_best`.

    `is_best` flags the most frequent A ids for each B id, including ties, which gives a mapping
    between the vocabularies. Counts are partially aggregated in each task before the shuffle.
    """
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    counts = _explode_links(aligned).groupBy("a_id", "b_id").count()
    return counts.withColumn("is_best", F.col("count") == max_count)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add corpus-wide link frequency statistics to each row returned by `align_tokens`.

    `n_best` counts the row's links whose pair `is_best`, and `count_sum` sums the pair counts of
    all its links. Both are 0 for rows without links. Duplicate rows are counted separately.
    """
    materialized = materialize(
        aligned.withColumn("_row", F.monotonically_increasing_id())
    )
    pair_key = (F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias(
        "pair"
    )
    counts = materialize(count_links(materialized).select(pair_key, "count", "is_best"))
    support = (
        join_lookup(
            _explode_links(materialized, "_row").select("_row", pair_key),
            counts,
            "pair",
            "_row",
            "inner",
        )
        .groupBy("_row")
        .agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    return (
        materialized.join(support, "_row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop("_row")
    )


def _explode_links(aligned: DataFrame, *passthrough_columns: str) -> DataFrame:
    pairs = F.inline(F.arrays_zip("a_ids", "b_ids")).alias("a_id", "b_id")
    return aligned.select(*passthrough_columns, pairs)


class _AlignmentTokenizer:
    """A tokenizer wrapper with token byte lengths and preformatted ids for the `groups` column."""

    MARKS = (",", "|", ";", "")

    def __init__(self, tokens: AnyTokenizer):
        self.tokens = tokens
        self.lengths = pc.binary_length(tokens.spellings).to_numpy()

    @cached_property
    def written_ids(self) -> pa.Array:
        """Token ids as decimal strings, with one variant per trailing delimiter in `MARKS`."""
        return pa.array(
            f"{token_id}{delimiter}"
            for token_id in range(len(self.lengths))
            for delimiter in self.MARKS
        )

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """Check whether each row's tokens decode to exactly the bytes of its text."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.tokens.spellings.take(ids.values)
        )
        return pc.equal(
            pc.binary_join(token_bytes, b""), add_prefix_space(texts).cast(pa.binary())
        )


class _Tokenization:
    """The concatenated tokens that one tokenizer produces for a batch of texts."""

    def __init__(
        self, side: _AlignmentTokenizer, ids: pa.ListArray, is_valid: np.ndarray
    ):
        self.side = side
        self.ids = ids.filter(is_valid).flatten().to_numpy()
        self.text_starts = lengths_to_offsets(ids.value_lengths().to_numpy() * is_valid)
        self.byte_starts = lengths_to_offsets(side.lengths[self.ids])
        self.byte_ends = self.byte_starts[1:]

    def by_bytes(self) -> Csr:
        n_bytes = self.byte_starts[-1]
        return Csr.incidence(
            self.byte_starts, np.arange(n_bytes, dtype=np.int32), n_bytes
        )

    def by_groups(self, last_token_indices: np.ndarray) -> Csr:
        group_ids = np.repeat(
            np.arange(len(last_token_indices)), np.diff(last_token_indices, prepend=-1)
        )
        return Csr.incidence(
            np.arange(len(group_ids) + 1), group_ids, len(last_token_indices)
        )


def _tokenize(
    texts: pa.Array, tokenizers: Sequence[_AlignmentTokenizer]
) -> list[_Tokenization]:
    encoded = [tokenizer.tokens.encode(texts) for tokenizer in tokenizers]
    is_valid = pc.binary_length(texts).to_numpy() > 0
    for tokenizer, ids in zip(tokenizers, encoded):
        is_valid &= tokenizer.spells(ids, texts).to_numpy(zero_copy_only=False)
    return [
        _Tokenization(tokenizer, ids, is_valid)
        for tokenizer, ids in zip(tokenizers, encoded)
    ]


class _Alignment:
    """Links and groups for a batch. Tokens never span texts, so one matrix product covers them all."""

    def __init__(self, a: _Tokenization, b: _Tokenization, kind: LinkKind):
        self.a, self.b = a, b
        link_matrix = a.by_bytes().times(b.by_bytes().transposed())
        self.a_linked = link_matrix.rows()
        self.b_linked = link_matrix.columns
        has_same_end = a.byte_ends[self.a_linked] == b.byte_ends[self.b_linked]
        self.a_lasts, self.b_lasts = (
            self.a_linked[has_same_end],
            self.b_linked[has_same_end],
        )
        if kind == "end":
            self.a_linked, self.b_linked = self.a_lasts, self.b_lasts
        elif kind == "group":
            link_matrix = a.by_groups(self.a_lasts).times(
                b.by_groups(self.b_lasts).transposed()
            )
            self.a_linked = link_matrix.rows()
            self.b_linked = link_matrix.columns
        self.n_links = np.diff(np.searchsorted(self.a_linked, a.text_starts))

    def counts(self) -> list[np.ndarray]:
        n_groups = np.diff(np.searchsorted(self.a_lasts, self.a.text_starts))
        return [
            np.diff(self.a.text_starts),
            np.diff(self.b.text_starts),
            n_groups,
            self.n_links,
        ]

    def detail(self, name: str) -> pa.Array:
        if name == "groups":
            return self._written_groups()
        if name == "shared_bytes":
            return to_list_array(self._shared_bytes().astype(np.int32), self.n_links)
        tokenization, linked_indices = (
            (self.a, self.a_linked) if name[0] == "a" else (self.b, self.b_linked)
        )
        if name.endswith("_ids"):
            return to_list_array(tokenization.ids[linked_indices], self.n_links)
        positions = linked_indices - np.repeat(
            tokenization.text_starts[:-1], self.n_links
        )
        return to_list_array(positions.astype(np.int32), self.n_links)

    def _shared_bytes(self) -> np.ndarray:
        starts = np.maximum(
            self.a.byte_starts[self.a_linked], self.b.byte_starts[self.b_linked]
        )
        ends = np.minimum(
            self.a.byte_ends[self.a_linked], self.b.byte_ends[self.b_linked]
        )
        return np.maximum(ends - starts, 0)

    def _written_groups(self) -> pa.Array:
        a = self.a
        b = self.b
        delimiters = _AlignmentTokenizer.MARKS
        a_indices = a.ids * len(delimiters)
        b_indices = b.ids * len(delimiters) + len(a.side.written_ids)
        a_indices[self.a_lasts] += delimiters.index("|")
        b_indices[self.b_lasts] += delimiters.index(";")
        b_indices[np.unique(b.text_starts)[1:] - 1] += delimiters.index(
            ""
        ) - delimiters.index(";")
        # Interleave the token ranges so that each group lists its A tokens, then its B tokens.
        stops = np.column_stack([self.a_lasts, self.b_lasts]) + 1
        sizes = np.diff(stops, axis=0, prepend=0)
        order = concat_ranges((stops - sizes + [0, len(a.ids)]).ravel(), sizes.ravel())
        id_strings = pa.concat_arrays([a.side.written_ids, b.side.written_ids])
        formatted_ids = id_strings.take(np.concatenate([a_indices, b_indices])[order])
        return pc.binary_join(
            to_list_array(formatted_ids, np.diff(a.text_starts + b.text_starts)), ""
        )
