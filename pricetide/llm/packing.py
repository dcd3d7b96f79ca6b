"""Pack examples into training sequences using three-dimensional vector bin packing.

Each example consumes tokens, one segment and loss tokens. A sequence is filled greedily with the
example whose demand vector has the largest dot product with the remaining capacity (Panigrahy et
al., "Heuristics for Vector Bin Packing", 2011). Each partition is packed independently, a few
thousand rows at a time, which keeps padding low and avoids shuffling tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import accumulate, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import slice_by_bytes
from pricetide.llm.columns import sanitize_text
from pricetide.llm.sharing import broadcast_value
from pricetide.llm.tokenizer_files import Encoder

_ID_TYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
)
_MIN_TASK_BYTES = 4 * 1024 * 1024
# Bytes of text per encoder call. Texts encoded together share word lookups.
_SLICE_BYTES = 6 * 1024 * 1024
# A task buffers this many pieces or tokens, whichever comes first, before packing them.
_POOL_PIECES = 4096
_POOL_TOKENS = 4 * 1024 * 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class Piece(NamedTuple):
    """A contiguous chunk of an example. Its last `loss_tokens` tokens contribute to the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
) -> DataFrame:
    """Pack `examples` (`doc_id, text`) into sequences, and return one row per piece.

    Each example is tokenized as its prompt (if `prompt_column` is set), its text, then `eos_id`.
    Prompt tokens are excluded from the loss. An example is split only if it exceeds a limit on its
    own, in which case it produces as many pieces as needed.

    Each piece has `doc_id`, its `start` and `length` within the example's `doc_tokens` tokens, its
    `loss_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
    32-bit integers. Sequence ids are unique but not consecutive. Null texts and prompts are treated
    as empty. Every row is packed, including duplicates and rows with a null id. Ties are broken by
    the smaller id. Empty input returns no rows.
    """
    encoder = broadcast_value(examples.sparkSession, Encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in _tokenize_into_pieces(batch, encoder.value, eos_id, limits)
        )
        sequence_ids = count()
        return (
            _to_record_batch(sequences, sequence_ids)
            for sequences in _pack_in_pools(pieces, limits)
        )

    prompt = sanitize_text(prompt_column) if prompt_column else F.lit("")
    texts = examples.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        sanitize_text("text").alias("text"),
    )
    total_bytes = texts.agg(
        F.sum(F.octet_length("prompt") + F.octet_length("text") + 16)
    ).first()[0]
    partition_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    return (
        # Coalesce small partitions, since each one ends with a partially filled sequence.
        texts.coalesce(math.ceil((total_bytes or 1) / _MIN_TASK_BYTES))
        # Sort so that packing is deterministic across task retries.
        .sortWithinPartitions("doc_id", "prompt", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
        .withColumn("sequence_id", partition_offset + F.col("sequence_id"))
    )


def assemble_sequences(
    pieces: DataFrame, length: int, pad_id: int = 0, pad_powers_of_two: bool = True
) -> DataFrame:
    """Return `sequence_id, segments, ids` per `pack_examples` sequence, padded to `length` tokens.

    `segments` lists `offset, length, loss_tokens, doc_id`, from which a trainer derives its
    attention and loss masks. If `pad_powers_of_two` is false, sequences whose length is already a
    power of two are left unpadded, for trainers that batch such lengths separately.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id").alias("segment")
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())

    def append_ids(acc: Column, part: Column) -> Column:
        return F.concat(acc, part["ids"])

    should_pad = F.lit(pad_powers_of_two) | (F.bit_count("filled") > 1)
    n_ids = F.when(should_pad, length).otherwise(F.col("filled").cast("int"))
    ids = F.rpad(
        F.aggregate("parts", F.lit(b""), append_ids), n_ids * _ID_TYPE.itemsize, padding
    )
    parts = F.sort_array(F.collect_list(F.struct(segment, "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("filled"))
        .select(
            "sequence_id", F.col("parts.segment").alias("segments"), ids.alias("ids")
        )
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Greedily pack the rows of `demands` into bins and return the row indices in each bin.

    No row may exceed `capacity` in any dimension.
    """
    pending = demands.T.copy()
    # Normalize each dimension by capacity and weight it by total demand, so scarce ones count more.
    weighted = demands / capacity * (demands.sum(axis=0) / capacity) / capacity
    bins, n_pending = [], len(demands)
    while n_pending:
        current_bin = []
        remaining_capacity = capacity.copy()
        while (fits := (pending <= remaining_capacity[:, None]).all(axis=0)).any():
            best_index = int(np.argmax(weighted @ remaining_capacity * fits))
            current_bin.append(best_index)
            remaining_capacity -= demands[best_index]
            pending[:, best_index] = capacity + 1
        if not current_bin:
            raise ValueError("An item is larger than a bin")
        bins.append(current_bin)
        n_pending -= len(current_bin)
    return bins


def _tokenize_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> Iterator[Piece]:
    eos = np.array([eos_id], _ID_TYPE)
    slices = slice_by_bytes(
        pc.binary_join_element_wise(batch["prompt"], batch["text"], ""), _SLICE_BYTES
    )
    for sub_batch in (batch[rows] for rows in slices):
        encoded = encoder.encode(
            pa.concat_arrays([sub_batch["prompt"], sub_batch["text"]])
        )
        token_arrays = np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
        )
        prompts = token_arrays[: len(sub_batch)]
        texts = token_arrays[len(sub_batch) :]
        for doc_id, prompt, text in zip(
            sub_batch["doc_id"].to_pylist(), prompts, texts
        ):
            ids = np.concatenate([prompt, text, eos], dtype=_ID_TYPE)
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt))
                stop = min(
                    len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                )
                yield Piece(
                    doc_id, start, len(ids), max(0, stop - loss_start), ids[start:stop]
                )
                start = stop


def _pack_in_pools(
    pieces: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[list[Piece]]]:
    """Yield each pool's packed sequences, carrying its last, partial one over to the next pool."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def pack_pool(pool: list[Piece]) -> list[list[Piece]]:
        demands = np.array([(len(piece.ids), 1, piece.loss_tokens) for piece in pool])
        return [
            [pool[index] for index in indices]
            for indices in pack_bins(demands, capacity)
        ]

    pool, new_pieces, new_tokens = [], 0, 0
    for piece in pieces:
        pool.append(piece)
        new_pieces = new_pieces + 1
        new_tokens = new_tokens + len(piece.ids)
        if new_pieces >= _POOL_PIECES or new_tokens >= _POOL_TOKENS:
            *finished, pool = pack_pool(pool)
            new_pieces = new_tokens = 0
            if finished:
                yield finished
    if pool:
        yield pack_pool(pool)


def _to_record_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows, ids = [], []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offsets = accumulate((len(piece.ids) for piece in sequence), initial=0)
        for (doc_id, start, doc_tokens, loss_tokens, token_ids), offset in zip(
            sequence, offsets
        ):
            rows.append(
                (
                    doc_id,
                    start,
                    len(token_ids),
                    doc_tokens,
                    loss_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(token_ids.tobytes())
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
