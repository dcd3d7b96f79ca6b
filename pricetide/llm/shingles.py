"""Word shingle sets and prefix filtering for Jaccard similarity joins.

With shingles sorted by document frequency, two sets with Jaccard similarity at least t must share
a shingle among the first `n - ceil(t n) + 1` of each (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006). For most documents every prefix shingle is unique, which
rules out any match. Shared boilerplate sorts last and matters only when it dominates a text.

The overlap of two sets is at most the number of shingles from their first common one onward (Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This gives a positional
filter: the later the first common shingle appears in a set, the smaller a matching set must be.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.arrays import (
    hash_words,
    to_list_array,
    flat_map_words,
    run_starts,
    slice_by_bytes,
    unnest,
)
from pricetide.session import get_shuffle_partitions

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Shingles are counted by slot: a bucket plus 32 bits of their hash. A slot collision only
# overestimates their frequency, which adds a little work but never causes a missed match.
_COUNT_SCHEMA = "chunk int, bucket int, slots array<int>, counts array<int>"
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "n_unique": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )

    def is_reached(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length needed to find every match for a set of this size."""
        return size * (100 - self.percent) // 100 + 1

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a matching set, given the first common shingle's position."""
        max_overlap = size - position
        return (
            F.call_function(
                "div", max_overlap * (100 + self.percent), F.lit(self.percent)
            )
            - size
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    shingle_sets = []
    for row_slice in slice_by_bytes(texts):
        words = flat_map_words(pc.ascii_lower(texts[row_slice]), hash_words)
        offsets = words.offsets.to_numpy()
        # Zero-pad each text so that a short text's only shingle does not extend into the next text.
        padded = np.insert(words.flatten().to_numpy(), np.repeat(offsets[1:], width), 0)
        hashes = padded[:-width].copy()
        for step in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes ^= (hashes >> 32) & 0xFFFFFFFF
            hashes += padded[step : step - width]
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            n_words = stop - start
            n_shingles = max(n_words - width + 1, min(n_words, 1))
            shingles = np.sort(hashes[start + row * width :][:n_shingles])
            is_duplicate = shingles[1:] == shingles[:-1]
            shingle_sets.append(
                np.delete(shingles, np.flatnonzero(is_duplicate))
                if is_duplicate.any()
                else shingles
            )
    return shingle_sets


def build_shingle_profiles(
    docs: DataFrame, similarity: SimilaritySettings, chunk_bytes: int
) -> DataFrame:
    """Return `doc_id, n_shingles, digest, n_unique, keys, text` for each id in `docs`.

    `digest` is the same for identical sets and null for an empty set. `keys` lists, in order, the
    prefix shingles that also occur in other documents; `n_unique` unique shingles precede them.
    If there are no such shingles, `keys` and `text` are null.

    Documents are hash partitioned into chunks of about `chunk_bytes`. Each chunk shuffles one
    partial count per distinct shingle, however frequent, and receives global counts only for
    shared shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.isnotnull("doc_id")
    )
    total_bytes = texts.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)
    ).first()[0]
    n_chunks = math.ceil((total_bytes or 1) / chunk_bytes)
    chunks = texts.withColumn("chunk", F.pmod(F.hash("doc_id"), F.lit(n_chunks)))
    n_buckets = math.ceil(n_chunks / 2)

    def count_chunk_shingles(key: tuple, chunk: pa.Table) -> pa.Table:
        shingle_sets = build_shingle_sets(
            _deduplicate_by_id(chunk)["text"].combine_chunks(), similarity.words
        )
        slots, counts = np.unique(
            _shingles_to_slots(np.concatenate(shingle_sets), n_buckets),
            return_counts=True,
        )
        buckets, lengths = np.unique(slots >> 32, return_counts=True)
        return _build_count_table(
            np.full(len(buckets), key[0].as_py()), buckets, lengths, slots, counts
        )

    def profile_chunk(chunk: pa.Table, shared_counts: pa.Table) -> pa.Table:
        return _build_chunk_profiles(
            _deduplicate_by_id(chunk),
            shared_counts.sort_by("bucket"),
            similarity,
            n_buckets,
        )

    by_chunk = _group_round_robin(chunks, "chunk", n_chunks)
    counts = by_chunk.applyInArrow(count_chunk_shingles, _COUNT_SCHEMA)
    shared_counts = _group_round_robin(counts, "bucket", n_buckets).applyInArrow(
        _count_shared_slots, _COUNT_SCHEMA
    )
    cogrouped = by_chunk.cogroup(_group_round_robin(shared_counts, "chunk", n_chunks))
    return cogrouped.applyInArrow(profile_chunk, from_arrow_schema(_PROFILE_SCHEMA))


def _group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Assign numbered groups to partitions round-robin. Hashing so few keys would cause skew."""
    n_partitions = min(n_groups, get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, group_col).groupBy(group_col)


def _deduplicate_by_id(chunk: pa.Table) -> pa.Table:
    sorted_chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "descending")])
    return sorted_chunk.filter(run_starts(sorted_chunk["doc_id"].to_numpy()))


def _shingles_to_slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _build_count_table(chunks, buckets, lengths, slots, counts) -> pa.Table:
    return pa.table(
        {
            "chunk": np.asarray(chunks, np.int32),
            "bucket": np.asarray(buckets, np.int32),
            "slots": to_list_array(slots.astype(np.int32), lengths),
            "counts": to_list_array(
                np.minimum(counts, 2**31 - 1).astype(np.int32), lengths
            ),
        }
    )


def _count_shared_slots(bucket: pa.Table) -> pa.Table:
    """For each chunk, return the corpus-wide counts of its slots that occur more than once."""
    rows, slots = unnest(bucket["slots"].combine_chunks())
    slot_indices = pa.array(slots).dictionary_encode().indices.to_numpy()
    totals = np.bincount(slot_indices, pc.list_flatten(bucket["counts"]).to_numpy())[
        slot_indices
    ]
    is_shared = totals > 1
    lengths = np.bincount(rows[is_shared], minlength=len(bucket))
    shared_counts = _build_count_table(
        bucket["chunk"], bucket["bucket"], lengths, slots[is_shared], totals[is_shared]
    )
    return shared_counts.filter(lengths > 0)


def _build_chunk_profiles(
    chunk: pa.Table,
    shared_counts: pa.Table,
    similarity: SimilaritySettings,
    n_buckets: int,
) -> pa.Table:
    texts = chunk["text"].combine_chunks()
    shingle_sets = build_shingle_sets(texts, similarity.words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    rows, low_bits = unnest(shared_counts["slots"].combine_chunks())
    buckets = shared_counts["bucket"].to_numpy().astype(np.int64)
    shared_slots = buckets[rows] << 32 | low_bits.view(np.uint32)
    slot_indices = pc.index_in(
        _shingles_to_slots(np.concatenate(shingle_sets), n_buckets),
        pa.array(shared_slots),
    )
    counts = (
        pc.list_flatten(shared_counts["counts"])
        .take(slot_indices)
        .fill_null(1)
        .to_numpy()
    )

    def get_prefix_keys(
        shingles: np.ndarray, freqs: np.ndarray, unique_count: int
    ) -> np.ndarray | None:
        length = min(len(shingles), similarity.prefix_length(len(shingles)))
        return (
            shingles[np.argsort(freqs, kind="stable")[unique_count:length]]
            if unique_count < length
            else None
        )

    doc_freqs = np.split(counts, np.cumsum(sizes)[:-1])
    n_unique = [np.count_nonzero(freqs == 1) for freqs in doc_freqs]
    keys = pa.array(
        map(get_prefix_keys, shingle_sets, doc_freqs, n_unique), pa.list_(pa.int64())
    )
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    candidate_texts = pc.if_else(keys.is_valid(), texts, None)
    return pa.table(
        [chunk["doc_id"], sizes, digests, n_unique, keys, candidate_texts],
        schema=_PROFILE_SCHEMA,
    )
