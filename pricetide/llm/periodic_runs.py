"""Detect and collapse periodic runs, where a text repeats the same sequence of words.

These are typical of looping generated text and of pages with repeated blocks. Each text is
processed within its partition using the `synchronising` module, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import to_list_array, slice_by_bytes
from pricetide.llm.columns import sanitize_text
from pricetide.llm.synchronising import MIN_REPEATS, find_runs

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint,"
    " runs array<struct<start: bigint, length: bigint, period: bigint>>,"
    " n_dropped bigint, collapsed string"
)


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return `doc_id, n_words, runs, n_dropped, collapsed` for each row of `docs` (`doc_id, text`).

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    at least `min_words` words and at least `min_repeats` times its smallest period. `runs` lists
    all runs, including nested ones, ordered by `start` (zero-based) and `period`. `collapsed` is
    the text with every word after the first period of any run removed, and the remaining words
    joined by single spaces.

    Null or empty text has no words or runs and collapses to an empty string. Long texts are
    searched in full, with no limit on the period. Invalid UTF-8 bytes are treated as U+FFFD. Each
    input row produces one output row, regardless of its id or duplicates, so empty input produces
    empty output.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"Runs of fewer than {MIN_REPEATS} repeats cannot all be found"
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        )
        return (_search_slice(chunk, min_repeats, min_words) for chunk in chunks)

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(search_batches, _RESULT_SCHEMA)


def _search_slice(
    batch: pa.RecordBatch, min_repeats: int, min_words: int
) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word)
    word_rows = tokens.value_parent_indices().filter(is_word)
    n_words = np.bincount(word_rows, minlength=len(batch))

    runs = find_runs(words.dictionary_encode().indices.to_numpy(), n_words)
    runs = runs[runs[:, 2] >= np.maximum(min_words, min_repeats * runs[:, 3])]
    run_rows, starts, lengths, periods = runs.T
    run_structs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )

    run_offsets = (np.cumsum(n_words) - n_words)[run_rows] + starts
    drop_starts, drop_ends = (
        np.bincount(run_offsets + n, minlength=len(words) + 1)
        for n in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    n_kept = np.bincount(word_rows.filter(keep_mask), minlength=len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "runs": to_list_array(
                run_structs, np.bincount(run_rows, minlength=len(batch))
            ),
            "n_dropped": n_words - n_kept,
            "collapsed": pc.binary_join(
                to_list_array(words.filter(keep_mask), n_kept), " "
            ),
        }
    )
