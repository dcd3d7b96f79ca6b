"""Array steps that tasks use to work on many texts at once, without a loop over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The working arrays of a slice are some twenty times the size of its text.
SLICE_BYTES = 2 * 1024 * 1024


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of about `limit` bytes each. A text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // limit))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges `start, ..., start + length - 1`, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive ranges starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Deal the values, in order, into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every element."""
    lengths = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def count_pairs(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct `(row, column)` pairs in order, and how often each occurs."""
    cells, counts = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, counts


def l2_normalize(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scale the positive weights of each row to a Euclidean length of one."""
    return weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


def flat_map_words(
    texts: pa.Array, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split texts at ASCII white space and put in each word's place the list that `expand` gives.

    `expand` sees each distinct word once, which may include the empty one. Null is an empty text.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    parts = expand(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(parts.offsets.take(words.offsets), parts.values)


def segment_texts(
    texts: pa.Array, mark: Callable[[np.ndarray, np.ndarray], None]
) -> pa.ListArray:
    """Cut each text into segments, without copying it.

    `mark` gets the bytes of all texts and a flag for each offset, which is set at the ends of the
    texts. It sets those of the other cuts.
    """
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    is_cut = np.zeros(ends[-1] - ends[0] + 1, bool)
    is_cut[ends - ends[0]] = True
    mark(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], is_cut)
    cuts = (np.flatnonzero(is_cut) + ends[0]).astype(np.int32)
    segments = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    return to_list_array(segments, np.diff(np.searchsorted(cuts, ends)))


def replace_symbols(words: pa.Array, replacement: str) -> pa.Array:
    """The words in lower case, with every run of other than letters and digits replaced."""
    lowered = pc.utf8_lower(words)
    mixed = pc.invert(pc.utf8_is_alnum(lowered))
    replaced = pc.replace_substring_regex(
        lowered.filter(mixed), r"[^\pL\pM\pN]+", replacement
    )
    return pc.replace_with_mask(lowered, mixed, replaced)


def hash_words(words: pa.Array) -> pa.ListArray:
    """For `map_words`: one 64-bit hash per word, and none for the empty word."""
    filled = pc.binary_length(words).to_numpy() > 0
    spelled = words.filter(filled).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
    )
    return to_list_array(hashes.view(np.int64), filled)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
