"""Use a `tokenizers` JSON file in Spark tasks. Only the driver needs access to the file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricetide.llm.arrays import to_list_array, flat_map_words, slice_by_bytes

_ID_LIST_TYPE = pa.list_(pa.uint32())
# Keep calls small: `tokenizers` holds on the order of a hundred bytes for each token in a call.
_BYTES_PER_CALL = 8 * 1024
_KNOWN_WORDS_BYTES = 48 * 1024 * 1024


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """Produces the same ids as `tokenizers`, with no added special tokens, truncation or padding."""

    def __init__(self, file: str | Path):
        self.definition = Path(file).read_text(encoding="utf-8")
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], _ID_LIST_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded on first use."""
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null.

        If the tokenizer encodes words independently, each distinct word is encoded only once.
        """
        if not self._works_by_word:
            return self.encode_each(texts)
        return flat_map_words(
            texts, lambda words: flat_map_words(_normalize_words(words), self._recall)
        )

    def encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text directly with the tokenizer, bypassing the word cache."""
        chunks = (
            pa.array(self._call(batch), _ID_LIST_TYPE) for batch in _batch_texts(texts)
        )
        return pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()

    @cached_property
    def _works_by_word(self) -> bool:
        """Whether the tokenizer marks word ends, ignores case and spacing, and splits off punctuation."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if not (
            normalizer
            and pre_tokenizer
            and getattr(self.tokenizer.model, "end_of_word_suffix", 0)
        ):
            return False
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str("A. \t\n\v\f\rb,")
        )
        return [pre_token for pre_token, _ in pre_tokens] == [*"a.b,"]

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return ends_word

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding only the cache misses."""
        matches = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.utf8_is_alpha(words.take(misses)).to_numpy(zero_copy_only=False)
        alpha = misses[is_alpha]
        non_alpha = misses[~is_alpha]
        cache_indices[np.concatenate([alpha, non_alpha])] = len(
            self.known_words
        ) + np.arange(len(misses))
        alpha = words.take(alpha)
        non_alpha = words.take(non_alpha)
        words = pa.concat_arrays([self.known_words, alpha, non_alpha])
        ids = pa.concat_arrays(
            [self.known_ids, *self._in_bulk(alpha), self.encode_each(non_alpha)]
        )
        if words.nbytes + ids.nbytes <= _KNOWN_WORDS_BYTES:
            self.known_words, self.known_ids = words, ids
        return ids.take(cache_indices)

    def _in_bulk(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode each batch of alphabetic words as one string for speed, then split at word ends."""
        for batch in _batch_texts(words):
            ids = np.array(self._call([" ".join(batch)])[0], np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(batch):
                yield to_list_array(ids, np.diff(word_ends, prepend=-1))
            else:
                yield pa.array(self._call(batch), _ID_LIST_TYPE)


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    return (strings[rows] for rows in slice_by_bytes(texts, _BYTES_PER_CALL))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize `Word,` to `word ,`, which gives the same token ids and more cache hits."""
    stripped = pc.ascii_rtrim(words, ".,")
    n_punct = pc.binary_length(words).to_numpy() - pc.binary_length(stripped).to_numpy()
    punct = pc.if_else(n_punct == 1, pc.utf8_slice_codeunits(words, -1), "")
    normalized = pc.if_else(
        pc.ascii_is_alpha(stripped), pc.ascii_lower(stripped), stripped
    )
    can_normalize = pc.and_(
        pc.match_substring_regex(stripped, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"), n_punct <= 1
    )
    return pc.if_else(
        can_normalize, pc.binary_join_element_wise(normalized, punct, " "), words
    )
