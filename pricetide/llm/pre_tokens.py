"""Vectorized pre-tokenization for byte-level BPE.

The tokenizer's own pre-tokenizer is slow, so texts are first split at guaranteed pre-token
boundaries. Most of the resulting segments are single words; only the remaining distinct segments
are passed to the pre-tokenizer.
"""

from __future__ import annotations

import json
import re
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pricetide.llm.arrays import segment_texts, to_list_array

_OTHER, _SPACE, _LINE_FEED, _STOP, _ASCII_LETTER, _WIDE_START = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*b" \n.,"]] = _SPACE, _LINE_FEED, _STOP, _STOP
_BYTE_CLASSES[[*ascii_letters.encode()]] = _ASCII_LETTER
# Lead bytes of multi-byte UTF-8 characters, excluding those that can start a whitespace character.
_BYTE_CLASSES[0xC3:0xE1] = _BYTE_CLASSES[0xE4:] = _WIDE_START


class PreTokenSplitter:
    """Pre-tokenizer matching a byte-level BPE JSON definition. Rejects other tokenizer types."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.specials = [token["content"] for token in added_tokens]
        is_supported = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(map(_stays_in_one_segment, added_tokens))
        )
        if not is_supported:
            raise ValueError(
                "This is not a byte-level BPE that leaves its texts unchanged"
            )
        self.splitter = ByteLevel(add_prefix_space=False)

    def segments(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at most of its pre-token boundaries, and never inside a pre-token."""
        return segment_texts(texts, _mark_cuts)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each pre-token's row index and dictionary code, plus the pre-token dictionary.

        Segments containing a special token are left intact for the tokenizer to split.
        """
        segments = self.segments(texts)
        encoded_segments = segments.flatten().dictionary_encode()
        distinct = encoded_segments.dictionary
        is_word = pc.utf8_is_alpha(pc.ascii_ltrim(distinct, " ")).to_numpy(
            zero_copy_only=False
        )
        words = to_list_array(distinct.filter(is_word), np.ones(is_word.sum(), int))
        non_words = pa.array(
            map(self._split_one, distinct.filter(~is_word).to_pylist()), words.type
        )
        splits = pa.concat_arrays([words, non_words])
        split_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        pre_tokens = splits.flatten().dictionary_encode()
        codes = pa.ListArray.from_arrays(splits.offsets, pre_tokens.indices)
        segment_codes = codes.take(split_indices[encoded_segments.indices.to_numpy()])
        rows = pc.list_parent_indices(segments).take(
            pc.list_parent_indices(segment_codes)
        )
        return (
            rows.to_numpy(),
            segment_codes.flatten().to_numpy(),
            pre_tokens.dictionary,
        )

    def _split_one(self, segment: str) -> list[str]:
        if any(special in segment for special in self.specials):
            return [segment]
        return [
            segment[start:stop]
            for _, (start, stop) in self.splitter.pre_tokenize_str(segment)
        ]


def _stays_in_one_segment(special: dict) -> bool:
    is_context_sensitive = (
        special["lstrip"] or special["rstrip"] or special["single_word"]
    )
    return not is_context_sensitive and bool(
        re.fullmatch(r"<[^ \n.,]*>", special["content"])
    )


def _mark_cuts(content: np.ndarray, is_cut: np.ndarray) -> None:
    """Mark segment boundaries in `is_cut`, in place.

    Boundaries go before a space or around a line feed that precedes a word, and before a period
    or comma that follows an ASCII letter.
    """
    byte_classes = _BYTE_CLASSES[content]
    current = byte_classes[:-1]
    following = byte_classes[1:]
    precedes_word = (following >= _ASCII_LETTER) & ~is_cut[1:-1]
    is_line_boundary = (current == _LINE_FEED) & precedes_word
    is_cut[: len(current)] |= is_line_boundary | (current == _SPACE) & precedes_word
    is_cut[1:-1] |= is_line_boundary | (current == _ASCII_LETTER) & (following == _STOP)
