"""Tokenizers that expose the byte sequence of each token.

Both tokenizers prepend one space to the text. They add no special tokens and treat special token
strings as plain text. Tokenizer files only need to be accessible on the driver.

Texts are split into segments at guaranteed token boundaries, and each worker calls the underlying
library only for segments it has not cached. The token ids match those from encoding the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm.arrays import (
    segment_texts,
    hash_words,
    to_list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from pricetide.llm.pre_tokens import PreTokenSplitter

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "▁"
_ID_LIST_TYPE = pa.list_(pa.int32())
_BYTES_PER_CALL = 8 * 1024
_CACHE_BYTES = 16 * 1024 * 1024


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, as the tokenizers do."""
    return pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")


class ByteLevelTokenizer:
    """Byte-level BPE loaded from a `tokenizers` JSON file. `spellings` maps token ids to bytes."""

    def __init__(self, file: str | Path):
        self.definition = Path(file).read_bytes()
        self.splitter = PreTokenSplitter(self.definition.decode())
        self.memo = _SegmentCache()
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return self.memo.encode(
            self.splitter.segments(add_prefix_space(texts)), self._encode_segments
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [segments.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_starts, segment_starts = (
            lengths_to_offsets(pc.binary_length(parts))
            for parts in (self.spellings.take(ids), segments)
        )
        return to_list_array(
            ids, np.diff(np.searchsorted(token_starts, segment_starts))
        )


class SentencePieceTokenizer:
    """SentencePiece model that adds its own prefix space. `spellings` maps token ids to bytes."""

    def __init__(self, file: str | Path):
        self.model = SentencePieceProcessor(model_proto=Path(file).read_bytes())
        self.memo = _SegmentCache()
        token_bytes = [*map(self._spelling, range(len(self.model)))]
        self.spellings = pa.array(token_bytes, pa.binary())
        # Two bytes may share a token if they are adjacent in a piece or in a UTF-8 character.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in token_bytes for pair in zip(piece, piece[1:])}:
            self.may_join[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._works_in_segments:
            return pa.array(map(self.model.encode, texts.to_pylist()), _ID_LIST_TYPE)
        segments = segment_texts(add_prefix_space(texts), self._mark_cuts)
        return self.memo.encode(segments, self._encode_segments)

    @cached_property
    def _works_in_segments(self) -> bool:
        """Whether normalization preserves the text and a line feed is always its own token."""
        probe, line_feed = "  A ﬁ\t\n", ord("\n")
        preserves_text = self.model.normalize(probe) == f" {probe}".replace(
            " ", _PIECE_SPACE
        )
        can_merge = (
            self.may_join[:, line_feed].any() or self.may_join[line_feed, :0x80].any()
        )
        return (
            preserves_text
            and not can_merge
            and self.model.is_byte(self.model.encode("\n")[-1])
        )

    def _mark_cuts(self, text_bytes: np.ndarray, is_boundary: np.ndarray) -> None:
        is_boundary[1:-1] |= ~self.may_join.take(
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode each segment, using a line feed to separate it from the model's prefix space."""
        encoded = self.model.encode(
            [f"\n{segment}" for segment in segments.to_pylist()], num_threads=1
        )
        return pc.list_slice(
            pa.array(encoded, _ID_LIST_TYPE), len(self.model.encode("\n"))
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self.model.id_to_piece(token_id)
        if self.model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_PIECE_SPACE, " ").encode()


AnyTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


def load_tokenizer(file: str | Path) -> AnyTokenizer:
    """Load a `.json` file with `tokenizers`, or any other file as a SentencePiece model."""
    return (
        ByteLevelTokenizer(file)
        if Path(file).suffix == ".json"
        else SentencePieceTokenizer(file)
    )


class _SegmentCache:
    """Token id cache keyed by sorted 64-bit segment hashes. Stops adding entries once full."""

    def __init__(self):
        self.hashes = np.zeros(0, np.int64)
        self.places = np.zeros(0, np.int32)
        self.ids = pa.array([], _ID_LIST_TYPE)

    def encode(
        self, texts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token ids for texts given as lists of non-empty segments."""
        dict_encoded = texts.flatten().dictionary_encode()
        token_ids = self._recall(dict_encoded.dictionary, encode_fn).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(texts.offsets), token_ids.values
        )

    def _recall(
        self, segments: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        hashes = hash_words(segments).values.to_numpy()
        order = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[order])
        is_cached = slots < len(self.hashes)
        is_cached[is_cached] = self.hashes[slots[is_cached]] == hashes[order[is_cached]]
        cached_ids = self.ids.take(self.places[slots[is_cached]])
        misses = order[~is_cached]
        uncached = segments.take(misses)
        new_ids = [
            encode_fn(uncached[rows])
            for rows in slice_by_bytes(uncached, _BYTES_PER_CALL)
        ]
        if self.ids.nbytes + self.hashes.nbytes + self.places.nbytes < _CACHE_BYTES:
            cache_indices = len(self.ids) + np.arange(len(misses))
            self.hashes = np.insert(self.hashes, slots[~is_cached], hashes[misses])
            self.places = np.insert(self.places, slots[~is_cached], cache_indices)
            self.ids = pa.concat_arrays([self.ids, *new_ids])
        positions = np.empty(len(segments), np.int32)
        positions[np.concatenate([order[is_cached], misses])] = np.arange(len(segments))
        return pa.concat_arrays([cached_ids, *new_ids]).take(positions)
