"""Count tokens per document without materializing each document's token ids.

Byte-level BPE splits text into pre-tokens and never merges across their boundaries. The tokenizer
therefore runs once per distinct pre-token in the corpus, and a document's token count is the sum of
its pre-tokens' token counts, weighted by their frequency in the document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import count_pairs, slice_by_bytes
from pricetide.llm.columns import sanitize_text
from pricetide.llm.pre_tokens import PreTokenSplitter
from pricetide.llm.sharing import broadcast_value
from pricetide.llm.tokenizer_files import Encoder
from pricetide.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "n_bytes", "text_hash"]
_SLICE_BYTES = 4 * 1024 * 1024
_BROADCAST_PRE_TOKEN_BYTES = 256
# Cannot collide with a real pre-token, which never has a space between letters.
_DIGEST_PREFIX = "digest of "


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, broadcast_pre_tokens: int = 400_000
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each distinct `doc_id, text` in `docs`.

    `tokenizer_file` is a byte-level BPE in `tokenizers` JSON format, and counts match that library:
    no special tokens are added, and a special token string in a text counts as one token. Null text
    is treated as empty, a null id is treated like any other id, and duplicate rows produce one
    output row. Long texts are not truncated, and empty input returns no rows.

    Token counts for up to `broadcast_pre_tokens` of the most frequent pre-tokens are broadcast and
    summed map-side; long pre-tokens are keyed by digest. Only rare pre-tokens go through the
    shuffle join, which avoids hot join keys.
    """
    encoder = Encoder(tokenizer_file)
    splitter = PreTokenSplitter(encoder.definition)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.hash("text").alias("text_hash"),
        sanitize_text("text").alias("text"),
    )
    vocabulary = materialize(_build_vocabulary(texts, splitter, encoder))
    frequencies = _frequencies(
        texts, splitter, _select_most_frequent(vocabulary, broadcast_pre_tokens)
    )
    # A document's subtotal row has no pre-token, so partition it by doc_id to avoid skew.
    join_key = F.coalesce("rare", F.col("doc_id").cast("string"))
    total_tokens = F.sum(F.col("amount") * F.nvl2("rare", F.col("pieces"), F.lit(1)))
    n_copies = F.count_if(F.isnull("rare"))
    return (
        frequencies.join(vocabulary, join_key == F.col("pre_token"), "left")
        .groupBy(*_DOCUMENT_KEY)
        .agg((total_tokens / n_copies).cast("long").alias("n_tokens"))
        .drop("text_hash")
    )


def _build_vocabulary(
    texts: DataFrame, splitter: PreTokenSplitter, encoder: Encoder
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `count` and number of tokens (`pieces`)."""
    encoder_bc = broadcast_value(texts.sparkSession, encoder)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            _, codes, pre_tokens = splitter.split(batch["text"])
            yield pa.record_batch(
                {"pre_token": pre_tokens, "count": np.bincount(codes)}
            )

    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pc.list_value_length(encoder_bc.value.encode_each(pre_tokens))

    return (
        texts.select("text")
        .mapInArrow(count_pre_tokens, "pre_token string, count bigint")
        .groupBy("pre_token")
        .agg(F.sum("count").alias("count"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _select_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Select up to `limit` of the most frequent pre-tokens, using a histogram to avoid a sort."""
    selected = vocabulary
    bucket = F.floor(4 * F.log2("count"))
    for bucket_id, bucket_size in sorted(
        selected.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= bucket_size
        if limit < 0:
            selected = selected.filter(bucket > bucket_id)
            break
    is_long = F.octet_length("pre_token") > _BROADCAST_PRE_TOKEN_BYTES
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2("pre_token", 256))
    lookup_key = F.when(is_long, digest).otherwise(F.col("pre_token")).alias("name")
    return selected.select(lookup_key, "pieces").toArrow().combine_chunks()


def _pre_token_keys(pre_tokens: pa.Array) -> pa.Array:
    """Return each pre-token's lookup key, matching the keys from `_select_most_frequent`."""
    is_long = pc.greater(pc.binary_length(pre_tokens), _BROADCAST_PRE_TOKEN_BYTES)
    long_pre_tokens = pre_tokens.filter(is_long).to_pylist()
    digests = [
        _DIGEST_PREFIX + hashlib.sha256(pre_token.encode()).hexdigest()
        for pre_token in long_pre_tokens
    ]
    return pc.replace_with_mask(pre_tokens, is_long, pa.array(digests, pa.string()))


def _frequencies(
    texts: DataFrame, splitter: PreTokenSplitter, frequent: pa.Table
) -> DataFrame:
    """Count the occurrences (`amount`) of each `rare` pre-token per document.

    Each document also gets a subtotal row where `rare` is null and `amount` is the total token
    count of its frequent pre-tokens.
    """
    frequent_bc = broadcast_value(texts.sparkSession, frequent)

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows, codes, pre_tokens = splitter.split(batch["text"])
            indices = pc.index_in(
                frequent_bc.value["name"], _pre_token_keys(pre_tokens)
            )
            n_pieces = np.zeros(len(pre_tokens))
            n_pieces[indices.drop_null().to_numpy()] = frequent_bc.value[
                "pieces"
            ].filter(indices.is_valid())
            is_rare = n_pieces[codes] == 0
            rare_rows, rare_codes, counts = count_pairs(
                rows[is_rare], codes[is_rare], len(pre_tokens)
            )
            subtotals = np.bincount(rows, n_pieces[codes], len(batch)).astype(np.int64)
            doc_keys = batch.select(_DOCUMENT_KEY)
            names = [*_DOCUMENT_KEY, "rare", "amount"]
            yield pa.record_batch(
                [*doc_keys, pa.nulls(len(batch), pa.string()), subtotals], names
            )
            yield pa.record_batch(
                [*doc_keys.take(rare_rows), pre_tokens.take(rare_codes), counts], names
            )

    schema = "doc_id bigint, n_bytes bigint, text_hash int, rare string, amount bigint"
    return texts.mapInArrow(count_per_document, schema)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES)
    )
