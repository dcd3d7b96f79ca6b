"""Sample labelled documents for classifier training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.columns import sanitize_text
from pricetide.scratch import materialize


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string maps to `fold`. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: float = math.inf
) -> DataFrame:
    """Return `doc_id, text, label` for at most `max_examples` documents, sampled by id hash.

    `labels` has columns `doc_id, label`. Rows with a null id or a label other than 0 or 1 are
    ignored. Examples are deduplicated by id and by text so that heavily duplicated documents do
    not dominate training; conflicting labels resolve to 1. Examples are added until their total
    text size reaches `max_bytes`, and are never truncated.
    """
    valid_labels = materialize(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    id_hash = F.xxhash64("doc_id")
    # Pre-filter to an oversampled fraction to keep the final sort small for any partition count.
    fraction = (2 * max_examples + 1000) / max(valid_labels.count(), 1)
    sample = (
        valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
    )
    sampled_labels = materialize(sample, replacing=valid_labels)
    texts = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text")),
        replacing=sampled_labels,
    )
    text_bytes = F.octet_length("text").alias("size")
    deduplicated = (
        texts.groupBy(F.sha2("text", 256), text_bytes)
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .withColumn(
            "before",
            F.sum("size").over(Window.orderBy(id_hash, "doc_id")) - F.col("size"),
        )
        .filter(F.col("before") < max_bytes)
        .select("doc_id", "label")
    )
    return materialize(
        texts.drop("label").join(F.broadcast(deduplicated), "doc_id"), replacing=texts
    )
