"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Shards of the training set are fitted in parallel and their weights averaged. The model has
a fixed size, so scoring is one sparse dot product per document, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    count_pairs,
    hash_words,
    flat_map_words,
    replace_symbols,
    run_starts,
    sigmoid,
    slice_by_bytes,
    l2_normalize,
    unnest,
)
from pricetide.llm.columns import sanitize_text
from pricetide.llm.labelled import sample_labelled_docs
from pricetide.scratch import discard

# Sentinel hash for any word equal to the previous one, so repetition is learned as one feature.
_REPEATED_WORD = 0x5BD1E9955BD1E995
_NGRAM_FACTOR = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class QualitySettings:
    """`max_examples` caps the labelled sample; the last four fields are FTRL hyperparameters."""

    max_examples: int = 50_000
    shard_examples: int = 4096
    shard_bytes: int = 32 * 1024 * 1024
    longest_ngram: int = 2
    buckets: int = 1 << 20
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. `weights` holds one weight per hash bucket, followed by the bias."""

    weights: Broadcast
    settings: QualitySettings

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for text of any length, or 0 if null or wordless."""
        weights, settings = self.weights, self.settings

        def score_slice(texts: pa.Array) -> pa.Array:
            rows, buckets, values = extract_ngram_features(texts, settings)
            margins = np.bincount(rows, weights.value[buckets] * values, len(texts))
            has_words = np.bincount(rows, minlength=len(texts)) > 0
            return pa.array(sigmoid(margins + weights.value[-1]) * has_words)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_slice(texts[rows]) for rows in slice_by_bytes(texts)]
            )

        return quality_score(sanitize_text(text))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train the classifier on `docs` (`doc_id, text`) and `labels` (`doc_id, label`).

    See `sample_labelled_docs` for null and duplicate handling. The model does not depend on row
    order or partitioning. With no training examples (e.g. an empty table), every text that
    contains words scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, settings.max_examples)
    n_examples, n_bytes = sample.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    n_shards = math.ceil(
        max(n_examples / settings.shard_examples, (n_bytes or 1) / settings.shard_bytes)
    )

    def fit_shard(examples: pa.Table) -> pa.Table:
        weights = _fit_shard(examples.sort_by("doc_id"), settings) * (
            len(examples) / n_examples
        )
        nonzero_buckets = np.flatnonzero(weights)
        return pa.table({"bucket": nonzero_buckets, "weight": weights[nonzero_buckets]})

    avg_weights = (
        sample.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket bigint, weight double")
        .groupBy("bucket")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    discard(sample)
    weights = np.zeros(settings.buckets + 1)
    weights[avg_weights["bucket"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(docs.sparkSession.sparkContext.broadcast(weights), settings)


def extract_ngram_features(
    texts: pa.Array, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts as sparse `row, bucket, value` arrays, L2-normalized per text.

    Words are lowercased, and each run of symbols is treated as a separate word.
    """
    rows, words = unnest(flat_map_words(texts, _hash_words_and_symbols))
    words = np.where(run_starts(rows, words), words, _REPEATED_WORD)
    all_rows = [rows]
    all_ngrams = [words]
    ngrams = words
    for offset in range(1, settings.longest_ngram):
        ngrams = ngrams[:-1] * _NGRAM_FACTOR + words[offset:]
        within_text = rows[offset:] == rows[:-offset]
        all_rows.append(rows[offset:][within_text])
        all_ngrams.append(ngrams[within_text])
    buckets = np.concatenate(all_ngrams) % settings.buckets
    rows, buckets, counts = count_pairs(
        np.concatenate(all_rows), buckets, settings.buckets
    )
    return rows, buckets, l2_normalize(rows, counts)


class FtrlLearner:
    """Online logistic regression with per-coordinate learning rates."""

    def __init__(self, size: int, settings: QualitySettings):
        self.settings = settings
        self.adjusted_gradients = np.zeros(size)
        self.squared_gradients = np.zeros(size)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimize the regularized objective for the gradients so far."""
        settings = self.settings
        z = self.adjusted_gradients[indices]
        inverse_lr = (
            settings.beta + np.sqrt(self.squared_gradients[indices])
        ) / settings.alpha
        return (np.clip(z, -settings.l1, settings.l1) - z) / (inverse_lr + settings.l2)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example. `indices` must not contain duplicates."""
        weights = self.weights(indices)
        gradient = (sigmoid(weights @ values) - label) * values
        old_sum_squares = self.squared_gradients[indices]
        new_sum_squares = old_sum_squares + gradient * gradient
        sigma = (
            np.sqrt(new_sum_squares) - np.sqrt(old_sum_squares)
        ) / self.settings.alpha
        self.adjusted_gradients[indices] += gradient - sigma * weights
        self.squared_gradients[indices] = new_sum_squares


def _fit_shard(shard: pa.Table, settings: QualitySettings) -> np.ndarray:
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    examples = []
    for row_slice in slice_by_bytes(texts):
        rows, buckets, values = extract_ngram_features(texts[row_slice], settings)
        ends = np.searchsorted(rows, np.arange(len(labels[row_slice])), side="right")
        # The bias is an extra feature with value 1 in every example.
        offsets = ends[:-1] + np.arange(1, len(ends))
        buckets = np.split(
            np.insert(buckets, ends, settings.buckets).astype(np.int32), offsets
        )
        values = np.split(np.insert(values, ends, 1).astype(np.float32), offsets)
        examples += [
            row for row in zip(buckets, values, labels[row_slice]) if len(row[0]) > 1
        ]
    learner = FtrlLearner(settings.buckets + 1, settings)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for index in rng.permutation(len(examples)):
            learner.learn(*examples[index])
    return learner.weights()


def _hash_words_and_symbols(words: pa.Array) -> pa.ListArray:
    return flat_map_words(replace_symbols(words, r" \0 "), hash_words)
