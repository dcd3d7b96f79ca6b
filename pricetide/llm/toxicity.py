"""Score toxicity with a k-nearest-neighbour classifier, returning the neighbours as evidence.

Texts are represented as TF-IDF vectors over all their terms. Standard TF-IDF would match on topic
rather than tone, so terms are upweighted by how strongly the labels associate them with toxicity
(Debole and Sebastiani, "Supervised Term Weighting for Automated Text Categorization", 2003). No
terms are dropped. `block_max` finds the exact nearest neighbours by cosine similarity, and their
similarity-weighted vote is calibrated on held-out examples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    count_pairs,
    hash_words,
    to_list_array,
    flat_map_words,
    replace_symbols,
    sigmoid,
    slice_by_bytes,
    l2_normalize,
    unnest,
)
from pricetide.llm.block_max import (
    Block,
    BlockMaxIndex,
    SparseRows,
    cluster_similar_rows,
)
from pricetide.llm.columns import sanitize_text
from pricetide.llm.labelled import sample_labelled_docs
from pricetide.llm.sharing import broadcast_value
from pricetide.scratch import discard

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: bigint, label: int, cosine: double>>"
)
_CALIBRATION_FOLDS = 5
_PRIOR_VOTES = 2
# Examples are clustered into blocks on the most frequent terms, which distinguish languages.
_PROFILE_TERMS = 128
_ROWS_AT_ONCE = 2048
_SEARCH_BYTES = 4 * 1024 * 1024
_COUNT_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training the toxicity model.

    `max_examples` and `max_example_bytes` limit the labelled sample, and therefore the index size.

    A term's TF-IDF is multiplied by `least_weight` plus the probability that it is a toxicity
    marker. `marker_share` is the prior probability of being a marker. Documents containing a marker
    are `marker_strength` times less likely to be clean than those containing other terms.
    """

    max_examples: int = 30_000
    max_example_bytes: int = 128 * 1024 * 1024
    neighbours: int = 40
    least_weight: float = 0.1
    marker_share: float = 0.001
    marker_strength: float = 10.0
    block_examples: int = 8192


class KnnClassifier:
    """Classifies a text by its `k` nearest examples. Out-of-vocabulary terms get `unseen_weight`."""

    def __init__(
        self, examples: pa.Table, index: BlockMaxIndex, unseen_weight: float, k: int
    ):
        self.ids = examples["doc_id"].to_numpy()
        self.labels = examples["label"].to_numpy()
        self.index = index
        self.unseen_weight = unseen_weight
        self.k = k
        self.base_rate = (self.labels[index.eligible].sum() + 1) / (
            index.eligible.sum() + 2
        )

    def take(
        self, texts: pa.Array, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the uncalibrated log odds and the nearest neighbours for each text.

        Each neighbour's vote is weighted by its cosine similarity, between 0 and 1. The base rate
        acts as a prior and dominates when there are no close neighbours.
        """
        chunks = (
            self._vectors(texts, row_slice, vocabulary)
            for row_slice in slice_by_bytes(texts, _COUNT_BYTES)
        )
        vectors = SparseRows(*map(np.concatenate, zip(*chunks)))
        neighbours, cosines = self.index.top(vectors, len(texts), self.k)
        rows, _ = matches = np.nonzero(cosines)
        neighbours = neighbours[matches]
        cosines = cosines[matches]
        toxic_votes = np.bincount(rows, cosines * self.labels[neighbours], len(texts))
        clean_votes = np.bincount(
            rows, cosines * (1 - self.labels[neighbours]), len(texts)
        )
        odds = (toxic_votes + _PRIOR_VOTES * self.base_rate) / (
            clean_votes + _PRIOR_VOTES * (1 - self.base_rate)
        )
        evidence = pa.StructArray.from_arrays(
            [self.ids[neighbours], self.labels[neighbours], cosines],
            ["doc_id", "label", "cosine"],
        )
        return np.log(odds), to_list_array(
            evidence, np.bincount(rows, minlength=len(texts))
        )

    def _vectors(
        self, texts: pa.Array, row_slice: slice, vocabulary: np.ndarray
    ) -> SparseRows:
        """Build TF-IDF vectors. Out-of-vocabulary terms add to the L2 norm and are then dropped."""
        rows, terms, counts = count_terms(texts[row_slice], vocabulary)
        in_vocab = terms < len(vocabulary)
        weights = np.full(len(terms), self.unseen_weight)
        weights[in_vocab] = self.index.term_weights[terms[in_vocab]]
        weights = l2_normalize(rows, weights * _sublinear_tf(counts))
        indices = (
            column[in_vocab].astype(np.int32)
            for column in (rows + row_slice.start, terms)
        )
        return SparseRows(*indices, weights[in_vocab])


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed vocabulary, a classifier selected from `votes`, and its calibration coefficients."""

    vocabulary: Broadcast
    votes: Broadcast
    vote_name: str
    calibration: tuple[float, float] = (1.0, 0.0)

    def judge(self, text: Column | str) -> Column:
        """Return a struct of `score` (the probability of label 1) and `evidence` for each text.

        The evidence lists `doc_id, label, cosine` for the nearest examples, with ties broken by the
        smaller id. It is empty only if the text shares no term with any example, such as a null or
        empty text, in which case the score is the calibrated base rate. Long texts are not
        truncated, and identical texts get identical results.
        """
        slope, intercept = self.calibration

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_odds, evidence = self.votes.value[self.vote_name].take(
                texts, self.vocabulary.value
            )
            scores = pa.array(sigmoid(slope * log_odds + intercept))
            return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(texts: pa.Array) -> pa.Array:
            pa.default_memory_pool().release_unused()
            slices = slice_by_bytes(texts, _SEARCH_BYTES)
            return pa.concat_arrays([predict_batch(texts[rows]) for rows in slices])

        return toxicity(sanitize_text(text))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on `docs` (`doc_id, text`) and `labels` (`doc_id, label`).

    Document frequencies for the examples' terms are counted over all rows of `docs`. Any other term
    is assumed to have a document frequency of 1. Calibration is fitted on a held-out fifth of the
    examples, scored by a trial classifier that excludes them from its term weights and neighbours.

    See `sample_labelled_docs` for how nulls and duplicates among the examples are handled. With no
    examples (for instance, on empty input), every text scores 0.5.
    """
    labelled = sample_labelled_docs(
        docs, labels, settings.max_examples, settings.max_example_bytes
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    doc_id = F.col("doc_id").cast("long")
    sample = labelled.withColumns({"doc_id": doc_id, "calibrates": is_holdout})
    vocabulary = docs.sparkSession.sparkContext.broadcast(_build_vocabulary(sample))
    classifiers = broadcast_value(
        docs.sparkSession, _votes(docs, sample, vocabulary, settings)
    )
    trial_score = ToxicityModel(vocabulary, classifiers, "trial").judge("text")["score"]
    holdout_predictions = (
        sample.filter("calibrates").select(trial_score, "label").toArrow()
    )
    discard(labelled)
    scores, true_labels = (column.to_numpy() for column in holdout_predictions.columns)
    calibration = fit_calibration(np.log(scores / (1 - scores)), true_labels)
    return ToxicityModel(vocabulary, classifiers, "final", calibration)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Count term frequencies per text, where a term is a lowercased run of letters and digits.

    A term's id is its index in the vocabulary. Out-of-vocabulary terms get ids beyond that range.
    """

    def to_term_ids(words: pa.Array) -> pa.ListArray:
        hashed = hash_words(words)
        hashes, inverse = np.unique(hashed.values.to_numpy(), return_inverse=True)
        term_ids = np.searchsorted(vocabulary, hashes)
        is_oov = np.searchsorted(vocabulary, hashes, side="right") == term_ids
        term_ids[is_oov] = len(vocabulary) + np.arange(is_oov.sum())
        return pa.ListArray.from_arrays(hashed.offsets, term_ids[inverse])

    rows, terms = unnest(_flat_map_terms(texts, to_term_ids))
    return SparseRows(*count_pairs(rows, terms, terms.max(initial=0) + 1))


def label_weights(
    n_toxic: np.ndarray, n_clean: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Compute each term's TF-IDF multiplier from its toxic and clean document frequencies."""
    clean_rate = (n_clean.sum() + 1) / (n_clean.sum() + n_toxic.sum() + 2)
    toxic_log_ratio = np.log(
        (1 - clean_rate / settings.marker_strength) / (1 - clean_rate)
    )
    log_likelihood_ratio = n_toxic * toxic_log_ratio - n_clean * np.log(
        settings.marker_strength
    )
    return settings.least_weight + sigmoid(
        np.log(settings.marker_share) + log_likelihood_ratio
    )


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, regularized towards the identity so that small samples have little effect."""
    features = np.column_stack([log_odds, np.ones(len(labels))])
    identity = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        margins = features @ coefs
        log_loss = np.sum(np.logaddexp(0, margins) - labels * margins)
        return log_loss + np.sum((coefs - identity) ** 2) / 2

    coefs, step = identity, np.ones(2)
    while np.abs(step).max() > 1e-7:
        scores = sigmoid(features @ coefs)
        hessian = features.T * (scores * (1 - scores)) @ features + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (scores - labels) + coefs - identity
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    return float(coefs[0]), float(coefs[1])


def _votes(
    docs: DataFrame,
    sample: DataFrame,
    vocabulary: Broadcast,
    settings: ToxicitySettings,
) -> dict[str, KnnClassifier]:
    """Build the `trial` and `final` classifiers, which share the same index blocks."""
    # Append a placeholder term, absent from every example, for all out-of-vocabulary terms.
    doc_freqs = np.append(_count_document_frequencies(docs, vocabulary), 1)
    relative_freqs = (1 + doc_freqs) / (1 + docs.count())
    idf = 1 - np.log(relative_freqs)
    examples = _count_sample_terms(sample, vocabulary).toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    clusters = cluster_similar_rows(
        _build_profiles(examples, doc_freqs), settings.block_examples
    )
    blocks = [
        Block(rows, _build_tf_matrix(examples.take(rows)), relative_freqs)
        for rows in clusters
    ]

    def build_classifier(is_train: np.ndarray) -> KnnClassifier:
        class_masks = (
            is_train & (examples["label"].to_numpy() == label) for label in (1, 0)
        )
        n_toxic, n_clean = (
            _count_examples_per_term(examples, mask, len(idf)) for mask in class_masks
        )
        weights = idf * label_weights(n_toxic, n_clean, settings)
        index = BlockMaxIndex(blocks, weights[:-1], is_train)
        return KnnClassifier(examples, index, weights[-1], settings.neighbours)

    is_holdout = examples["calibrates"].to_numpy()
    return {
        "trial": build_classifier(~is_holdout),
        "final": build_classifier(np.ones_like(is_holdout)),
    }


def _flat_map_terms(
    texts: pa.Array, map_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    return flat_map_words(
        texts, lambda words: flat_map_words(replace_symbols(words, " "), map_fn)
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"]))


def _build_vocabulary(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of all distinct terms in the sample."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield pa.record_batch(
                {"term": _flat_map_terms(batch["text"], hash_words).flatten().unique()}
            )

    return np.sort(
        sample.mapInArrow(extract_terms, "term bigint")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )


def _count_document_frequencies(docs: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    n_terms = len(vocabulary.value)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms, np.int64)
        for batch in _slice_batches(batches):
            terms = count_terms(batch["text"], vocabulary.value).terms
            np.add.at(totals, terms[terms < n_terms], 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "n_docs": totals[totals > 0]}
        )

    texts = docs.select(sanitize_text("text").alias("text"))
    totals = texts.mapInArrow(count_documents, "term bigint, n_docs bigint").groupBy(
        "term"
    )
    terms, n_docs = (
        column.to_numpy() for column in totals.sum("n_docs").toArrow().columns
    )
    return np.bincount(terms, n_docs, n_terms)


def _count_sample_terms(sample: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows, terms, counts = count_terms(batch["text"], vocabulary.value)
            lengths = np.bincount(rows, minlength=len(batch))
            yield (
                batch.select(["doc_id", "label", "calibrates"])
                .append_column("terms", to_list_array(terms.astype(np.int32), lengths))
                .append_column(
                    "counts", to_list_array(counts.astype(np.int32), lengths)
                )
            )

    schema = "doc_id bigint, label int, calibrates boolean, terms array<int>, counts array<int>"
    return sample.mapInArrow(count_batch_terms, schema)


def _build_tf_matrix(examples: pa.Table) -> SparseRows:
    rows, terms = unnest(examples["terms"].combine_chunks())
    return SparseRows(
        rows, terms, _sublinear_tf(pc.list_flatten(examples["counts"]).to_numpy())
    )


def _iter_tf_batches(examples: pa.Table) -> Iterator[SparseRows]:
    for offset in range(0, len(examples), _ROWS_AT_ONCE):
        rows, terms, weights = _build_tf_matrix(examples.slice(offset, _ROWS_AT_ONCE))
        yield SparseRows(rows + offset, terms, weights)


def _count_examples_per_term(
    examples: pa.Table, row_mask: np.ndarray, n_terms: int
) -> np.ndarray:
    totals = np.zeros(n_terms, np.int64)
    for rows, terms, _ in _iter_tf_batches(examples):
        np.add.at(totals, terms[row_mask[rows]], 1)
    return totals


def _build_profiles(examples: pa.Table, doc_freqs: np.ndarray) -> np.ndarray:
    ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    profiles = np.zeros((len(examples), _PROFILE_TERMS), np.float32)
    for batch in _iter_tf_batches(examples):
        rows, terms, weights = (
            column[ranks[batch.terms] < _PROFILE_TERMS] for column in batch
        )
        profiles[rows, ranks[terms]] = l2_normalize(rows, weights)
    return profiles
