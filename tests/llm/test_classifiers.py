"""Tests for the quality and toxicity classifiers. The junk text and "insults" are synthetic."""

from __future__ import annotations

import math
import pickle
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm import block_max, queries
from pricetide.llm.arrays import sigmoid
from pricetide.llm.block_max import (
    Block,
    BlockMaxIndex,
    SparseRows,
    cluster_similar_rows,
)
from pricetide.llm.labelled import sample_labelled_docs
from pricetide.llm.quality import (
    FtrlLearner,
    QualitySettings,
    extract_ngram_features,
    train_quality_model,
)
from pricetide.llm.toxicity import (
    ToxicitySettings,
    fit_calibration,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["grunk", "blorp", "zarf"]


@pytest.mark.parametrize(
    ("query", "column", "fold", "folds", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.98),
        (queries.toxicity_scores, "toxic", 1, 3, 0.94),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, sample_tables, query, column, fold, folds, least_accuracy
):
    scores = query(spark, sample_dir).toArrow().to_pandas()
    assert sorted(scores.doc_id) == sorted(
        sample_tables["documents"]["doc_id"].to_pylist()
    )
    fold_ids = scores.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert (scores.held_out == (fold_ids == fold)).all()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(sample_tables["labels"].to_pandas())
    assert (held_out.predicted == held_out[column]).mean() >= least_accuracy
    assert abs(held_out.score.mean() - held_out[column].mean()) < 0.05


def test_training_labels_exclude_held_out_fold(spark):
    labels_df = create_df(
        spark, [(n, 1) for n in range(-20, 20)], "doc_id bigint, toxic int"
    )
    assert collect_sorted_rows(queries.training_labels(labels_df, "toxic", (1, 3))) == [
        (n, 1) for n in range(-20, 20) if zlib.crc32(str(n).encode()) % 3 != 1
    ]


def test_labelled_sample_respects_limits_and_handles_nulls_and_duplicates(spark):
    doc_rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (5, "e"),
        (6, "f"),
        (None, "g"),
    ]
    label_rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (8, 1),
    ]
    docs_df = create_documents_df(spark, doc_rows)
    labels_df = create_df(spark, label_rows, LABELS_SCHEMA)
    assert collect_sorted_rows(sample_labelled_docs(docs_df, labels_df, 100)) == [
        (1, "b", 1),
        (2, "c", 1),
        (4, "", 0),
    ]
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1
    assert (
        sample_labelled_docs(docs_df, labels_df, 100, max_bytes=1)
        .where("text != ''")
        .count()
        == 1
    )


def test_ftrl_update_matches_published_formula_and_zeroes_small_weights():
    learner = FtrlLearner(3, QualitySettings(alpha=0.5, beta=1, l1=0.1, l2=1))
    learner.learn(np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert learner.weights() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1), 0, 0]
    )


def test_quality_scores_match_reference_ftrl(spark):
    settings = QualitySettings()
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)
    texts = [
        generate_text(n, 12, 8).replace(" ", " the " if n % 3 else "! ", 4)
        for n in range(60)
    ]
    labels = [int(n % 3 > 0) for n in range(40)]

    def extract_features(text):
        words = re.findall(r"\w+|!", text)
        words = [
            "again" if word == prev else word for prev, word in pairwise([None, *words])
        ]
        counts = Counter([*words, *pairwise(words)])
        return {
            ngram: n / math.hypot(*counts.values()) for ngram, n in counts.items()
        } | {"bias": 1}

    def get_weight(ngram):
        thresholded_z = math.copysign(max(abs(z[ngram]) - settings.l1, 0), z[ngram])
        return -thresholded_z / (
            (settings.beta + math.sqrt(grad_sq_sums[ngram])) / settings.alpha
            + settings.l2
        )

    def predict(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    get_weight(ngram) * x for ngram, x in extract_features(text).items()
                )
            )
        )

    rng = np.random.default_rng(0)
    for n in np.concatenate(
        [rng.permutation(len(labels)) for _ in range(settings.epochs)]
    ):
        error = predict(texts[n]) - labels[n]
        for ngram, x in extract_features(texts[n]).items():
            norm_delta = math.sqrt(grad_sq_sums[ngram] + (error * x) ** 2) - math.sqrt(
                grad_sq_sums[ngram]
            )
            z[ngram] += error * x - norm_delta / settings.alpha * get_weight(ngram)
            grad_sq_sums[ngram] += (error * x) ** 2

    docs_df = create_documents_df(spark, enumerate(texts))
    model = train_quality_model(
        docs_df, create_df(spark, list(enumerate(labels)), LABELS_SCHEMA), settings
    )
    nonzero_weights = sorted(filter(None, model.weights.value))
    assert nonzero_weights == pytest.approx(
        sorted(filter(None, map(get_weight, z))), abs=1e-5
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score("text"))
        )
    ]
    assert scores == pytest.approx([*map(predict, texts)], abs=1e-6)


def test_ngrams_never_span_two_texts():
    texts = pa.array(["a b c", None, "d", "d d!", "B, c"])
    settings = QualitySettings(longest_ngram=3)
    rows, buckets, values = extract_ngram_features(texts, settings)
    assert np.bincount(rows).tolist() == [6, 0, 1, 6, 6]
    for row in range(len(texts)):
        _, row_buckets, row_values = extract_ngram_features(
            texts[row : row + 1], settings
        )
        assert (buckets[rows == row] == row_buckets).all()
        assert (values[rows == row] == row_values).all()


def test_sharded_quality_model_scores_full_text_and_ignores_row_order(spark):
    def make_text(seed, label, n_words=40):
        return generate_text(seed, n_words, 50).replace(
            " ", " the " if label else " ### "
        )

    docs_df = create_documents_df(spark, [(n, make_text(n, n % 2)) for n in range(120)])
    labels_df = create_df(spark, [(n, n % 2) for n in range(120)], LABELS_SCHEMA)
    junk_with_clean_prefix = make_text(1, 1, 5000) + " " + make_text(2, 0, 400_000)
    test_df = create_documents_df(
        spark, enumerate([make_text(-1, 1), junk_with_clean_prefix, *EDGE_CASE_TEXTS])
    )

    def train_and_score(train_df):
        model = train_quality_model(
            train_df, labels_df, QualitySettings(shard_examples=40)
        )
        return [
            score
            for _, score in collect_sorted_rows(
                test_df.select("doc_id", model.score("text"))
            )
        ]

    scores = train_and_score(docs_df)
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2:5] == [0, 0, 0]
    assert train_and_score(docs_df.repartition(5)) == pytest.approx(scores)


@pytest.mark.parametrize("texts", [[], [(None, "some words"), (1, "a"), (1, "a")]])
def test_both_models_return_neutral_score_without_labels(spark, texts):
    docs_df = create_documents_df(spark, texts)
    labels_df = create_df(spark, [], LABELS_SCHEMA)
    quality = train_quality_model(docs_df, labels_df).score("text")
    toxicity = train_toxicity_model(docs_df, labels_df).judge("text")["score"]
    assert collect_sorted_rows(docs_df.select(quality, toxicity)) == [(0.5, 0.5)] * len(
        texts
    )


@pytest.mark.parametrize(("least_weight", "diluted"), [(0.005, set()), (0.1, {2000})])
def test_neighbours_and_votes_match_brute_force_knn(spark, least_weight, diluted):
    def make_text(n):
        insults = [word for i, word in enumerate(INSULTS) for _ in range(n // 3**i % 3)]
        return " ".join([generate_text(n, 20, 300), *insults * (n < 81)])

    texts = {n: make_text(n) for n in range(1, 300)} | dict(
        enumerate(EDGE_CASE_TEXTS[:5], 1000)
    )
    texts |= {
        301: make_text(99).upper(),
        2000: generate_text(0, 500_000, 600) + " Grunk, BLORP!",
    }
    term_freqs = {
        n: Counter(re.findall(r"\w+", (text or "").lower()))
        for n, text in texts.items()
    }
    toxic_ids = {n for n, counts in term_freqs.items() if counts.keys() & INSULTS}
    labels = {n: int(n in toxic_ids) for n in range(1, 302, 2)}
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    clean_freqs, toxic_freqs = (
        Counter(w for n in labels if labels[n] == y for w in term_freqs[n])
        for y in (0, 1)
    )
    clean_rate = (clean_freqs.total() + 1) / (
        clean_freqs.total() + toxic_freqs.total() + 2
    )

    def get_weight(word):
        odds = (
            0.001
            * ((1 - clean_rate / 10) / (1 - clean_rate)) ** toxic_freqs[word]
            / 10 ** clean_freqs[word]
        )
        doc_freq = doc_freqs[word] if toxic_freqs[word] + clean_freqs[word] else 1
        idf = 1 + math.log((1 + len(texts)) / (1 + doc_freq))
        return idf * (least_weight + odds / (1 + odds))

    def vectorize(n):
        weights = {
            word: (1 + math.log(count)) * get_weight(word)
            for word, count in term_freqs[n].items()
        }
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    docs_df = create_documents_df(spark, texts.items())
    vectors = {n: vectorize(n) for n in texts}
    settings = ToxicitySettings(
        neighbours=5, least_weight=least_weight, block_examples=16
    )
    model = train_toxicity_model(
        docs_df, create_df(spark, list(labels.items()), LABELS_SCHEMA), settings
    )
    slope, intercept = model.calibration
    base_rate = (sum(labels.values()) + 1) / (len(labels) + 2)
    for doc_id, (score, evidence) in docs_df.select(
        "doc_id", model.judge("text")
    ).collect():
        query_vector = vectors[doc_id]
        cosines = {
            n: sum(query_vector.get(w, 0) * x for w, x in vectors[n].items())
            for n in labels
        }
        nearest = sorted(
            filter(cosines.get, labels), key=lambda n: -round(cosines[n], 10)
        )[:5]
        assert evidence == [(n, labels[n], pytest.approx(cosines[n])) for n in nearest]
        votes = [2 * (1 - base_rate), 2 * base_rate]
        for n in nearest:
            votes[labels[n]] += cosines[n]
        assert score == pytest.approx(
            sigmoid(slope * math.log(votes[1] / votes[0]) + intercept)
        )
        assert score > 0.7 if doc_id in toxic_ids - diluted else score < 0.1


def test_nearly_all_documents_have_evidence_with_few_labels(spark):
    scores = queries.toxicity_scores(spark, data_dir("sf0.001")).toArrow().to_pandas()
    assert scores.evidence.map(len).gt(0).mean() > 0.97 and scores.score.nunique() > 150


def test_learns_rare_toxic_term_among_many_frequent_terms(spark):
    frequent_terms = " ".join(f"g{i}" for i in range(3000))
    insults = [frequent_terms] * 30 + ["zarf"] * 12 + [""] * 200
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 20, 10**4)} {insult}")
            for n, insult in enumerate(insults)
        ],
    )
    labels_df = create_df(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABELS_SCHEMA,
    )
    test_df = create_documents_df(
        spark, enumerate(["Zarf!", frequent_terms, "harmless"])
    )
    score = train_toxicity_model(docs_df, labels_df).judge("text")["score"]
    assert collect_sorted_rows(test_df.select("doc_id", score > 0.7)) == [
        (0, True),
        (1, True),
        (2, False),
    ]


def to_sparse_rows(dense):
    return SparseRows(*np.nonzero(dense), dense[np.nonzero(dense)])


def build_index(examples, groups, eligible):
    ones = np.ones(examples.shape[1])
    blocks = [
        Block(row_ids, to_sparse_rows(examples[row_ids]), ones) for row_ids in groups
    ]
    return BlockMaxIndex(blocks, ones, eligible)


def test_index_size_scales_with_postings_not_terms_times_blocks():
    rows, ones = np.arange(50_000), np.ones(50_000)
    groups = np.split(rows, 100)
    blocks = [
        Block(row_ids, SparseRows(row_ids % 500, row_ids, ones[row_ids]), ones)
        for row_ids in groups
    ]
    index = BlockMaxIndex(blocks, ones, rows >= 0)
    assert index.top(SparseRows(rows[:1], rows[7:8], np.ones(1)), 1, 1)[0] == 7
    assert len(pickle.dumps(vars(index))) < 100 * len(rows)


@given(
    st.integers(0, 999),
    st.integers(0, 150),
    st.integers(1, 12),
    st.sampled_from([1, 4, 64]),
    st.sampled_from([0, 0.3, 2]),
)
def test_block_max_search_matches_brute_force(
    seed, n_examples, k, block_size, threshold
):
    rng = np.random.default_rng(seed)

    def generate_unit_vectors(n_rows):
        dense = rng.integers(1, 3, (n_rows, 9)) * (rng.random((n_rows, 9)) < 0.25)
        return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)

    examples = generate_unit_vectors(n_examples)
    query_vectors = generate_unit_vectors(20)
    eligible = rng.random(n_examples) < 0.9
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(block_max, "_DENSE_SHARE", threshold)
        patch.setattr(block_max, "_PRODUCT_SHARE", threshold)
        index = build_index(
            examples, cluster_similar_rows(examples, block_size), eligible
        )
        nearest, cosines = index.top(to_sparse_rows(query_vectors), 20, k)
    for row, exact_cosines in enumerate(
        np.round(query_vectors @ examples.T, 9) * eligible
    ):
        top_k = [
            n
            for n in np.argsort(-exact_cosines, kind="stable")[:k]
            if exact_cosines[n] > 0
        ]
        assert nearest[row][cosines[row] > 0].tolist() == top_k
        assert cosines[row][: len(top_k)] == pytest.approx(exact_cosines[top_k])


@pytest.mark.parametrize("share", [0, 0.6])
def test_ranks_cosines_exactly_beyond_float32_precision(monkeypatch, share):
    rng = np.random.default_rng(0)
    examples = 1 + 1e-6 * rng.random((900, 12))
    examples[::2, :3] = 0
    query_vectors = rng.random((600, 12))
    query_vectors /= np.linalg.norm(query_vectors, axis=1, keepdims=True)
    monkeypatch.setattr(block_max, "_DENSE_SHARE", share)
    index = build_index(examples, np.split(np.arange(900), 3), np.ones(900, bool))
    nearest, cosines = index.top(to_sparse_rows(query_vectors), len(query_vectors), 5)
    exact_cosines = query_vectors @ examples.T / np.linalg.norm(examples, axis=1)
    assert np.abs(cosines - np.sort(exact_cosines)[:, :-6:-1]).max() < 1e-11
    assert np.abs(cosines - np.take_along_axis(exact_cosines, nearest, 1)).max() < 1e-11


def test_prunes_blocks_that_cannot_affect_top_k(monkeypatch):
    examples = np.tile(np.column_stack([np.full(10, 0.6), 0.8 * np.eye(10)]), (64, 1))
    index = build_index(examples, np.arange(640).reshape(64, 10).T, np.ones(640, bool))
    original_score, calls = index._score, []
    monkeypatch.setattr(
        index, "_score", lambda *args: calls.append(args) or original_score(*args)
    )
    nearest, _ = index.top(to_sparse_rows(examples[2:3]), 1, 3)
    assert nearest.tolist() == [[2, 12, 22]] and len(calls) == 1


def test_clusters_similar_examples_into_blocks():
    cluster_ids = np.random.default_rng(0).choice(4, 900, p=[0.4, 0.2, 0.2, 0.2])
    groups = cluster_similar_rows(np.eye(4)[cluster_ids], 100)
    assert sorted(np.concatenate(groups)) == list(range(900))
    assert all(len(rows) <= 100 and len(set(cluster_ids[rows])) == 1 for rows in groups)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    votes = rng.normal(0, 4, 20_000)
    labels = rng.random(len(votes)) < sigmoid(0.3 * votes - 1)
    assert fit_calibration(votes, labels) == pytest.approx((0.3, -1), abs=0.05)
