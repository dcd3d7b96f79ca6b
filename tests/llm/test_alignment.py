from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetide.llm import csr, queries
from pricetide.llm.alignment import align_tokens, count_links, with_link_support
from pricetide.llm.arrays import lengths_to_offsets
from pricetide.llm.tokenizer_files import tokenizer_path
from pricetide.operators import skew
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows

TOKENIZER_FILES = [tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]
# SentencePiece treats U+2581 as a space, so this text does not round-trip.
NON_ROUNDTRIP_TEXT = "a▁b"
TEXTS = [
    *EDGE_CASE_TEXTS,
    NON_ROUNDTRIP_TEXT,
    "<s> x</s><unk> <0x41>",
    "   ",
    "-" * 99,
    "a�",
    generate_text(1, 40),
]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(str(TOKENIZER_FILES[0]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=str(TOKENIZER_FILES[1]))


def reference_tokens(text):
    """Return each tokenizer's `(id, start, end, group)` tuples, calling its library directly."""
    if not text or "▁" in text:
        return [], []
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    pieces = [b_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids]
    b_sizes = [
        1 if b_tokenizer.is_byte(token_id) else len(piece.encode())
        for token_id, piece in zip(b_ids, pieces)
    ]
    a_offsets, b_offsets = (
        [0, *accumulate(sizes)] for sizes in (map(len, encoding.tokens), b_sizes)
    )
    assert a_offsets[-1] == b_offsets[-1] == len(text.encode()) + 1
    shared_offsets = set(a_offsets) & set(b_offsets)
    return [
        [
            (token_id, *span, group)
            for token_id, span, group in zip(
                ids,
                pairwise(offsets),
                accumulate(offset in shared_offsets for offset in offsets),
            )
        ]
        for ids, offsets in ((encoding.ids, a_offsets), (b_ids, b_offsets))
    ]


def format_groups(*tokenizations):
    a_groups, b_groups = (
        [
            ",".join(str(token[0]) for token in group)
            for _, group in groupby(tokens, lambda t: t[3])
        ]
        for tokens in tokenizations
    )
    return ";".join(map("|".join, zip(a_groups, b_groups, strict=True)))


def reference_summaries(rows):
    tokens = [reference_tokens(text) for _, text in rows]
    ids_by_end = [({t[2]: t[0] for t in a}, {t[2]: t[0] for t in b}) for a, b in tokens]
    links = [[(a[end], b[end]) for end in a if end in b] for a, b in ids_by_end]
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *(len(a), len(b), len({token[3] for token in a}), len(doc_links)),
            sum(counts[pair] == max_counts[pair[1]] for pair in doc_links),
            sum(counts[pair] for pair in doc_links),
            hashlib.sha256(format_groups(a, b).encode()).hexdigest() if a else "",
        )
        for (doc_id, _), (a, b), doc_links in zip(rows, tokens, links)
    ]


@given(st.integers(0, 99), st.integers(0, 9), st.integers(0, 9), st.integers(0, 9))
def test_csr_product_matches_dense_product(seed, n_rows, inner_dim, n_cols):
    def to_csr(dense):
        rows, columns = np.nonzero(dense)
        offsets = lengths_to_offsets(np.count_nonzero(dense, axis=1))
        return csr.Csr(offsets, columns, dense[rows, columns], dense.shape[1])

    rng = np.random.default_rng(seed)
    left, right = (rng.choice([0, 0, 1, 3], (n, inner_dim)) for n in (n_rows, n_cols))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(csr, "_ROWS_AT_ONCE", 4)
        product = to_csr(left).times(to_csr(right).transposed())
    assert all(map(np.array_equal, product, to_csr(left @ right.T)))


@pytest.mark.parametrize("kind", ["overlap", "end", "group"])
def test_links_match_brute_force_token_comparison(spark, kind):
    aligned_rows = align_tokens(
        create_documents_df(spark, enumerate(TEXTS)), *TOKENIZER_FILES, links=kind
    ).collect()
    assert len(aligned_rows) == len(TEXTS)
    for row in aligned_rows:
        a_tokens, b_tokens = reference_tokens(TEXTS[row.doc_id])
        expected = []
        for i, (a_id, a_start, a_end, a_group) in enumerate(a_tokens):
            for j, (b_id, b_start, b_end, b_group) in enumerate(b_tokens):
                shared_bytes = max(min(a_end, b_end) - max(a_start, b_start), 0)
                if {
                    "overlap": shared_bytes,
                    "end": a_end == b_end,
                    "group": a_group == b_group,
                }[kind]:
                    expected.append((i, j, a_id, b_id, shared_bytes))
        links = zip(
            row.a_places,
            row.b_places,
            row.a_ids,
            row.b_ids,
            row.shared_bytes,
            strict=True,
        )
        assert list(links) == expected
        assert (row.n_a, row.n_b, row.n_links) == (
            len(a_tokens),
            len(b_tokens),
            len(expected),
        )
        assert row.groups == format_groups(a_tokens, b_tokens)


def test_sample_alignments_match_reference(spark, sample_dir, sample_tables):
    rows = list(
        zip(*sample_tables["documents"].select(["doc_id", "text"]).to_pydict().values())
    )
    assert collect_sorted_rows(queries.token_alignments(spark, sample_dir)) == sorted(
        reference_summaries(rows)
    )


@pytest.mark.parametrize("fits", [True, False])
def test_link_support_handles_duplicates_null_ids_ties_and_long_text(
    spark, monkeypatch, fits
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: fits)
    rows = [
        (1, "12 2"),
        (1, "12 2"),
        (1, None),
        (None, "x"),
        (2, generate_text(2, 300_000)),
        (3, ""),
    ]
    support_df = with_link_support(
        align_tokens(create_documents_df(spark, rows), *TOKENIZER_FILES, links="end")
    )
    actual_df = support_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    )
    assert Counter(collect_sorted_rows(actual_df)) == Counter(
        row[:-1] for row in reference_summaries(rows)
    )


def test_links_tied_for_max_count_are_all_marked_best(spark):
    rows = [([1, 2, 3], [7, 7, 7]), ([1, 2], [7, 7])]
    aligned_df = create_df(spark, rows, "a_ids array<int>, b_ids array<int>")
    assert collect_sorted_rows(count_links(aligned_df)) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
    ]


def test_handles_empty_input_invalid_utf8_and_unknown_link_type(spark):
    assert with_link_support(
        align_tokens(create_documents_df(spark, []), *TOKENIZER_FILES)
    ).isEmpty()
    null_text_df = with_link_support(
        align_tokens(
            create_documents_df(spark, [(1, None)]), *TOKENIZER_FILES, links="group"
        )
    )
    assert collect_sorted_rows(null_text_df) == [
        (1, 0, 0, 0, 0, "", [], [], [], [], [], 0, 0)
    ]
    # The invalid UTF-8 byte is synthetic test data.
    invalid_utf8_df = create_documents_df(spark, [(1, "")]).withColumn(
        "text", F.lit(b"a\xff").cast("string")
    )
    assert align_tokens(
        invalid_utf8_df, *TOKENIZER_FILES
    ).first().groups == format_groups(*reference_tokens("a�"))
    with pytest.raises(ValueError, match="overlap"):
        align_tokens(invalid_utf8_df, *TOKENIZER_FILES, links="nearest")
