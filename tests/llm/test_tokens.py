"""Test token counting and packing against the `tokenizers` library. The prompts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetide.llm import queries, token_counts, tokenizer_files
from pricetide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from pricetide.llm.pre_tokens import PreTokenSplitter
from pricetide.llm.token_counts import count_tokens
from pricetide.llm.tokenizer_files import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, collect_sorted_rows

BYTE_BPE = tokenizer_path(queries.COUNTING_TOKENIZER)
WORD_BPE = tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZERS = {
    file: Tokenizer.from_file(str(file)) for file in (BYTE_BPE, WORD_BPE)
}
ENCODERS = {file: Encoder(file) for file in REFERENCE_TOKENIZERS}
SPLITTER = PreTokenSplitter(ENCODERS[BYTE_BPE].definition)
FRAGMENTS = [
    *" \n\t\u00a0\u0085\u001c'.,aZé1Σ\u0301",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def reference_token_ids(file, text):
    return REFERENCE_TOKENIZERS[file].encode(text or "", add_special_tokens=False).ids


def reference_sizes(rows):
    return {
        (n, len((text or "").encode()), len(reference_token_ids(BYTE_BPE, text)))
        for n, text in rows
    }


def test_token_counts_match_reference_tokenizer(spark, sample_dir, sample_tables):
    rows = zip(
        *sample_tables["documents"].select(["doc_id", "text"]).to_pydict().values()
    )
    expected = sorted((*row, row[-1] > 512) for row in reference_sizes(rows))
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("broadcast_pre_tokens", [0, 20])
def test_edge_case_token_counts_with_few_or_no_broadcast_pre_tokens(
    spark, broadcast_pre_tokens
):
    rng = random.Random(3)
    characters = [
        chr(code) for code in range(0, 0x32000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)),
        *(
            "a{0}1 {0}'s!{0}".format(character)
            for character in rng.sample(characters, 3000)
        ),
        generate_text(1, 100_000) + " " * 5000 + "x" * 20_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "two words"), (None, "a b"), (None, "c")]
    counts = collect_sorted_rows(
        count_tokens(create_documents_df(spark, rows), BYTE_BPE, broadcast_pre_tokens)
    )
    assert set(counts) == reference_sizes(rows) and len(counts) == len(rows) - 1


def test_long_frequent_pre_token_is_not_shuffled(spark, monkeypatch):
    original, results = token_counts._frequencies, []
    monkeypatch.setattr(
        token_counts,
        "_frequencies",
        lambda *args: results.append(original(*args)) or results[0],
    )
    rows = [(n, f"rule\n{'—' * 300}") for n in range(200)]
    assert set(
        collect_sorted_rows(count_tokens(create_documents_df(spark, rows), BYTE_BPE))
    ) == reference_sizes(rows)
    assert results[0].filter(F.isnotnull("rare")).isEmpty()


def test_handles_empty_input_and_invalid_utf8(spark):
    assert (
        collect_sorted_rows(count_tokens(create_documents_df(spark, []), BYTE_BPE))
        == []
    )
    assert (
        collect_sorted_rows(pack_examples(create_documents_df(spark, []), WORD_BPE, 2))
        == []
    )
    malformed_df = spark.range(1).select(
        F.lit(1).alias("doc_id"), F.lit(b"a\xff").cast("string")
    )
    counts = count_tokens(malformed_df.toDF("doc_id", "text"), BYTE_BPE)
    assert collect_sorted_rows(counts) == [
        (1, 2, len(reference_token_ids(BYTE_BPE, "a\ufffd")))
    ]


def test_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), WORD_BPE)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    for file, encoder in ENCODERS.items():
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.to_pylist() == [
            reference_token_ids(file, text) for text in texts
        ]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS[:-2], "×", "語", "\u3000"])).map("".join)
    )
)
def test_pre_tokens_match_reference_tokenizer(texts):
    rows, codes, pre_tokens = SPLITTER.split(pa.array(["skipped", *texts])[1:])
    assert list(zip(rows, pre_tokens.take(codes).to_pylist())) == [
        (row, text[start:stop])
        for row, text in enumerate(texts)
        for _, (start, stop) in REFERENCE_TOKENIZERS[
            BYTE_BPE
        ].pre_tokenizer.pre_tokenize_str(text)
    ]


def test_encoder_word_cache_respects_size_limit(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "_KNOWN_WORDS_BYTES", 2000)
    encoder = Encoder(WORD_BPE)
    for text in (generate_text(seed, 40, 300) for seed in range(20)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(WORD_BPE, text)
        ]
    assert 0 < encoder.known_words.nbytes + encoder.known_ids.nbytes <= 2000


def test_packs_every_token_exactly_once_with_low_padding(
    spark, sample_dir, sample_tables
):
    rows = zip(
        *sample_tables["documents"].select(["doc_id", "text"]).to_pydict().values()
    )
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(WORD_BPE, text), 2], "<u4")
        for doc_id, text in rows
    }
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start :][: chunk.length])
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(seq_lengths.values())
        <= 4096
        < sum(seq_lengths.values()) / len(seq_lengths) / 0.98
    )


def test_instruction_packing_respects_all_sequence_limits_across_pools(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(n, rng.randrange(9)), generate_text(-n, rng.randrange(6)))
        for n in range(5000)
    ]
    rows += [(None, None, None), (7, "again", "x"), (7, "again", "x")]
    rows += [(-1, generate_text(1, 100), generate_text(2, 30_000))]
    examples = create_df(spark, rows, "doc_id bigint, question string, text string")
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=24)
    chunks = pack_examples(
        with_colliding_columns(examples).coalesce(1), WORD_BPE, 2, limits, "question"
    )
    sequences = assemble_sequences(chunks, 64, pad_id=9).collect()

    unpacked = []
    for sequence in sequences:
        ids, segments = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.segments
        assert len(ids) == 64 and len(segments) <= 5
        assert sum(segment.loss_tokens for segment in segments) <= 24
        assert set(ids[sum(segment.length for segment in segments) :]) <= {9}
        unpacked += [
            (n, ids[offset:][:length], loss_tokens)
            for offset, length, loss_tokens, n in segments
        ]
    expected = [
        (
            n,
            reference_token_ids(WORD_BPE, prompt)
            + (answer := [*reference_token_ids(WORD_BPE, text), 2]),
            len(answer),
        )
        for n, prompt, text in rows
    ]
    _, long_ids, long_loss_tokens = expected.pop()
    assert sorted(map(str, (row for row in unpacked if row[0] != -1))) == sorted(
        map(str, expected)
    )
    long_chunks = chunks.filter("doc_id = -1").orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in long_chunks), "<u4").tolist()
        == long_ids
    )
    assert sum(chunk.loss_tokens for chunk in long_chunks) == long_loss_tokens
    assert len(sequences) < 1.05 * sum(loss_tokens for *_, loss_tokens in unpacked) / 24


def test_padding_is_optional_for_power_of_two_lengths(spark):
    rows = [(n_ids, "a " * (n_ids - 1)) for n_ids in (1, 3, 4, 6, 8, 16)]
    chunks = pack_examples(
        create_documents_df(spark, rows),
        WORD_BPE,
        2,
        SequenceLimits(tokens=16, segments=1),
    )

    def get_sequence_lengths(pad_powers_of_two):
        sequences = assemble_sequences(chunks, 16, 9, pad_powers_of_two).collect()
        return {row.segments[0].doc_id: len(row.ids) // 4 for row in sequences}

    assert get_sequence_lengths(False) == {1: 1, 3: 16, 4: 4, 6: 16, 8: 8, 16: 16}
    assert set(get_sequence_lengths(True).values()) == {16}


def test_dot_product_heuristic_pairs_complementary_examples():
    demands = np.array([[7, 1, 1], [7, 1, 1], [3, 1, 3], [3, 1, 3]])
    bins = pack_bins(demands, np.array([10, 4, 4]))
    assert sorted(map(sorted, bins)) == [[0, 2], [1, 3]]
    with pytest.raises(ValueError, match="larger"):
        pack_bins(demands, np.array([5, 4, 4]))
