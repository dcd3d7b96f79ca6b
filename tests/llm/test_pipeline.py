from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from pricetide import scratch
from pricetide.llm.queries import SCHEMAS
from pricetide.scratch import materialize
from tests.llm.corpus import generate_text, with_colliding_columns
from tests.support import create_df, collect_sorted_rows, write_table

FOOTER = "This made-up footer closes many of the test's documents"
SHORT_ITEMS = [
    "下列哪一项是光合作用的主要产物",
    generate_text(998, 6),
    generate_text(997, 12),
]


def generate_quality_text(seed, n_words=60):
    return generate_text(seed, n_words).replace(" ", " the ")


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n < 60), None) for n in range(80)] + [
        (None, 1, 1),
        (0, None, None),
    ]
    write_table(tmp_path / "labels.parquet", labels, SCHEMAS["labels"])
    items = list(enumerate([generate_quality_text(999), None, *SHORT_ITEMS]))
    write_table(tmp_path / "benchmark.parquet", items, SCHEMAS["benchmark"])
    write_table(tmp_path / "documents.parquet", [], SCHEMAS["documents"])
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    texts = [
        *((n, generate_quality_text(n) + f"\n{FOOTER}" * (n < 10)) for n in range(60)),
        *((n, generate_text(n, 60).replace(" ", " ### ")) for n in range(60, 80)),
        (80, None),
        (81, ""),
        (82, generate_quality_text(20).upper()),
        (83, generate_quality_text(21) + " end"),
        (84, f"{generate_quality_text(84, 50_000)} {generate_quality_text(999)}"),
        (30, generate_quality_text(30)),
        (None, generate_quality_text(85)),
        (86, f"{generate_quality_text(86)} {SHORT_ITEMS[0]}"),
        (87, f"{generate_quality_text(87)} {SHORT_ITEMS[1]}"),
        (88, f"{generate_quality_text(88)} {SHORT_ITEMS[2]}changed"),
    ]
    rows = [(*row, None, None, None) for row in texts]
    write_table(Path(folder, "documents.parquet"), rows, SCHEMAS["documents"])
    docs = with_colliding_columns(create_df(spark, rows, SCHEMAS["documents"]))
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, _ in texts}
    *filters, (_, pack) = corpus_pipeline.STAGES
    dropped_ids_by_stage = [range(60, 82), [], [82, 83], [84, 86, 87, 88]]
    for (_, stage), dropped_ids in zip(filters, dropped_ids_by_stage, strict=True):
        docs = materialize(stage(spark, docs, folder))
        expected_ids -= set(dropped_ids)
        assert docs.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        } == expected_ids

    assert collect_sorted_rows(docs.filter(docs.text.contains(FOOTER)), "doc_id") == [
        (9,)
    ]
    assert docs.filter("n_chars = length(text)").count() == len(expected_ids)
    chunks = pack(spark, docs, folder).collect()
    assert (
        len(chunks) == len(expected_ids)
        and {chunk.doc_id for chunk in chunks} == expected_ids
    )
    assert all(len(chunk.ids) == 4 * chunk.doc_tokens for chunk in chunks)


def test_drops_documents_emptied_by_line_dedup(spark, folder):
    texts = [f"{FOOTER}\n \n{FOOTER}", f"own\n{FOOTER}", *[FOOTER] * 3, None, ""]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    docs = create_df(spark, rows, SCHEMAS["documents"])
    deduped_df = corpus_pipeline.remove_shared_lines(spark, docs, folder)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "own"),
        (4, FOOTER),
        (5, None),
        (6, ""),
    ]


def test_pipeline_handles_empty_corpus_and_keeps_only_last_scratch_table(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{folder}/scratch")
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    assert spark.read.parquet(f"{folder}/sequences").isEmpty()
    assert len([*Path(folder, "scratch").iterdir()]) == 1
