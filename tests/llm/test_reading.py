"""Tests for reading a corpus with different Parquet file layouts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from pricetide.llm.queries import read_documents, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import create_arrow_table, collect_sorted_rows

CORES = 4


@pytest.fixture
def write_corpus(tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", CORES)

    def write(n_docs, n_files):
        rows = [(n, generate_text(n, 3), "x") for n in range(n_docs)]
        rows += [(None, text, None) for text in EDGE_CASE_TEXTS * 2 if n_docs]
        table = create_arrow_table(rows, "doc_id bigint, text string, count string")
        (tmp_path / "documents.parquet").mkdir()
        for file_index in range(n_files):
            pq.write_table(
                table, tmp_path / "documents.parquet" / f"{file_index}.parquet"
            )
        return str(tmp_path)

    return write


def test_single_large_row_group_is_repartitioned_without_data_loss(spark, write_corpus):
    corpus_dir = write_corpus(6000, 1)
    docs = read_documents(spark, corpus_dir)
    assert len(docs.inputFiles()) == CORES
    assert collect_sorted_rows(docs) == collect_sorted_rows(
        read_table(spark, corpus_dir, "documents")
    )


@pytest.mark.parametrize(("n_docs", "n_files"), [(0, 1), (500, 1), (6000, CORES)])
def test_small_or_well_partitioned_corpus_is_not_rewritten(
    spark, write_corpus, n_docs, n_files
):
    corpus_dir = write_corpus(n_docs, n_files)
    files = read_documents(spark, corpus_dir).inputFiles()
    assert len(files) == n_files and all(corpus_dir in file for file in files)
