from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm.corpus import create_documents_df, generate_text, run_sql_statement
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    write_table,
)


def test_digests_match_reference_sql(spark, sample_dir, sample_tables):
    expected = run_sql_statement(
        "line_dedup_digests", documents=sample_tables["documents"]
    )
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(
        queries.line_dedup_digests(spark, sample_dir).toArrow(), expected
    )


def test_digests_match_python_reference_at_threshold_boundaries(spark, tmp_path):
    doc_counts = {"é" * 39: 5, "é" * 40: 5, "ü" * 40: 4, "x" * 39: 6, "x" * 40: 6}
    texts = {
        n: [line for line, count in doc_counts.items() if n < count] * 2
        for n in range(7)
    }
    texts[7] = [f" \t{'X' * 40}\r", f" {'x' * 39} ", "É" * 40, ""]
    ids_by_line = defaultdict(set)
    for doc_id, lines in texts.items():
        for line in lines:
            ids_by_line[line.encode().strip().lower()].add(doc_id)

    def build_expected_row(doc_id, lines):
        def should_keep(line):
            key = line.encode().strip().lower()
            return (
                len(key.decode()) < 40
                or len(ids_by_line[key]) < 5
                or doc_id == max(ids_by_line[key])
            )

        retained_lines = list(filter(should_keep, lines))
        digest = sha256("\n".join(retained_lines).encode()).hexdigest()
        return doc_id, len(lines) or 1, len(lines) - len(retained_lines), digest

    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    write_table(tmp_path / "documents.parquet", rows, "doc_id bigint, text string")
    actual = collect_sorted_rows(queries.line_dedup_digests(spark, str(tmp_path)))
    assert actual == [build_expected_row(*item) for item in texts.items()]
    assert [row[2] for row in actual] == [4, 4, 4, 4, 2, 2, 0, 0]


def test_deduplicates_lines_across_batches_and_partitions(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    ascii_line = "a" * 40
    edge_cases = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        f" \t{ascii_line.title()}\r",
        ascii_line,
        f"\u00a0{ascii_line}",
        "",
    ]
    lines = [
        *edge_cases,
        *(generate_text(seed, 12) for seed in range(150)),
        *[generate_text(-1, 12)] * 80,
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(8)))) for n in range(-150, 150)
    ]
    rows.append((-999, "\n".join(rng.choices([*lines[:9], *["short"] * 99], k=30_000))))
    schema = "doc_id bigint, text string"
    write_table(tmp_path / "documents.parquet", rows, schema)
    expected = run_sql_statement(
        "line_dedup_digests", documents=create_arrow_table(rows, schema)
    )
    assert_tables_equal(
        queries.line_dedup_digests(spark, str(tmp_path)).toArrow(), expected
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    docs = create_documents_df(
        spark, [(1, "ad\nx\ny\nad\nad\nz"), (2, "AD"), (3, "ad\nad"), (4, "w")]
    )
    bitmaps = build_keep_bitmaps(docs, min_chars=2, min_docs=3)
    assert collect_sorted_rows(bitmaps, "doc_id", "n_dropped", "keep") == [
        (1, 3, [(1, 2), (5, 1)]),
        (2, 1, []),
    ]


def test_handles_nulls_duplicate_ids_and_extra_columns(spark):
    rows = [
        (1, "ad\na"),
        (1, "ad\na"),
        (1, "b\nad"),
        (2, "ad"),
        (None, "ad"),
        (3, None),
    ]
    docs = create_documents_df(spark, [*rows, (4, "own"), (4, "own\nc")])
    deduped_df = dedup_lines(docs, min_chars=2, min_docs=2)
    assert (
        deduped_df.columns == docs.columns
        and deduped_df.filter(F.col("keep") != "x").isEmpty()
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "ad"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "ad"),
        (3, None),
        (4, "own"),
        (4, "own\nc"),
    ]
    assert dedup_lines(create_documents_df(spark, [])).isEmpty()
