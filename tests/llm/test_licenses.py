"""License detection tests. The documents and license notice edits are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from pricetide.llm import licenses, queries
from pricetide.llm.license_templates import NOTICES, TEMPLATES, Template
from pricetide.llm.licenses import find_licenses, summarize_licenses
from pricetide.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_sql_statement,
)
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
)

NOTICES_BY_LABEL = {template.label: template for template in NOTICES}


def min_substring_edit_distance(template, words):
    """Return the minimum edit distance between the template and any contiguous span of words."""
    costs = [0] * (len(words) + 1)
    for i, template_word in enumerate(template, 1):
        prev, costs = costs, [i]
        for j, word in enumerate(words):
            costs.append(
                min(prev[j] + (word != template_word), prev[j + 1] + 1, costs[-1] + 1)
            )
    return min(costs)


def test_license_labels_match_reference_sql_without_python_udfs(
    spark, sample_dir, sample_tables, monkeypatch
):
    plans, materialize = [], licenses.materialize

    def materialize_spy(df, **options):
        plans.append(get_executed_plan(df))
        return materialize(df, **options)

    monkeypatch.setattr(licenses, "materialize", materialize_spy)
    actual = materialize_spy(queries.license_labels(spark, sample_dir)).toArrow()
    expected = run_sql_statement(
        "base_license_phrases", documents=sample_tables["documents"]
    )
    assert_tables_equal(actual.drop_columns(["labels", "score"]), expected)
    assert {"mit", "apache-2", "cc-by-nc", "gpl-3", ""} <= set(
        actual["labels"].to_pylist()
    )
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert row["score"] == bool(row["labels"])
    assert not re.search("Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("fits", [True, False])
def test_finds_all_phrase_occurrences(spark, monkeypatch, fits):
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: fits)
    rng = random.Random(1)
    parts = ["CC", "by", "nc", "cc-BY_nc", "under the", "MIT\nlicense", "mit licenseé"]
    parts += ["Apache License, Version", "2.0", "20", "MİT license", "cc by nc"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(150)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "cc by nc", "cc by nc " * 3000]))
    table = create_arrow_table(rows, "doc_id bigint, text string")
    actual = summarize_licenses(create_documents_df(spark, rows)).drop(
        "labels", "score"
    )
    assert_tables_equal(
        actual.toArrow(), run_sql_statement("base_license_phrases", documents=table)
    )


def test_fuzzy_matches_approximate_reference_edit_distance(spark):
    rng = random.Random(2)
    template = re.findall(r"\w+", NOTICES_BY_LABEL["mit"].text.lower())
    max_edits = len(template) // 5

    def generate_edited_notice(seed):
        words = list(template)
        for _ in range(seed % 25):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        return [
            *generate_text(seed, seed % 7).split(),
            *words,
            *generate_text(-seed, seed % 5).split(),
        ]

    texts = [generate_edited_notice(seed) for seed in range(100)]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    matches = {
        row.doc_id: row
        for row in find_licenses(docs, [NOTICES_BY_LABEL["mit"]]).collect()
    }
    distances = [min_substring_edit_distance(template, words) for words in texts]
    assert min(distances) == 0 and max(distances) > max_edits
    for doc_id, (words, distance) in enumerate(zip(texts, distances)):
        # Voting cannot detect insertions before the first intact word trigram or after the last.
        assert doc_id in matches or distance > max_edits - 2
        if match := matches.get(doc_id):
            assert distance <= match.edits <= min(distance + 2, max_edits)
            assert match.wording.split() == words[match.first_word :][: match.n_words]
            assert match.similarity == pytest.approx(1 - match.edits / len(template))


def test_selects_best_match_among_similar_notices(spark):
    rows = [
        (n, f"{generate_text(n, 9)} {notice.text}") for n, notice in enumerate(NOTICES)
    ]
    combined_text = " ".join(
        NOTICES_BY_LABEL[label].text for label in ("gpl-2", "lgpl-3", "gpl-2")
    )
    matches = find_licenses(
        create_documents_df(spark, [*rows, (99, combined_text)]), NOTICES
    )
    expected = [(n, 9, notice.label) for n, notice in enumerate(NOTICES)]
    expected += [(99, 0, "gpl-2"), (99, 40, "lgpl-3"), (99, 81, "gpl-2")]
    assert collect_sorted_rows(matches, "doc_id", "first_word", "label") == expected


def test_summarizes_rows_with_duplicate_or_null_ids_independently(spark):
    reworded = NOTICES_BY_LABEL["isc"].text.replace("hereby", "herewith")
    rows = [
        (1, "CC BY-NC"),
        (1, "CC BY-NC"),
        (1, None),
        (None, reworded),
        (None, "plain"),
    ]
    rows.append(
        (2, f"{generate_text(2, 200_000)} under the MIT License. All rights reserved.")
    )
    assert collect_sorted_rows(
        summarize_licenses(create_documents_df(spark, rows))
    ) == [
        (None, 1, 0, None, None, "", "", 0),
        (None, 34, 0, None, None, "", "isc", pytest.approx(33 / 34)),
        (1, 0, 0, None, None, "", "", 0),
        *[(1, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1)] * 2,
        (2, 200_007, 1, 200_000, 200_000, "mit", "all-rights-reserved,mit", 1),
    ]


def test_empty_input_invalid_utf8_and_invalid_templates(spark):
    assert summarize_licenses(create_documents_df(spark, [])).isEmpty()
    text = F.lit(b"\xff cc by nc").cast("string")
    malformed_df = create_documents_df(spark, [(1, "")]).withColumn("text", text)
    assert collect_sorted_rows(
        find_licenses(malformed_df), "first_word", "wording"
    ) == [(1, "cc by nc")]
    for templates in ([], [*TEMPLATES, Template("short", "two words")]):
        with pytest.raises(ValueError, match="at least 3 words"):
            find_licenses(malformed_df, templates)
