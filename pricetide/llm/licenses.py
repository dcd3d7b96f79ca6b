"""Detect license phrases and notices in documents using diagonal voting, in pure Spark SQL.

1. Hash each word k-gram of a document and join it to the template k-grams and their positions.
2. Each hit votes for a diagonal: the word offset in the document where the template would start.
3. An insertion or deletion shifts the rest of a notice to a neighbouring diagonal, so merge
   nearby votes into the diagonal with the highest local vote count.
4. Verify each span that has enough votes by its word-level edit distance to the template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.functions.evaluation import evaluate_once
from pricetide.llm.columns import ascii_lower, row_key, sanitize_text
from pricetide.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from pricetide.operators.skew import join_lookup
from pricetide.scratch import materialize

# Matches runs of digits, letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FIRST_SYMBOL = 0x10000
_TEMPLATE_SCHEMA = (
    "template bigint, label string, text string, length bigint, allowed bigint"
)


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return `doc_id, label, first_word, n_words, edits, similarity, wording` for each match.

    `docs` has columns `doc_id, text`. Words are runs of digits, letters and non-ASCII characters,
    ASCII-lowercased and indexed from 0. Each template must have at least `gram_words` words.
    Exact templates match every occurrence, including overlaps. When several fuzzy templates match
    the same region, only the best matches are kept, including ties.

    Null and empty texts match nothing, and long texts are searched in full. A null id is treated
    like any other id. Matches in duplicate rows are reported once. Empty input returns no rows.
    """
    matches = _TemplateMatcher(docs.sparkSession, templates, gram_words).matches(docs)
    return matches.select("key.doc_id", "*").drop("key", "template")


def summarize_licenses(
    docs: DataFrame,
    base: Sequence[Template] = BASE_PHRASES,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Summarize the `find_licenses` matches of `base` and `templates` for each row of `docs`.

    Output columns:
    - `doc_id`, `n_words`: the document id and word count.
    - `n_base`, `base_labels`: the number of `base` matches and their labels.
    - `first_word`, `last_word`: the start offsets of the first and last `base` match.
    - `labels`, `score`: the labels and highest similarity across all matches.

    Labels are distinct, sorted and comma-separated. Rows without matches, such as null texts, get
    null offsets, empty labels, and 0 for `n_base` and `score`. Duplicate rows are preserved, and
    rows that share an id are each matched on their own text.
    """
    base = list(dict.fromkeys(base))
    matcher = _TemplateMatcher(
        docs.sparkSession, list(dict.fromkeys([*base, *templates])), gram_words
    )
    is_base = F.col("template") < len(base)

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    matches = matcher.matches(docs)
    summaries = matches.groupBy("key").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
        concat_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = F.regexp_count(sanitize_text("text"), F.lit(_WORD_PATTERN)).cast("long")
    return (
        docs.select(row_key().alias("key"), "doc_id", n_words.alias("n_words"))
        .join(summaries, "key", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .drop("key")
    )


class _TemplateMatcher:
    """Matches documents against a DataFrame of license templates."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[Template], gram_words: int
    ):
        lengths = [
            len(re.findall(_WORD_PATTERN, template.text)) for template in templates
        ]
        if not 0 < gram_words <= min(lengths, default=0):
            raise ValueError(
                f"There must be templates, each of at least {gram_words} words"
            )
        # Each edit changes at most k k-grams, and at least one must remain intact to vote.
        max_edits = [
            min(length * template.tolerance_pct // 100, length // gram_words - 1)
            for template, length in zip(templates, lengths)
        ]
        self.gram_words = gram_words
        self.widest_drift = max(max_edits)
        self.alphabet = "".join(chr(_FIRST_SYMBOL + n) for n in range(max(lengths) + 1))
        rows = [
            template._asdict() | {"template": index, "length": length, "allowed": edits}
            for index, (template, length, edits) in enumerate(
                zip(templates, lengths, max_edits)
            )
        ]
        template_array = F.from_json(
            F.lit(json.dumps(rows)), f"array<struct<{_TEMPLATE_SCHEMA}>>"
        )
        templates_df = spark.range(1, numPartitions=1).select(F.inline(template_array))
        self.templates = templates_df.withColumn("words", _extract_words()).drop("text")

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return the verified spans with their document `key` and `template` index."""
        texts = docs.select(row_key().alias("key"), "text")
        spans = materialize(self._spans(self._votes(texts)))
        return materialize(
            _select_best_matches(self._verified(texts, spans)), replacing=spans
        )

    def _grams(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per word k-gram, with its start `position` and `gram` hash."""
        words = (
            F.get("words", F.col("position") + offset)
            for offset in range(self.gram_words)
        )
        return (
            # With an inner explode, Spark would tokenize every text again to filter empty arrays.
            df.select(
                *keep_cols,
                "words",
                F.posexplode_outer("words").alias("position", "word"),
            )
            .filter(F.col("position") + self.gram_words <= F.size("words"))
            .select(*keep_cols, "position", F.xxhash64(*words).alias("gram"))
        )

    def _votes(self, texts: DataFrame) -> DataFrame:
        """Collect matched template positions (`places`) per document, template and `diagonal`."""
        template_cols = ("template", "length", "allowed")
        template_grams = self._grams(self.templates, *template_cols).withColumnRenamed(
            "position", "place"
        )
        doc_grams = self._grams(texts.withColumn("words", _extract_words()), "key")
        return (
            join_lookup(doc_grams, template_grams, "gram", spread_by="key", how="inner")
            .groupBy(
                "key",
                *template_cols,
                (F.col("position") - F.col("place")).alias("diagonal"),
            )
            .agg(F.collect_set("place").alias("places"))
        )

    def _spans(self, votes: DataFrame) -> DataFrame:
        """Merge nearby diagonals into candidate `spans` for each document."""
        diagonal_stats = F.struct(
            F.struct(F.size("places").alias("votes"), -F.col("diagonal")).alias(
                "strength"
            ),
            F.struct(F.array_min("places"), -F.size("places"), "diagonal").alias(
                "opening"
            ),
            F.struct(F.array_max("places"), F.size("places"), "diagonal").alias(
                "closing"
            ),
            "diagonal",
        )
        diagonal_window = (
            Window.partitionBy("key", "template")
            .orderBy("diagonal")
            .rangeBetween(-self.widest_drift, self.widest_drift)
        )
        band = F.filter(
            "nearby",
            lambda other: F.abs(other.diagonal - F.col("diagonal")) <= F.col("allowed"),
        )
        n_votes = F.aggregate(
            "band.strength.votes", F.lit(0), lambda total, n: total + n
        )
        min_votes = F.col("length") + 1 - self.gram_words * (F.col("allowed") + 1)
        start = F.greatest(F.array_min("band.opening").diagonal, F.lit(0))
        stop = F.array_max("band.closing").diagonal + F.col("length")
        span = F.struct(
            "template", start.alias("first_word"), (stop - start).alias("n_words")
        )
        return (
            votes.withColumn("own", diagonal_stats)
            .withColumn("nearby", F.collect_list("own").over(diagonal_window))
            .withColumn("band", evaluate_once(band))
            .filter(
                (F.col("own.strength") == F.array_max("band.strength"))
                & (n_votes >= min_votes)
            )
            .groupBy("key")
            .agg(F.collect_set(span).alias("spans"))
        )

    def _verified(self, texts: DataFrame, spans: DataFrame) -> DataFrame:
        """Keep spans within the allowed edit distance. Only texts with a span are re-tokenized."""
        excerpt_array = F.transform(
            "spans",
            lambda span: F.struct(
                span.template.alias("template"),
                span.first_word.cast("long").alias("first_word"),
                F.slice("words", span.first_word + 1, span.n_words.cast("int")).alias(
                    "quote"
                ),
            ),
        )
        excerpts = (
            join_lookup(texts, spans, "key", spread_by="key", how="inner")
            .select(
                "key",
                "spans",
                F.explode_outer(F.array(_extract_words())).alias("words"),
            )
            .select("key", F.inline_outer(excerpt_array))
            .distinct()
        )
        edit_distance = F.levenshtein(self._symbols("quote"), self._symbols("words"))
        return (
            join_lookup(
                excerpts, self.templates, "template", spread_by="key", how="inner"
            )
            .withColumn("edits", evaluate_once(edit_distance))
            .filter(F.col("edits") <= F.col("allowed"))
        )

    def _symbols(self, words: str) -> Column:
        """Encode each word as one character. Words not in the template share a placeholder."""
        alphabet = F.lit(self.alphabet)

        def encode_word(word: Column) -> Column:
            return alphabet.substr(
                F.array_position("words", word).cast("int") + 1, F.lit(1)
            )

        return F.array_join(F.transform(words, encode_word), "")


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(sanitize_text("text")), F.lit(_WORD_PATTERN), 0
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep all exact matches and the best fuzzy matches in each overlap group.

    Fuzzy matches are grouped when one starts before the midpoint of an earlier one.
    """
    match_type_window = Window.partitionBy("key", "is_exact")
    ordered_window = match_type_window.orderBy("first_word", "template", "edits")
    midpoint = F.col("first_word") + F.size("quote") / 2
    max_prev_midpoint = F.max(midpoint).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.coalesce(F.col("first_word") >= max_prev_midpoint, F.lit(True))
    score = F.col("length") - 2 * F.col("edits")
    return (
        matches.withColumn("is_exact", F.col("allowed") == 0)
        .withColumn("opens", is_group_start.cast("int"))
        .withColumn("stretch", F.sum("opens").over(ordered_window))
        .withColumn(
            "best_fit",
            F.max(score).over(Window.partitionBy("key", "is_exact", "stretch")),
        )
        .filter(F.col("is_exact") | (score == F.col("best_fit")))
        .select(
            "key",
            "template",
            "label",
            "first_word",
            F.size("quote").cast("long").alias("n_words"),
            F.col("edits").cast("long"),
            (1 - F.col("edits") / F.col("length")).alias("similarity"),
            F.array_join("quote", " ").alias("wording"),
        )
    )
