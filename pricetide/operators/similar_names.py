"""Find all pairs of product keys within edit distance 2, using blocking to avoid a cross join.

Each name is split into five segments. Two edits affect at most two of them, so similar names
match on the other three, which form the blocking key. Small blocks are compared pairwise.
Names in an oversized block, such as a numbered series with a long common prefix, are re-keyed by
every variant with up to two characters deleted. This generates more keys, but only near-identical
names share one. Both strategies are exact.

Spark estimates the exploded keys to be as small as the source names and would broadcast them,
so every join on them uses a sort-merge hint.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.evaluation import evaluate_once
from pricetide.scratch import materialize
from pricetide.session import get_shuffle_partitions

MAX_DISTANCE = 2
_NUM_SEGMENTS = 5

# (length difference, shift): how much longer a name can be than its match, and the offset of the
# text between the two edits. Left shifts are covered by symmetry, as right shifts of the match.
_ALIGNMENTS = ((0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2))


def similar_names(products: DataFrame, crowded_above: int = 32) -> DataFrame:
    """Return `product_a, product_b, distance` for similar, distinct values of `product`."""
    names = _repartition_distinct_names(products.select("product").dropna())
    segment_keys = _segment_blocking_keys(names)
    shared_keys = materialize(
        segment_keys.groupBy("key").count().filter(F.col("count") > 1)
    )
    blocks = materialize(segment_keys.join(shared_keys.hint("merge"), "key"))
    is_oversized = F.col("count") > crowded_above
    deletion_keys = _deletion_blocking_keys(
        _repartition_distinct_names(blocks.filter(is_oversized).select("product"))
    )
    candidates = _candidate_pairs(blocks.filter(~is_oversized)).unionByName(
        _candidate_pairs(deletion_keys)
    )
    distance = evaluate_once(F.levenshtein("product_a", "product_b", MAX_DISTANCE))
    return (
        candidates.withColumn("distance", distance)
        .filter(F.col("distance") > 0)
        .distinct()
    )


def _repartition_distinct_names(names: DataFrame) -> DataFrame:
    """Deduplicate names and repartition them evenly, since each will explode into many rows."""
    return names.distinct().repartition(
        get_shuffle_partitions(names.sparkSession), F.xxhash64("product")
    )


def _segment_blocking_keys(names: DataFrame) -> DataFrame:
    patterns_sql = ", ".join(
        f"struct({length_diff}, {shift}, {first}, {second})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for length_diff, shift in _ALIGNMENTS
        if shift == 0 or second > first + 1
    )
    name, length_diff, shift, first, second = map(
        F.col, ("product", "extra", "shift", "first", "second")
    )
    match_length = F.col("partner_length")

    def segment_start(segment: Column) -> Column:
        return F.floor(match_length * segment / _NUM_SEGMENTS).cast("int")

    prefix = F.left(name, segment_start(first))
    middle = name.substr(
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right(name, match_length - segment_start(second + 1))
    return (
        names.select(
            "product",
            F.inline(F.expr(f"array({patterns_sql})")).alias(
                "extra", "shift", "first", "second"
            ),
        )
        .withColumn("partner_length", F.length(name) - length_diff)
        .filter(match_length >= 0)
        .select(
            "product",
            F.xxhash64(match_length, first, second, prefix, middle, suffix).alias(
                "key"
            ),
        )
    )


def _deletion_blocking_keys(names: DataFrame) -> DataFrame:
    def delete_char(text_col: str, pos_col: str) -> Column:
        return F.overlay(text_col, F.lit(""), pos_col, F.lit(1))

    def is_run_start(text_col: str, pos_col: str, min_pos: Column) -> Column:
        """Match only the first of a run of equal characters; deleting any gives the same text."""
        current_char, previous_char = (
            F.substring(text_col, F.col(pos_col) - offset, 1) for offset in (0, 1)
        )
        return (F.col(pos_col) == min_pos) | (current_char != previous_char)

    # Deleting past the end is a no-op, which covers the variants with zero or one deletion.
    past_end = F.length("product") + 1
    return (
        names.withColumn("first", F.explode(F.sequence(F.lit(1), past_end)))
        .filter(is_run_start("product", "first", F.lit(1)))
        .withColumn("shorter", delete_char("product", "first"))
        .withColumn("second", F.explode(F.sequence("first", past_end)))
        .filter(is_run_start("shorter", "second", F.col("first")))
        .select("product", F.xxhash64(delete_char("shorter", "second")).alias("key"))
    )


def _candidate_pairs(blocks: DataFrame) -> DataFrame:
    left, right = (
        blocks.select("key", F.col("product").alias(f"product_{side}")) for side in "ab"
    )
    pairs = left.join(right.hint("merge"), "key")
    return pairs.filter(F.col("product_a") < F.col("product_b")).drop("key")
