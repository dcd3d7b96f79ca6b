"""Detect benchmark passages in training documents, allowing for a few substituted words.

A spaced seed hashes only the words at positions where its mask is 1 (Burkhardt and
Kärkkäinen, "Better Filtering with Gapped q-Grams", 2003). Documents and benchmark items are
joined on their seeds, and each hit is verified against the surrounding words. Masks are validated
as lossless, so the result equals that of comparing every window. Everything runs in Spark SQL.

A common phrase gives many items the same seed, and joining on that hot key would pair them all with
every document containing the phrase. Around hot seeds, whole windows are hashed instead, once for
each allowed set of substituted positions, so that join matches only true overlaps.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.columns import row_key
from pricetide.operators.skew import join_lookup
from pricetide.scratch import materialize, settle

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_CHARS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\uFF66-\uFF9F"
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    rf"(?:[a-z0-9]++|[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]])++|[{_WORD_CHARS}]"
)
# The benchmark's seeds are broadcast as a Bloom filter of at most this many 64-bit blocks. With
# ten million seeds, the false positive rate is about 1%.
_BLOOM_FILTER_BLOCKS = 1 << 21
# A seed is a hot key if it occurs more than this many times in the benchmark.
_CROWD = 32
_WINDOW_COLUMNS = ("doc_id", "item_id", "start", "width", "substitutions")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: `window` consecutive item words with at most `substitutions` mismatches.

    Any shorter item is treated as a single window. The mismatch limit scales with its width,
    rounded down: by default one for seven or more words, and none otherwise.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(
                all(start + offset not in replaced for offset in _mask_offsets(mask))
                for mask in self.masks
                for start in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"The masks miss a window with substitutions at {replaced}"
                )

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions in a window of this width."""
        return width * self.substitutions // self.window

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return masks such that at least one matches any overlap of this width.

        By the pigeonhole principle, splitting a window with n substitutions into n + 2 segments
        leaves at least two segments unchanged.
        """
        if width == self.window:
            return self.masks
        if not (limit := self.allowed(width)):
            return ("1" * width,)
        part = "1" * (width // (limit + 2))
        return tuple(
            {part + "0" * len(part) * gap + part or "1" for gap in range(limit + 1)}
        )

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed from the start of a window containing it."""
        widths = range(1, self.window + 1)
        return max(
            width - len(mask) for width in widths for mask in self.masks_for(width)
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document (`doc_id, text`) and item (`item_id, text`).

    The columns are `doc_id, item_id`, the document's `first_word` and `last_word` (0-based) across
    all overlapping windows, the window count `n_windows`, and the minimum `substitutions` in any
    window. Text is tokenized into lowercased runs of letters and digits; in scripts without spaces,
    such as Chinese, each character is a word.

    Every item with at least one word is checked, so a single common word matches many documents.
    Null and empty texts match nothing, long texts are not truncated, and the result is empty if
    either input is. Null is a valid id, and rows that share an id are aggregated together.
    """
    width = F.least(F.size("words"), F.lit(rule.window)).alias("width")
    items = _hash_words(benchmark, "item_id").select("*", width)
    widths_by_mask = defaultdict(list)
    for (item_width,) in items.filter("width > 0").select(
        "width"
    ).distinct().collect() or [(1,)]:
        for mask in rule.masks_for(item_width):
            widths_by_mask[mask].append(item_width)

    conditions = {
        mask: F.col("width").isin(widths) for mask, widths in widths_by_mask.items()
    }
    item_seeds = materialize(
        _generate_seeds(items, conditions)
        .select("seed", "item_id", "width", _context_words(rule).alias("item_words"))
        .distinct()
    )
    all_seeds = _generate_seeds(
        _hash_words(docs, "doc_id"), dict.fromkeys(conditions, F.lit(True))
    )
    doc_seeds = materialize(
        _apply_bloom_filter(all_seeds, item_seeds).select(
            "seed", "doc_id", "position", _context_words(rule).alias("doc_words")
        )
    )
    return (
        _find_overlapping_windows(doc_seeds, item_seeds, rule)
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("start").alias("first_word"),
            F.max(F.col("start") + F.col("width") - 1).alias("last_word"),
            F.count_distinct("start").alias("n_windows"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` whose own text overlaps a benchmark item, preserving all columns."""
    keyed = docs.select(row_key().alias("doc_id"), F.struct("*").alias("row"))
    # Item identity is not needed here, and a constant id deduplicates passages shared by items.
    items = benchmark.select(F.lit(0).alias("item_id"), "text")
    texts = keyed.select("doc_id", "row.text")
    contaminated = settle(lambda: find_overlaps(texts, items, rule).select("doc_id"))
    return keyed.join(contaminated, "doc_id", "left_anti").select("row.*")


def _hash_words(texts: DataFrame, id_column: str) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return texts.select(id_column, hashes.alias("words"))


def _generate_seeds(texts: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """Emit a `seed` for each `position` and each in-bounds mask whose condition holds."""
    seeds = [
        F.when(
            masks[mask] & (F.col("position") + len(mask) <= F.size("words")),
            F.xxhash64(F.lit(mask_id), *map(_word_at, _mask_offsets(mask))),
        )
        for mask_id, mask in enumerate(sorted(masks))
    ]
    return (
        # With an inner explode, Spark would tokenize every text again to test for an empty array.
        texts.select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(*texts.columns, "position", F.explode(F.array(*seeds)).alias("seed"))
        .filter(F.isnotnull("seed"))
    )


def _apply_bloom_filter(df: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Keep the rows whose `seed` passes a Bloom filter built from `item_seeds`."""
    bloom_filter = item_seeds.groupBy(_bloom_block_index().alias("block")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    may_match = (_bloom_block_index() == F.col("block")) & (
        _bloom_bit_mask().bitwiseAND(F.col("bits")) == _bloom_bit_mask()
    )
    return df.join(F.broadcast(bloom_filter), may_match).select(*df.columns)


def _hits(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    return join_lookup(doc_seeds, item_seeds, "seed", spread_by="doc_id", how="inner")


def _find_overlapping_windows(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `_WINDOW_COLUMNS` for every overlap. The result may contain duplicates."""
    hot_seeds = (
        item_seeds.groupBy("seed")
        .agg(F.collect_set("width").alias("widths"), F.count("*").alias("n_places"))
        .filter(F.col("n_places") > _CROWD)
    )
    if hot_seeds.isEmpty():
        return _verify_candidate_windows(_hits(doc_seeds, item_seeds), rule)

    hot_seeds = materialize(hot_seeds)
    rare_item_seeds = join_lookup(
        item_seeds, hot_seeds, "seed", "item_words", "left_anti"
    )
    hot_item_seeds = join_lookup(
        item_seeds, hot_seeds, "seed", "item_words", "left_semi"
    )
    hot_doc_seeds = join_lookup(
        doc_seeds, hot_seeds, "seed", "doc_id", "inner"
    ).withColumn("width", F.explode("widths"))
    item_keys = materialize(
        _generate_window_seeds(hot_item_seeds, "item_words", rule, "item_id").distinct()
    )
    doc_keys = _generate_window_seeds(
        hot_doc_seeds, "doc_words", rule, "doc_id", _window_start(rule).alias("start")
    )
    candidates = _apply_bloom_filter(
        doc_keys.select("doc_id", "start", "seed"), item_keys
    )
    hot_overlaps = _hits(candidates, item_keys).select(*_WINDOW_COLUMNS)
    return _verify_candidate_windows(_hits(doc_seeds, rare_item_seeds), rule).union(
        hot_overlaps
    )


def _verify_candidate_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the windows around each hit that are within the substitution limit.

    A window that extends beyond either text has a null mismatch count and is filtered out.
    """
    differences = F.zip_with(
        "doc_words", "item_words", lambda x, y: (x != y).cast("int")
    )
    n_mismatches = F.aggregate(
        _slice_window("differences"), F.lit(0), lambda acc, x: acc + x
    )
    return (
        _explode_shifts(hits.withColumn("differences", differences), rule)
        .withColumns({"substitutions": n_mismatches, "start": _window_start(rule)})
        .filter(
            F.col("substitutions") * rule.window <= F.col("width") * rule.substitutions
        )
        .select(*_WINDOW_COLUMNS)
    )


def _generate_window_seeds(
    seeds: DataFrame, words: str, rule: OverlapRule, *passthrough_columns: Column | str
) -> DataFrame:
    """Emit a `seed` per full window around an input seed and per set of substituted positions."""
    bitmasks = [
        [
            sum(1 << position for position in positions)
            for n_substitutions in range(rule.allowed(width) + 1)
            for positions in combinations(range(width), n_substitutions)
        ]
        for width in range(rule.window + 1)
    ]
    bitmasks_by_width = F.from_json(F.lit(str(bitmasks)), "array<array<bigint>>")
    masked = F.filter("window", lambda _, position: F.bit_get("ignored", position) == 0)
    return (
        _explode_shifts(seeds, rule)
        .select(
            *passthrough_columns,
            "width",
            F.array_compact(_slice_window(words)).alias("window"),
        )
        .filter(F.size("window") == F.col("width"))
        .distinct()
        .withColumn("ignored", F.explode(bitmasks_by_width[F.col("width")]))
        .withColumn("seed", F.xxhash64("width", "ignored", masked))
        .withColumn("substitutions", F.bit_count("ignored"))
        .drop("window", "ignored")
    )


def _explode_shifts(df: DataFrame, rule: OverlapRule) -> DataFrame:
    return df.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.lead))))


def _slice_window(array_column: str) -> Column:
    return F.slice(array_column, F.col("shift") + 1, F.col("width"))


def _window_start(rule: OverlapRule) -> Column:
    return F.col("position") - rule.lead + F.col("shift")


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("position") + offset)


def _context_words(rule: OverlapRule) -> Column:
    return F.array(*map(_word_at, range(-rule.lead, rule.window)))


def _bloom_block_index() -> Column:
    return F.col("seed").bitwiseAND(_BLOOM_FILTER_BLOCKS - 1)


def _bloom_bit_mask() -> Column:
    """Return a mask of up to four bits, derived from seed bits not used for the block index."""
    positions = (
        F.shiftright("seed", shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
