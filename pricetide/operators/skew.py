"""Joins and rankings that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.scratch import materialize
from pricetide.session import get_shuffle_partitions
from pricetide.sources.filesystem import input_bytes

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Prices compress to a few bytes each, so this much input holds about a million rows.
TASK_INPUT_BYTES = 6 * 1024 * 1024
SALT_COLUMN = "_salt"

# Spark's default shuffle bypass-merge threshold. With more partitions, map tasks buffer their rows.
_STREAMED_TASKS = 200
# To stay within that threshold, a task may process up to this multiple of `TASK_INPUT_BYTES`.
_MOST_SHARES = 4


def repartition_for_grouping(df: DataFrame, *by: str) -> DataFrame:
    """Repartition by a subset of the grouping columns before a high-cardinality aggregation.

    Otherwise Spark runs a partial aggregation in each scan task, which buffers and spills its
    whole input for little gain. Large inputs get more partitions than the session default.
    """
    if num_partitions := _required_shuffle_partitions(df):
        return df.repartition(num_partitions, *by)
    return df.repartition(*by)


def repartition_by_input_size(df: DataFrame, *by: str) -> DataFrame:
    """Scale the partition count to the input size before a window or join on these columns.

    With the session's fixed partition count, the data each task sorts grows with the input.
    The DataFrame is returned unchanged if that count is sufficient.
    """
    num_partitions = _required_shuffle_partitions(df)
    return df.repartition(num_partitions, *by) if num_partitions else df


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add `SALT_COLUMN` to distribute rows with the same key across all shuffle partitions.

    The salt is a hash of `spread_by`, not a random number, so task retries are deterministic.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed `df` to a non-skewed `table` on a salted key.

    Each table row is replicated only for the salts that occur for its key, so rare keys add
    little overhead. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    salted = with_salt(df, spread_by)
    replicated = table.join(salted.select(key, SALT_COLUMN).distinct(), key)
    return salted.join(replicated, [key, SALT_COLUMN, *extra_keys], how).drop(
        SALT_COLUMN
    )


def fits_broadcast(table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the table's JSON-serialized size is within the broadcast limit."""
    row_json = F.to_json(F.struct("*"))
    return (table.agg(F.sum(F.octet_length(row_json))).first()[0] or 0) <= limit_bytes


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(table, limit_bytes):
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, key, spread_by, how)


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Rows with a null key get null aggregates.
    """
    salted = with_salt(df, spread_by)
    aggregated = salted.groupBy(key).agg(
        *aggregates, F.collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    return salted.join(
        aggregated.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)),
        [key, SALT_COLUMN],
        "left",
    ).drop(SALT_COLUMN)


def rank_within(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    A ranking window would sort a whole group in one task. Instead, a range sort splits large
    groups across partitions, and the window runs only over the per-partition counts.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    sorted_df = materialize(
        df.orderBy(*group, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group)
    offsets = (
        sorted_df.groupBy(*group, "_slice")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            *group,
            "_slice",
            (
                F.sum("size").over(group_window.orderBy("_slice")) - F.col("last_row")
            ).alias("_shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    return (
        sorted_df.join(offsets, [*group, "_slice"])
        .withColumn("position", F.col("_row") + F.col("_shift"))
        .drop("_slice", "_row", "_shift")
    )


def _required_shuffle_partitions(df: DataFrame) -> int | None:
    """Return the partition count for the input size, or None if the session default suffices."""
    target_partitions = input_bytes(df) // TASK_INPUT_BYTES
    num_partitions = max(
        min(target_partitions, _STREAMED_TASKS), target_partitions // _MOST_SHARES
    )
    return (
        num_partitions
        if num_partitions > get_shuffle_partitions(df.sparkSession)
        else None
    )
