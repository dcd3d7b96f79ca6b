"""Materialization and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pricetide.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FOLDERS: WeakKeyDictionary[DataFrame, filesystem.TemporaryFolder] = WeakKeyDictionary()
# Intermediate table folders that the innermost active `settle` call will delete.
_STEP_FOLDERS: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar("steps")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to the system temp folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder. It is deleted when the application exits."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back to truncate lineage.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and supports column
    pruning. The `replacing` table, if given, is deleted once the write completes.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark)
    _STEP_FOLDERS.get([]).append(folder)
    path = filesystem.join(folder.path, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialized_df] = folder
    if replacing is not None:
        discard(replacing)
    return materialized_df


def settle(
    build_fn: Callable[[], DataFrame], replacing: DataFrame | None = None
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete any intermediate tables it materialized."""
    step_folders: list[filesystem.TemporaryFolder] = []
    token = _STEP_FOLDERS.set(step_folders)
    try:
        rows = build_fn()
    finally:
        _STEP_FOLDERS.reset(token)
    result_df = materialize(rows, replacing)
    for folder in step_folders:
        folder.remove()
    return result_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read afterwards."""
    for df in dfs:
        _FOLDERS.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the `with` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession) -> filesystem.TemporaryFolder:
    path = filesystem.join(shared_folder(spark), f"pricetide-{uuid.uuid4().hex}")
    return filesystem.TemporaryFolder(spark, path)
