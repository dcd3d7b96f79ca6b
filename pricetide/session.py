"""Spark session defaults tuned for price histories, and concurrent execution within a session."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
DEFAULTS = {
    # Price files compress to a few bytes per row, so split even small files across several tasks.
    "spark.sql.files.openCostInBytes": "262144",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all partitions fit this limit, to avoid sorting product names.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Fit ten years of daily sketches in a task without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULTS` without overriding existing session settings."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    builder = (
        SparkSession.builder.appName("pricetide")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
    )
    return apply_defaults(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], object], at_most: int | None = None
) -> list:
    """Run independent steps in a thread pool to improve executor utilization.

    Results are returned in order. An exception is raised only after all steps have finished.
    `at_most` limits the number of steps that run concurrently.
    """
    with ThreadPoolExecutor(at_most or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
