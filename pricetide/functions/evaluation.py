"""Helpers for avoiding repeated evaluation of column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    Spark inlines a plain expression into every downstream filter that references its column,
    which repeats the computation. Generator output is not inlined.
    """
    return F.explode(F.array(expr))
