"""Lightweight linear regression models for log prices."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single log-price change this large indicates bad data. A missing decimal separator adds 4.6.
OUTLIER_JUMP_THRESHOLD = 1.0


def fit_ridge(
    training_df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.1
) -> Column:
    """Fit a ridge regression of `label` on `features` and return the prediction expression.

    Fitting takes a single aggregation. The L2 penalty shrinks the weights toward zero, so with
    little or no training data the model predicts no correction instead of failing.
    """
    columns = [*features, label]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = training_df.selectExpr(
        *[f"sum({columns[i]} * {columns[j]})" for i, j in index_pairs]
    ).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(index_pairs, sums, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    weights = np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(features)), moments[:-1, -1]
    )
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )


def clip(value: Column, limit: float = OUTLIER_JUMP_THRESHOLD) -> Column:
    """Clip `value` to the range [-limit, limit], replacing null with 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )
