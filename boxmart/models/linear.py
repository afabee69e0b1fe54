"""Linear models fitted in a single pass over the data.

Spark sums the pairwise products of a few columns, and fitting needs only that small moment matrix. A fitted
model is a Column expression, so scoring stays in the JVM. Coefficients are rounded so that predictions do not
depend on summation order.
"""

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

_COEFFICIENT_DECIMALS = 6
# Ridge term added to every variance, so that fitting works with constant or collinear features and tiny samples.
_RIDGE = 1e-3


def _compute_moments(
    df: DataFrame, columns: Sequence[str], group_by: Column | str
) -> dict[Any, np.ndarray]:
    """Compute the moment matrix X'X for each group, where X is an intercept followed by ``columns``.

    The matrices are collected to the driver, so ``group_by`` should have low cardinality.
    """
    terms = ["1D", *(f"double({column})" for column in columns)]
    upper_indices = np.triu_indices(len(terms))
    sums = ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
    moments = {}
    for label, values in df.groupBy(group_by).agg(expr(f"array({sums})")).collect():
        moments[label] = np.zeros((len(terms), len(terms)))
        moments[label][upper_indices] = moments[label].T[upper_indices] = values
    return moments


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    count, sums = moments[0, 0], moments[0, 1:]
    return sums / count, moments[1:, 1:] - np.outer(sums, sums) / count


def _linear_predictor(
    intercept: float, slopes: np.ndarray, features: Sequence[str]
) -> Column:
    intercept, *slopes = np.round([intercept, *slopes], _COEFFICIENT_DECIMALS).tolist()
    return sum(
        (slope * col(feature) for slope, feature in zip(slopes, features)),
        lit(intercept),
    )


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a least-squares regression of ``target`` and return the prediction column (zero if ``df`` is empty)."""
    moments = _compute_moments(df, [*features, target], lit(True)).get(True)
    if moments is None:
        return lit(0.0)
    mean, scatter = _mean_and_scatter(moments)
    covariance = scatter / moments[0, 0]
    slopes = np.linalg.lstsq(
        covariance[:-1, :-1] + _RIDGE * np.eye(len(features)), covariance[:-1, -1]
    )[0]
    return _linear_predictor(mean[-1] - slopes @ mean[:-1], slopes, features)


def fit_lda(df: DataFrame, features: Sequence[str], label: str) -> dict[Any, Column]:
    """Fit a linear discriminant analysis model and return a score column for each observed label.

    The difference between two labels' scores is their log odds.
    """
    moments = _compute_moments(df, features, label)
    if not moments:
        return {}
    count = sum(matrix[0, 0] for matrix in moments.values())
    class_stats = {
        name: _mean_and_scatter(matrix) for name, matrix in sorted(moments.items())
    }
    covariance = sum(
        scatter for _, scatter in class_stats.values()
    ) / count + _RIDGE * np.eye(len(features))
    scores = {}
    for name, (mean, _) in class_stats.items():
        slopes = np.linalg.lstsq(covariance, mean)[0]
        scores[name] = _linear_predictor(
            np.log(moments[name][0, 0] / count) - slopes @ mean / 2, slopes, features
        )
    return scores
