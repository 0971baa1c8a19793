"""Estimate the weights of the KPI formula, since the source provides only the final score."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import cells
from storepulse.functions.literals import nested_literal
from storepulse.reports.reps import ACTIVITY_GOALS
from storepulse.storage.scratch import materialize

_PREDICTORS = ("academy", *ACTIVITY_GOALS)
TERMS = ("intercept", *_PREDICTORS)

# Relative variation below this threshold is rounding noise, so the column adds no information.
_ZERO_TOLERANCE = 1e-12

# Below this fraction of unexplained variance, the error is computed from residuals, not moments.
_EXACT_FIT_TOLERANCE = 1e-6


def fit_kpi_weights(kpis: DataFrame) -> DataFrame:
    """Fit ordinary least squares of the raw KPI on `academy` and the four capped goal attainments.

    The six weights and the RMSE are derived from means and covariances computed in one aggregation.
    The weights are null if the solution isn't unique, whereas MLlib's regression would silently
    pick one of the many solutions.
    """
    complete_cases = _select_complete_cases(kpis)
    moments = materialize(_compute_moments(complete_cases))
    count, means, upper_triangle = moments.first()
    weights, rmse = [None] * len(TERMS), None
    if count >= len(TERMS) and np.isfinite([*means, *upper_triangle]).all():
        covariance = _to_symmetric_matrix(upper_triangle, len(means))
        if (slopes := _solve_coefficients(means, covariance)) is not None:
            weights = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
            mse = covariance[-1, -1] - slopes @ covariance[:-1, -1]
            if mse <= _EXACT_FIT_TOLERANCE * covariance[-1, -1]:
                mse = _mean_squared_error(complete_cases, weights)
            rmse = float(np.sqrt(mse))
    terms = [{"term": term, "weight": weight} for term, weight in zip(TERMS, weights)]
    exploded_terms = F.inline(
        nested_literal(terms, "array<struct<term: string, weight: double>>")
    )
    return moments.select(exploded_terms, "n", F.lit(rmse).cast("double").alias("rmse"))


def _select_complete_cases(kpis: DataFrame) -> DataFrame:
    """Select `_PREDICTORS` followed by the KPI, for records with no nulls and positive goals."""
    input_columns = ("kpi", *_PREDICTORS, *ACTIVITY_GOALS.values())
    parsed = kpis.select(
        cells.pushdown_barrier(
            *(cells.number(name).alias(name) for name in input_columns)
        )
    )
    has_goals = " AND ".join(f"{goal} > 0" for goal in ACTIVITY_GOALS.values())
    attainments = (
        f"least({activity} / {goal}, 1D) AS {activity}"
        for activity, goal in ACTIVITY_GOALS.items()
    )
    return parsed.dropna().filter(has_goals).selectExpr("academy", *attainments, "kpi")


def _compute_moments(df: DataFrame) -> DataFrame:
    pairs = combinations_with_replacement(df.columns, 2)
    return df.agg(
        F.expr("count(*) AS n"),
        F.expr(f"array({', '.join(f'avg({name})' for name in df.columns)}) AS means"),
        F.expr(
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in pairs)}) AS covariances"
        ),
    )


def _to_symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_coefficients(
    means: list[float], covariance: np.ndarray
) -> np.ndarray | None:
    """Solve for the regression slopes, or return None if any predictor is constant or collinear."""
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddev = np.sqrt(np.abs(np.diag(cov_xx)))
    if (stddev <= _ZERO_TOLERANCE * np.abs(means[:-1])).any():
        return None
    correlation = cov_xx / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation).min() <= _ZERO_TOLERANCE:
        return None
    return np.linalg.solve(correlation, cov_xy / stddev) / stddev


def _mean_squared_error(df: DataFrame, weights: list[float]) -> float:
    intercept, *slopes = weights
    prediction = sum(
        (F.col(name) * slope for name, slope in zip(_PREDICTORS, slopes)), intercept
    )
    return df.agg(F.avg((F.col("kpi") - prediction) ** 2)).first()[0]
