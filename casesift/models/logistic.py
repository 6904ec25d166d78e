"""Adjusted odds ratios from an unpenalised logistic regression, fitted with Newton's method on Spark aggregates.

The coefficients are the output, so they must be accurate and non-convergence must be detectable. MLlib's IRLS solver
does not converge on heavily weighted rows, and its L-BFGS solver stops silently whether or not it has converged.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, greatest, lit, log1p

from casesift.execution import cached, create_literal_df
from casesift.functions.numbers import sum_or_zero

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the remaining error is about the square of the last step.
CONVERGENCE_TOLERANCE = 1e-7


def fit_odds_ratios(df: DataFrame, label_col: str, terms: Sequence[str]) -> DataFrame:
    """Return `term`, per-unit `odds_ratio` and `row_count` for the intercept and each term.

    Identical rows are first aggregated into one weighted row. This preserves the likelihood, and each iteration scans
    only the distinct rows. A constant term gets a null ratio; all are null if there is no unique finite optimum.
    """
    weighted_df = df.groupBy(label_col, *terms).agg(
        count("*").alias("weight"), lit(1.0).alias("intercept")
    )
    with cached(weighted_df) as cached_df:
        variation_checks = [
            (F.min(name) < F.max(name)).alias(name) for name in (label_col, *terms)
        ]
        stats = cached_df.agg(
            sum_or_zero("weight").alias("row_count"), *variation_checks
        ).first()
        fitted_terms = ["intercept", *[term for term in terms if stats[term]]]
        coefficients = (
            _maximize_likelihood(cached_df, label_col, fitted_terms)
            if stats[label_col]
            else []
        )
    odds_ratios = dict(zip(fitted_terms, np.exp(coefficients).tolist()))
    result = [
        (term, odds_ratios.get(term), stats.row_count) for term in ("intercept", *terms)
    ]
    return create_literal_df(
        df.sparkSession, result, "term string, odds_ratio double, row_count long"
    )


def _maximize_likelihood(
    weighted_df: DataFrame, label_col: str, terms: Sequence[str]
) -> Sequence[float]:
    """Return the coefficients, or an empty list on non-convergence. Steps that lower the likelihood are halved."""
    eta = col("eta")
    probability = col("risk")
    weight = col("weight")
    softplus = greatest(eta, lit(0.0)) + log1p(exp(-F.abs(eta)))
    curvature = weight * probability * (1 - probability)
    agg_exprs = [
        F.sum(weight * (col(label_col) * eta - softplus)),
        array(
            *[
                F.sum(weight * (col(label_col) - probability) * col(term))
                for term in terms
            ]
        ),
        array(
            *[
                F.sum(curvature * col(a) * col(b))
                for a, b in combinations_with_replacement(terms, 2)
            ]
        ),
    ]

    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = coefficients + step
        logits_df = weighted_df.withColumn(
            "eta",
            sum(col(term) * value for term, value in zip(terms, candidate.tolist())),
        )
        log_likelihood, gradient, upper_triangle = (
            logits_df.withColumn("risk", exp(eta - softplus)).agg(*agg_exprs).first()
        )
        if log_likelihood < best_log_likelihood and not np.isclose(
            log_likelihood, best_log_likelihood, rtol=1e-10, atol=0
        ):
            step /= 2
            continue
        hessian = _to_symmetric_matrix(upper_triangle, len(terms))
        if _is_singular(hessian):
            break
        coefficients = candidate
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefficients + step
    return []


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _is_singular(hessian: np.ndarray) -> bool:
    """Check whether the terms are collinear, independent of their scale."""
    scales = np.sqrt(hessian.diagonal())
    return not scales.all() or np.linalg.matrix_rank(
        hessian / np.outer(scales, scales), tol=1e-13
    ) < len(scales)
