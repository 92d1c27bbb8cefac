"""Logistic regression for a small number of features, solved to full precision in a few passes."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-12


def fit_logistic(
    training_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    l2_penalties: Sequence[float],
) -> list[float]:
    """Fit an L2-regularised logistic regression and return its weights.

    The objective is the summed log loss plus ``penalty * weight**2 / 2`` for each feature. Newton's method
    converges in about eight passes over ``training_df``, whereas gradient descent needs dozens. Each pass is one
    aggregation whose size depends only on the number of features. Both classes must be present.
    """
    penalty_matrix = np.diag(l2_penalties)

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient, hessian = _loss_and_derivatives(
            training_df, label_col, feature_cols, weights
        )
        step = np.linalg.solve(
            hessian + penalty_matrix, -gradient - penalty_matrix @ weights
        )
        return loss + weights @ penalty_matrix @ weights / 2, step

    weights = np.zeros(len(feature_cols))
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > _STEP_TOLERANCE:
        next_loss, next_step = compute_loss_and_step(weights + step)
        if next_loss <= loss * (1 + _LOSS_TOLERANCE):
            weights, loss, step = weights + step, next_loss, next_step
        else:
            step /= 2
    return (weights + step).tolist()


def _loss_and_derivatives(
    training_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    features = [F.col(name) for name in feature_cols]
    margin = sum(float(weight) * feature for weight, feature in zip(weights, features))
    scored_df = (
        training_df.select(
            *feature_cols,
            F.col(label_col).cast("double").alias("truth"),
            margin.alias("margin"),
        )
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(
            *feature_cols,
            "greatest(margin, 0) + log1p(exp(-abs(margin))) - truth * margin AS loss",
            "chance - truth AS error",
            "chance * (1 - chance) AS curvature",
        )
    )
    error = F.col("error")
    curvature = F.col("curvature")
    loss, gradient, upper_triangle = scored_df.agg(
        F.sum("loss"),
        F.array(*(F.sum(error * feature) for feature in features)),
        F.array(
            *(
                F.sum(curvature * left * right)
                for left, right in combinations_with_replacement(features, 2)
            )
        ),
    ).first()
    hessian = np.zeros((len(feature_cols), len(feature_cols)))
    hessian[np.triu_indices(len(feature_cols))] = upper_triangle
    return loss, np.array(gradient), hessian + np.triu(hessian, 1).T
