"""Reproducible model-fitting helpers that handle empty input."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave import session
from citeweave.sources.scratch import materialize

_MIN_EXAMPLES_PER_TASK = 5_000
_STEP_TOLERANCE = 1e-8
_LOSS_TOLERANCE = 1e-12


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique key, so seeded sampling does not depend on the input partitioning."""
    df = materialize(df)
    num_partitions = session.choose_partition_count(
        df.sparkSession, df.count(), _MIN_EXAMPLES_PER_TASK
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_logistic_regression(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    ridge: float = 0.0,
    max_steps: int = 100,
) -> list[float] | None:
    """Return the intercept and one coefficient per feature for a 0/1 ``label``, or None unless both classes occur.

    Duplicate examples are collapsed into counts, so each Newton step is one aggregation over the distinct rows.
    A step that increases the loss is halved; otherwise heavily duplicated examples can cause divergence. Reaching
    a finite optimum takes about ten steps. Raises ``NotConvergedError`` if none is found within ``max_steps``.
    """
    weighted_df = materialize(train_df.groupBy("label", *feature_cols).count())
    if weighted_df.select("label").distinct().count() < 2:
        return None
    penalty = np.diag([0.0] + [ridge] * len(feature_cols))
    best_coefs = np.zeros(len(penalty))
    best_loss = np.inf
    step = np.zeros(len(penalty))
    for _ in range(max_steps):
        trial_coefs = best_coefs - step
        loss, gradient, hessian = _mean_log_loss(weighted_df, feature_cols, trial_coefs)
        loss += trial_coefs @ penalty @ trial_coefs / 2
        if loss > best_loss + _LOSS_TOLERANCE:
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step, *_ = np.linalg.lstsq(
            hessian + penalty, gradient + penalty @ trial_coefs, rcond=None
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return (best_coefs - step).tolist()
    raise NotConvergedError(
        f"The logistic model has not converged after {max_steps} steps."
    )


def _mean_log_loss(
    weighted_df: DataFrame, feature_cols: Sequence[str], coefficients: np.ndarray
) -> list[np.ndarray]:
    """Return the mean log loss with its gradient and Hessian."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    terms = [F.lit(1.0), *map(F.col, feature_cols)]
    scored = weighted_df.withColumn(
        "logit", sum(term * coef for term, coef in zip(terms, coefficients.tolist()))
    )
    prob = 1 / (1 + F.exp(-F.col("logit")))
    label = F.col("label")
    aggregates = scored.agg(
        weighted_mean(
            F.expr("greatest(logit, 0) + log1p(exp(-abs(logit))) - label * logit")
        ),
        F.array(*(weighted_mean((prob - label) * term) for term in terms)),
        F.array(
            *(
                F.array(
                    *(
                        weighted_mean(prob * (1 - prob) * term * other)
                        for other in terms
                    )
                )
                for term in terms
            )
        ),
    )
    return [np.array(aggregate) for aggregate in aggregates.first()]


def fit_predict_random_forest(
    train_df: DataFrame,
    predict_df: DataFrame,
    feature_cols: Sequence[str],
    default: float,
) -> DataFrame:
    """Fit a random forest to the ``label`` of ``train_df`` and add a ``prediction`` column to ``predict_df``.

    ``train_df`` must be unique on ``paper_id``. If it is empty, every prediction is ``default``.
    """
    assembled_df = _assemble_features(
        repartition_deterministically(train_df, "paper_id"), feature_cols
    )
    if assembled_df.isEmpty():
        return predict_df.withColumn("prediction", F.lit(float(default)))
    forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=1,
    )
    return (
        forest.fit(assembled_df)
        .transform(_assemble_features(predict_df, feature_cols))
        .drop("features")
    )
