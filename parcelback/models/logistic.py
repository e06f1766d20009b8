"""Unregularized logistic regression that detects when no unique finite solution exists."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.config import LABEL
from parcelback.functions.reshape import named
from parcelback.sources.workspace import checkpoint

# Newton's method reaches a finite optimum in about ten iterations, but never converges on separable classes.
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-8
_MIN_EIGENVALUE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability, or null where any input is null or NaN."""
        terms = " + ".join(
            f"{value!r}D * {name}" for name, value in self.coefficients.items()
        )
        return F.expr(
            f"nanvl(1 / (1 + exp(-(double('{self.intercept}') + {terms}))), null)"
        )


def fit_logistic(rows: DataFrame, inputs: Sequence[str]) -> LogisticFit | None:
    """Fit a maximum-likelihood logistic regression for `is_return` on a materialized DataFrame.

    Returns None if a class is missing, the inputs are constant or collinear, or they separate the classes.
    """

    def overlap_expr(label: str, other: str, name: str) -> str:
        return f"max(if({label}, {name}, null)) > min(if({other}, {name}, null))"

    class_pairs = [(LABEL, f"NOT {LABEL}"), (f"NOT {LABEL}", LABEL)]
    stats = rows.agg(
        *named(
            classes_overlap=" AND ".join(
                overlap_expr(*pair, name) for name in inputs for pair in class_pairs
            ),
            means=f"array({', '.join(f'avg({name})' for name in inputs)})",
            covariance=f"array({', '.join(f'covar_pop({a}, {b})' for a in inputs for b in inputs)})",
        )
    ).first()
    if not stats.classes_overlap:
        return None
    covariance = np.reshape(stats.covariance, (len(inputs), len(inputs)))
    stds = np.sqrt(np.diag(covariance))
    if np.linalg.eigvalsh(covariance / np.outer(stds, stds)).min() < _MIN_EIGENVALUE:
        return None

    scaled = rows.selectExpr(
        f"double({LABEL}) AS label",
        *(
            f"({name} - {mean!r}D) / {std!r}D AS {name}"
            for name, mean, std in zip(inputs, stats.means, stds.tolist())
        ),
    )
    train_df = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        scaled
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(checkpoint(train_df.select("features", "label")))
    if model.summary.numIterations >= _MAX_ITERATIONS:
        return None
    coefficients = model.coefficients.toArray() / stds
    return LogisticFit(
        float(model.intercept - coefficients @ stats.means),
        dict(zip(inputs, coefficients.tolist())),
    )
