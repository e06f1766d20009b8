"""Per-model probability calibration for scores that overestimate the true probability."""

from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import MODEL, SCORE
from parcelback.models.logistic import LogisticFit, fit_logistic
from parcelback.operators.metrics import score_curve
from parcelback.session import run_concurrently


def _fit_each_model(df: DataFrame, fit_fn) -> dict:
    names = sorted(name for (name,) in df.select(MODEL).distinct().collect())
    calibrators = run_concurrently(
        df.sparkSession,
        *(partial(fit_fn, df.filter(F.col(MODEL) == name)) for name in names),
    )
    return dict(zip(names, calibrators))


def fit_platt(scores: DataFrame) -> dict[str, LogisticFit | None]:
    """Fit Platt scaling for each model. Models without a unique finite solution map to None."""
    return _fit_each_model(scores, partial(fit_logistic, inputs=[SCORE]))


def apply_platt(
    scores: DataFrame, calibrators: dict[str, LogisticFit | None]
) -> DataFrame:
    """Add the `calibrated` column, which is null for NaN scores and for models without a calibrator."""
    cases = [
        F.when(F.col(MODEL) == name, fit.probability())
        for name, fit in calibrators.items()
        if fit
    ]
    return scores.withColumn("calibrated", F.coalesce(*cases, F.expr("double(null)")))


def aggregate_by_score(scores: DataFrame) -> DataFrame:
    """Count rows and returns per model and distinct score, ranking the scores in ascending order."""
    return score_curve(scores, [MODEL]).selectExpr(
        MODEL,
        "point_total - score_rank + 1 AS score_rank",
        f"threshold AS {SCORE}",
        "returns + kept AS n_rows",
        "returns AS n_returns",
    )


def fit_isotonic(score_counts: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Fit an isotonic regression for each model on the materialized output of `aggregate_by_score`.

    MLlib pools adjacent violators within score ranges in parallel, and collects only the remaining steps.
    """

    def fit(df: DataFrame) -> IsotonicRegressionModel:
        return IsotonicRegression(
            featuresCol=SCORE, weightCol="n_rows", predictionCol="calibrated"
        ).fit(df)

    return _fit_each_model(
        score_counts.withColumn("label", F.expr("n_returns / n_rows")), fit
    )


def apply_isotonic(
    scores: DataFrame, calibrators: dict[str, IsotonicRegressionModel]
) -> DataFrame:
    """Add the `calibrated` column, which is null for NaN scores and for models without a calibrator."""
    can_calibrate = F.col(MODEL).isin(list(calibrators)) & ~F.isnan(SCORE)
    calibrated = scores.filter(~can_calibrate).withColumn(
        "calibrated", F.expr("double(null)")
    )
    for name, calibrator in calibrators.items():
        calibrated = calibrated.union(
            calibrator.transform(scores.filter(can_calibrate & (F.col(MODEL) == name)))
        )
    return calibrated
