"""Exact ranking metrics that scale to any number of rows and groups.

Score tables contain `prob_return`, a boolean `is_return` and the columns in `group_cols`, all non-null.
A row is predicted positive if its score is at or above the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import DATE, LABEL, MODEL, SCORE
from parcelback.functions.reshape import to_column_exprs, named, unpivot_expressions
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.operators.ranking import (
    RANGE_BUCKET,
    compute_quantile_boundaries,
    with_running_totals,
    add_value_buckets,
)
from parcelback.sources.workspace import materialize

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
RATE_EXPRS = {
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "false_positive_rate": "try_divide(fp, fp + tn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}

# Aggregates a score curve: each positive (`returns`) outranks the lower-scored negatives (`kept`) and half of the ties.
_AUC_SQL = "try_divide(sum(returns * (tn + kept / 2)), double(max(returns_total)) * max(kept_total))"


def score_curve(
    scores: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct score, with its `threshold`, `score_rank`, confusion counts and rates.

    Rows are weighted by `weight`. Ties are aggregated map-side, so a frequent score does not cause skew.
    """
    points = scores.groupBy(*group_cols, F.col(SCORE).alias("threshold")).agg(
        *named(
            returns=f"sum(if({LABEL}, {weight}, 0))",
            kept=f"sum(if({LABEL}, 0, {weight}))",
        )
    )
    bucketed = add_value_buckets(
        points, "threshold", compute_quantile_boundaries(scores, SCORE)
    )
    bucketed_desc = bucketed.withColumns(
        to_column_exprs({RANGE_BUCKET: f"-{RANGE_BUCKET}", "point": "1"})
    )
    curve = with_running_totals(
        bucketed_desc, group_cols, [F.desc("threshold")], ["returns", "kept", "point"]
    )
    return with_confusion(curve).withColumnRenamed("point_so_far", "score_rank")


def with_confusion(running_totals: DataFrame) -> DataFrame:
    """Add confusion counts and rates from the running totals of `returns` and `kept` in descending score order."""
    count_exprs = {
        "tp": "returns_so_far",
        "fp": "kept_so_far",
        "fn": "returns_total - returns_so_far",
        "tn": "kept_total - kept_so_far",
    }
    return running_totals.withColumns(to_column_exprs(count_exprs)).withColumns(
        to_column_exprs(RATE_EXPRS)
    )


def summarise_curve(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's size, base rate, AUC and best F1, with the lowest best-F1 threshold and its counts."""
    best_point_cols = ["threshold", *CONFUSION_COLUMNS, "precision", "recall"]
    # Points without positives add nothing to the AUC and cannot have the best F1, unless the group has no positives.
    candidates = curve.filter("returns > 0 OR fn + tn = 0")
    summary = candidates.groupBy(*group_cols).agg(
        *named(
            n_rows="max(returns_total + kept_total)",
            n_returns="max(returns_total)",
            auc=_AUC_SQL,
            best=f"max(struct(f1, -threshold, {', '.join(best_point_cols)}))",
        )
    )
    return summary.selectExpr(
        *group_cols,
        "n_rows",
        "n_returns",
        "n_returns / n_rows AS base_rate",
        "auc",
        "best.f1 AS best_f1",
        *(f"best.{name}" for name in best_point_cols),
    )


def evaluate(
    scores: DataFrame, group_cols: Sequence[str] = (MODEL,), weight: str = "1"
) -> DataFrame:
    """Build the score curve and return its `summarise_curve` metrics."""
    return summarise_curve(score_curve(scores, group_cols, weight), group_cols)


def best_thresholds(scores: DataFrame) -> DataFrame:
    """Return each model's best-F1 threshold, materialized so that it can be joined to a table of any size."""
    return materialize(evaluate(scores).select(MODEL, "threshold"))


def confusion_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count tp, fp, fn and tn per group. `scores` must have a `threshold` column."""
    predicted_positive = f"{SCORE} >= threshold"
    return scores.groupBy(*group_cols).agg(
        *named(
            tp=f"count_if({predicted_positive} AND {LABEL})",
            fp=f"count_if({predicted_positive} AND NOT {LABEL})",
            fn=f"count_if(NOT {predicted_positive} AND {LABEL})",
            tn=f"count_if(NOT {predicted_positive} AND NOT {LABEL})",
        )
    )


def with_rates(counts: DataFrame, *rates: str) -> DataFrame:
    """Add the named rates from `RATE_EXPRS` to confusion counts. Division by zero yields null."""
    return counts.withColumns(
        to_column_exprs({name: RATE_EXPRS[name] for name in rates})
    )


def compare_threshold_rules(scores: DataFrame) -> DataFrame:
    """Evaluate each model that has both classes at four thresholds: best F1, Youden's J, their midpoint and 0.5."""
    # Decimals make ties exact: 25 digits distinguish any two fractions, even with trillions of rows.
    half_f1 = "cast(tp AS decimal(13, 0)) / cast(2 * tp + fp + fn AS decimal(24, 0))"
    youden = "cast(tp AS decimal(15, 0)) * kept_total - cast(fp AS decimal(15, 0)) * returns_total"
    optimal_thresholds = (
        score_curve(scores, [MODEL])
        .filter("returns_total > 0 AND kept_total > 0")
        .groupBy(MODEL)
        .agg(
            *named(
                by_f1=f"min(struct(-({half_f1}), threshold)).threshold",
                by_youden=f"min(struct(-({youden}), threshold)).threshold",
            )
        )
    )
    rules = {
        "f1": "by_f1",
        "youden": "by_youden",
        "midpoint": "(by_f1 + by_youden) / 2",
        "half": "0.5D",
    }
    thresholds = materialize(
        optimal_thresholds.select(
            MODEL, unpivot_expressions(rules, "rule", "threshold")
        )
    )
    counts = confusion_counts(
        join_with_auto_broadcast(scores, thresholds, [MODEL], "inner"),
        [MODEL, "rule", "threshold"],
    )
    return with_rates(counts, "precision", "recall", "f1")


def daily_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's daily AUC, and its daily F1 at the best threshold across all days."""
    thresholds = best_thresholds(scores).withColumnRenamed("threshold", "chosen")
    daily_stats = (
        join_with_auto_broadcast(
            score_curve(scores, [MODEL, DATE]), thresholds, [MODEL], "inner"
        )
        .groupBy(MODEL, DATE)
        .agg(
            *named(
                n_rows="sum(returns + kept)",
                n_returns="sum(returns)",
                auc=_AUC_SQL,
                n_flagged="sum(if(threshold >= chosen, returns + kept, 0))",
                tp="sum(if(threshold >= chosen, returns, 0))",
            )
        )
    )
    return daily_stats.withColumn(
        "f1", F.expr("try_divide(2 * tp, n_flagged + n_returns)")
    )


def prediction_stats(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Summarize each model's predictions for unlabelled scores at its stored threshold. NaN is never positive."""
    valid_score = f"nanvl({SCORE}, null)"
    stats = (
        join_with_auto_broadcast(scores, thresholds, [MODEL])
        .groupBy(MODEL)
        .agg(
            *named(
                n_rows="count(1)",
                n_nan=f"count_if(isnan({SCORE}))",
                min_prob=f"min({valid_score})",
                max_prob=f"max({valid_score})",
                mean_prob=f"avg({valid_score})",
                threshold="max(threshold)",
                n_positive=f"if(max(threshold) IS NULL, null, count_if({valid_score} >= threshold))",
            )
        )
    )
    return stats.withColumn("positive_rate", F.expr("n_positive / n_rows"))
