"""Standard errors of two paired AUCs and of their difference, using the method of DeLong et al. (1988)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import LABEL, SCORE
from parcelback.functions.reshape import named, unpivot_expressions
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.operators.metrics import score_curve
from parcelback.sources.workspace import Store

AUC_INTERVAL_SCHEMA = """
    subject string, n_returns bigint, n_non_returns bigint, estimate double, std_error double, ci_low double,
    ci_high double
"""

_Z_95 = 1.96
_SUBJECTS = {
    "first": "place_first",
    "second": "place_second",
    "gap": "place_first - place_second",
}


def _add_placement_values(pairs: DataFrame, store: Store) -> DataFrame:
    """Add each model's placement value: the fraction of the opposite class that a pair is correctly ranked against.

    Ties count as 0.5.
    """
    scores = pairs.select(
        unpivot_expressions({"first": "p_first", "second": "p_second"}, "side", SCORE),
        LABEL,
        "n_pairs",
    )
    placement_exprs = named(
        of_kept="try_divide(tn + kept / 2, kept_total)",
        of_returns="try_divide(tp - returns / 2, returns_total)",
    )
    curve = store(
        score_curve(scores, ["side"], "n_pairs").select(
            "side", "threshold", *placement_exprs
        )
    )
    for side in ("first", "second"):
        model_curve = curve.filter(f"side = '{side}'").selectExpr(
            f"threshold AS p_{side}", "of_kept", "of_returns"
        )
        joined = join_with_auto_broadcast(pairs, model_curve, [f"p_{side}"])
        pairs = joined.selectExpr(
            *pairs.columns, f"if({LABEL}, of_kept, of_returns) AS place_{side}"
        )
    return pairs


def compute_auc_intervals(pairs: DataFrame, store: Store) -> list[dict]:
    """Return `AUC_INTERVAL_SCHEMA` rows for both AUCs (`first`, `second`) and their difference (`gap`).

    `pairs` holds materialized score pairs with their counts. The estimate requires both classes; the standard
    error and the 95% confidence interval require at least two pairs per class.
    """
    placements = store(
        _add_placement_values(pairs, store).select(
            unpivot_expressions(_SUBJECTS, "subject", "place"), LABEL, "n_pairs"
        )
    )
    weighted_aggs = named(n="sum(n_pairs)", mean="sum(n_pairs * place) / sum(n_pairs)")
    means = store(placements.groupBy("subject", LABEL).agg(*weighted_aggs))
    variance = F.expr(
        "try_divide(sum(n_pairs * pow(place - mean, 2)), n - 1) AS variance"
    )
    moments = (
        join_with_auto_broadcast(placements, means, ["subject", LABEL])
        .groupBy("subject", LABEL, "n", "mean")
        .agg(variance)
    )
    class_stats = {
        (subject, label): stats for subject, label, *stats in moments.collect()
    }

    def compute_interval(subject: str) -> dict:
        n_returns, estimate, returns_variance = class_stats.get(
            (subject, True), (0, None, None)
        )
        n_non_returns, _, non_returns_variance = class_stats.get(
            (subject, False), (0, None, None)
        )
        result = {
            "subject": subject,
            "n_returns": n_returns,
            "n_non_returns": n_non_returns,
            "estimate": estimate,
        }
        if min(n_returns, n_non_returns) < 2:
            return result
        std_error = math.sqrt(
            returns_variance / n_returns + non_returns_variance / n_non_returns
        )
        return result | {
            "std_error": std_error,
            "ci_low": estimate - _Z_95 * std_error,
            "ci_high": estimate + _Z_95 * std_error,
        }

    return [compute_interval(subject) for subject in _SUBJECTS]
