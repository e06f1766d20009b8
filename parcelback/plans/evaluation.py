"""Model evaluation jobs for the `holdout_scores` and `test_scores` tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, DATE, ITEM, MODEL, Calendar
from parcelback.operators import metrics, segments
from parcelback.operators.cleaning import filter_orders_by_date
from parcelback.plans.inputs import Exports
from parcelback.sources.readers import read_table


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, best-F1 threshold and confusion matrix at that threshold."""
    return metrics.evaluate(read_table(spark, data_dir, "holdout_scores"))


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall and ROC curves, with one point per distinct score."""
    curve = metrics.score_curve(read_table(spark, data_dir, "holdout_scores"), [MODEL])
    return curve.selectExpr(
        MODEL, "score_rank", "threshold", "tp", "fp", *metrics.RATE_EXPRS
    )


def test_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's test-period predictions at its holdout threshold."""
    thresholds = metrics.best_thresholds(read_table(spark, data_dir, "holdout_scores"))
    return metrics.prediction_stats(
        read_table(spark, data_dir, "test_scores"), thresholds
    )


def threshold_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four threshold selection rules: best F1, Youden's index, their midpoint and 0.5."""
    return metrics.compare_threshold_rules(
        read_table(spark, data_dir, "holdout_scores")
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily AUC and F1 to check how a fixed threshold performs over time."""
    return metrics.daily_metrics(read_table(spark, data_dir, "holdout_scores"))


def errors_by_segment(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each model's holdout precision and recall by city, category and seller tenure to find weak segments."""
    exports = Exports(spark, data_dir, calendar)
    scores = exports.raw("holdout_scores")
    orders = read_orders_for_score_dates(exports, scores)
    hot_keys = exports.hot_keys(ITEM, "seller_id")
    return segments.errors_by_segment(
        scores, orders, exports.listings(), exports.users(), hot_keys
    )


def read_orders_for_score_dates(exports: Exports, scores: DataFrame) -> DataFrame:
    """Read typed order rows, including duplicates, for the date range of `scores` (a small subset of the export)."""
    test_end = exports.calendar.test_end
    min_date, max_date = scores.selectExpr(f"min({DATE})", f"max({DATE})").first()
    end_exclusive = min(max_date or test_end, test_end) + timedelta(days=1)
    return filter_orders_by_date(
        exports.raw("order_lines"), end_exclusive, since=min_date
    )
