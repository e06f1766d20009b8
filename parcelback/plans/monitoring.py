"""Feature monitoring jobs: drift over time and look-ahead leakage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, Calendar
from parcelback.operators import drift
from parcelback.operators.features import CATEGORICAL_FEATURES, get_features_up_to_layer
from parcelback.plans.cleaning import open_tables
from parcelback.plans.features import feature_table, paired_features, read_feature_table
from parcelback.plans.inputs import PointInTimeTables
from parcelback.session import with_defaults
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import write_report
from parcelback.sources.workspace import output_folder


def feature_drift(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Measure the drift of each of the 65 features from train to holdout and to test (where histories are frozen)."""
    numeric_features = [
        name for name in get_features_up_to_layer(4) if name not in CATEGORICAL_FEATURES
    ]
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        features_df = read_feature_table(spark, data_dir)
        if features_df is None:
            features_df = store(feature_table(source, 4, store))
        return create_small_df(
            spark,
            drift.compute_feature_drift(
                features_df, numeric_features, CATEGORICAL_FEATURES
            ),
            drift.DRIFT_SCHEMA,
        )


def lookahead_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = CALENDAR.holdout_start,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Detect look-ahead leakage: rebuild all features without events on or after `cutoff` and compare earlier lines.

    A point-in-time correct feature uses only data known at order time and cannot change. Writes `lookahead_report.json`.
    """
    source = open_tables(spark, data_dir, calendar)
    features = get_features_up_to_layer(4)
    point_in_time_source = PointInTimeTables(
        spark, data_dir, calendar, full=source, cutoff=cutoff
    )
    with source.workspace() as store:
        pairs = paired_features(source, point_in_time_source, store)
        with with_defaults(spark):
            counts = drift.count_changes(pairs, features)
    results = [
        {
            "feature": name,
            "n_lines": counts["n_lines"],
            "n_changed": counts[name],
            "looks_ahead": counts[name] > 0,
        }
        for name in features
    ]
    output_path = output_folder(spark, output_dir, "lookahead_audit")
    write_report(
        spark, output_path, "lookahead_report", {"cutoff": cutoff, "features": results}
    )
    return create_small_df(
        spark,
        results,
        "feature string, n_lines bigint, n_changed bigint, looks_ahead boolean",
    )
