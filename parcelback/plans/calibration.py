"""Calibration of stored model scores, which are biased upward because returns are upweighted in training."""

from dataclasses import asdict
from functools import partial

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from parcelback.config import LINE_IDS, MODEL
from parcelback.models import calibration
from parcelback.session import run_concurrently
from parcelback.sources import files
from parcelback.sources.readers import read_table
from parcelback.sources.sinks import write_report
from parcelback.sources.workspace import materialize, output_folder


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibrator per model and return the probability for every distinct holdout score.

    The calibrators are saved and can be reloaded with `load_isotonic` to calibrate new scores.
    """
    out = output_folder(spark, output_dir, "isotonic_calibration")
    score_stats = materialize(
        calibration.aggregate_by_score(read_table(spark, data_dir, "holdout_scores"))
    )
    calibrators = calibration.fit_isotonic(score_stats)
    folders = {name: f"isotonic_{index}" for index, name in enumerate(calibrators)}
    save_tasks = (
        partial(calibrator.write().overwrite().save, f"{out}/{folders[name]}")
        for name, calibrator in calibrators.items()
    )
    run_concurrently(spark, *save_tasks)
    write_report(spark, out, "isotonic", folders)
    return calibration.apply_isotonic(score_stats, calibrators)


def load_isotonic(
    spark: SparkSession, folder: str
) -> dict[str, IsotonicRegressionModel]:
    """Load the calibrators that `isotonic_calibration` saved in `folder`, for use with `apply_isotonic`."""
    manifest = files.read_json(spark, f"{folder}/isotonic.json")
    return {
        name: IsotonicRegressionModel.load(f"{folder}/{subfolder}")
        for name, subfolder in manifest.items()
    }


def platt_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate test scores with Platt scaling fitted on each model's holdout scores. Writes `platt.json`."""
    calibrators = calibration.fit_platt(read_table(spark, data_dir, "holdout_scores"))
    params = {
        name: calibrator and asdict(calibrator)
        for name, calibrator in calibrators.items()
    }
    write_report(
        spark, output_folder(spark, output_dir, "platt_calibration"), "platt", params
    )
    calibrated = calibration.apply_platt(
        read_table(spark, data_dir, "test_scores"), calibrators
    )
    return calibrated.select(*LINE_IDS, MODEL, "calibrated")
