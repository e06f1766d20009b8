"""Non-tree models, used as baselines and for ensembling with the boosted trees."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    CALENDAR,
    DATE,
    LABEL,
    LINE_IDS,
    MICROCAT,
    PRICE,
    SCORE,
    SMOOTHING,
    Calendar,
)
from parcelback.models import sequence, stacking
from parcelback.models.experiment import Experiment, lines_to_score
from parcelback.models.logistic import fit_logistic
from parcelback.models.sequence import NetworkSettings
from parcelback.operators import features
from parcelback.operators.blend import TwoModels, multiplied_out
from parcelback.operators.joins import HotKeys
from parcelback.plans.blending import MODELS
from parcelback.plans.cleaning import open_tables
from parcelback.plans.evaluation import read_orders_for_score_dates
from parcelback.plans.inputs import Exports, Tables
from parcelback.session import run_concurrently
from parcelback.sources.sinks import write_report
from parcelback.sources.workspace import materialize, output_folder

ENCODING_COLUMNS = ["microcat_te", "city_te", "seller_te"]
DEFAULT_NETWORK_SETTINGS = NetworkSettings()


def _build_encoded_lines(source: Tables, user_id_col: str) -> DataFrame:
    """Return all order lines with `user_id_col` and their micro-category and city target encodings."""
    columns = [*LINE_IDS, "split", user_id_col, MICROCAT, "city", PRICE, LABEL]
    enriched_df = materialize(source.listed(source.lines()).select(*columns))
    encodings = materialize(features.category_encodings(enriched_df, source.calendar))
    return features.add_encodings(enriched_df, encodings, source.calendar)


def linear_model_on_encodings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Fit a logistic regression on the three target encodings and score the holdout and test lines.

    All scores are null if the fit has no unique finite solution. Writes `coefficients.json`.
    """
    source = open_tables(spark, data_dir, calendar)
    lines = _build_encoded_lines(source, "seller_id")
    hot_keys = source.hot_keys("seller_id")
    encoded_df = features.add_user_encoding(
        lines, "seller", SMOOTHING, hot_keys, calendar
    )
    features_df = materialize(
        features.select_features(encoded_df, ENCODING_COLUMNS, LABEL)
    )
    model = fit_logistic(
        features_df.filter(f"split = 'train' AND {LABEL} IS NOT NULL"), ENCODING_COLUMNS
    )
    output_path = output_folder(spark, output_dir, "linear_model_on_encodings")
    write_report(spark, output_path, "coefficients", model and asdict(model))
    probability = model.probability() if model else F.expr("double(null)")
    return features_df.filter("split != 'train'").select(
        *LINE_IDS, "split", LABEL, probability.alias(SCORE)
    )


def stack_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fit_days: int = 5,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Fit a meta-model on the first `fit_days` holdout days and score the remaining holdout and test prediction pairs.

    Saves the model to the `meta_model` folder, which can be loaded with `MetaModel.load`.
    """
    exports = Exports(spark, data_dir, calendar)
    output_path = output_folder(spark, output_dir, "stack_models")
    in_fit_period = F.col(DATE) < calendar.holdout_start + timedelta(days=fit_days)

    def build_meta_features(
        split: str,
        predicate: Column,
        pair_scores: Callable[[TwoModels, HotKeys], DataFrame],
    ) -> DataFrame:
        scores = exports.raw(f"{split}_scores").filter(predicate)
        base_models = TwoModels.from_table(scores, MODELS)
        hot_keys = base_models.hot_keys()
        pairs = pair_scores(base_models, hot_keys).withColumn("split", F.lit(split))
        return stacking.with_order_fields(
            pairs, read_orders_for_score_dates(exports, scores), hot_keys
        )

    meta_model, holdout_df, test_df = run_concurrently(
        spark,
        lambda: stacking.MetaModel.fit(
            materialize(
                build_meta_features("holdout", in_fit_period, TwoModels.counted_pairs)
            )
        ),
        lambda: build_meta_features("holdout", ~in_fit_period, TwoModels.dealt_pairs),
        lambda: build_meta_features("test", F.lit(True), TwoModels.dealt_pairs),
    )
    meta_model.save(spark, f"{output_path}/meta_model")
    scoring_df = holdout_df.unionByName(test_df, allowMissingColumns=True)
    return multiplied_out(meta_model.score(scoring_df)).select(
        *LINE_IDS, "split", LABEL, "p_stack"
    )


def buyer_sequence_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: NetworkSettings = DEFAULT_NETWORK_SETTINGS,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Score the holdout and test lines with a neural network over each buyer's earlier orders.

    Saves the network as the MLlib pipeline `network`, with predictions and metrics in the tree models' format.
    """
    source = open_tables(spark, data_dir, calendar)
    experiment = Experiment(
        spark, output_folder(spark, output_dir, "buyer_sequence_model")
    )
    lines = _build_encoded_lines(source, "buyer_id")
    hot_keys = source.hot_keys("buyer_id")
    sequences = materialize(
        sequence.buyer_sequences(lines, settings.turning_units, hot_keys, calendar)
    )
    network = sequence.fit_network(sequences, settings)
    metrics, _ = run_concurrently(
        spark,
        lambda: experiment.write_predictions(
            sequence.apply_network(lines_to_score(sequences), network)
        ),
        lambda: network.write().overwrite().save(f"{experiment.folder}/network"),
    )
    write_report(
        spark, experiment.folder, "metrics", metrics | {"settings": asdict(settings)}
    )
    return experiment.predictions()
