"""A recurrent network over each buyer's full history of prior order days.

The recurrent layer is linear and fixed, as in reservoir computing. At every step, each unit decays its 2D state,
rotates it by a unit-specific angle and adds the input. Non-rotary units act as exponential moving averages with
different decay rates, while rotary units jointly encode how many steps ago an event occurred. A perceptron readout is
trained on the final state. Steps are days rather than order lines, so the calendar bounds the sequence length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    AS_OF,
    BUYER_SMOOTHING,
    CALENDAR,
    DATE,
    LABEL,
    LINE_IDS,
    PRICE,
    SCORE,
    SEED,
    Calendar,
)
from parcelback.functions.dates import as_of_date
from parcelback.functions.numbers import smoothed_rate
from parcelback.functions.reshape import named
from parcelback.models.lbfgs import minimize
from parcelback.models.perceptron import cached_blocks, log_loss, training_loss
from parcelback.models.training_data import class_counts, in_stable_order
from parcelback.operators.joins import NO_HOT_KEYS, HotKeys
from parcelback.sources.workspace import checkpoint

_LOG_PRICE = f"ln(1 + greatest({PRICE}, 0))"
# Input features for each order day. The first channel also feeds the rotary units.
_CHANNELS = ["returns / orders", "ln(1 + orders)", "coalesce(price, 0)", "risk"]
_DECAY_RATES = (0.3, 0.9)
_ROTARY_DECAY_RATE = 0.9


@dataclass(frozen=True)
class NetworkSettings:
    """Network and early stopping hyperparameters.

    Training runs in rounds of `spell` iterations and stops after `patience` rounds without a lower holdout loss.
    """

    turning_units: int = 7
    hidden_units: int = 6
    spell: int = 10
    patience: int = 2
    max_iterations: int = 500
    seed: int = SEED


def _with_state(days: DataFrame, turning_units: int) -> DataFrame:
    """Replace each day's 1-based `step` and `channels` with the recurrent `state` before that day.

    Each state is computed from the previous row, so a buyer's days must be contiguous and sorted in one partition.
    """
    angles = [
        math.pi * (unit + 1) / (turning_units + 0.5) for unit in range(turning_units)
    ]
    units = [
        (channel, decay, 0.0)
        for channel in range(len(_CHANNELS))
        for decay in _DECAY_RATES
    ]
    units += [
        (0, _ROTARY_DECAY_RATE * math.cos(angle), _ROTARY_DECAY_RATE * math.sin(angle))
        for angle in angles
    ]
    channel, cos, sin = map(np.array, zip(*units))
    active_mask = np.column_stack([np.full(len(units), True), sin != 0])
    passthrough_df = days.drop("step", "channels")
    passthrough_cols = passthrough_df.columns

    def compute_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = np.zeros((1, len(units), 2))
        for batch in batches:
            steps = batch["step"].to_numpy()
            values = (
                batch["channels"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(_CHANNELS))[:, channel]
            )
            states = np.concatenate(
                [states[-1:], np.zeros((len(batch), len(units), 2))]
            )
            prev_states = np.zeros((len(batch), len(units), 2))
            for step in np.unique(steps):
                rows = np.flatnonzero(steps == step)
                if step > 1:
                    prev_states[rows] = states[rows]
                x = prev_states[rows, :, 0]
                y = prev_states[rows, :, 1]
                states[rows + 1] = np.stack(
                    [cos * x - sin * y + values[rows], sin * x + cos * y], axis=2
                )
            offsets = (np.arange(len(batch) + 1) * active_mask.sum()).astype(np.int32)
            state_array = pa.ListArray.from_arrays(
                offsets, prev_states[:, active_mask].astype(np.float32).ravel()
            )
            yield batch.select(passthrough_cols).append_column("state", state_array)

    return days.mapInArrow(
        compute_states,
        passthrough_df.withColumn("state", F.lit(None).cast("array<float>")).schema,
    )


def buyer_sequences(
    encoded_lines: DataFrame,
    turning_units: int,
    hot: HotKeys = NO_HOT_KEYS,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return each line's ids, split, label and `sequence`: its own features plus its buyer's state from prior days.

    `encoded_lines` is a materialized table of order lines with `microcat_te` and `city_te`.
    """
    prior_window = f"OVER (PARTITION BY buyer_id ORDER BY {AS_OF} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    daily_aggs = named(
        orders="count(1)",
        returns=f"count_if({LABEL})",
        price=f"avg({_LOG_PRICE})",
        risk="avg(microcat_te)",
    )
    buyer_days = (
        encoded_lines.filter("buyer_id IS NOT NULL")
        .groupBy("buyer_id", as_of_date(calendar).alias(AS_OF))
        .agg(*daily_aggs)
        .selectExpr(
            "buyer_id",
            AS_OF,
            *(
                f"sum({measure}) {prior_window} AS past_{measure}"
                for measure in ("orders", "returns")
            ),
            f"max({AS_OF}) {prior_window} AS last_day",
            f"row_number() OVER (PARTITION BY buyer_id ORDER BY {AS_OF}) AS step",
            f"array({', '.join(_CHANNELS)}) AS channels",
        )
        .sortWithinPartitions("buyer_id", AS_OF)
        .transform(_with_state, turning_units)
        .filter("past_orders > 0")
    )
    features = [
        _LOG_PRICE,
        "ln(microcat_te)",
        "ln(city_te)",
        "ln(1 + past_orders)",
        "ln(buyer_te)",
    ]
    features_sql = ", ".join(
        f"coalesce({expr}, 0)"
        for expr in [*features, f"1 / sqrt(datediff({DATE}, last_day))"]
    )
    zero_state = (
        f"array_repeat(0D, {len(_CHANNELS) * len(_DECAY_RATES) + 2 * turning_units})"
    )
    sequence = f"CAST(concat(array({features_sql}), coalesce(state, {zero_state})) AS array<float>) AS sequence"
    return (
        hot.join(
            encoded_lines.withColumn(AS_OF, as_of_date(calendar)),
            buyer_days,
            ["buyer_id", AS_OF],
        )
        .fillna(0, ["past_orders", "past_returns"])
        .withColumn(
            "buyer_te", smoothed_rate("past_returns", "past_orders", BUYER_SMOOTHING)
        )
        .selectExpr(*LINE_IDS, "split", LABEL, sequence)
    )


def _build_perceptron(
    spark: SparkSession,
    n_inputs: int,
    settings: NetworkSettings,
    weights: np.ndarray | None = None,
) -> MultilayerPerceptronClassificationModel:
    """Build an MLlib model with `weights` or seeded initial weights. The zero-iteration fit ignores its dummy row."""
    layers = [n_inputs, settings.hidden_units, 2]
    estimator = MultilayerPerceptronClassifier(
        layers=layers, maxIter=0, seed=settings.seed
    )
    if weights is not None:
        estimator.setInitialWeights(weights)
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), n_inputs))
    return estimator.fit(
        spark.range(1, numPartitions=1).select(
            zeros.alias("features"), F.lit(0.0).alias("label")
        )
    )


def fit_network(sequences: DataFrame, settings: NetworkSettings) -> PipelineModel:
    """Fit `is_return` on labelled train lines of materialized `buyer_sequences`, with holdout early stopping."""
    counts = class_counts(sequences)
    if not (counts.train and counts.holdout):
        raise ValueError(
            "training needs labelled lines in both the train and the holdout period"
        )

    def prepare_split(split: str) -> DataFrame:
        lines = in_stable_order(
            sequences.filter(f"split = '{split}' AND {LABEL} IS NOT NULL"),
            getattr(counts, split),
        )
        return checkpoint(
            lines.selectExpr("sequence AS inputs", f"boolean({LABEL}) AS returned")
        )

    spark = sequences.sparkSession
    train = prepare_split("train")
    holdout = prepare_split("holdout")
    vectors = train.select(array_to_vector("inputs").alias("inputs"))
    scaler = StandardScaler(inputCol="inputs", outputCol="features", withMean=True).fit(
        vectors
    )
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    scale = np.divide(1, std, out=np.zeros(len(std)), where=std > 0)
    with cached_blocks(train) as train_blocks, cached_blocks(holdout) as holdout_blocks:
        objective = partial(training_loss, train_blocks, mean, scale)
        point, history = (
            objective(_build_perceptron(spark, len(mean), settings).weights.toArray()),
            [],
        )
        for round_index in range(math.ceil(settings.max_iterations / settings.spell)):
            point = minimize(objective, point, settings.spell)
            history.append(
                (
                    log_loss(holdout_blocks, mean, scale, point.weights),
                    round_index,
                    point.weights,
                )
            )
            _, best_round, best_weights = min(history)
            if round_index - best_round >= settings.patience:
                break
    return PipelineModel(
        [scaler, _build_perceptron(spark, len(mean), settings, best_weights)]
    )


def apply_network(sequences: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted return probability to every row."""
    scored = model.transform(
        sequences.withColumn("inputs", array_to_vector("sequence"))
    )
    return scored.select(
        *sequences.columns, vector_to_array("probability")[1].alias(SCORE)
    )
