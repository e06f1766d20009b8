"""A logistic regression meta-model that stacks two base models' scores with a few order features."""

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import LABEL, LINE_IDS, PRICE
from parcelback.functions.reshape import to_column_exprs, named
from parcelback.models.logistic import LogisticFit
from parcelback.operators.encoding import build_dictionary
from parcelback.operators.joins import NO_HOT_KEYS, HotKeys, join_with_auto_broadcast
from parcelback.sources import files
from parcelback.sources.sinks import write_table
from parcelback.sources.workspace import materialize

_RIDGE_PENALTY = 0.001
_SERVICE = "delivery_service"
# The log-odds are smoothed so that they stay finite for scores of exactly 0 and 1.
_NUMERIC_FEATURES = {
    "first_log_odds": "ln((p_first + 0.01) / (1.01 - p_first))",
    "second_log_odds": "ln((p_second + 0.01) / (1.01 - p_second))",
    "log_price": f"coalesce(ln({PRICE} + 1), 0)",
    "has_price": f"double(ln({PRICE} + 1) IS NOT NULL)",
}


def with_order_fields(
    pairs: DataFrame, lines: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Join price and delivery service to score pairs. Missing or duplicate lines do not change the row count."""
    fields = lines.groupBy(*LINE_IDS).agg(
        *named(order_price=f"min({PRICE})", delivery_service="min(delivery_service)")
    )
    return hot_keys.join(pairs, fields, LINE_IDS)


def _with_inputs(pairs: DataFrame, services: DataFrame) -> DataFrame:
    """Add the numeric features and the service index `slot`: 0 if unseen, 1 if null, otherwise `code + 2`."""
    indexed = join_with_auto_broadcast(
        pairs, services.selectExpr(f"category AS {_SERVICE}", "code"), [_SERVICE]
    )
    return indexed.withColumns(
        to_column_exprs(
            _NUMERIC_FEATURES | {"slot": f"coalesce(code + 2, int({_SERVICE} IS NULL))"}
        )
    )


@dataclass(frozen=True)
class MetaModel:
    """Fitted coefficients: `weights` for numeric features and `effects` for the delivery services in `services`.

    The ridge penalty shrinks the effect of a rare service towards 0, which is the effect of an unseen one.
    """

    weights: LogisticFit
    effects: list[float]
    services: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> "MetaModel":
        """Fit `is_return` on materialized, labelled pairs from `with_order_fields`, weighted by `n_pairs`."""
        if pairs.isEmpty():
            raise ValueError("there are no labelled pairs to learn from")
        services = materialize(build_dictionary(pairs, [_SERVICE]))
        indexed = _with_inputs(pairs, services).withColumn(
            "label", F.col(LABEL).cast("double")
        )
        encoded = (
            OneHotEncoder(inputCol="slot", outputCol="flags", dropLast=False)
            .fit(indexed)
            .transform(indexed)
        )
        train_df = VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "flags"], outputCol="features"
        ).transform(encoded)
        estimator = LogisticRegression(
            family="binomial",
            weightCol="n_pairs",
            regParam=_RIDGE_PENALTY,
            standardization=False,
        )
        model = estimator.fit(train_df)
        coefs = model.coefficients.toArray().tolist()
        return cls(
            LogisticFit(model.intercept, dict(zip(_NUMERIC_FEATURES, coefs))),
            coefs[len(_NUMERIC_FEATURES) :],
            services,
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the stacked probability `p_stack`, which is null where either base score is NaN."""
        features = _with_inputs(pairs, self.services).withColumn(
            "effect", F.get(F.lit(self.effects), "slot")
        )
        model = LogisticFit(
            self.weights.intercept, self.weights.coefficients | {"effect": 1.0}
        )
        return features.select(*pairs.columns, model.probability().alias("p_stack"))

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.services, f"{path}/services")
        files.write_json(
            spark,
            f"{path}/weights.json",
            asdict(self.weights) | {"effects": self.effects},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MetaModel":
        params = files.read_json(spark, f"{path}/weights.json")
        effects = params.pop("effects")
        return cls(
            LogisticFit(**params), effects, spark.read.parquet(f"{path}/services")
        )
