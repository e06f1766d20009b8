"""Feature table jobs: individual layers, the combined table and the numerically encoded model input."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    AS_OF,
    CALENDAR,
    DATE,
    ENTITIES,
    ITEM,
    LABEL,
    LINE_IDS,
    MICROCAT,
    ORDER,
    PRICE,
    SEED,
    SPLITS,
    Calendar,
)
from parcelback.operators import encoding, features, prices, sampling
from parcelback.operators.features import CATEGORICAL_FEATURES, select_features
from parcelback.operators.joins import Codebook, HotKeys, is_small, bloom_filter_by_keys
from parcelback.operators.payments import payment_totals_as_of_order
from parcelback.plans.cleaning import open_tables
from parcelback.plans.inputs import PointInTimeTables, Tables
from parcelback.plans.lookups import read_lookups
from parcelback.session import run_concurrently
from parcelback.sources import files
from parcelback.sources.sinks import (
    publish_audit,
    write_partitioned,
    write_report,
    write_splits,
    write_table,
)
from parcelback.sources.workspace import Store, materialize, output_folder

SAMPLE_FRACTION = 0.22
FEATURE_TABLE = "feature_table"
SAMPLED_FEATURE_TABLE = "sampled_feature_table"

_LABEL_FLAG = f"tinyint({LABEL}) AS {LABEL}"
_HISTORY_INPUTS = [*LINE_IDS, "split", "buyer_id", "seller_id", PRICE, LABEL]
_TEXT_GROUPS = (["category_name", MICROCAT], ["city", "delivery_service", "split"])


def _get_user_attributes(source: Tables) -> DataFrame:
    return source.users().drop("registrationtime", "firstlistingdate")


def _build_entity_profiles(
    listed: DataFrame, users: DataFrame, calendar: Calendar, hot: HotKeys
) -> dict[str, DataFrame]:
    """Build each entity's history, enriched with account attributes for buyers and sellers."""
    history = features.entity_history(listed, calendar, hot)
    return {
        entity: features.with_accounts(history_df, users)
        for entity, history_df in history.items()
    }


def _materialize_history_lookups(
    source: Tables,
    listed: DataFrame,
    hot: HotKeys,
    layer: int,
    store: Store,
    folder: str | None,
) -> dict:
    """Concurrently materialize the lookups derived from order lines, in `folder` if given or else as scratch tables."""
    profiles = _build_entity_profiles(
        listed, _get_user_attributes(source), source.calendar, hot
    )
    builders = {entity: partial(profiles.get, entity) for entity in profiles}
    if layer >= 3:
        builders["encodings"] = partial(
            features.category_encodings, listed, source.calendar
        )
    if layer >= 4:
        builders["medians"] = partial(prices.price_stats, listed)

    def build_lookup(name: str) -> DataFrame:
        df = builders[name]()
        table = f"history_{name}" if name in profiles else name
        return (
            publish_audit(write_table(df, f"{folder}/{table}"), folder, table)
            if folder
            else store(df)
        )

    return dict(
        zip(
            builders,
            run_concurrently(
                source.spark, *(partial(build_lookup, name) for name in builders)
            ),
        )
    )


@dataclass(frozen=True)
class FeatureInputs:
    """Order lines and the lookup tables needed to build feature layers 1 to `layer`.

    `lookup_calendar` overrides `calendar` for lookups whose snapshot date is after the start of the test period.
    """

    listed: DataFrame
    lookups: Mapping[str, DataFrame]
    layer: int
    hot: HotKeys
    calendar: Calendar
    codebooks: Sequence[Codebook] = ()
    lookup_calendar: Calendar | None = None

    @classmethod
    def prepare(
        cls,
        source: Tables,
        layer: int = 4,
        store: Store = materialize,
        *,
        lookup_dir: str | None = None,
        keep_in: str | None = None,
    ) -> "FeatureInputs":
        """Prepare the inputs, reading lookups from `lookup_dir` or building them and saving to `keep_in` if given."""

        def materialize_lines() -> tuple[HotKeys, DataFrame]:
            hot_keys = source.hot_keys()
            return hot_keys, store(
                source.lines_with(hot_keys, features.listing_lookup(source.listings()))
            )

        def materialize_payments() -> DataFrame:
            return store(source.payment_totals().drop("min_txtime", "max_txtime"))

        (hot_keys, lines), payment_totals = run_concurrently(
            source.spark, materialize_lines, materialize_payments
        )

        def load_or_build_lookups() -> dict:
            if layer == 1:
                return {"users": store(_get_user_attributes(source))}
            if lookup_dir:
                return {"users": store(_get_user_attributes(source))} | read_lookups(
                    source.spark, lookup_dir, source.calendar
                )
            return _materialize_history_lookups(
                source, lines, hot_keys, layer, store, keep_in
            )

        codebook_tasks = (
            partial(Codebook.of, lines, columns, store) for columns in _TEXT_GROUPS
        )
        lookups, *codebooks = run_concurrently(
            source.spark, load_or_build_lookups, *codebook_tasks
        )
        return cls(
            lines,
            lookups | {"paid": payment_totals},
            layer,
            hot_keys,
            source.calendar,
            codebooks,
        )

    def table(self, splits: Sequence[str] = SPLITS, *extra_exprs: str) -> DataFrame:
        """Return the IDs, split, features, `extra_exprs` and label for the order lines in `splits`.

        Only the required history rows are joined: snapshots for the test split and daily history for the others.
        """
        is_snapshot = F.col(AS_OF) >= self.calendar.test_start
        history_filter = (
            is_snapshot
            if set(splits) == {"test"}
            else F.lit(True) if "test" in splits else ~is_snapshot
        )
        lookups = {
            name: df.filter(history_filter) if name in ENTITIES else df
            for name, df in self.lookups.items()
        }
        lines = self.listed.filter(F.col("split").isin(*splits))
        if set(splits) == {"test"}:
            lookups["paid"] = bloom_filter_by_keys(lookups["paid"], lines, [ORDER])
        # Profiling the tables for packing is only worth the cost when the joins process many rows.
        use_packing = "train" in splits and not is_small(self.listed)
        calendar = self.lookup_calendar or self.calendar
        features_df = features.add_layers(
            lines, lookups, self.layer, self.hot, calendar, self.codebooks, use_packing
        )
        return select_features(
            features_df,
            features.get_features_up_to_layer(self.layer),
            *extra_exprs,
            _LABEL_FLAG,
        )


def feature_table(
    source: Tables,
    layer: int = 4,
    store: Store = materialize,
    keep_in: str | None = None,
) -> DataFrame:
    """Return every order line with its IDs, split, features from layers 1 to `layer`, `buyer_id` and label."""
    return FeatureInputs.prepare(source, layer, store, keep_in=keep_in).table(
        SPLITS, "buyer_id"
    )


def paired_features(
    full: Tables, point_in_time: PointInTimeTables, store: Store = materialize
) -> DataFrame:
    """Build all features for each line before the cutoff from `full` (struct `a`) and `point_in_time` (struct `b`)."""
    hot_keys = full.hot_keys()
    listings, as_of_listings = (
        features.listing_lookup(source.listings()) for source in (full, point_in_time)
    )
    all_lines = store(
        full.lines_with(
            hot_keys, listings, features.alias_as_second_build(as_of_listings, [ITEM])
        )
    )
    pre_cutoff_lines = all_lines.filter(F.col(DATE) < point_in_time.cutoff)

    def build_lookups(source: Tables, lines: DataFrame) -> dict:
        payments = partial(
            store, source.payment_totals().drop("min_txtime", "max_txtime")
        )
        lookups, payments = run_concurrently(
            source.spark,
            partial(
                _materialize_history_lookups, source, lines, hot_keys, 4, store, None
            ),
            payments,
        )
        pre_cutoff_history = {
            entity: lookups[entity].filter(F.col(AS_OF) < point_in_time.cutoff)
            for entity in ENTITIES
        }
        return lookups | pre_cutoff_history | {"paid": payments}

    listing_cols, order_cols = _TEXT_GROUPS
    text_groups = [
        *listing_cols,
        *(f"{features.SECOND_BUILD_PREFIX}_{name}" for name in listing_cols),
    ], order_cols
    full_lookups, as_of_lookups, *codebooks = run_concurrently(
        full.spark,
        partial(build_lookups, full, all_lines),
        partial(
            build_lookups, point_in_time, features.select_second_build(pre_cutoff_lines)
        ),
        *(
            partial(Codebook.of, pre_cutoff_lines, columns, store)
            for columns in text_groups
        ),
    )
    return features.build_feature_comparison(
        pre_cutoff_lines,
        full_lookups,
        as_of_lookups,
        hot_keys,
        full.calendar,
        codebooks,
        not is_small(all_lines),
    )


def read_feature_table(
    spark: SparkSession, folder: str, name: str = FEATURE_TABLE
) -> DataFrame | None:
    """Read a feature table from `folder`, or return None if it is missing or its job did not finish."""
    schema = files.read_marker(spark, f"{folder}/{name}_audit.json").get("schema")
    if not schema:
        return None
    schema_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in schema.items()
    )
    return spark.read.schema(schema_ddl).parquet(f"{folder}/{name}").selectExpr(*schema)


def _write_layer(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    out_dir = output_folder(rows.sparkSession, output_dir, name)
    return publish_audit(
        write_partitioned(rows, f"{out_dir}/{name}", "split", SPLITS), out_dir, name
    )


def _write_labelled_splits(
    build_df: Callable[[Sequence[str]], DataFrame],
    output_dir: str | None,
    name: str,
    splits: Sequence[str] = SPLITS,
) -> DataFrame:
    """Write each split once, invalidating the audit during the write so readers do not load a partial table."""
    labelled_df = build_df([s for s in splits if s != "test"])
    test_df = build_df([s for s in splits if s == "test"])
    out_dir = output_folder(labelled_df.sparkSession, output_dir, name)
    write_report(
        labelled_df.sparkSession, out_dir, f"{name}_audit", {"state": "writing"}
    )
    return publish_audit(
        write_splits(labelled_df, test_df, f"{out_dir}/{name}"), out_dir, name
    )


def features_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the 24 base features from order, listing, buyer, seller and payment attributes.

    Like every feature job, this writes one table per split and an audit of their rows.
    """
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        inputs = FeatureInputs.prepare(source, 1, store)
        return _write_labelled_splits(inputs.table, output_dir, "features_base")


def features_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the 27 history features: past orders, returns and prices for each line's buyer, seller and listing."""
    source = open_tables(spark, data_dir, calendar)
    lines = materialize(source.lines().select(*_HISTORY_INPUTS))
    hot_keys = source.hot_keys(*ENTITIES.values())
    df = features.add_history(
        lines, features.entity_history(lines, calendar), hot_keys, calendar
    )
    return _write_layer(
        select_features(df, features.HISTORY_FEATURES), output_dir, "features_history"
    )


def features_encoded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the 4 target encoding features: smoothed past return rates by micro-category and city, with counts."""
    source = open_tables(spark, data_dir, calendar)
    lines = materialize(
        source.listed(source.lines()).select(
            *LINE_IDS, "split", MICROCAT, "city", PRICE, LABEL
        )
    )
    df = features.add_encodings(
        lines, materialize(features.category_encodings(lines, calendar)), calendar
    )
    columns = [MICROCAT, "city", *features.ENCODED_FEATURES]
    return _write_layer(select_features(df, columns), output_dir, "features_encoded")


def features_advanced(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the 10 advanced features: seller target encoding, return rate trends, relative price and first sale."""
    source = open_tables(spark, data_dir, calendar)
    hot_keys = source.hot_keys(*ENTITIES.values())
    lines = features.with_listing(source.lines(), source.listings(), hot_keys)
    lines = materialize(lines.select(*_HISTORY_INPUTS, MICROCAT))
    df = features.add_history(
        lines, features.entity_history(lines, calendar), hot_keys, calendar
    )
    df = features.add_advanced(df, materialize(prices.price_stats(lines)))
    return _write_layer(
        select_features(df, features.ADVANCED_FEATURES), output_dir, "features_advanced"
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layer: int = 4,
    splits: Sequence[str] = SPLITS,
    lookup_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the final model's input table, with all 65 features for every order line.

    Set `lookup_dir` to the output directory of `build_lookup_layer` to reuse its tables instead of rebuilding them.
    """
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        inputs = FeatureInputs.prepare(source, layer, store, lookup_dir=lookup_dir)
        return _write_labelled_splits(inputs.table, output_dir, FEATURE_TABLE, splits)


def build_strict_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build all 65 features without the minor look-ahead leakage that `build_feature_table` allows.

    Payments, tenure and the seller flag are computed as of the order date, medians use only earlier days, and
    rolling windows for test lines end at their order date. The blocked and company flags have no timestamps in the
    export, so their exported values are used.
    """
    source = open_tables(spark, data_dir, calendar)
    lookup_calendar = replace(calendar, test_start=calendar.test_end)
    hot_keys = source.hot_keys()
    with source.workspace() as store:
        lines = store(
            source.lines_with(hot_keys, features.listing_lookup(source.listings()))
        )
        profiles = _build_entity_profiles(
            lines, source.users(), lookup_calendar, hot_keys
        )
        lookups = profiles | {
            **{
                role: features.with_user_as_of_day(profiles[role], role)
                for role in ("buyer", "seller")
            },
            "paid": payment_totals_as_of_order(lines, source.payments(), hot_keys),
            "encodings": features.category_encodings(lines, lookup_calendar),
            "medians": prices.median_as_of(lines, calendar).withColumnRenamed(
                "median_price", "microcat_median_price"
            ),
        }
        lookups = dict(
            zip(
                lookups,
                run_concurrently(
                    spark, *(partial(store, df) for df in lookups.values())
                ),
            )
        )
        codebooks = run_concurrently(
            spark,
            *(partial(Codebook.of, lines, columns, store) for columns in _TEXT_GROUPS),
        )
        inputs = FeatureInputs(
            lines,
            lookups,
            4,
            hot_keys,
            calendar,
            codebooks,
            lookup_calendar=lookup_calendar,
        )
        return _write_labelled_splits(inputs.table, output_dir, "strict_feature_table")


def sample_training_lines(
    lines: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Downsample the train split of materialized order lines by buyer, keeping all holdout and test rows.

    Uses the same sample as `sample_buyers`. Features are still computed from the full history.
    """
    (sample,) = sampling.draw(
        lines.filter("split != 'test'"), "buyer_id", [fraction], seed
    )
    return lines.filter((F.col("split") != "train") | sample.contains())


def build_sampled_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    layer: int = 4,
    lookup_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the second model's input: the `build_feature_table` output with the train split downsampled by buyer."""
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        inputs = FeatureInputs.prepare(source, layer, store, lookup_dir=lookup_dir)
        sampled_inputs = replace(
            inputs, listed=sample_training_lines(inputs.listed, fraction, seed)
        )
        return _write_labelled_splits(
            sampled_inputs.table, output_dir, SAMPLED_FEATURE_TABLE
        )


def category_dictionary(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build one sorted dictionary per categorical feature, shared by the train, holdout and test splits."""
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        return materialize(
            encoding.build_dictionary(
                feature_table(source, 1, store), CATEGORICAL_FEATURES
            )
        )


def encode_model_input(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Encode the base features as compact numeric types, with shared category codes and class-balancing weights."""
    source = open_tables(spark, data_dir, calendar)
    with source.workspace() as store:
        df = materialize(feature_table(source, 1, store).drop("buyer_id"))
    dictionary, class_counts = run_concurrently(
        spark,
        lambda: materialize(encoding.build_dictionary(df, CATEGORICAL_FEATURES)),
        lambda: df.filter("split = 'train'")
        .selectExpr(f"count_if({LABEL} = 1)", f"count_if({LABEL} = 0)")
        .first(),
    )
    encoded_df = encoding.apply_dictionary(df, dictionary, CATEGORICAL_FEATURES)
    weight = F.when(
        F.col("split") == "train",
        encoding.class_weight(encoding.positive_class_weight(*class_counts)),
    )
    return encoding.downcast_numeric_columns(
        encoded_df, features.BASE_FEATURES
    ).withColumn("row_weight", weight)
