"""Measure feature drift between the splits of a table, and compare two builds of the same order lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import SPLITS
from parcelback.functions.reshape import named
from parcelback.operators.encoding import category_text_exprs
from parcelback.operators.ranking import add_range_buckets, with_running_totals

DRIFT_SCHEMA = """
    feature string, split string, n_lines bigint, null_share double, train_null_share double, n_unseen bigint,
    distance double
"""
TOLERANCE = 1e-6

_COMPARISON_SPLITS = SPLITS[1:]


def round_six_decimals_sql(expr: str) -> str:
    """Return faster SQL for `round(expr, 6)`, using the string-based `round` only for near-ties and huge values."""
    scaled = f"{expr} * 1e6"
    can_use_rint = f"abs({scaled}) < 1e12 AND abs({scaled} - rint({scaled})) < 0.499"
    return f"if({can_use_rint}, rint({scaled}) / 1e6, round({expr}, 6)) + 0D"


def _cumulative_value_counts(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Count each feature's non-null values per split, with running totals ordered by value."""
    split_flags = named(**{split: f"split = '{split}'" for split in SPLITS})
    split_counts = named(**{split: f"count_if({split})" for split in SPLITS})

    def count_values(
        exprs: Mapping[str, str], dtype: str, key_name: str, key_expr: str
    ) -> DataFrame:
        feature_names = F.lit(list(exprs)).cast("array<string>")
        return (
            df.select(
                *split_flags,
                F.expr(
                    f"CAST(array({', '.join(exprs.values())}) AS array<{dtype}>) AS all_values"
                ),
            )
            .select(*SPLITS, F.posexplode_outer("all_values").alias("place", "value"))
            .filter("value IS NOT NULL")
            .groupBy("place", F.expr(key_expr).alias(key_name))
            .agg(*split_counts)
            .select(feature_names[F.col("place")].alias("feature"), key_name, *SPLITS)
        )

    numeric_exprs = {name: f"double({name})" for name in numeric}
    numeric_counts = count_values(
        numeric_exprs, "double", "number", round_six_decimals_sql("value")
    )
    category_counts = count_values(
        category_text_exprs(df, categorical), "string", "category", "value"
    )
    counts = numeric_counts.unionByName(category_counts, allowMissingColumns=True)
    order_by = ["number", "category"]
    return with_running_totals(
        add_range_buckets(counts, ["feature", *order_by]), ["feature"], order_by, SPLITS
    )


def _proportion_diff_sql(split: str, suffix: str = "") -> str:
    return f"abs(try_divide({split}{suffix}, {split}_total) - try_divide(train{suffix}, train_total))"


def compute_feature_drift(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> list[dict]:
    """Compute each feature's drift from train in the later splits of a materialized table, as `DRIFT_SCHEMA` rows.

    `distance` is exact: the Kolmogorov-Smirnov statistic for numeric values (rounded to six decimals) and total
    variation distance for categories. `n_unseen` counts values outside the train range or categories absent from train.
    """
    is_unseen = (
        "train = 0 AND (category IS NOT NULL OR train_so_far IN (0, train_total))"
    )
    agg_exprs = {split: f"sum({split})" for split in SPLITS}
    for split in _COMPARISON_SPLITS:
        ks_distance = f"max({_proportion_diff_sql(split, '_so_far')})"
        tv_distance = f"sum({_proportion_diff_sql(split)}) / 2"
        agg_exprs[f"{split}_unseen"] = f"sum(if({is_unseen}, {split}, 0))"
        agg_exprs[f"{split}_distance"] = (
            f"if(count(number) > 0, {ks_distance}, {tv_distance})"
        )
    stats_df = (
        _cumulative_value_counts(df, numeric, categorical)
        .groupBy("feature")
        .agg(*named(**agg_exprs))
    )
    stats_by_feature = {row.feature: row.asDict() for row in stats_df.collect()}
    split_sizes = dict(df.groupBy("split").count().collect())

    def get_null_fraction(feature: str, split: str) -> float | None:
        n_rows = split_sizes.get(split)
        return (
            n_rows
            and (n_rows - stats_by_feature.get(feature, {}).get(split, 0)) / n_rows
        )

    return [
        {
            "feature": feature,
            "split": split,
            "n_lines": split_sizes.get(split, 0),
            "null_share": get_null_fraction(feature, split),
            "train_null_share": get_null_fraction(feature, "train"),
            "n_unseen": stats_by_feature.get(feature, {}).get(f"{split}_unseen", 0),
            "distance": stats_by_feature.get(feature, {}).get(f"{split}_distance"),
        }
        for feature in (*numeric, *categorical)
        for split in _COMPARISON_SPLITS
    ]


def count_changes(comparison_df: DataFrame, features: Sequence[str]) -> dict[str, int]:
    """Return the number of mismatches between two builds per feature, plus the total row count as `n_lines`.

    `comparison_df` has one row per order line, with the features of the two builds in the structs `a` and `b`.
    """
    dtypes = dict(comparison_df.select("a.*").dtypes)

    def build_mismatch_sql(name: str) -> str:
        not_equal = f"NOT a.{name} <=> b.{name}"
        exceeds_tolerance = f"abs(double(a.{name}) - b.{name}) > {TOLERANCE} * greatest(1, abs(a.{name}), abs(b.{name}))"
        return (
            not_equal
            if dtypes[name] == "string"
            else f"coalesce({exceeds_tolerance}, {not_equal})"
        )

    mismatch_counts = {
        name: f"count_if({build_mismatch_sql(name)})" for name in features
    }
    return (
        comparison_df.agg(*named(n_lines="count(1)", **mismatch_counts))
        .first()
        .asDict()
    )
