"""Running totals, ranks and exact quantiles that never sort a whole group in one task.

A window partitioned by group sends the entire group to one task. Here the sort order is first split into
*range buckets*: contiguous ranges of bounded size. Tasks compute running totals within each bucket, and a
small table of bucket totals supplies each bucket's starting offset.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelback.config import MAX_SKETCHES
from parcelback.session import shuffle_partitions
from parcelback.sources.workspace import materialize

RANGE_BUCKET = "slab"

_MAX_VALUE_BUCKETS = 8192


def add_range_buckets(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add range buckets for any sort order. The result is materialized so all readers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )


def compute_quantile_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return boundaries that split a numeric column into roughly equal-sized buckets, using one quantile sketch."""
    n_buckets = min(4 * shuffle_partitions(df.sparkSession), _MAX_VALUE_BUCKETS)
    fractions = ", ".join(f"{step / n_buckets}D" for step in range(1, n_buckets))
    sketch = f"percentile_approx({column}, array({fractions}), {2 * n_buckets})"
    return df.coalesce(MAX_SKETCHES).selectExpr(sketch).first()[0] or []


def add_value_buckets(
    df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add range buckets in ascending order of a numeric column. Each boundary is an inclusive lower bound."""
    splits = sorted({-math.inf, 0.0, *map(float, boundaries), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=RANGE_BUCKET
    ).transform(df)
    return bucketed.withColumn(
        RANGE_BUCKET, F.expr(f"coalesce(int({RANGE_BUCKET}), -1)")
    )


def _compute_bucket_offsets(
    df: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per group and bucket, adding the offset `<measure>_before` and the group's `<measure>_total`."""
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY {RANGE_BUCKET} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    bucket_totals = df.groupBy(*group_cols, RANGE_BUCKET).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    return bucket_totals.selectExpr(
        "*",
        *(
            f"coalesce(sum({m}) OVER ({window_prefix} 1 PRECEDING), 0) AS {m}_before"
            for m in measures
        ),
        *(
            f"sum({m}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {m}_total"
            for m in measures
        ),
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `<measure>_so_far` and the group total `<measure>_total`.

    `df` must have a `RANGE_BUCKET` column that is non-decreasing along `order_by`, be unique on `group_cols`
    and `order_by`, and have no nulls in `group_cols`.
    """
    keys = [*group_cols, RANGE_BUCKET]
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window already requires a shuffle by bucket, and the join shares that shuffle.
    offsets = (
        _compute_bucket_offsets(df, group_cols, measures)
        .drop(*measures)
        .hint("shuffle_hash")
    )
    return (
        df.join(offsets, keys)
        .withColumns(
            {
                f"{m}_so_far": F.col(f"{m}_before") + F.sum(m).over(bucket_window)
                for m in measures
            }
        )
        .drop(RANGE_BUCKET, *(f"{m}_before" for m in measures))
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Number each group's rows from 1 in `order_by` order, like `row_number` but for groups of any size."""
    bucketed = add_range_buckets(df, [*group_cols, *order_by]).withColumn(
        "one", F.lit(1)
    )
    ranked = with_running_totals(bucketed, group_cols, order_by, ["one"])
    return ranked.withColumnRenamed("one_so_far", name).drop("one", "one_total")


def with_salted_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Like `with_row_number`, but any number of rows may tie. Ties are spread across tasks and ordered arbitrarily."""
    salted = materialize(df.withColumn("tie_breaker", F.monotonically_increasing_id()))
    return with_row_number(salted, group_cols, [*order_by, "tie_breaker"], name).drop(
        "tie_breaker"
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct value, with its count `n`, cumulative count `n_so_far` and `n_total`."""
    counts = df.groupBy(*group_cols, column).agg(F.expr(f"sum({weight}) AS n"))
    return with_running_totals(
        add_range_buckets(counts, [*group_cols, column]), group_cols, [column], ["n"]
    )


def value_at_sql(column: str, position: str) -> str:
    """Build a SQL aggregate over `cumulative_value_counts` output for the value at a zero-based sorted position."""
    return f"min(if(n_so_far > {position}, {column}, null))"


def median_sql(column: str) -> str:
    """Build a SQL median over `cumulative_value_counts` output, averaging the two middle values for even counts."""
    return f"{value_at_sql(column, '(n_total - 1) div 2')} / 2 + {value_at_sql(column, 'n_total div 2')} / 2"
