"""Approximate aggregations using mergeable sketches, which trade a bounded error for much less shuffling."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import (
    CALENDAR,
    DATE,
    LABEL,
    MAX_SKETCHES,
    MICROCAT,
    MODEL,
    PRICE,
    SCORE,
    Calendar,
)
from parcelback.functions.dates import assign_split
from parcelback.functions.reshape import named
from parcelback.operators.history import unpivot_entities
from parcelback.operators.metrics import summarise_curve, with_confusion
from parcelback.operators.prices import filter_priced_history
from parcelback.operators.ranking import RANGE_BUCKET, add_value_buckets

QUANTILE_ACCURACY = 1000
HLL_BITS = 14
MAX_TRACKED_KEYS = 10_000
SCORE_BINS = 1000


def price_quartiles(listed_lines: DataFrame) -> DataFrame:
    """Return approximate price quartiles per micro-category.

    Each quartile is an observed price with a relative rank error of at most 1 / `QUANTILE_ACCURACY`.
    """
    sketch = f"percentile_approx({PRICE}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})"
    return (
        filter_priced_history(listed_lines)
        .groupBy(MICROCAT)
        .agg(*named(n_prices="count(1)", q=sketch))
        .selectExpr(MICROCAT, "n_prices", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75")
    )


def count_distinct_by_period(
    df: DataFrame, columns: Mapping[str, str], calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate distinct counts of `columns` per day, per split and overall, with a standard error of 0.8%.

    The input is scanned once to build daily HyperLogLog sketches, which are merged for longer periods.
    """
    sketches = {
        name: f"hll_sketch_agg({column}, {HLL_BITS})"
        for name, column in columns.items()
    }
    # An unmerged sketch's estimate depends on input order; a union with itself removes that dependence.
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg(hll_union({name}, {name})))"
        for name in columns
    }
    return (
        df.coalesce(MAX_SKETCHES)
        .groupBy(DATE)
        .agg(*named(n_rows="count(1)", **sketches))
        .withColumn(
            "period",
            F.explode(
                F.array(
                    F.col(DATE).cast("string"), assign_split(calendar), F.lit("all")
                )
            ),
        )
        .groupBy("period")
        .agg(*named(n_rows="sum(n_rows)", **estimates))
    )


def find_frequent_entities(df: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` most frequent buyers, sellers and items, counting only candidate ids chosen with a sketch.

    An omitted id's count exceeds that of a returned id by at most 0.05% of the total row count.
    """
    ids = unpivot_entities(df).select("entity", "entity_id")
    heavy_hitters = (
        ids.coalesce(MAX_SKETCHES)
        .groupBy("entity")
        .agg(
            *named(
                top=f"approx_top_k(entity_id, {top_k}, {max(top_k, MAX_TRACKED_KEYS)})"
            )
        )
        .selectExpr("entity", "explode(top.item) AS entity_id")
    )
    # The sketch only returns ids whose frequency exceeds its error bound, so there may be fewer than `top_k`.
    # The rest are interchangeable within that bound, so add the smallest id per hash bucket as a candidate.
    buckets = ids.groupBy("entity", F.expr(f"pmod(xxhash64(entity_id), {4 * top_k})"))
    fallback_ids = buckets.agg(*named(entity_id="min(entity_id)")).select(
        "entity", "entity_id"
    )
    candidates = (
        heavy_hitters.union(fallback_ids)
        .distinct()
        .withColumn("nominee", F.col("entity_id"))
    )
    return (
        ids.join(F.broadcast(candidates), ["entity", "entity_id"], "left")
        .groupBy("entity", "nominee")
        .count()
        .selectExpr(
            "entity",
            "row_number() OVER (PARTITION BY entity ORDER BY nominee IS NULL, count DESC, nominee) AS key_rank",
            "sum(count) OVER (PARTITION BY entity) AS n_rows",
            "nominee AS entity_id",
            "count AS est_rows",
        )
        .filter(f"key_rank <= {top_k} AND entity_id IS NOT NULL")
    )


def compute_binned_metrics(scores: DataFrame, n_bins: int = SCORE_BINS) -> DataFrame:
    """Estimate each model's AUC and best threshold from a histogram, without sorting or shuffling the scores.

    Bin edges are quantiles of the returns' scores, and a score equal to an edge gets its own bin. Every other
    bin then holds less than 1.5 / `n_bins` of the returns, regardless of the score distribution. The AUC error
    is at most half that fraction, and the loss in F1 at most twice that fraction. The reported F1 is exact.
    """
    fractions = ", ".join(f"{step / n_bins}D" for step in range(n_bins + 1))
    quantiles = (
        scores.filter(LABEL)
        .coalesce(MAX_SKETCHES)
        .groupBy(MODEL)
        .agg(
            *named(cuts=f"percentile_approx({SCORE}, array({fractions}), {4 * n_bins})")
        )
    )
    bin_edges = {edge for row in quantiles.collect() for edge in row.cuts}
    histogram = (
        add_value_buckets(
            scores,
            SCORE,
            [*bin_edges, *(math.nextafter(edge, math.inf) for edge in bin_edges)],
        )
        .groupBy(MODEL, RANGE_BUCKET)
        .agg(
            *named(
                threshold=f"min({SCORE})",
                returns=f"count_if({LABEL})",
                kept=f"count_if(NOT {LABEL})",
            )
        )
    )
    window_prefix = f"PARTITION BY {MODEL} ORDER BY {RANGE_BUCKET} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    totals = histogram.selectExpr(
        "*",
        *(
            f"sum({m}) OVER ({window_prefix} CURRENT ROW) AS {m}_so_far"
            for m in ("returns", "kept")
        ),
        *(
            f"sum({m}) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS {m}_total"
            for m in ("returns", "kept")
        ),
    )
    summary = summarise_curve(with_confusion(totals), [MODEL])
    return summary.selectExpr(
        MODEL, "n_rows", "n_returns", "auc", "threshold", "best_f1 AS f1"
    )
