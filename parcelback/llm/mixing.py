"""Resample sources to target mixture weights by entropy balancing, using only built-in Spark functions.

Entropy balancing chooses the per-document sampling rates that minimize the KL divergence from the original token
distribution, subject to two constraints:

- each source contributes its target number of tokens;
- the token-weighted mean log document length is unchanged, so upweighting a source of short texts does not leave
  long contexts underrepresented.

The solution is `rate = min(max_copies, exp(shift[source] + tilt * length))`, where the shifts and the tilt minimize
the convex dual. Its Hessian is diagonal except for the tilt's row and column, so each Newton step eliminates the
shifts per source on the executors and collects only a few aggregates, regardless of the number of sources.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.llm.columns import (
    PassthroughColumns,
    column,
    null_safe_key,
    with_row_struct,
)
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.operators.ranking import (
    RANGE_BUCKET,
    with_running_totals,
    with_salted_row_number,
)
from parcelback.sources.workspace import Store, materialize, scratch_tables

log = logging.getLogger(__name__)

_OUTPUT_COLUMNS = ["size", "source_size", "target", "rate", "copies"]
# Document length bucket: log2 of the size, rounded down to a multiple of 0.25. There are at most 253 buckets.
_LENGTH_BUCKET_SQL = "floor(4 * log2(greatest(size, 1))) / 4D"
_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 60


def _source_profiles(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its weight, total size and token counts by length bucket."""
    histogram = sizes.groupBy("source", F.expr(_LENGTH_BUCKET_SQL).alias("length")).agg(
        F.sum("size").alias("tokens")
    )
    profiles = histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("length", "tokens"))).alias("cells"),
    )
    return profiles.join(weights, "source", "left").withColumn(
        "weight", F.expr("greatest(weight, 0D)")
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess from capped sources (water-filling)."""
    capacity = max_copies * F.col("source_size")
    level = 0.0
    while True:
        capped = capacity <= level * F.col("weight")
        spent, weight = sources.agg(
            F.sum(F.when(capped, capacity)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        next_level = (budget - (spent or 0)) / weight if weight else level
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), level * F.col("weight"))
            )
        level = next_level


def _with_derivatives(
    sources: DataFrame, shift_sql: str, tilt: float, max_copies: int
) -> DataFrame:
    """Update each source's shift from `shift_sql` and add its terms of the dual's gradient and Hessian."""
    # The solution is bounded by the shifts that give the source's mean rate to its most and least tilted buckets.
    log_mean_rate = "ln(target / source_size)"
    tilts = f"transform(cells, c -> {tilt!r}D * c.length)"
    lower_bound = f"{log_mean_rate} - array_max({tilts})"
    upper_bound = f"{log_mean_rate} - array_min({tilts})"
    clamped_shift = (
        f"CASE WHEN target = 0 THEN double('-inf') WHEN target >= {max_copies} * source_size THEN double('inf') "
        f"ELSE greatest({lower_bound}, least({upper_bound}, {shift_sql})) END"
    )
    uncapped_rate = f"exp(shift + {tilt!r}D * c.length)"
    rate = f"least({uncapped_rate}, {max_copies})"
    slope = f"if({uncapped_rate} < {max_copies}, {uncapped_rate}, 0)"

    def sum_over_tokens(term: str) -> str:
        return f"aggregate(cells, 0D, (so_far, c) -> so_far + c.tokens * {term})"

    return sources.selectExpr(
        "source", "source_size", "target", "cells", f"{clamped_shift} AS shift"
    ).selectExpr(
        "*",
        f"{sum_over_tokens(rate)} - target AS shift_gradient",
        f"{sum_over_tokens(f'{rate} * c.length')} AS tilt_gradient",
        f"nullif({sum_over_tokens(slope)}, 0D) AS shift_curvature",
        f"{sum_over_tokens(f'{slope} * c.length')} AS coupling",
        f"{sum_over_tokens(f'{slope} * c.length * c.length')} AS tilt_curvature",
    )


def _solve_dual(
    sources: DataFrame, max_copies: int, max_tilt: float, store: Store
) -> tuple[DataFrame, float]:
    """Solve the dual with projected Newton steps.

    Return the sources with their `shift`, and the tilt that keeps the mean centered length at 0.
    """
    shift_sql = "ln(target / source_size)"
    tilt = 0.0
    step = 0.0
    max_step = 0.5
    for _ in range(_MAX_NEWTON_STEPS):
        sources = store(_with_derivatives(sources, shift_sql, tilt, max_copies))
        error, gradient, curvature = sources.selectExpr(
            "coalesce(max(try_divide(abs(shift_gradient), target)), 0D)",
            "try_divide(sum(tilt_gradient - coalesce(coupling * shift_gradient / shift_curvature, 0)), sum(target))",
            "try_divide(sum(tilt_curvature - coupling * coupling / shift_curvature), sum(target))",
        ).first()
        # Tilting only helps if lengths vary within some source. Rounding masks noise from the summation order.
        newton_step = (
            round(-gradient / curvature, 9) if (curvature or 0) > _TOLERANCE else 0.0
        )
        if newton_step * step < 0:
            max_step /= 2
        step = max(
            -max_step, -max_tilt - tilt, min(newton_step, max_step, max_tilt - tilt)
        )
        log.debug(
            "tilt %.6f, next step %.2g, largest miss of a target %.2g",
            tilt,
            step,
            error,
        )
        if max(error, abs(step)) < _TOLERANCE:
            return sources, tilt
        tilt += step
        shift_sql = f"shift - coalesce((shift_gradient + coupling * {step!r}D) / shift_curvature, 0)"
    log.warning(
        "entropy balancing stopped with a source's rates %.2g off its target; rounding makes up for it",
        error,
    )
    return sources, tilt - step


def _with_rates(
    sizes: DataFrame, sources: DataFrame, tilt: float, max_copies: int
) -> DataFrame:
    """Add each document's sampling `rate`, its integer part `sure_copies`, and the Pareto sampling key `queue`.

    Documents with the lowest keys get an extra copy. Wherever the cutoff falls, a document's inclusion probability
    is close to the fractional part of its rate.
    """
    rated_docs = join_with_auto_broadcast(sizes, sources, ["source"]).withColumn(
        "rate",
        F.expr(f"least(exp(shift + {tilt!r}D * {_LENGTH_BUCKET_SQL}), {max_copies})"),
    )
    odds_ratio = "try_divide(draw * (1 - rate % 1), (1 - draw) * (rate % 1))"
    return rated_docs.withColumns(
        {"sure_copies": F.floor("rate"), "queue": F.expr(odds_ratio)}
    )


def _compute_sampling_cutoffs(
    rated_docs: DataFrame, divide_repeats: bool, store: Store
) -> DataFrame:
    """Find the `queue` cutoff for an extra copy that brings each source's token count closest to its target.

    Duplicate rows share a sampling key. If `divide_repeats` is set and only some of the rows tied at `cut` fit
    within the target, `n_fitting` holds how many.
    """
    key_totals = rated_docs.groupBy("source", "target", "queue").agg(
        (F.count("*") if divide_repeats else F.lit(1)).alias("n"),
        F.expr("sum(size * sure_copies) AS sure"),
        F.expr("sum(if(queue IS NULL, 0, size)) AS extra"),
    )
    partitioned = store(
        key_totals.repartitionByRange("source", "queue").withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )
    running_totals = with_running_totals(
        partitioned, ["source"], ["queue"], ["sure", "extra"]
    )
    remaining_capacity = "floor(try_divide(target - sure_total - extra_so_far + extra, extra / n) + 0.5) AS room"
    selected = running_totals.selectExpr(
        "source", "queue", "n", remaining_capacity
    ).filter("room > 0")
    n_fitting = F.expr("max(if(room < n, room, null)) AS n_fitting")
    return selected.groupBy("source").agg(F.max("queue").alias("cut"), n_fitting)


def _with_copies(
    rated_docs: DataFrame, plan: DataFrame, content_cols: Sequence[str]
) -> DataFrame:
    """Round rates to integer `copies`, breaking ties between duplicates at the cutoff by a hash of `content_cols`."""

    def round_rates(df: DataFrame, round_up: str) -> DataFrame:
        return df.selectExpr(
            *rated_docs.columns,
            f"if(size = 0, 0, int(sure_copies) + if({round_up}, 1, 0)) AS copies",
        )

    if plan.filter("n_fitting IS NOT NULL").isEmpty():
        return round_rates(rated_docs, "queue <= cut")
    is_tied = F.expr("queue <=> cut AND n_fitting IS NOT NULL")
    tied_rows = rated_docs.filter(is_tied).withColumn(
        "lot", F.xxhash64(null_safe_key("size", *content_cols))
    )
    ranked = with_salted_row_number(tied_rows, ["source"], ["lot"], "place")
    return round_rates(rated_docs.filter(~is_tied), "queue <= cut").union(
        round_rates(ranked, "place <= n_fitting")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    max_tilt: float = 1.0,
    seed: int = 0,
    divide_repeats: bool = False,
    source: str = "source",
    doc_id: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, its sampling `rate` and its integer `copies`.

    `weights` has the columns `source` and `weight`. Missing sources get weight 0, and null is treated as a regular
    source. The budget, `budget_share` of all tokens, is allocated by weight, with each source capped at `max_copies`
    times its size. Each source's sampled tokens are within half a document of its target. The length constraint is
    relaxed if it would require a tilt above `max_tilt` per doubling of length.

    Rows with a null or negative size are treated as size 0 and get no copies. Sampling is deterministic: draws are
    hashes of `seed`, the id and the size. Rows with the same id, source and size are rounded as one document and get
    identical results. With `divide_repeats`, a duplicate group that would make its source miss the target is split,
    with just enough of its rows rounded up. Document text is only shuffled for these groups.
    """
    if max_copies < 1 or budget_share < 0 or max_tilt < 0:
        raise ValueError(
            "max_copies must be at least 1, and budget_share and max_tilt at least 0"
        )
    passthrough = PassthroughColumns(docs, keep, _OUTPUT_COLUMNS)
    rows = docs.select(
        *passthrough.renamed,
        column(doc_id).alias("id"),
        null_safe_key(source).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn(
        "draw",
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 12) + 0.5) / 2**52,
    )
    weights = weights.groupBy(null_safe_key(source).alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with scratch_tables(docs.sparkSession) as store:
        sizes = store(rows.select("source", "size", "draw"))
        sources = store(_source_profiles(sizes, weights))
        histogram = sources.select(F.inline("cells"))
        totals = histogram.selectExpr(
            "sum(tokens)", "try_divide(sum(tokens * length), sum(tokens))"
        ).first()
        total_tokens, mean_length = (total or 0 for total in totals)
        centered = f"transform(cells, c -> named_struct('length', c.length - {mean_length!r}D, 'tokens', c.tokens))"
        sources = _with_targets(
            sources.withColumn("cells", F.expr(centered)),
            budget_share * total_tokens,
            max_copies,
        )
        sources, tilt = _solve_dual(sources, max_copies, max_tilt, store)
        sources = sources.selectExpr(
            "source",
            "source_size",
            "target",
            f"shift - {tilt * mean_length!r}D AS shift",
        )
        cutoffs = _compute_sampling_cutoffs(
            _with_rates(sizes.filter("size > 0"), sources, tilt, max_copies),
            divide_repeats,
            store,
        )
        plan = materialize(sources.join(cutoffs, "source", "left"))
    rated_docs = _with_rates(rows, plan, tilt, max_copies)
    return _with_copies(rated_docs, plan, passthrough.names).select(
        *passthrough.restored, *_OUTPUT_COLUMNS
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, size: Column, **options
) -> DataFrame:
    """Return the resampled corpus, emitting each row of `docs` unchanged `copies` times as planned by `plan_mix`.

    Groups of duplicate rows may be split, so each source meets its target regardless of their size.
    """
    packed, row_col = with_row_struct(docs)
    plan = plan_mix(
        packed, weights, size, divide_repeats=True, keep=[row_col], **options
    )
    return plan.select(F.inline(F.array_repeat(row_col, F.col("copies"))))
