"""Quality rules in built-in functions only: two fixed rules, then robust outlier rejection among like documents.

What is normal differs by language and source, so there are no fixed limits for symbols, capitals or word length.
Each document's statistics become a point, and it is rejected if it lies too far, in Mahalanobis distance, from the
minimum-covariance-determinant estimate of its language and source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    null_safe_key,
    eval_once,
    null_to_empty,
    with_row_struct,
    words,
)
from parcelback.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.sources.workspace import Store, materialize, scratch_tables

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
]

# The coordinates of a document, each with the spread below which differences mean nothing. Roots even out the
# variance of shares, and the added characters and lines keep one number or address from dominating a short text.
_OUTLIER_FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.07,
    "ln(n_distinct_words + 2) / ln(n_words + 2)": 0.025,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt(n_capitals / (word_chars + 200))": 0.06,
    "sqrt(n_non_letters / (word_chars + 200))": 0.06,
    "n_dup_lines / (n_lines + 2)": 0.08,
    "n_repeat_words / (n_words + 1)": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """When a document is rejected.

    It fails outright with fewer than `min_words` words, or with over `max_repeat_percent` of them in windows of
    `window` words that it repeats. Otherwise it is compared with the most typical share `support` of its peers, and
    rejected if a normal point would lie as far out with a chance under `false_alarm_rate`. Its peers are those of its
    language and source; if they are fewer than `min_peers`, those of its language; failing that, all documents.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    support: float = 0.6
    false_alarm_rate: float = 1e-6
    min_peers: int = 30

    def __post_init__(self) -> None:
        if (
            not 0.5 <= self.support < 1
            or not 0 < self.false_alarm_rate < 1
            or self.window < 1
        ):
            raise ValueError(
                "support must be from 0.5 to under 1, false_alarm_rate a chance, and window positive"
            )


def _count_words_in_repeated_windows(tokens: Column, window: int) -> Column:
    """How many words lie in a window that occurs twice or more. Windows are compared by their 64-bit hashes."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (F.get(ordered, at - 1)["hash"] == entry["hash"]) | (
                F.get(ordered, at + 1)["hash"] == entry["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(window)),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, count: total + count)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                hashes,
                lambda value, at: F.struct(value.alias("hash"), at.alias("start")),
            )
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            eval_once(eval_once(ordered, repeated_starts), covered)
        )

    starts = F.sequence(F.lit(1), F.size(tokens) - window + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(tokens, start, window))
    )
    return F.when(F.size(tokens) > window, eval_once(hashes, count)).otherwise(0)


def text_statistics(text: Column, window: int = 8) -> Column:
    """A struct of the counts `STATISTICS` for a text that is not null. Only lines with a word count as lines."""

    def counts(tokens: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(tokens, window),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
        }
        return F.struct(*(values[name].cast("long").alias(name) for name in STATISTICS))

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        words(text),
        lambda tokens: eval_once(worded_lines, lambda lines: counts(tokens, lines)),
    )


def _fit_peer_group_estimates(
    points: DataFrame, rules: QualityRules, store: Store
) -> DataFrame:
    """Per `stratum`, the estimate of the narrowest of its `circles` of peers that is large enough."""
    strata = store(points.groupBy("stratum", "circles").count())
    circles = strata.select(
        "stratum", "count", F.posexplode("circles").alias("width", "group")
    )
    large = store(
        circles.groupBy("group")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= rules.min_peers)
    )
    eligible = join_with_auto_broadcast(circles, large, ["group"], "left_semi")
    chosen = store(
        eligible.groupBy("stratum").agg(F.min_by("group", "width").alias("group"))
    )
    members = points.select(F.explode("circles").alias("group"), "point")
    members = join_with_auto_broadcast(
        members, store(chosen.select("group").distinct()), ["group"], "left_semi"
    )
    estimates = fit_mcd(members, list(_OUTLIER_FEATURES.values()), store, rules.support)
    return join_with_auto_broadcast(chosen, estimates, ["group"], "inner").select(
        "stratum", "centre", "precision"
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
    strata: Sequence[str] = ("lang", "source"),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `STATISTICS`, `base_failed` for the fixed rules, the Mahalanobis `distance` and `kept` to each row.

    A null text is empty and fails. A null language or source is a value like any other. Documents that fail the
    fixed rules take no part in the estimates and have no distance. Neither has any document of a corpus with too few
    to compare, where the fixed rules alone decide. Repeated rows each count, and equal points get equal verdicts.

    The texts are measured once, into a scratch table with the columns `keep`, and are never shuffled.
    """
    carried = PassthroughColumns(
        docs, keep, [*STATISTICS, "base_failed", "distance", "kept"]
    )
    circles = F.array(
        *(null_safe_key(*strata[:width]) for width in range(len(strata), 0, -1)),
        F.lit("all"),
    )
    statistics = F.inline(F.array(text_statistics(null_to_empty(text), rules.window)))
    measured = materialize(
        docs.select(*carried.renamed, circles.alias("circles"), statistics)
    ).selectExpr(
        "*",
        "circles[0] AS stratum",
        f"array({', '.join(_OUTLIER_FEATURES)}) AS point",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
    )
    with scratch_tables(docs.sparkSession) as store:
        points = store(
            measured.filter("NOT base_failed").select("stratum", "circles", "point")
        )
        estimates = materialize(_fit_peer_group_estimates(points, rules, store))
    limit = (
        chi_square_quantile(1 - rules.false_alarm_rate, len(_OUTLIER_FEATURES)) ** 0.5
    )
    return (
        join_with_auto_broadcast(measured, estimates, ["stratum"])
        .withColumn(
            "distance",
            F.when(
                ~F.col("base_failed"),
                F.sqrt(squared_mahalanobis_distance(len(_OUTLIER_FEATURES))),
            ),
        )
        .withColumn(
            "kept", F.expr(f"NOT base_failed AND coalesce(distance <= {limit}D, true)")
        )
        .select(*carried.restored, *STATISTICS, "base_failed", "distance", "kept")
    )


def filter_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), **options
) -> DataFrame:
    """The rows of `docs`, unchanged, that `assess_quality` keeps with these options."""
    packed, whole = with_row_struct(docs)
    return (
        assess_quality(packed, rules, keep=[whole], **options)
        .filter("kept")
        .select(f"{whole}.*")
    )
