"""Model error analysis: confusion counts by city, category and seller tenure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import ITEM, LINE_IDS, MODEL
from parcelback.functions.reshape import named, unpivot_expressions
from parcelback.operators.encoding import MISSING
from parcelback.operators.joins import NO_HOT_KEYS, HotKeys, join_with_auto_broadcast
from parcelback.operators.metrics import (
    CONFUSION_COLUMNS,
    best_thresholds,
    confusion_counts,
    with_rates,
)

_SEGMENTS = {
    "city": "city",
    "category": "category_name",
    "seller_tenure_years": "string(floor(tenure_days / 365))",
}


def errors_by_segment(
    scores: DataFrame,
    lines: DataFrame,
    listings: DataFrame,
    users: DataFrame,
    hot_keys: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Compute each model's confusion counts at its best threshold, per dimension and segment.

    Lines are deduplicated on `LINE_IDS`, taking the minimum city and seller, so no score is counted twice.
    """
    scores_with_threshold = join_with_auto_broadcast(
        scores, best_thresholds(scores), [MODEL], "inner"
    )
    line_attributes = lines.groupBy(*LINE_IDS).agg(
        *named(city="min(city)", seller_id="min(seller_id)")
    )
    enriched = confusion_counts(scores_with_threshold, [*LINE_IDS, MODEL]).join(
        line_attributes, LINE_IDS, "left"
    )
    enriched = hot_keys.join(enriched, listings.select(ITEM, "category_name"), [ITEM])
    enriched = hot_keys.join(
        enriched, users.selectExpr("user_id AS seller_id", "tenure_days"), ["seller_id"]
    )
    counts = (
        enriched.select(
            MODEL,
            unpivot_expressions(_SEGMENTS, "dimension", "segment"),
            *CONFUSION_COLUMNS
        )
        .fillna({"segment": MISSING})
        .groupBy(MODEL, "dimension", "segment")
        .agg(*(F.sum(column).alias(column) for column in CONFUSION_COLUMNS))
    )
    return with_rates(counts, "precision", "recall")
