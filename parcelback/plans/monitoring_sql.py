"""DuckDB reference queries for the monitoring jobs."""

from parcelback.operators.features import CATEGORICAL_FEATURES, get_features_up_to_layer
from parcelback.plans.features_sql import FEATURES
from parcelback.plans.inputs_sql import parse_timestamp_sql

_ALL_FEATURES = get_features_up_to_layer(4)
_STRING_FEATURES = [name for name in CATEGORICAL_FEATURES if name != "platform_id"]


def _unpivot_features_sql(string_features: list[str]) -> str:
    """Return SQL that unpivots to one row per feature, with the value in `number` or `category`."""
    structs = (
        (
            f"{{'feature': '{name}', 'number': NULL::DOUBLE, 'category': {name}::VARCHAR}}"
            if name in string_features
            else f"{{'feature': '{name}', 'number': {name}::DOUBLE, 'category': NULL::VARCHAR}}"
        )
        for name in _ALL_FEATURES
    )
    return f"unnest([{', '.join(structs)}], recursive := true)"


FEATURE_DRIFT = f"""{FEATURES},
cells AS (
    SELECT * REPLACE (round(number, 6) AS number) FROM (SELECT split, {_unpivot_features_sql(CATEGORICAL_FEATURES)} FROM features)
),
counts AS (
    SELECT feature, later, number, category, count(*) FILTER (split = later) AS own,
           count(*) FILTER (split = 'train') AS train
    FROM (SELECT *, unnest(['holdout', 'test']) AS later FROM cells)
    WHERE number IS NOT NULL OR category IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, own / nullif(sum(own) OVER whole, 0) - train / nullif(sum(train) OVER whole, 0) AS gap,
           sum(own) OVER rising / nullif(sum(own) OVER whole, 0)
               - sum(train) OVER rising / nullif(sum(train) OVER whole, 0) AS gap_so_far,
           number BETWEEN min(number) FILTER (train > 0) OVER whole
               AND max(number) FILTER (train > 0) OVER whole AS in_range
    FROM counts WINDOW whole AS (PARTITION BY feature, later), rising AS (PARTITION BY feature, later ORDER BY number)
),
asked AS (
    SELECT *, (SELECT count(*) FROM lines WHERE split = later) AS n_lines,
           (SELECT count(*) FROM lines WHERE split = 'train') AS n_train
    FROM (SELECT feature, unnest(['holdout', 'test']) AS later FROM (SELECT unnest({_ALL_FEATURES}) AS feature))
)
SELECT feature, later AS split, n_lines, 1 - coalesce(sum(own), 0) / nullif(n_lines, 0) AS null_share,
       1 - coalesce(sum(train), 0) / nullif(n_train, 0) AS train_null_share,
       coalesce(sum(own) FILTER (train = 0 AND in_range IS NOT TRUE), 0)::BIGINT AS n_unseen,
       CASE WHEN count(number) > 0 THEN max(abs(gap_so_far)) ELSE sum(abs(gap)) / 2 END AS distance
FROM asked LEFT JOIN shares USING (feature, later) GROUP BY feature, later, n_lines, n_train
"""


def _on_or_after_cutoff_sql(time_col: str) -> str:
    return f"coalesce({parse_timestamp_sql(time_col)} >= TIMESTAMP '2025-09-21', false)"


def _mask_future_timestamps_sql(table: str, time_col: str) -> str:
    return f"SELECT * REPLACE (CASE WHEN NOT {_on_or_after_cutoff_sql(time_col)} THEN {time_col} END AS {time_col}) FROM main.{table}"


_PRE_CUTOFF_FEATURE_VALUES = f"""{FEATURES}
    SELECT row(deliveryorder_id, item_id, order_create_date, buyer_id, seller_id, order_price, delivery_service,
               platform_id, city) AS line, {_unpivot_features_sql(_STRING_FEATURES)}
    FROM features WHERE order_create_date < DATE '2025-09-21'"""

LOOKAHEAD_AUDIT = f"""
WITH a AS ({_PRE_CUTOFF_FEATURE_VALUES}),
b AS (
    WITH order_lines AS (SELECT * FROM main.order_lines WHERE NOT {_on_or_after_cutoff_sql("order_create_date")}),
    payments AS (SELECT * FROM main.payments WHERE NOT {_on_or_after_cutoff_sql("created_txtime")}),
    listings AS ({_mask_future_timestamps_sql("listings", "close_date")}),
    user_accounts AS ({_mask_future_timestamps_sql("user_accounts", "firstlistingdate")})
    SELECT DISTINCT * FROM ({_PRE_CUTOFF_FEATURE_VALUES})
)
SELECT feature, count(a.line) AS n_lines,
       count(*) FILTER (a.category IS DISTINCT FROM b.category OR (a.number IS NULL) != (b.number IS NULL)
                        OR abs(a.number - b.number) > 1e-6 * greatest(1, abs(a.number), abs(b.number))) AS n_changed,
       n_changed > 0 AS looks_ahead
FROM (SELECT unnest({_ALL_FEATURES}) AS feature) LEFT JOIN a USING (feature) LEFT JOIN b USING (feature, line) GROUP BY feature
"""
