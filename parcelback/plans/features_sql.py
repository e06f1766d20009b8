"""DuckDB reference queries for the feature jobs."""

from parcelback.operators.features import (
    ADVANCED_FEATURES,
    BASE_FEATURES,
    CATEGORICAL_FEATURES,
    ENCODED_FEATURES,
    HISTORY_FEATURES,
    get_features_up_to_layer,
)
from parcelback.plans.encoding_sql import PRIOR_MEDIANS, PRICE_STATS, smoothed_rate_sql
from parcelback.plans.history_sql import KNOWN_PAYMENTS
from parcelback.plans.inputs_sql import (
    CLEAN_CTES,
    history_counters_sql,
    days_between_sql,
)

_IDS = "deliveryorder_id, item_id, order_create_date, split"
_HISTORY_JOIN_KEYS = {
    "buyer": "buyer_id",
    "seller": "seller_id",
    "item": "item_id",
    "microcat": "microcat_name",
    "town": "city",
}


def _history_features_sql(entity: str) -> str:
    return f"""
        coalesce({entity}.past_orders, 0) AS {entity}_past_orders, coalesce({entity}.past_returns, 0) AS {entity}_past_returns,
        {entity}.past_returns / nullif({entity}.past_orders, 0) AS {entity}_past_return_rate,
        {entity}.past_price_sum / nullif({entity}.past_orders, 0) AS {entity}_past_avg_price,
        (order_create_date - {entity}.last_order_date)::INT AS {entity}_days_since_last_order,
        coalesce({entity}.past_30d_orders, 0) AS {entity}_past_30d_orders,
        {entity}.past_30d_returns / nullif({entity}.past_30d_orders, 0) AS {entity}_past_30d_return_rate,
        coalesce({entity}.past_7d_orders, 0) AS {entity}_past_7d_orders,
        {entity}.past_7d_returns / nullif({entity}.past_7d_orders, 0) AS {entity}_past_7d_return_rate"""


def _target_encoding_sql(alias: str, prefix: str) -> str:
    order_count = f"coalesce({alias}.past_orders, 0)"
    return f"{smoothed_rate_sql(f'coalesce({alias}.past_returns, 0)', order_count)} AS {prefix}_te, {order_count} AS {prefix}_te_count"


def _feature_ctes(
    *, payments: str, medians: str, window_end: str, tenure_end: str, is_seller: str
) -> str:
    """Build the `base` and `features` CTEs from the SQL fragments that differ between the default and strict tables."""
    history_joins = " ".join(
        f"LEFT JOIN ({history_counters_sql('listed', key, window_end)}) {alias} USING ({key}, order_create_date)"
        for alias, key in _HISTORY_JOIN_KEYS.items()
    )
    return f"""{CLEAN_CTES}, {KNOWN_PAYMENTS},
    base AS (
        SELECT {_IDS}, buyer_id, seller_id, isodow(order_create_date)::INT AS order_dow,
               day(order_create_date)::INT AS order_dom, (order_dow >= 6)::TINYINT AS is_weekend, order_price,
               CASE WHEN order_price > -1 THEN ln(order_price + 1) END AS log_order_price,
               delivery_service, platform_id, city, category_name, microcat_name,
               (order_create_date - starttime::DATE)::INT AS item_lifetime_at_order,
               coalesce(close_date::DATE > order_create_date, true)::TINYINT AS is_active_at_order,
               b.gender AS buyer_gender, b.iscompany::TINYINT AS buyer_iscompany,
               b.isblocked::TINYINT AS buyer_isblocked,
               {days_between_sql("b.registrationtime", tenure_end)} AS buyer_tenure_days,
               ({is_seller})::TINYINT AS buyer_is_seller,
               s.iscompany::TINYINT AS seller_iscompany, s.isblocked::TINYINT AS seller_isblocked,
               {days_between_sql("s.registrationtime", tenure_end)} AS seller_tenure_days,
               n_pay, sum_amount AS pay_sum_amount, dominant_payment_method,
               sum_amount / nullif(order_price, 0) AS pay_to_price_ratio, is_return::TINYINT AS is_return
        FROM lines LEFT JOIN items USING (item_id) LEFT JOIN {payments}
        LEFT JOIN users b ON b.user_id = buyer_id LEFT JOIN users s ON s.user_id = seller_id
    ),
    features AS (
        SELECT base.*, {_history_features_sql("buyer")}, {_history_features_sql("seller")}, {_history_features_sql("item")},
               {_target_encoding_sql("microcat", "microcat")}, {_target_encoding_sql("town", "city")}, {_target_encoding_sql("seller", "seller")},
               buyer_past_30d_return_rate - buyer_past_return_rate AS buyer_dynamics_30d_diff,
               buyer_past_7d_return_rate - buyer_past_return_rate AS buyer_dynamics_7d_diff,
               seller_past_30d_return_rate - seller_past_return_rate AS seller_dynamics_30d_diff,
               seller_past_7d_return_rate - seller_past_return_rate AS seller_dynamics_7d_diff,
               microcat_median_price,
               CASE WHEN microcat_median_price > 0 THEN order_price / microcat_median_price END
                   AS price_to_microcat_median,
               CASE WHEN microcat_median_price > 0 THEN log_order_price - ln(microcat_median_price + 1) END
                   AS log_price_to_microcat_median,
               (item_past_orders = 0)::TINYINT AS is_first_sale
        FROM base {history_joins} LEFT JOIN {medians}
    )"""


FEATURES = _feature_ctes(
    payments="paid_totals USING (deliveryorder_id)",
    medians=f"({PRICE_STATS}) USING (microcat_name)",
    window_end="least(d.order_create_date, DATE '2025-10-01')",
    tenure_end="TIMESTAMP '2025-10-10'",
    is_seller="b.is_seller",
)
_STRICT_FEATURES = _feature_ctes(
    payments="known_payments USING (deliveryorder_id, order_create_date)",
    medians=f"""(SELECT *, median_price AS microcat_median_price FROM ({PRIOR_MEDIANS}))
                USING (microcat_name, order_create_date)""",
    window_end="d.order_create_date",
    tenure_end="order_create_date::TIMESTAMP",
    is_seller="b.is_seller AND b.firstlistingdate < order_create_date",
)
_WHOLE_TABLE = (
    f"SELECT {_IDS}, {', '.join(get_features_up_to_layer(4))}, is_return FROM features"
)

FEATURES_BASE = (
    f"{FEATURES} SELECT {_IDS}, {', '.join(BASE_FEATURES)}, is_return FROM base"
)
FEATURES_HISTORY = (
    f"{FEATURES} SELECT {_IDS}, {', '.join(HISTORY_FEATURES)} FROM features"
)
FEATURES_ENCODED = f"{FEATURES} SELECT {_IDS}, microcat_name, city, {', '.join(ENCODED_FEATURES)} FROM features"
FEATURES_ADVANCED = (
    f"{FEATURES} SELECT {_IDS}, {', '.join(ADVANCED_FEATURES)} FROM features"
)
BUILD_FEATURE_TABLE = f"{FEATURES} {_WHOLE_TABLE}"
BUILD_STRICT_FEATURE_TABLE = f"{_STRICT_FEATURES} {_WHOLE_TABLE}"

_VALUES = " UNION ".join(
    f"SELECT '{column}' AS column_name, {column}::VARCHAR AS category FROM base"
    for column in CATEGORICAL_FEATURES
)
_DICTIONARY = f"""{FEATURES},
dictionary AS (
    SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
    FROM ({_VALUES}) WHERE category IS NOT NULL
)"""
_CODES = ", ".join(
    f"coalesce((SELECT code FROM dictionary WHERE column_name = '{c}' AND category = base.{c}::VARCHAR), -1) AS {c}"
    for c in CATEGORICAL_FEATURES
)

CATEGORY_DICTIONARY = f"{_DICTIONARY} SELECT * FROM dictionary"

ENCODE_MODEL_INPUT = f"""{_DICTIONARY}
SELECT * EXCLUDE (buyer_id, seller_id) REPLACE (
           {_CODES}, order_price::FLOAT AS order_price, log_order_price::FLOAT AS log_order_price, n_pay::INT AS n_pay,
           pay_sum_amount::FLOAT AS pay_sum_amount, pay_to_price_ratio::FLOAT AS pay_to_price_ratio),
       CASE WHEN split = 'train' AND is_return = 0 THEN 1::DOUBLE
            WHEN split = 'train' AND is_return = 1
                THEN (SELECT sum(1 - is_return) / sum(is_return) FROM base WHERE split = 'train')
       END AS row_weight
FROM base
"""
