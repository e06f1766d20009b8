"""DuckDB reference queries for the history jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES, history_counters_sql

_DAILY_ENTITY_HISTORY = history_counters_sql("entity_lines", "entity, entity_id")

SNAPSHOT_COUNTERS = """
    count(*) AS past_orders, count(*) FILTER (is_return) AS past_returns,
    coalesce(sum(order_price), 0) AS past_price_sum, max(order_create_date) AS last_order_date,
    count(*) FILTER (order_create_date >= DATE '2025-09-01') AS past_30d_orders,
    count(*) FILTER (order_create_date >= DATE '2025-09-01' AND is_return) AS past_30d_returns,
    count(*) FILTER (order_create_date >= DATE '2025-09-24') AS past_7d_orders,
    count(*) FILTER (order_create_date >= DATE '2025-09-24' AND is_return) AS past_7d_returns
"""

HISTORY_DAILY = f"{CLEAN_CTES} SELECT * FROM ({_DAILY_ENTITY_HISTORY}) WHERE order_create_date < DATE '2025-10-01'"

HISTORY_SNAPSHOT = f"""{CLEAN_CTES}
SELECT entity, entity_id, {SNAPSHOT_COUNTERS} FROM entity_lines WHERE split != 'test' GROUP BY ALL
"""

PAIR_HISTORY = f"""{CLEAN_CTES}
SELECT buyer_id, seller_id, order_create_date, past_orders AS pair_orders, past_returns AS pair_returns
FROM ({history_counters_sql("lines", "buyer_id, seller_id")}) WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL
"""

HISTORY_WITH_LABEL_LAG = f"""{CLEAN_CTES}
SELECT d.entity, d.entity_id, d.order_create_date, count(p.split) AS past_orders,
       count(*) FILTER (p.order_create_date <= d.order_create_date - 8) AS settled_orders,
       count(*) FILTER (p.order_create_date <= d.order_create_date - 8 AND p.is_return) AS settled_returns,
       settled_returns / nullif(settled_orders, 0) AS settled_return_rate
FROM (SELECT DISTINCT entity, entity_id, order_create_date FROM entity_lines) d
LEFT JOIN (SELECT * FROM entity_lines WHERE split != 'test') p
       ON p.entity = d.entity AND p.entity_id = d.entity_id AND p.order_create_date < d.order_create_date
GROUP BY 1, 2, 3
"""

HISTORY_AS_OF_ORDER = f"""{CLEAN_CTES}
SELECT entity, entity_id, order_create_date, past_30d_orders, past_30d_returns, past_7d_orders, past_7d_returns
FROM ({_DAILY_ENTITY_HISTORY}) WHERE order_create_date >= DATE '2025-10-01'
"""

KNOWN_PAYMENTS = """
order_days AS (SELECT DISTINCT deliveryorder_id, order_create_date FROM lines WHERE deliveryorder_id IS NOT NULL),
order_payments AS (
    SELECT *, coalesce(created_txtime::DATE <= order_create_date, false) AS known
    FROM order_days JOIN paid USING (deliveryorder_id)
),
known_methods AS (
    SELECT deliveryorder_id, order_create_date, payment_method AS dominant_payment_method
    FROM order_payments WHERE known AND payment_method IS NOT NULL GROUP BY 1, 2, payment_method
    QUALIFY row_number() OVER (PARTITION BY deliveryorder_id, order_create_date
                               ORDER BY count(*) DESC, payment_method) = 1
),
known_payments AS (
    SELECT * FROM (
        SELECT deliveryorder_id, order_create_date, count(*) FILTER (known) AS n_pay,
               count(*) FILTER (NOT known) AS n_excluded, coalesce(sum(amount) FILTER (known), 0) AS sum_amount
        FROM order_days LEFT JOIN order_payments USING (deliveryorder_id, order_create_date) GROUP BY ALL
    ) LEFT JOIN known_methods USING (deliveryorder_id, order_create_date)
)"""

PAYMENTS_AS_OF_ORDER = f"{CLEAN_CTES}, {KNOWN_PAYMENTS} SELECT * FROM known_payments"
