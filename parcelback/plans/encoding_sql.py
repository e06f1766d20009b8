"""DuckDB reference queries for the encoding and price jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES, history_counters_sql


def smoothed_rate_sql(returns: str, orders: str, strength: int = 100) -> str:
    return f"({returns} + {strength} * 0.0456::DOUBLE) / ({orders} + {strength})"


CATEGORY_ENCODING_DAILY = f"""{CLEAN_CTES}
SELECT dimension, category, order_create_date, {smoothed_rate_sql("past_returns", "past_orders")} AS te, past_orders AS te_count
FROM ({history_counters_sql("category_lines", "dimension, category")}) WHERE order_create_date < DATE '2025-10-01'
"""

CATEGORY_ENCODING_SNAPSHOT = f"""{CLEAN_CTES}
SELECT dimension, category, {smoothed_rate_sql("count(*) FILTER (is_return)", "count(*)")} AS te, count(*) AS te_count
FROM category_lines WHERE split != 'test' GROUP BY ALL
"""

SELLER_ENCODING = f"""{CLEAN_CTES}
SELECT seller_id, order_create_date AS as_of_date, false AS is_snapshot,
       {smoothed_rate_sql("past_returns", "past_orders")} AS seller_te, past_orders AS seller_te_count
FROM ({history_counters_sql("history", "seller_id")}) WHERE seller_id IS NOT NULL
UNION ALL
SELECT seller_id, DATE '2025-10-01', true, {smoothed_rate_sql("count(*) FILTER (is_return)", "count(*)")}, count(*)
FROM history WHERE seller_id IS NOT NULL GROUP BY seller_id
"""

BUYER_ENCODING = f"""{CLEAN_CTES}
SELECT deliveryorder_id, item_id, order_create_date, split, buyer_id,
       {smoothed_rate_sql("coalesce(past_returns, 0)", "coalesce(past_orders, 0)", 20)} AS buyer_te,
       coalesce(past_orders, 0) AS buyer_te_count
FROM lines LEFT JOIN ({history_counters_sql("lines", "buyer_id")}) USING (buyer_id, order_create_date)
"""

PRICE_STATS = """
SELECT microcat_name, median(order_price) AS microcat_median_price, avg(order_price) AS microcat_mean_price,
       count(*) AS microcat_price_count
FROM listed WHERE split != 'test' AND order_price IS NOT NULL AND microcat_name IS NOT NULL GROUP BY ALL
"""

MICROCAT_PRICE_STATS = CLEAN_CTES + PRICE_STATS

PRIOR_MEDIANS = """
SELECT d.*, count(p.order_price) AS n_prices, median(p.order_price) AS median_price
FROM (SELECT DISTINCT microcat_name, order_create_date FROM listed WHERE microcat_name IS NOT NULL) d
LEFT JOIN (SELECT * FROM listed WHERE split != 'test') p
       ON p.microcat_name = d.microcat_name AND p.order_create_date < d.order_create_date
GROUP BY ALL
"""

PRICE_MEDIAN_AS_OF = CLEAN_CTES + PRIOR_MEDIANS
