"""DuckDB reference queries for the final output of the order streams."""

from parcelback.plans.cleaning_sql import CLEAN_ORDERS
from parcelback.plans.encoding_sql import CATEGORY_ENCODING_SNAPSHOT
from parcelback.plans.inputs_sql import CLEAN_CTES
from parcelback.plans.maintenance_sql import MERGED

STREAM_CLEAN_ORDERS = CLEAN_ORDERS
STREAM_CATEGORY_ENCODING = CATEGORY_ENCODING_SNAPSHOT

STREAM_ENTITY_COUNTERS = f"""{CLEAN_CTES}
SELECT entity, entity_id, count(*) AS n_lines, count(is_return) AS n_labelled, count(*) FILTER (is_return) AS n_returns,
       coalesce(sum(order_price), 0) AS price_sum, max(order_create_date) AS last_order_date
FROM entity_lines GROUP BY ALL
"""

STREAM_RETURN_RATE_WINDOWS = f"""{CLEAN_CTES}
SELECT coalesce(delivery_service, '__missing__') AS delivery_service, order_create_date - back::INT AS window_start,
       count(*) AS n_lines, count(*) FILTER (is_return) AS n_returns, n_returns / n_lines AS return_rate
FROM (SELECT *, unnest(range(7)) AS back FROM history) GROUP BY 1, 2
"""

STREAM_ORDER_UPDATES = f"""{MERGED}
SELECT deliveryorder_id, item_id, n_updates, update_id, exported_at, order_create_date, order_price, is_return
FROM winners
"""
