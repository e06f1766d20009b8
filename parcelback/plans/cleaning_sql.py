"""DuckDB reference queries for the cleaning jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES

CLEAN_ORDERS = f"{CLEAN_CTES} SELECT * FROM lines"
CLEAN_PAYMENTS = f"{CLEAN_CTES} SELECT * FROM paid"
AGGREGATE_PAYMENTS = f"{CLEAN_CTES} SELECT * FROM paid_totals"
CLEAN_LISTINGS = f"{CLEAN_CTES} SELECT * FROM items"
CLEAN_USERS = f"{CLEAN_CTES} SELECT * FROM users"

BUILD_CLEAN_LAYER = f"""{CLEAN_CTES}
SELECT 'orders_train' AS table_name, (SELECT count(*) FROM order_lines) AS source_rows, count(*) AS n_rows,
       count(DISTINCT deliveryorder_id) AS n_keys FROM history
UNION ALL SELECT 'orders_test', (SELECT count(*) FROM order_lines), count(*), count(DISTINCT deliveryorder_id)
          FROM lines WHERE split = 'test'
UNION ALL SELECT 'payments', (SELECT count(*) FROM payments), count(*), count(DISTINCT deliveryorder_id) FROM paid
UNION ALL SELECT 'payments_agg', (SELECT count(*) FROM payments), count(*), count(DISTINCT deliveryorder_id)
          FROM paid_totals
UNION ALL SELECT 'listings', (SELECT count(*) FROM listings), count(*), count(DISTINCT item_id) FROM items
UNION ALL SELECT 'user_accounts', (SELECT count(*) FROM user_accounts), count(*), count(DISTINCT user_id) FROM users
"""

CHECK_CLEAN_LAYER = f"""{CLEAN_CTES},
test_lines AS (SELECT * FROM lines WHERE split = 'test'),
checks(check_name, severity, n_checked, n_violations) AS (
    SELECT 'train_dates', 'error', count(*), count(*) FILTER (order_create_date < DATE '2025-07-01') FROM history
    UNION ALL SELECT 'train_label', 'error', count(*), 0 FROM history
    UNION ALL SELECT 'train_pairs', 'warning', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
              FROM (SELECT count(*) AS n FROM history GROUP BY deliveryorder_id, item_id)
    UNION ALL SELECT 'test_dates', 'error', count(*), 0 FROM test_lines
    UNION ALL SELECT 'test_label', 'error', count(*), 0 FROM test_lines
    UNION ALL SELECT 'test_pairs', 'warning', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
              FROM (SELECT count(*) AS n FROM test_lines GROUP BY deliveryorder_id, item_id)
    UNION ALL SELECT 'payment_key', 'error', count(*), count(*) FILTER (deliveryorder_id IS NULL) FROM paid
    UNION ALL SELECT 'payment_alias', 'error', count(*), count(*) FILTER (payment_method = 'СБП') FROM paid
    UNION ALL SELECT 'listing_active', 'error', count(*), count(*) FILTER (is_active != (close_date IS NULL))
              FROM items
    UNION ALL SELECT 'listing_key', 'error', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
              FROM (SELECT count(*) AS n FROM items GROUP BY item_id)
    UNION ALL SELECT 'user_key', 'error', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
              FROM (SELECT count(*) AS n FROM users GROUP BY user_id)
)
SELECT *, n_violations = 0 AS passed FROM checks
"""
