"""DuckDB reference queries for the profiling jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES, parse_timestamp_sql
from parcelback.plans.profiling import DATE_COLUMNS
from parcelback.sources.schemas import EXPORT_FIELDS

PROFILE_RAW_EXPORTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, coalesce(100 * n_null / nullif(n_rows, 0), 0) AS null_pct
    FROM {table}"""
    for table, fields in EXPORT_FIELDS.items()
    for column, data_type in map(str.split, fields.split(","))
)

DATE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(text) AS n_null,
           count(t) AS n_readable, count(text) - count(t) AS n_unreadable, min(t) AS earliest, max(t) AS latest
    FROM (SELECT {column} AS text, {parse_timestamp_sql(column)} AS t FROM {table})"""
    for table, columns in DATE_COLUMNS.items()
    for column in columns
)

TEST_SLICE_STATS = f"""{CLEAN_CTES}
SELECT count(*) AS n_rows, count(*) - count(is_return) AS n_null_labels,
       count(DISTINCT [deliveryorder_id]) AS n_orders, count(DISTINCT [item_id]) AS n_items
FROM typed_orders WHERE order_create_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-10'
"""

DUPLICATE_PAIR_STATS = """
WITH pairs AS (
    SELECT count(*) AS n, count(DISTINCT o) = 1 AS is_copy
    FROM (SELECT * EXCLUDE (row_index, is_pod) FROM order_lines) o
    GROUP BY deliveryorder_id, item_id HAVING count(*) > 1
)
SELECT count(*) AS n_pairs, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) FILTER (is_copy) AS n_copy_pairs,
       min(n) AS min_rows, max(n) AS max_rows, avg(n) AS mean_rows, stddev_samp(n) AS stddev_rows,
       list(n ORDER BY n)[floor(0.25 * (count(*) - 1) + 1.5)::BIGINT] AS p25_rows,
       list(n ORDER BY n)[floor(0.50 * (count(*) - 1) + 1.5)::BIGINT] AS p50_rows,
       list(n ORDER BY n)[floor(0.75 * (count(*) - 1) + 1.5)::BIGINT] AS p75_rows
FROM pairs
"""

DUPLICATE_EXAMPLES = """
WITH pairs AS (
    SELECT deliveryorder_id, item_id, count(*) AS n_rows FROM order_lines
    WHERE deliveryorder_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
targets AS (SELECT unnest([2, 3, 5, 10])::BIGINT AS target_n UNION SELECT max(n_rows) FROM pairs),
chosen AS (
    SELECT * FROM targets JOIN pairs ON n_rows >= target_n
    WHERE n_rows = target_n OR target_n NOT IN (SELECT n_rows FROM pairs)
    QUALIFY row_number() OVER (PARTITION BY target_n ORDER BY n_rows, deliveryorder_id, item_id) <= 2
)
SELECT target_n, n_rows, o.* FROM order_lines o JOIN chosen USING (deliveryorder_id, item_id)
"""

_SIZE_STATS = """count(*) AS n_orders, count(*) FILTER (n > 1) AS n_multi, avg(n) AS mean_size,
                 median(n)::DOUBLE AS median_size, max(n) AS max_size"""

ORDER_SIZE_STATS = f"""
SELECT 'items_per_order' AS measure, {_SIZE_STATS}
FROM (SELECT count(DISTINCT [item_id]) AS n FROM order_lines GROUP BY deliveryorder_id)
UNION ALL
SELECT 'payments_per_order', {_SIZE_STATS} FROM (SELECT count(*) AS n FROM payments GROUP BY deliveryorder_id)
"""

TOP_CATEGORY_VALUES = """
WITH cells(column_name, category, kept) AS (
    SELECT 'delivery_service', delivery_service, 15 FROM order_lines
    UNION ALL SELECT 'platform_id', platform_id::VARCHAR, 15 FROM order_lines
    UNION ALL SELECT 'is_pod', is_pod::VARCHAR, 15 FROM order_lines
    UNION ALL SELECT 'is_return', is_return::VARCHAR, NULL FROM order_lines
    UNION ALL SELECT 'category_name', category_name, 20 FROM listings
    UNION ALL SELECT 'payment_method', payment_method, NULL FROM payments
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST)::INT AS value_rank,
       category, count(*) AS n
FROM cells GROUP BY column_name, category, kept QUALIFY kept IS NULL OR value_rank <= kept
"""

PAYMENT_METHOD_STATS = f"""{CLEAN_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, payment_method NULLS LAST)::INT AS method_rank, payment_method,
       count(*) AS n, coalesce(sum(amount), 0) AS sum_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM paid GROUP BY payment_method
"""

CLEAN_COLUMN_RANGES = CLEAN_CTES + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_null, min(x) AS min_value,
           max(x) AS max_value, avg(x) AS mean_value
    FROM (SELECT {column}::DOUBLE AS x FROM {table})"""
    for table, columns in {
        "paid_totals": ("n_pay", "sum_amount"),
        "items": ("is_active", "lifetime_days"),
        "users": ("is_seller", "tenure_days"),
    }.items()
    for column in columns
)
