"""DuckDB SQL for the clean tables: common table expressions shared by the other `*_sql` modules."""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a date or datetime string as a timestamp, yielding null if it is malformed."""
    pattern = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END)"


def days_between_sql(start: str, end: str) -> str:
    return f"trunc((epoch_us({end}) - epoch_us({start})) / 86400e6)::INT"


def assign_split_sql(date_col: str) -> str:
    return f"""CASE WHEN {date_col} < DATE '2025-09-21' THEN 'train'
                    WHEN {date_col} < DATE '2025-10-01' THEN 'holdout' ELSE 'test' END"""


ORDER_FIELDS = f"""
    deliveryorder_id, {parse_timestamp_sql("order_create_date")}::DATE AS order_create_date,
    {parse_timestamp_sql("order_accept_date")}::DATE AS order_accept_date, item_id, buyer_terminal, seller_terminal,
    delivery_service, buyer_id, seller_id, order_price, city, platform_id,
    {parse_timestamp_sql("cancel_date")} AS cancel_date, is_return
"""

CLEAN_CTES = f"""
WITH typed_orders AS (SELECT {ORDER_FIELDS} FROM order_lines),
lines AS (
    SELECT * REPLACE (CASE WHEN order_create_date < DATE '2025-10-01' THEN is_return END AS is_return),
           {assign_split_sql("order_create_date")} AS split
    FROM (SELECT DISTINCT * FROM typed_orders WHERE order_create_date <= DATE '2025-10-10')
),
history AS (SELECT * FROM lines WHERE split != 'test'),
paid AS (
    SELECT deliveryorder_id, {parse_timestamp_sql("created_txtime")} AS created_txtime,
           CASE WHEN payment_method = 'СБП' THEN 'SBP' ELSE payment_method END AS payment_method, amount
    FROM payments WHERE deliveryorder_id IS NOT NULL
),
dominant AS (
    SELECT deliveryorder_id, payment_method AS dominant_payment_method
    FROM paid WHERE payment_method IS NOT NULL GROUP BY deliveryorder_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY deliveryorder_id ORDER BY count(*) DESC, payment_method) = 1
),
paid_totals AS (
    SELECT * FROM (
        SELECT deliveryorder_id, count(*) AS n_pay, coalesce(sum(amount), 0) AS sum_amount,
               min(created_txtime) AS min_txtime, max(created_txtime) AS max_txtime
        FROM paid GROUP BY deliveryorder_id
    ) LEFT JOIN dominant USING (deliveryorder_id)
),
items AS (
    SELECT *, close_date IS NULL AS is_active, {days_between_sql("starttime", "close_date")} AS lifetime_days
    FROM (SELECT item_id, category_name, microcat_name, {parse_timestamp_sql("starttime")} AS starttime,
                 {parse_timestamp_sql("close_date")} AS close_date FROM listings)
),
users AS (
    SELECT *, firstlistingdate IS NOT NULL AS is_seller,
           {days_between_sql("registrationtime", "TIMESTAMP '2025-10-10'")} AS tenure_days
    FROM (SELECT user_id, gender, iscompany, isblocked, {parse_timestamp_sql("registrationtime")} AS registrationtime,
                 {parse_timestamp_sql("firstlistingdate")} AS firstlistingdate FROM user_accounts)
),
listed AS (SELECT lines.*, category_name, microcat_name FROM lines LEFT JOIN items USING (item_id)),
entity_lines AS (
    SELECT 'buyer' AS entity, buyer_id AS entity_id, * FROM lines WHERE buyer_id IS NOT NULL
    UNION ALL SELECT 'seller', seller_id, * FROM lines WHERE seller_id IS NOT NULL
    UNION ALL SELECT 'item', item_id, * FROM lines WHERE item_id IS NOT NULL
),
category_lines AS (
    SELECT 'microcat' AS dimension, microcat_name AS category, * FROM listed WHERE microcat_name IS NOT NULL
    UNION ALL SELECT 'city', city, * FROM listed WHERE city IS NOT NULL
)"""


def history_counters_sql(
    table: str, keys: str, window_end: str = "d.order_create_date"
) -> str:
    """Return SQL that aggregates earlier labelled lines for each key and day of `table`, using a plain range join."""
    window_aggs = ", ".join(
        f"""count(*) FILTER (p.order_create_date >= {window_end} - {days}) AS past_{days}d_orders,
            count(*) FILTER (p.order_create_date >= {window_end} - {days} AND p.is_return) AS past_{days}d_returns"""
        for days in (30, 7)
    )
    join_condition = " AND ".join(f"p.{key} = d.{key}" for key in keys.split(", "))
    return f"""
        SELECT d.*, count(p.split) AS past_orders, count(*) FILTER (p.is_return) AS past_returns,
               coalesce(sum(p.order_price), 0) AS past_price_sum, max(p.order_create_date) AS last_order_date,
               {window_aggs}
        FROM (SELECT DISTINCT {keys}, order_create_date FROM {table}) d
        LEFT JOIN (SELECT * FROM {table} WHERE split != 'test') p
               ON {join_condition} AND p.order_create_date < d.order_create_date
        GROUP BY ALL"""
