"""DuckDB reference queries for the audit jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES

PAYMENT_LEAK_AUDIT = f"""{CLEAN_CTES},
matches AS (
    SELECT deliveryorder_id, is_return, created_txtime::DATE - order_create_date AS wait
    FROM paid JOIN history USING (deliveryorder_id)
),
cells(section, bucket) AS (
    SELECT 'sign', CASE WHEN amount < 0 THEN 'neg' WHEN amount = 0 THEN 'zero' ELSE 'pos' END FROM paid
    UNION ALL
    SELECT 'timing', CASE WHEN wait < 0 THEN 'before' WHEN wait = 0 THEN 'same_day' ELSE 'after' END FROM matches
    UNION ALL
    SELECT CASE WHEN bool_or(is_return) THEN 'late_returned' WHEN count(is_return) > 0 THEN 'late_kept'
                ELSE 'late_unlabelled' END,
           CASE WHEN max(wait) > 7 THEN 'late' WHEN count(wait) = 0 THEN 'unknown' ELSE 'on_time' END
    FROM matches GROUP BY deliveryorder_id
)
SELECT section, bucket, count(*) AS n FROM cells GROUP BY ALL
"""

LEAKING_FIELD_AUDIT = CLEAN_CTES + " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field_name, {field} IS NOT NULL AS is_filled, count(*) AS n_lines,
           count(*) FILTER (is_return) AS n_returns, n_returns / n_lines AS return_rate,
           return_rate / (SELECT nullif(avg(is_return::INT), 0) FROM history) AS lift
    FROM history WHERE is_return IS NOT NULL GROUP BY is_filled"""
    for field in (
        "order_accept_date",
        "cancel_date",
        "buyer_terminal",
        "seller_terminal",
    )
)

SPLIT_LABEL_AUDIT = f"""{CLEAN_CTES}
SELECT split, count(*) AS n_lines, min(order_create_date) AS first_date, max(order_create_date) AS last_date,
       count(*) FILTER (is_return) AS n_true, count(*) FILTER (NOT is_return) AS n_false,
       count(*) - count(is_return) AS n_null, n_true / nullif(n_true + n_false, 0) AS return_rate
FROM lines GROUP BY split
"""

JOIN_COVERAGE = CLEAN_CTES + " UNION ALL ".join(
    f"""
    SELECT split, '{lookup}' AS lookup, count(*) AS n_lines, count(*) - count({key}) AS n_null_key,
           count(found) AS n_matched, count({key}) - count(found) AS n_unmatched, n_matched / n_lines AS matched_share
    FROM lines LEFT JOIN (SELECT DISTINCT {lookup_key} AS found FROM {table}) ON {key} = found GROUP BY split"""
    for lookup, key, table, lookup_key in (
        ("listing", "item_id", "listings", "item_id"),
        ("buyer", "buyer_id", "user_accounts", "user_id"),
        ("seller", "seller_id", "user_accounts", "user_id"),
        ("payment", "deliveryorder_id", "payments", "deliveryorder_id"),
    )
)

COLD_START_COVERAGE = CLEAN_CTES + " UNION ALL ".join(
    f"""
    SELECT split, '{entity}' AS entity, count(*) AS n_lines, count(*) - count({key}) AS n_null_key,
           count(*) FILTER (first_day < order_create_date) AS n_seen, count({key}) - n_seen AS n_unseen,
           n_seen / n_lines AS seen_share
    FROM listed
    LEFT JOIN (SELECT {key}, min(order_create_date) AS first_day FROM listed WHERE split != 'test' GROUP BY ALL)
        USING ({key})
    GROUP BY split"""
    for entity, key in (
        ("buyer", "buyer_id"),
        ("seller", "seller_id"),
        ("item", "item_id"),
        ("city", "city"),
        ("microcat", "microcat_name"),
    )
)
