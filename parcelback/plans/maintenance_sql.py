"""DuckDB reference queries for the maintenance jobs. Each computes its result with a full rebuild."""

from parcelback.plans.history_sql import SNAPSHOT_COUNTERS
from parcelback.plans.inputs_sql import (
    CLEAN_CTES,
    ORDER_FIELDS,
    history_counters_sql,
    assign_split_sql,
)

MERGED = f"""{CLEAN_CTES},
usable AS (
    SELECT * FROM (SELECT DISTINCT update_id, exported_at, {ORDER_FIELDS} FROM order_updates)
    WHERE deliveryorder_id IS NOT NULL AND item_id IS NOT NULL AND order_create_date <= DATE '2025-10-10'
),
winners AS (
    SELECT * REPLACE (CASE WHEN order_create_date < DATE '2025-10-01' THEN is_return END AS is_return),
           {assign_split_sql("order_create_date")} AS split, count(*) OVER (PARTITION BY deliveryorder_id, item_id) AS n_updates
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY deliveryorder_id, item_id ORDER BY exported_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS change FROM lines ANTI JOIN winners USING (deliveryorder_id, item_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, exported_at, n_updates),
           CASE WHEN EXISTS (SELECT 1 FROM lines l
                             WHERE l.deliveryorder_id = w.deliveryorder_id AND l.item_id = w.item_id)
                THEN 'updated' ELSE 'inserted' END
    FROM winners w
)"""

MERGE_ORDER_UPDATES = f"{MERGED} SELECT * FROM merged"

MERGE_HISTORY_SNAPSHOT = f"""{CLEAN_CTES}
SELECT entity, entity_id, {SNAPSHOT_COUNTERS}, count(*) FILTER (split = 'holdout') AS new_orders,
       bool_and(split = 'holdout') AS is_new
FROM entity_lines WHERE split != 'test' GROUP BY ALL
"""

_COMPARED_COLUMNS = [
    "past_orders",
    "past_returns",
    "last_order_date",
    "past_30d_orders",
    "past_30d_returns",
    "past_7d_orders",
    "past_7d_returns",
]

_REBUILT = f"""{MERGED},
merged_entities AS (
    SELECT * FROM (SELECT unnest(['buyer', 'seller', 'item']) AS entity,
                          unnest([buyer_id, seller_id, item_id]) AS entity_id, * FROM merged)
    WHERE entity_id IS NOT NULL AND split != 'test'
),
old_entities AS (SELECT * FROM entity_lines WHERE split != 'test'),
new_days AS ({history_counters_sql("merged_entities", "entity, entity_id")}),
old_days AS ({history_counters_sql("old_entities", "entity, entity_id")})"""

REBUILT_HISTORY = f"{_REBUILT} SELECT * FROM new_days"

BACKFILL_HISTORY = f"""{_REBUILT}
SELECT entity, entity_id, order_create_date,
       CASE WHEN o.past_orders IS NULL THEN 'inserted' WHEN n.past_orders IS NULL THEN 'deleted'
            ELSE 'updated' END AS change, {", ".join(f"n.{column}" for column in _COMPARED_COLUMNS)}
FROM old_days o FULL JOIN new_days n USING (entity, entity_id, order_create_date)
WHERE {" OR ".join(f"o.{column} IS DISTINCT FROM n.{column}" for column in _COMPARED_COLUMNS)}
"""
