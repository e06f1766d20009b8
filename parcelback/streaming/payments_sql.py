"""DuckDB reference queries for the final output of the payment streams."""

from parcelback.plans.cleaning_sql import AGGREGATE_PAYMENTS
from parcelback.plans.inputs_sql import CLEAN_CTES

STREAM_PAYMENT_TOTALS = AGGREGATE_PAYMENTS

STREAM_LATE_PAYMENTS = f"""{CLEAN_CTES}
SELECT *, (created_txtime::DATE - order_create_date)::INT AS days_late
FROM (SELECT DISTINCT deliveryorder_id, order_create_date FROM lines) JOIN paid USING (deliveryorder_id)
WHERE days_late > 7
"""
