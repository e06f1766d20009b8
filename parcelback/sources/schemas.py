"""Input table schemas. Dates arrive as strings and are parsed during cleaning."""

from pyspark.sql.types import StructType

_ORDER_FIELDS = """
    deliveryorder_id bigint, order_create_date string, order_accept_date string, item_id bigint,
    buyer_terminal string, seller_terminal string, delivery_service string, buyer_id bigint, seller_id bigint,
    order_price double, city string, platform_id double, is_pod boolean, cancel_date string, is_return boolean
"""
_SCORE_FIELDS = """
    deliveryorder_id bigint, item_id bigint, order_create_date date, model_name string, prob_return double
"""

ROW_INDEX = "row_index"
EXPORT_FIELDS = {
    "order_lines": _ORDER_FIELDS,
    "payments": "deliveryorder_id bigint, created_txtime string, payment_method string, amount double",
    "listings": """
        item_id bigint, category_name string, microcat_name string, starttime string, close_date string
    """,
    "user_accounts": """
        user_id bigint, gender string, iscompany boolean, isblocked boolean,
        registrationtime string, firstlistingdate string
    """,
}
TABLE_SCHEMAS = {
    **{name: f"{fields}, {ROW_INDEX} bigint" for name, fields in EXPORT_FIELDS.items()},
    "export_lines": "line_id bigint, export_name string, file_name string, raw_line string",
    "order_updates": f"update_id bigint, exported_at timestamp_ntz, {_ORDER_FIELDS}",
    "holdout_scores": f"{_SCORE_FIELDS}, is_return boolean",
    "test_scores": _SCORE_FIELDS,
}


def export_schema(name: str) -> StructType:
    """Return an export's schema in file column order, excluding its unnamed index column."""
    return StructType.fromDDL(EXPORT_FIELDS[name])
