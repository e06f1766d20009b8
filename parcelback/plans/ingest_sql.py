"""DuckDB reference queries for the CSV ingestion jobs."""

from parcelback.plans.inputs_sql import parse_timestamp_sql

_FIELD = '("([^"]|"")*"|[^",]*)'
_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "BOOLEAN": "(?i)true|false",
}

# Maps each export to its field count and the position and type of each non-string field.
_LAYOUTS = {
    "order_lines": (
        16,
        {
            2: "BIGINT",
            5: "BIGINT",
            9: "BIGINT",
            10: "BIGINT",
            11: "DOUBLE",
            13: "DOUBLE",
            14: "BOOLEAN",
            16: "BOOLEAN",
        },
    ),
    "payments": (5, {2: "BIGINT", 5: "DOUBLE"}),
    "listings": (6, {2: "BIGINT"}),
    "user_accounts": (7, {2: "BIGINT", 4: "BOOLEAN", 5: "BOOLEAN"}),
}


def _cast_field_sql(position: int, data_type: str) -> str:
    cast_expr = f"try_cast(f[{position}] AS {data_type})"
    finite_check = f" AND isfinite({cast_expr})" if data_type == "DOUBLE" else ""
    return f"(CASE WHEN regexp_full_match(f[{position}], '{_PATTERNS[data_type]}'){finite_check} THEN {cast_expr} END)"


def _invalid_value_count_sql(types: dict[int, str]) -> str:
    return " + ".join(
        f"(f[{i}] IS NOT NULL AND {_cast_field_sql(i, data_type)} IS NULL)::INT"
        for i, data_type in types.items()
    )


_SPLIT_FIELDS = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD}(,{_FIELD})*') THEN
        [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
         FOR x IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)] END AS f
    FROM export_lines WHERE raw_line != '' AND raw_line NOT LIKE ',%'
)"""

INGEST_ORDERS_CSV = f"""{_SPLIT_FIELDS},
judged AS (
    SELECT line_id, f, CASE WHEN f IS NULL THEN 'bad_quotes' WHEN len(f) > 16 THEN 'too_many_fields'
                            WHEN {parse_timestamp_sql("f[3]")} IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM split WHERE export_name = 'order_lines'
)
SELECT line_id, status, {_cast_field_sql(2, "BIGINT")} AS deliveryorder_id, {parse_timestamp_sql("f[3]")}::DATE AS order_create_date,
       {parse_timestamp_sql("f[4]")}::DATE AS order_accept_date, {_cast_field_sql(5, "BIGINT")} AS item_id, f[6] AS buyer_terminal,
       f[7] AS seller_terminal, f[8] AS delivery_service, {_cast_field_sql(9, "BIGINT")} AS buyer_id,
       {_cast_field_sql(10, "BIGINT")} AS seller_id, {_cast_field_sql(11, "DOUBLE")} AS order_price, f[12] AS city,
       {_cast_field_sql(13, "DOUBLE")} AS platform_id, {_cast_field_sql(14, "BOOLEAN")} AS is_pod, {parse_timestamp_sql("f[15]")} AS cancel_date,
       {_cast_field_sql(16, "BOOLEAN")} AS is_return
FROM (SELECT line_id, status, CASE WHEN status = 'ok' THEN f END AS f FROM judged)
"""

_FILE_LOAD_STATS = " UNION ALL ".join(
    f"""
    SELECT export_name, file_name, count(*) AS n_lines, count(*) FILTER (f IS NULL) AS n_bad_quotes,
           count(*) FILTER (len(f) > {n_fields}) AS n_too_many_fields, count(*) FILTER (len(f) <= {n_fields}) AS n_loaded,
           count(*) FILTER (len(f) < {n_fields}) AS n_padded,
           coalesce(sum({_invalid_value_count_sql(types)}) FILTER (len(f) <= {n_fields}), 0)::BIGINT AS n_bad_values
    FROM split WHERE export_name = '{export}' GROUP BY export_name, file_name"""
    for export, (n_fields, types) in _LAYOUTS.items()
)

LOAD_CSV_EXPORTS = f"""{_SPLIT_FIELDS} {_FILE_LOAD_STATS}
UNION ALL
SELECT DISTINCT export_name, file_name, 0, 0, 0, 0, 0, 0
FROM export_lines ANTI JOIN split USING (export_name, file_name) WHERE export_name IN {tuple(_LAYOUTS)}
"""
