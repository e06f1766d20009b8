"""Expressions for validating, splitting and casting CSV lines, formatting categories and hashing rows.

Spark's CSV reader silently repairs malformed input: it cannot distinguish missing fields from invalid quoting, and it
accepts padded numbers and `NaN`. These expressions distinguish the error types so that each can be counted.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

# One RFC 4180 field. The possessive quantifiers keep matching linear on very long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Accepted input format for each column type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?",
    "boolean": r"(?i:true|false)",
}


def has_valid_quotes(line: str) -> Column:
    """Check that every quote opens a field, closes it, or is escaped by doubling inside it."""
    return F.expr(
        rf"""NOT contains({line}, '"') OR {line} rlike r'\A{_FIELD}(?:,{_FIELD})*+\z'"""
    )


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields. The line must have valid quoting."""
    return F.expr(f"""
        if(contains({line}, '"'),
           transform(regexp_extract_all({line} || ',', r'({_FIELD}),', 1),
                     f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)),
           split({line}, ','))""")


def parse_field(field: str, data_type: DataType) -> Column:
    """Cast a field to `data_type` without trimming it. Empty or invalid values become null."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return F.expr(f"nullif({field}, '')")
    value = f"try_cast({field} AS {type_name})"
    is_valid = rf"{field} rlike r'\A{_TYPE_PATTERNS[type_name]}\z'"
    if type_name == "double":
        is_valid += f" AND abs({value}) < double('inf')"
    return F.expr(f"if({is_valid}, {value}, null)")


def category_text_sql(column: str, data_type: DataType) -> str:
    """Build SQL that formats a category as a string. Numeric codes are plain decimals like 2.0, never 1.0E7 or -0.0."""
    if not isinstance(data_type, DoubleType):
        return f"string({column})"
    decimal_sql = f"format_number({column} + 0D, '0.0{'#' * 30}')"
    return f"if(abs({column}) >= 1e-3 AND abs({column}) < 1e7, string({column}), {decimal_sql})"


def digest_sql(columns: Iterable[str]) -> str:
    """Build SQL for the 32-byte SHA-256 digest of `columns`. Null hashes differently from any string."""
    return f"unhex(sha2(to_json(array({', '.join(f'string({column})' for column in columns)})), 256))"
