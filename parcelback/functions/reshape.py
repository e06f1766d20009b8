"""Helpers for unpivoting columns into rows, so that all of them are processed in one scan and one shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def unpivot_expressions(
    expressions: Mapping[str, str], name_col: str, value_col: str
) -> Column:
    """Unpivot `expressions` into one row each, with the name in `name_col` and the result in `value_col`."""
    entries = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return F.expr(f"stack({len(expressions)}, {entries}) AS ({name_col}, {value_col})")


def to_column_exprs(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for `withColumns`."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def named(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
