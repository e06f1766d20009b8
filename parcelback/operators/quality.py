"""Declarative data quality checks. All checks on a table share one scan, and failures are reported, not raised."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from parcelback.functions.dates import date_sql
from parcelback.functions.reshape import named


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows that match the SQL predicate `violation`."""

    name: str
    violation: str
    severity: str = "error"


@dataclass(frozen=True)
class ColumnCheck:
    """Reports one violation if the presence of `column` in the schema does not match `expected`."""

    name: str
    column: str
    expected: bool
    severity: str = "error"


@dataclass(frozen=True)
class UniqueKeyCheck:
    """Counts the values of `key` that appear in more than one row, treating nulls as equal."""

    name: str
    key: Sequence[str]
    severity: str = "error"


Check = RowCheck | ColumnCheck | UniqueKeyCheck


def date_range_check(name: str, column: str, start: date, end: date) -> RowCheck:
    """Build a check that `column` is non-null and between `start` and `end`, inclusive."""
    return RowCheck(
        name,
        f"{column} IS NULL OR {column} NOT BETWEEN {date_sql(start)} AND {date_sql(end)}",
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row for each: `check_name`, `severity`, `n_checked`, `n_violations`, `passed`."""
    unique_keys = {
        tuple(check.key) for check in checks if isinstance(check, UniqueKeyCheck)
    }
    if len(unique_keys) > 1:
        raise ValueError("one run checks at most one key")
    row_check_exprs = {
        check.name: f"count_if({check.violation})"
        for check in checks
        if isinstance(check, RowCheck)
    }
    counts = df.groupBy(*next(iter(unique_keys), ())).agg(
        *named(n_rows="count(1)", **row_check_exprs)
    )

    def violation_count_sql(check: Check) -> str:
        match check:
            case RowCheck():
                return f"coalesce(sum({check.name}), 0)"
            case UniqueKeyCheck():
                return "count_if(n_rows > 1)"
            case ColumnCheck():
                return "0L" if (check.column in df.columns) == check.expected else "1L"

    result_structs = ", ".join(
        f"""struct('{check.name}' AS check_name, '{check.severity}' AS severity,
                   coalesce(sum(n_rows), 0) AS n_checked, {violation_count_sql(check)} AS n_violations)"""
        for check in checks
    )
    return (
        counts.selectExpr(f"array({result_structs}) AS results")
        .selectExpr("inline(results)")
        .selectExpr("*", "n_violations = 0 AS passed")
    )
