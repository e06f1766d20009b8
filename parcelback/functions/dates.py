"""Strict date parsing and date-based split assignment."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelback.config import DATE, Calendar

# Spark's cast alone would also accept "2025", "2025-7-1", padded strings, time zone suffixes and year zero.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def parse_timestamp(column: str) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS[.ffffff]]` as `timestamp_ntz`. Other formats and invalid values become null."""
    return F.expr(
        f"if({column} rlike r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), null)"
    )


def parse_date(column: str) -> Column:
    """Parse a string column as a date, accepting the same formats as `parse_timestamp`."""
    return parse_timestamp(column).cast("date")


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour days from `start` to `end`, truncated toward zero, regardless of the session time zone."""
    return F.extract(F.lit("DAY"), end - start)


def date_sql(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def assign_split(calendar: Calendar) -> Column:
    """Assign each row to the train, holdout or test split by order date."""
    return F.expr(
        f"CASE WHEN {DATE} < {date_sql(calendar.holdout_start)} THEN 'train' "
        f"WHEN {DATE} < {date_sql(calendar.test_start)} THEN 'holdout' ELSE 'test' END"
    )


def as_of_date(calendar: Calendar) -> Column:
    """Return an order's point-in-time cutoff: its order date, capped at the first unlabelled day."""
    return F.expr(f"least({DATE}, {date_sql(calendar.test_start)})")
