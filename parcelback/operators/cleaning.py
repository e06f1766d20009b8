"""Clean and type the four exports. Everything except deduplication also supports streaming DataFrames."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import CALENDAR, DATE, LABEL, ORDER, Calendar
from parcelback.functions.dates import (
    parse_date,
    parse_timestamp,
    assign_split,
    full_days_between,
)
from parcelback.sources.schemas import ROW_INDEX

# Deduplication key: rows that match on these columns are the same order line.
ORDER_COLUMNS = [
    "deliveryorder_id",
    "order_create_date",
    "order_accept_date",
    "item_id",
    "buyer_terminal",
    "seller_terminal",
    "delivery_service",
    "buyer_id",
    "seller_id",
    "order_price",
    "city",
    "platform_id",
    "cancel_date",
    "is_return",
]

# Populated after the order is placed, so using them as features would cause data leakage.
LEAKING_FIELDS = [
    "order_accept_date",
    "cancel_date",
    "buyer_terminal",
    "seller_terminal",
]

# Maps the Cyrillic spelling of a payment method to its canonical Latin spelling.
METHOD_ALIASES = {"СБП": "SBP"}


def parse_order_dates(raw_df: DataFrame) -> DataFrame:
    """Parse the three order date columns. Unparseable values become null."""
    return raw_df.withColumns(
        {
            DATE: parse_date(DATE),
            "order_accept_date": parse_date("order_accept_date"),
            "cancel_date": parse_timestamp("cancel_date"),
        }
    )


def filter_orders_by_date(
    raw_df: DataFrame, before: date, since: date | None = None
) -> DataFrame:
    """Return rows with a valid order date in [`since`, `before`), with their date columns parsed.

    Valid date strings sort chronologically, so the filter uses the raw string to allow Parquet predicate pushdown.
    """
    date_filter = f"{DATE} < '{before}'" + (
        f" AND {DATE} >= '{since}'" if since else ""
    )
    return parse_order_dates(raw_df.filter(date_filter)).filter(f"{DATE} IS NOT NULL")


def get_invalid_date_orders(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows whose order date is missing or unparseable."""
    return raw_df.filter(parse_date(DATE).isNull())


def with_split(lines: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Add the `split` column and null out test labels, whose exported values are meaningless."""
    return lines.withColumn("split", assign_split(calendar)).withColumn(
        LABEL, F.expr(f"if(split = 'test', null, {LABEL})")
    )


def clean_orders(
    raw_df: DataFrame,
    calendar: Calendar = CALENDAR,
    since: date | None = None,
    before: date | None = None,
    distinct: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return typed, deduplicated order lines with their split, by default through the end of the test period.

    `distinct` overrides `DataFrame.distinct`, so a caller can deduplicate and join in a single shuffle.
    """
    lines = filter_orders_by_date(
        raw_df, before or calendar.after_test, since
    ).selectExpr(*ORDER_COLUMNS)
    return with_split(distinct(lines) if distinct else lines.distinct(), calendar)


def clean_payments(
    raw_df: DataFrame, aliases: Mapping[str, str] = METHOD_ALIASES
) -> DataFrame:
    """Drop payments without an order id, parse timestamps and normalize method names. Duplicates are kept."""
    return (
        raw_df.filter(f"{ORDER} IS NOT NULL")
        .drop(ROW_INDEX)
        .withColumn("created_txtime", parse_timestamp("created_txtime"))
        .replace(dict(aliases), subset=["payment_method"])
    )


def with_listing_attributes(listings: DataFrame) -> DataFrame:
    """Add `is_active` and `lifetime_days` (full days from start to close) to typed listings."""
    lifetime = full_days_between(F.col("starttime"), F.col("close_date"))
    return listings.withColumns(
        {"is_active": F.isnull("close_date"), "lifetime_days": lifetime}
    )


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Parse listing timestamps and apply `with_listing_attributes`."""
    timestamp_exprs = {
        name: parse_timestamp(name) for name in ("starttime", "close_date")
    }
    return with_listing_attributes(raw_df.drop(ROW_INDEX).withColumns(timestamp_exprs))


def with_user_attributes(users: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Add `is_seller` (has ever listed an item) and `tenure_days` (as of the last test day) to typed users."""
    tenure = full_days_between(
        F.col("registrationtime"), F.expr(f"TIMESTAMP_NTZ '{calendar.test_end}'")
    )
    return users.withColumns(
        {"is_seller": F.isnotnull("firstlistingdate"), "tenure_days": tenure}
    )


def clean_users(raw_df: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Parse user timestamps and apply `with_user_attributes`."""
    timestamp_exprs = {
        name: parse_timestamp(name) for name in ("registrationtime", "firstlistingdate")
    }
    return with_user_attributes(
        raw_df.drop(ROW_INDEX).withColumns(timestamp_exprs), calendar
    )
