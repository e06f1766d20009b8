"""Data profiling jobs for exploring the exports before building downstream tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, LABEL, Calendar
from parcelback.operators import profiling
from parcelback.operators.cleaning import filter_orders_by_date
from parcelback.operators.payments import method_stats
from parcelback.plans.inputs import Exports
from parcelback.sources.readers import read_table, create_small_df, table_path
from parcelback.sources.schemas import ROW_INDEX, EXPORT_FIELDS
from parcelback.sources.sinks import write_report, write_table
from parcelback.sources.workspace import output_folder

DATE_COLUMNS = {
    "order_lines": ["order_create_date", "order_accept_date", "cancel_date"],
    "payments": ["created_txtime"],
    "listings": ["starttime", "close_date"],
    "user_accounts": ["registrationtime", "firstlistingdate"],
}
CATEGORY_COLUMNS = {
    "order_lines": ["delivery_service", "platform_id", "is_pod", LABEL],
    "listings": ["category_name"],
    "payments": ["payment_method"],
}
TOP_VALUE_LIMITS = {
    "delivery_service": 15,
    "platform_id": 15,
    "is_pod": 15,
    "category_name": 20,
}


def _union_table_profiles(profiles: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS table_name", "*") for name, df in profiles),
    )


def profile_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored data type, row count and null count of every export column. Writes `profile.json`."""
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)).drop(ROW_INDEX)
        for name in EXPORT_FIELDS
    }
    profile = _union_table_profiles(
        (name, profiling.profile_nulls(df)) for name, df in tables.items()
    )
    column_stats = [row.asDict() for row in profile.collect()]
    summary = {
        name: {"rows": 0, "schema": dict(df.dtypes), "nulls": {}}
        for name, df in tables.items()
    }
    for stats in column_stats:
        summary[stats["table_name"]]["rows"] = stats["n_rows"]
        summary[stats["table_name"]]["nulls"][stats["column_name"]] = stats["n_null"]
    write_report(
        spark,
        output_folder(spark, output_dir, "profile_raw_exports"),
        "profile",
        summary,
    )
    return create_small_df(spark, column_stats, profile.schema)


def date_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and the number of unparseable values for every date column in the exports."""
    return _union_table_profiles(
        (name, profiling.profile_dates(read_table(spark, data_dir, name), columns))
        for name, columns in DATE_COLUMNS.items()
    )


def test_slice_stats(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count the rows, orders, items and null labels in the test period of the raw order export."""
    raw_df = read_table(spark, data_dir, "order_lines")
    return profiling.slice_stats(
        filter_orders_by_date(raw_df, calendar.after_test, since=calendar.test_start)
    )


def duplicate_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate (order, item) pairs in the raw export, including how many are exact duplicates."""
    return profiling.summarize_duplicate_pairs(
        read_table(spark, data_dir, "order_lines")
    )


def duplicate_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample the raw rows of typical and extreme duplicate pairs for manual review. Writes `duplicate_examples`."""
    examples = profiling.sample_duplicate_pairs(
        read_table(spark, data_dir, "order_lines")
    )
    return write_table(
        examples,
        f"{output_folder(spark, output_dir, 'duplicate_examples')}/duplicate_examples",
    ).rows


def order_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of listings and payments per order."""
    return profiling.summarize_order_sizes(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "payments"),
    )


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of the exports' categorical columns and of the label."""
    tables = [
        read_table(spark, data_dir, name).select(*columns)
        for name, columns in CATEGORY_COLUMNS.items()
    ]
    return profiling.top_values(tables, TOP_VALUE_LIMITS)


def payment_method_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean payments by method to help spot refund-like methods or amounts."""
    return method_stats(Exports(spark, data_dir).payments())


def clean_column_ranges(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the range and mean of the columns derived during cleaning, to help spot invalid values."""
    exports = Exports(spark, data_dir, calendar)
    return (
        profiling.profile_value_ranges(
            exports.payment_totals(), ["n_pay", "sum_amount"]
        )
        .union(
            profiling.profile_value_ranges(
                exports.listings(), ["is_active", "lifetime_days"]
            )
        )
        .union(
            profiling.profile_value_ranges(
                exports.users(), ["is_seller", "tenure_days"]
            )
        )
    )
