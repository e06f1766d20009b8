"""Training data audits for label leakage, label balance, join coverage and cold starts."""

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, Calendar
from parcelback.operators import audits
from parcelback.operators.payments import (
    summarize_payments_by_sign,
    summarize_payment_timing,
)
from parcelback.plans.inputs import Exports
from parcelback.sources.readers import create_small_df
from parcelback.sources.sinks import write_report
from parcelback.sources.workspace import output_folder


def payment_leak_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR
) -> DataFrame:
    """Check whether refunds or payments made after the order leak the label. Writes `payment_leak.json`."""
    exports = Exports(spark, data_dir, calendar)
    payments = exports.payments()
    audit = summarize_payments_by_sign(payments).union(
        summarize_payment_timing(exports.history_lines(), payments)
    )
    buckets = [row.asDict() for row in sorted(audit.collect())]
    write_report(
        spark,
        output_folder(spark, output_dir, "payment_leak_audit"),
        "payment_leak",
        buckets,
    )
    return create_small_df(spark, buckets, audit.schema)


def leaking_field_audit(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Measure label leakage from fields that are populated after the order is placed."""
    return audits.audit_label_leakage(
        Exports(spark, data_dir, calendar).history_lines()
    )


def split_label_audit(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report the row count, date range and label balance of the train, holdout and test splits."""
    return audits.label_balance(Exports(spark, data_dir, calendar).lines())


def join_coverage(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count the order lines per split that match in each of the listing, buyer, seller and payment joins."""
    exports = Exports(spark, data_dir, calendar)
    return audits.join_coverage(
        exports.lines(), *map(exports.raw, ("listings", "user_accounts", "payments"))
    )


def cold_start_coverage(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count the lines per split with no prior history for their buyer, seller, item, micro-category or city."""
    exports = Exports(spark, data_dir, calendar)
    return audits.history_coverage(exports.listed(exports.lines()), calendar)
