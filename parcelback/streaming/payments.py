"""Streaming payment totals and late-payment alerts, updated as payment export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import CALENDAR, DATE, ORDER, Calendar
from parcelback.functions.reshape import named
from parcelback.operators.cleaning import clean_payments, filter_orders_by_date
from parcelback.operators.joins import HotKeys, bloom_filter_by_keys
from parcelback.operators.payments import LATE_AFTER_DAYS
from parcelback.sources.workspace import Store, output_folder
from parcelback.streaming.runner import (
    AVAILABLE_NOW,
    ORIGIN,
    TriggerConfig,
    StreamJob,
    with_origin,
)


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each order's payment totals and most frequent payment method into `payments_agg`.

    The state for an order holds only its totals and one count per method, regardless of the number of payments.
    """
    job = StreamJob(
        spark, data_dir, output_folder(spark, output_dir, "stream_payment_totals"), pace
    )
    agg_exprs = named(
        n_pay="count(1)",
        sum_amount="coalesce(sum(amount), 0)",
        min_txtime="min(created_txtime)",
        max_txtime="max(created_txtime)",
        dominant_payment_method="mode(payment_method, true)",
    )
    return job.upsert(
        clean_payments(job.source("payments")).groupBy(ORDER).agg(*agg_exprs),
        "payments_agg",
        [ORDER],
    )


def _join_new_events(
    new_df: DataFrame, history_df: DataFrame | None, materialize: Store
) -> DataFrame:
    """Join payments to distinct (order, date) pairs, keeping only new matches. Only order events have an order date."""
    events_df = new_df.withColumn("is_new", F.lit(True))
    if history_df is not None:
        events_df = events_df.unionByName(
            materialize(bloom_filter_by_keys(history_df, new_df, [ORDER])).withColumn(
                "is_new", F.lit(False)
            )
        )
    payments_df = events_df.filter(f"{DATE} IS NULL").drop(DATE)
    orders_df = (
        events_df.filter(f"{DATE} IS NOT NULL")
        .groupBy(ORDER, DATE)
        .agg(*named(is_new_order="every(is_new)"))
    )
    hot_keys = HotKeys.of_table(payments_df, [ORDER], [ORIGIN])
    return hot_keys.join(payments_df, orders_df.hint("merge"), [ORDER], "inner").filter(
        "is_new OR is_new_order"
    )


def stream_late_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_days: int = LATE_AFTER_DAYS,
    pace: TriggerConfig = AVAILABLE_NOW,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Append payments made more than `late_after_days` days after their order to `late_payments`.

    Either side can arrive first and wait indefinitely for a match, so both are persisted as tables.
    Each micro-batch filters this history by its own order IDs.
    """
    job = StreamJob(
        spark, data_dir, output_folder(spark, output_dir, "stream_late_payments"), pace
    )
    lines_df = filter_orders_by_date(job.source("order_lines"), calendar.after_test)
    orders_df = lines_df.filter(f"{ORDER} IS NOT NULL").select(ORDER, DATE)
    payments_df = clean_payments(with_origin(job.source("payments"))).filter(
        "created_txtime IS NOT NULL"
    )

    def find_late_payments(
        new_df: DataFrame, history_df: DataFrame | None, materialize: Store
    ) -> DataFrame:
        return (
            _join_new_events(new_df, history_df, materialize)
            .withColumn("days_late", F.datediff("created_txtime", DATE))
            .filter(F.col("days_late") > late_after_days)
            .select(
                ORDER, DATE, "created_txtime", "payment_method", "amount", "days_late"
            )
        )

    events_df = payments_df.unionByName(orders_df, allowMissingColumns=True)
    payment_fields = (
        "created_txtime timestamp_ntz, payment_method string, amount double"
    )
    return job.append_with_past(
        events_df,
        find_late_payments,
        "late_payments",
        f"{ORDER} bigint, {DATE} date, {payment_fields}, days_late int",
    )
