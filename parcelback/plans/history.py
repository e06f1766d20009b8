"""Point-in-time history tables for buyers, sellers, listings, buyer-seller pairs and payments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import AS_OF, CALENDAR, DATE, ENTITIES, WINDOW_DAYS, Calendar
from parcelback.functions.dates import date_sql
from parcelback.operators import history
from parcelback.operators.history import ENTITY_KEY, unpivot_entities
from parcelback.operators.payments import payment_totals_as_of_order
from parcelback.plans.cleaning import open_tables
from parcelback.sources.sinks import publish_audit, write_partitioned
from parcelback.sources.workspace import output_folder


def build_daily_entity_history(history_lines: DataFrame) -> DataFrame:
    """Build the daily history of buyers, sellers and listings, keyed by entity, ID and order date."""
    return history.daily_history(
        unpivot_entities(history_lines), ENTITY_KEY
    ).withColumnRenamed(AS_OF, DATE)


def history_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Compute buyer, seller and listing counters for each of their order dates, using only earlier days.

    Writes one table per entity under `history_daily`.
    """
    out_dir = output_folder(spark, output_dir, "history_daily")
    daily_df = build_daily_entity_history(
        open_tables(spark, data_dir, calendar).history_lines()
    )
    return publish_audit(
        write_partitioned(daily_df, f"{out_dir}/history_daily", "entity", ENTITIES),
        out_dir,
        "history_daily",
    )


def history_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Snapshot the entity counters at the end of the labelled period, for scoring later orders.

    Writes one table per entity under `history_snapshot`.
    """
    out_dir = output_folder(spark, output_dir, "history_snapshot")
    lines = unpivot_entities(open_tables(spark, data_dir, calendar).history_lines())
    snapshot_df = history.snapshot(lines, ENTITY_KEY, calendar.test_start).drop(AS_OF)
    return publish_audit(
        write_partitioned(
            snapshot_df, f"{out_dir}/history_snapshot", "entity", ENTITIES
        ),
        out_dir,
        "history_snapshot",
    )


def pair_history(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count prior orders and returns for each buyer-seller pair on each of its order dates."""
    keys = ["buyer_id", "seller_id"]
    return history.daily_history(
        open_tables(spark, data_dir, calendar).lines(), keys
    ).selectExpr(
        *keys,
        f"{AS_OF} AS {DATE}",
        "past_orders AS pair_orders",
        "past_returns AS pair_returns",
    )


def history_with_label_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    lag_days: int = 7,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build return histories in which a label only becomes available `lag_days` full days after the order."""
    lines = unpivot_entities(open_tables(spark, data_dir, calendar).lines())
    return history.lagged_label_history(lines, ENTITY_KEY, lag_days).withColumnRenamed(
        AS_OF, DATE
    )


def history_as_of_order(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute 30-day and 7-day rolling counts for test orders as of the order date instead of the snapshot date."""
    lookback_start = calendar.test_start - timedelta(days=max(WINDOW_DAYS))
    lines = unpivot_entities(
        open_tables(spark, data_dir, calendar).lines(since=lookback_start)
    )
    return (
        history.daily_history(lines, ENTITY_KEY)
        .filter(f"{AS_OF} >= {date_sql(calendar.test_start)}")
        .selectExpr(*ENTITY_KEY, f"{AS_OF} AS {DATE}", *history.WINDOW_COUNTS)
    )


def payments_as_of_order(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate each order's payments made on or before the order date, preventing leakage from later payments."""
    source = open_tables(spark, data_dir, calendar)
    return payment_totals_as_of_order(source.order_days(), source.payments())
