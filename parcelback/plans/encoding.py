"""Target encodings (smoothed return rates) and price statistics for micro-categories, cities, sellers and buyers."""

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import (
    AS_OF,
    BUYER_SMOOTHING,
    CALENDAR,
    DATE,
    DIMENSIONS,
    LABEL,
    LINE_IDS,
    PRICE,
    SMOOTHING,
    Calendar,
    Smoothing,
)
from parcelback.operators import history, prices
from parcelback.operators.encoding import (
    CATEGORY_KEY,
    unpivot_dimensions,
    target_encoding,
)
from parcelback.operators.features import add_user_encoding, select_features
from parcelback.plans.cleaning import open_tables
from parcelback.sources.sinks import publish_audit, write_partitioned, write_table
from parcelback.sources.workspace import materialize, output_folder


def category_encoding_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    smoothing: Smoothing = SMOOTHING,
) -> DataFrame:
    """Compute daily target encodings for every micro-category and city, using only prior days.

    Writes one table per dimension under `encoding_daily`.
    """
    source = open_tables(spark, data_dir, calendar)
    out = output_folder(spark, output_dir, "category_encoding_daily")
    daily_history = history.daily_history(
        unpivot_dimensions(source.listed(source.history_lines())), CATEGORY_KEY
    )
    encoded = target_encoding(daily_history, "te", smoothing).withColumnRenamed(
        AS_OF, DATE
    )
    return publish_audit(
        write_partitioned(encoded, f"{out}/encoding_daily", "dimension", DIMENSIONS),
        out,
        "encoding_daily",
    )


def category_encoding_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    smoothing: Smoothing = SMOOTHING,
) -> DataFrame:
    """Compute target encodings for every micro-category and city as of the end of the labelled period.

    Writes one table per dimension under `encoding_snapshot`.
    """
    source = open_tables(spark, data_dir, calendar)
    out = output_folder(spark, output_dir, "category_encoding_snapshot")
    snapshot = history.snapshot(
        unpivot_dimensions(source.listed(source.history_lines())),
        CATEGORY_KEY,
        calendar.test_start,
    )
    encoded = target_encoding(snapshot, "te", smoothing).drop(AS_OF)
    stored = write_partitioned(
        encoded, f"{out}/encoding_snapshot", "dimension", DIMENSIONS
    )
    return publish_audit(stored, out, "encoding_snapshot")


def seller_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
    smoothing: Smoothing = SMOOTHING,
) -> DataFrame:
    """Compute each seller's target encoding before each of their order dates, plus a final snapshot.

    Writes the daily and snapshot tables under `seller_encoding`, computing both in one pass over the lines.
    """
    out = output_folder(spark, output_dir, "seller_encoding")
    lines = open_tables(spark, data_dir, calendar).history_lines()
    seller_history = history.history_with_snapshot(
        lines, ["seller_id"], calendar.test_start
    )
    encoded = target_encoding(seller_history, "seller_te", smoothing).selectExpr(
        "*", f"if({AS_OF} = '{calendar.test_start}', 'snapshot', 'daily') AS kind"
    )
    stored = write_partitioned(
        encoded, f"{out}/seller_encoding", "kind", ("daily", "snapshot")
    )
    return publish_audit(stored, out, "seller_encoding").selectExpr(
        "seller_id",
        AS_OF,
        "kind = 'snapshot' AS is_snapshot",
        "seller_te",
        "seller_te_count",
    )


def buyer_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    calendar: Calendar = CALENDAR,
    smoothing: Smoothing = BUYER_SMOOTHING,
) -> DataFrame:
    """Add the buyer's past return rate to each order line, lightly smoothed because buyers have few orders."""
    source = open_tables(spark, data_dir, calendar)
    lines = materialize(
        source.lines().select(*LINE_IDS, "split", "buyer_id", PRICE, LABEL)
    )
    encoded = add_user_encoding(
        lines, "buyer", smoothing, source.hot_keys("buyer_id"), calendar
    )
    return select_features(encoded, ["buyer_id", "buyer_te", "buyer_te_count"])


def microcat_price_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Compute the exact median and mean price per micro-category over the labelled period. Writes `price_stats`."""
    source = open_tables(spark, data_dir, calendar)
    out = output_folder(spark, output_dir, "microcat_price_stats")
    stats = prices.price_stats(source.listed(source.history_lines()))
    return publish_audit(write_table(stats, f"{out}/price_stats"), out, "price_stats")


def price_median_as_of(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute each micro-category's exact median price from prior days only, to avoid leaking future prices."""
    source = open_tables(spark, data_dir, calendar)
    return prices.median_as_of(source.listed(source.lines()), calendar)
