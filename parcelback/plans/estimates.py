"""Approximate counterparts of the exact statistics, each with a known error bound."""

from pyspark.sql import DataFrame, SparkSession

from parcelback.config import CALENDAR, ITEM, ORDER, Calendar
from parcelback.operators import sketches
from parcelback.operators.cleaning import filter_orders_by_date
from parcelback.plans.inputs import Exports
from parcelback.sources.readers import read_table

_DISTINCT_COUNT_COLUMNS = {
    "n_orders": ORDER,
    "n_items": ITEM,
    "n_buyers": "buyer_id",
    "n_sellers": "seller_id",
}


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate price quartiles per micro-category without sorting the prices."""
    exports = Exports(spark, data_dir, calendar)
    return sketches.price_quartiles(exports.listed(exports.history_lines()))


def approx_distinct_entities(
    spark: SparkSession, data_dir: str, *, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate distinct order, listing, buyer and seller counts per day, per split and overall in a single scan."""
    orders = filter_orders_by_date(
        read_table(spark, data_dir, "order_lines"), calendar.after_test
    )
    return sketches.count_distinct_by_period(orders, _DISTINCT_COUNT_COLUMNS, calendar)


def approx_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and optimal threshold from binned scores, avoiding a full ranking."""
    return sketches.compute_binned_metrics(
        read_table(spark, data_dir, "holdout_scores")
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Find the most frequent sellers, buyers and listings in the raw export without counting every ID."""
    return sketches.find_frequent_entities(
        read_table(spark, data_dir, "order_lines"), top
    )
