"""Exact median prices per micro-category, both overall and point-in-time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import AS_OF, CALENDAR, DATE, MICROCAT, PRICE, Calendar
from parcelback.functions.dates import as_of_date
from parcelback.functions.reshape import named
from parcelback.operators.ranking import (
    median_sql,
    add_range_buckets,
    with_running_totals,
    cumulative_value_counts,
)
from parcelback.sources.workspace import materialize


def filter_priced_history(listed_lines: DataFrame) -> DataFrame:
    """Return the lines from the labelled period that have a price and a micro-category."""
    return listed_lines.filter(
        f"split != 'test' AND {PRICE} IS NOT NULL AND {MICROCAT} IS NOT NULL"
    )


def price_stats(listed_lines: DataFrame) -> DataFrame:
    """Compute the exact median, mean and count of prices per micro-category.

    Avoids Spark's `median`, which would hold an entire micro-category in one task.
    """
    cumulative_counts = cumulative_value_counts(
        filter_priced_history(listed_lines), [MICROCAT], PRICE
    )
    return cumulative_counts.groupBy(MICROCAT).agg(
        *named(
            microcat_median_price=median_sql(PRICE),
            microcat_mean_price=f"sum({PRICE} * n) / sum(n)",
            microcat_price_count="sum(n)",
        )
    )


def median_as_of(listed_lines: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Compute the count and exact median of earlier prices for each micro-category and day that has a line.

    Re-sorting the history for every day would multiply the work by the number of days. Instead, a
    micro-category's n prices are sorted once and split into about sqrt(n) buckets (the `band` column). Bucket
    counts locate each day's median, and only that bucket is searched: days * sqrt(n) rows in total.
    """
    price_counts = (
        listed_lines.filter(f"{MICROCAT} IS NOT NULL")
        .groupBy(MICROCAT, DATE, F.expr(f"if(split != 'test', {PRICE}, null) AS price"))
        .agg(F.expr("count(1) AS n"))
    )
    price_counts = add_range_buckets(price_counts, [MICROCAT, "price", DATE])
    as_of_dates = (
        price_counts.select(MICROCAT, DATE)
        .distinct()
        .withColumn(AS_OF, as_of_date(calendar))
    )
    bucketed = _assign_price_buckets(price_counts.filter("price IS NOT NULL"))

    bucket_window = f"PARTITION BY {MICROCAT}, band, {AS_OF} ORDER BY price, {DATE} ROWS UNBOUNDED PRECEDING"
    medians = (
        bucketed.join(_find_median_buckets(bucketed, as_of_dates), [MICROCAT, "band"])
        .filter(f"{DATE} < {AS_OF}")
        .withColumn("n_so_far", F.expr(f"n_below + sum(n) OVER ({bucket_window})"))
        .groupBy(MICROCAT, AS_OF)
        .agg(*named(n_prices="max(n_total)", median_price=median_sql("price")))
    )
    return as_of_dates.join(medians, [MICROCAT, AS_OF], "left").selectExpr(
        MICROCAT, DATE, "coalesce(n_prices, 0) AS n_prices", "median_price"
    )


def _assign_price_buckets(price_counts: DataFrame) -> DataFrame:
    ranked = with_running_totals(
        price_counts.withColumn("cell", F.lit(1)), [MICROCAT], ["price", DATE], ["cell"]
    )
    bucket_expr = "(cell_so_far - 1) div ceil(sqrt(cell_total)) AS band"
    return materialize(ranked.selectExpr(MICROCAT, DATE, "price", "n", bucket_expr))


def _find_median_buckets(bucketed: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Find the one or two median buckets per micro-category and as-of date, with the price count below each."""
    buckets = bucketed.select(MICROCAT, "band").distinct()
    query_points = buckets.join(
        as_of_dates.select(MICROCAT, AS_OF).distinct(), MICROCAT
    )
    timeline = query_points.selectExpr(MICROCAT, "band", AS_OF, "0L AS n").union(
        bucketed.selectExpr(MICROCAT, "band", DATE, "n")
    )
    # Query points have n = 0, so they sort before same-day prices and do not count them.
    prior_days_window = (
        f"PARTITION BY {MICROCAT}, band ORDER BY {AS_OF}, n ROWS UNBOUNDED PRECEDING"
    )
    bucket_window_prefix = f"PARTITION BY {AS_OF}, {MICROCAT} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        timeline.selectExpr("*", f"sum(n) OVER ({prior_days_window}) AS n_known")
        .filter("n = 0 AND n_known > 0")
        .selectExpr(
            "*",
            f"sum(n_known) OVER ({bucket_window_prefix} CURRENT ROW) - n_known AS n_below",
            f"sum(n_known) OVER ({bucket_window_prefix} UNBOUNDED FOLLOWING) AS n_total",
        )
        .filter("n_below <= n_total div 2 AND n_below + n_known > (n_total - 1) div 2")
        .select(MICROCAT, "band", AS_OF, "n_below", "n_total")
    )
