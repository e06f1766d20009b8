"""Per-order payment aggregates and label leakage diagnostics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import DATE, LABEL, ORDER
from parcelback.functions.reshape import named
from parcelback.operators.joins import HotKeys
from parcelback.operators.ranking import with_row_number

LATE_AFTER_DAYS = 7

# Given one row per method, selects the most frequent non-null method. Ties go to the method that sorts first.
_DOMINANT_METHOD_SQL = """
    min(if(payment_method IS NOT NULL AND n_pay > 0, struct(-n_pay, payment_method), null)).payment_method
"""


def find_hot_order_keys(payments: DataFrame) -> HotKeys:
    """Find the orders with enough payments to overload a single task."""
    return HotKeys.of_table(payments, [ORDER], ())


def payment_totals(payments: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Aggregate payments per order: count, total, first and last timestamp, and dominant method.

    Needs one shuffle when given `hot_keys` from `find_hot_order_keys`.
    """

    def aggregate_by_method(df: DataFrame) -> DataFrame:
        agg_exprs = named(
            n_pay="sum(n_pay)",
            amount="sum(amount)",
            first="min(first)",
            last="max(last)",
        )
        return df.groupBy(ORDER, "payment_method").agg(*agg_exprs)

    initial_values = named(n_pay="1L", first="created_txtime", last="created_txtime")
    partials = payments.select(ORDER, "payment_method", "amount", *initial_values)
    by_method = (
        hot_keys.reduce(partials, ORDER, aggregate_by_method)
        if hot_keys
        else aggregate_by_method(partials)
    )
    return by_method.groupBy(ORDER).agg(
        *named(
            n_pay="sum(n_pay)",
            sum_amount="coalesce(sum(amount), 0)",
            min_txtime="min(first)",
            max_txtime="max(last)",
            dominant_payment_method=_DOMINANT_METHOD_SQL,
        )
    )


def payment_totals_as_of_order(
    lines: DataFrame, payments: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """For each order and order date, aggregate the payments made on or before that date.

    Both sides are pre-aggregated to daily grain, so large orders do not inflate the join.
    Given the `hot_keys` of `lines`, the pre-aggregation shares the join's shuffle.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(ORDER, "payment_method", "day").agg(
            *named(n="sum(n)", amount="sum(amount)")
        )

    orders = lines.filter(f"{ORDER} IS NOT NULL").select(ORDER, DATE)
    daily_payments = payments.select(
        ORDER, "payment_method", "amount", *named(day="date(created_txtime)", n="1L")
    )
    if hot_keys:
        orders = hot_keys.reduce(orders, ORDER, lambda df: df.distinct())
        daily_payments = find_hot_order_keys(payments).reduce(
            daily_payments, ORDER, aggregate_by_day
        )
    else:
        orders = orders.distinct()
        daily_payments = aggregate_by_day(daily_payments)
    is_known = f"day <= {DATE}"
    by_method = (
        orders.join(daily_payments, ORDER, "left")
        .groupBy(ORDER, DATE, "payment_method")
        .agg(
            *named(
                n_pay=f"sum(if({is_known}, n, 0))",
                n_all="sum(n)",
                amount=f"sum(if({is_known}, amount, 0))",
            )
        )
    )
    return by_method.groupBy(ORDER, DATE).agg(
        *named(
            n_pay="sum(n_pay)",
            n_excluded="coalesce(sum(n_all - n_pay), 0)",
            sum_amount="coalesce(sum(amount), 0)",
            dominant_payment_method=_DOMINANT_METHOD_SQL,
        )
    )


def method_stats(payments: DataFrame) -> DataFrame:
    """Return the count, total and range of amounts for each payment method, ranked by count."""
    stats = payments.groupBy("payment_method").agg(
        *named(
            n="count(1)",
            sum_amount="coalesce(sum(amount), 0)",
            min_amount="min(amount)",
            max_amount="max(amount)",
        )
    )
    order_by = [F.desc("n"), F.asc_nulls_last("payment_method")]
    ranked = with_row_number(
        stats.withColumn("scope", F.lit("all")), ["scope"], order_by, "rank"
    )
    return ranked.selectExpr("int(rank) AS method_rank", *stats.columns)


def summarize_payments_by_sign(payments: DataFrame) -> DataFrame:
    """Count payments by the sign of their amount. Negative amounts would indicate refunds."""
    sign = "CASE WHEN amount < 0 THEN 'neg' WHEN amount = 0 THEN 'zero' ELSE 'pos' END"
    return payments.groupBy(*named(section="'sign'", bucket=sign)).agg(
        *named(n="count(1)")
    )


def summarize_payment_timing(
    lines: DataFrame, payments: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize payment timing relative to order lines, and break down late payments by label.

    The `timing` section counts every (payment, line) pair within an order. To avoid a many-to-many join, each
    order is aggregated to one row per day, and each day's line count is multiplied by the earlier payment count.
    """
    events = lines.filter(f"{ORDER} IS NOT NULL").selectExpr(
        ORDER, f"{DATE} AS day", "true AS is_line", LABEL
    )
    events = events.union(
        payments.selectExpr(ORDER, "date(created_txtime)", "false", "null")
    )
    daily_counts = events.groupBy(ORDER, "day").agg(
        *named(
            lines="count_if(is_line)",
            paid="count_if(NOT is_line)",
            returned=f"max({LABEL})",
        )
    )
    prior_days_window = f"PARTITION BY {ORDER} ORDER BY day NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    orders = (
        daily_counts.selectExpr(
            "*", f"coalesce(sum(paid) OVER ({prior_days_window}), 0) AS paid_earlier"
        )
        .groupBy(ORDER)
        .agg(
            *named(
                matches="sum(lines) * sum(paid)",
                before="sum(lines * paid_earlier)",
                same_day="sum(lines * paid)",
                returned="max(returned)",
                longest_wait="datediff(max(if(paid > 0, day, null)), min(if(lines > 0, day, null)))",
            )
        )
        .filter("matches > 0")
    )
    outcome = "CASE returned WHEN true THEN 'returned' WHEN false THEN 'kept' ELSE 'unlabelled' END"
    lateness = f"""CASE WHEN longest_wait > {late_after_days} THEN 'late'
                        WHEN longest_wait IS NULL THEN 'unknown' ELSE 'on_time' END"""
    counts = orders.selectExpr(f"""
        stack(4, 'timing', 'before', before,
                 'timing', 'same_day', same_day,
                 'timing', 'after', matches - before - same_day,
                 'late_' || {outcome}, {lateness}, 1L) AS (section, bucket, n)""")
    return counts.filter("n > 0").groupBy("section", "bucket").agg(*named(n="sum(n)"))
