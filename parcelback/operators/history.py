"""Point-in-time counters per key, computed only from data strictly before each date.

Order lines are first aggregated to one row per key and day. Map-side partial aggregation prevents skew, even for
a hot key with a third of all lines, and each window partition holds at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.config import AS_OF, DATE, ENTITIES, LABEL, PRICE, WINDOW_DAYS, Calendar
from parcelback.functions.dates import as_of_date, date_sql
from parcelback.functions.reshape import named, unpivot_expressions
from parcelback.operators.joins import HotKeys

ENTITY_KEY = ["entity", "entity_id"]
WINDOW_COUNTS = [
    f"past_{days}d_{measure}"
    for days in WINDOW_DAYS
    for measure in ("orders", "returns")
]
COUNTERS = [
    "past_orders",
    "past_returns",
    "past_price_sum",
    "last_order_date",
    *WINDOW_COUNTS,
]
SNAPSHOT_SCHEMA = f"""
    entity string, entity_id bigint, {AS_OF} date, past_orders bigint, past_returns bigint, past_price_sum double,
    last_order_date date, {", ".join(f"{count} bigint" for count in WINDOW_COUNTS)}
"""


def unpivot_entities(lines: DataFrame) -> DataFrame:
    """Unpivot buyer, seller and item ids into `entity` and `entity_id`, dropping null ids."""
    return lines.select(unpivot_expressions(ENTITIES, *ENTITY_KEY), "*").filter(
        "entity_id IS NOT NULL"
    )


def daily_activity(
    lines: DataFrame,
    keys: Sequence[str],
    date_col: Column | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Sum orders, returns and prices per non-null key and `as_of_date` (`date_col`, or the order date by default).

    Test lines produce a row for their date but do not contribute to the totals. A null label counts as not returned.
    If `hot_keys` is given for the first key column, the result is partitioned by that column.
    """
    date_col = F.col(DATE) if date_col is None else date_col
    measure_exprs = {
        "orders": "if(split != 'test', 1L, 0L)",
        "returns": f"if(split != 'test' AND {LABEL}, 1L, 0L)",
        "price_sum": f"if(split != 'test', coalesce({PRICE}, 0), 0)",
    }

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, AS_OF).agg(
            *(F.sum(name).alias(name) for name in measure_exprs)
        )

    valid_df = lines.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    measures_df = valid_df.select(*keys, date_col.alias(AS_OF), *named(**measure_exprs))
    return (
        hot_keys.reduce(measures_df, keys[0], aggregate_by_day)
        if hot_keys
        else aggregate_by_day(measures_df)
    )


def _lookback_window_sql(
    keys: Sequence[str], first: int | str = "UNBOUNDED", last: int = 1
) -> str:
    """Build an OVER clause partitioned by `keys`, ranging from `first` to `last` days before the current row."""
    # Put the last key first: it is the most selective, and sort comparisons are fastest on the leading column.
    partition_by = ", ".join(reversed(keys))
    return f"OVER (PARTITION BY {partition_by} ORDER BY {AS_OF} RANGE BETWEEN {first} PRECEDING AND {last} PRECEDING)"


def running_history(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `COUNTERS` over the key's preceding days for each row of `daily_activity`."""
    lookback_window = _lookback_window_sql(keys)
    return activity.selectExpr(
        *keys,
        AS_OF,
        *(
            f"coalesce(sum({m}) {lookback_window}, 0) AS past_{m}"
            for m in ("orders", "returns", "price_sum")
        ),
        f"max(if(orders > 0, {AS_OF}, null)) {lookback_window} AS last_order_date",
        *(
            f"coalesce(sum({m}) {_lookback_window_sql(keys, days)}, 0) AS past_{days}d_{m}"
            for days in WINDOW_DAYS
            for m in ("orders", "returns")
        ),
    )


def daily_history(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's counters as of every date on which it has an order line."""
    return running_history(daily_activity(lines, keys), keys)


def frozen_history(
    lines: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute `daily_history` for labelled dates, plus one frozen row shared by all of a key's test lines.

    This lets train, holdout and test lines look up their counters with a single equi-join on key and `as_of_date`.
    """
    return running_history(
        daily_activity(lines, keys, as_of_date(calendar), hot_keys), keys
    )


def history_with_snapshot(
    history_lines: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Compute `daily_history` plus a snapshot row per key at `as_of`, which must be after all order dates."""
    is_last_day = f"lead({AS_OF}) OVER (PARTITION BY {', '.join(reversed(keys))} ORDER BY {AS_OF}) IS NULL"
    daily_row = f"struct({AS_OF}, orders, returns, price_sum)"
    snapshot_row = f"struct({date_sql(as_of)} AS {AS_OF}, 0L AS orders, 0L AS returns, 0D AS price_sum)"
    activity = (
        daily_activity(history_lines, keys)
        .selectExpr("*", f"{is_last_day} AS is_last_day")
        .selectExpr(
            *keys,
            f"inline(if(is_last_day, array({daily_row}, {snapshot_row}), array({daily_row})))",
        )
    )
    return running_history(activity, keys)


def snapshot(lines: DataFrame, keys: Sequence[str], as_of: date) -> DataFrame:
    """Compute the counters at `as_of` for every key with an earlier order line."""
    as_of_sql = date_sql(as_of)
    window_counts = {}
    for days in WINDOW_DAYS:
        window_counts[f"past_{days}d_orders"] = (
            f"count_if({DATE} >= {as_of_sql} - {days})"
        )
        window_counts[f"past_{days}d_returns"] = (
            f"count_if({DATE} >= {as_of_sql} - {days} AND {LABEL})"
        )
    counters = named(
        past_orders="count(1)",
        past_returns=f"count_if({LABEL})",
        past_price_sum=f"coalesce(sum({PRICE}), 0)",
        last_order_date=f"max({DATE})",
        **window_counts,
    )
    past_lines = lines.filter(
        " AND ".join([f"{DATE} < {as_of_sql}", *(f"{key} IS NOT NULL" for key in keys)])
    )
    return past_lines.groupBy(*keys).agg(F.expr(f"{as_of_sql} AS {AS_OF}"), *counters)


def lagged_label_history(
    lines: DataFrame, keys: Sequence[str], lag_days: int
) -> DataFrame:
    """Compute daily counters that include a label only once `lag_days` full days have passed since the order."""
    if lag_days < 0:
        raise ValueError("a negative lag would look into the future")
    lagged_window = _lookback_window_sql(keys, last=lag_days + 1)
    counts = daily_activity(lines, keys).selectExpr(
        *keys,
        AS_OF,
        f"coalesce(sum(orders) {_lookback_window_sql(keys)}, 0) AS past_orders",
        f"coalesce(sum(orders) {lagged_window}, 0) AS settled_orders",
        f"coalesce(sum(returns) {lagged_window}, 0) AS settled_returns",
    )
    return counts.withColumn(
        "settled_return_rate", F.try_divide("settled_returns", "settled_orders")
    )
