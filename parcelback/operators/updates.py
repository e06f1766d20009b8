"""Incremental updates to stored tables for late-arriving orders, finalized labels and new days of data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.config import (
    AS_OF,
    CALENDAR,
    DATE,
    ITEM,
    ORDER,
    ORDER_ITEM_KEY,
    WINDOW_DAYS,
    Calendar,
)
from parcelback.functions.dates import date_sql, parse_date
from parcelback.functions.reshape import to_column_exprs, named
from parcelback.operators.cleaning import filter_orders_by_date, with_split
from parcelback.operators.history import (
    COUNTERS,
    ENTITY_KEY,
    unpivot_entities,
    daily_activity,
    running_history,
)
from parcelback.operators.joins import NO_HOT_KEYS, HotKeys, bloom_filter_by_keys
from parcelback.sources.workspace import materialize

_TOTAL_COLUMNS = ["past_orders", "past_returns", "past_price_sum"]


def filter_valid_updates(raw: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return updates with an order id, an item id and a parseable order date up to the end of the test period."""
    return filter_orders_by_date(
        raw.filter(f"{ORDER} IS NOT NULL AND {ITEM} IS NOT NULL"), calendar.after_test
    ).drop("is_pod")


def filter_invalid_updates(raw: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the raw updates that fail validation, with a `reason` column added."""
    order_date = parse_date(DATE)
    reason = (
        F.when(F.isnull(ORDER) | F.isnull(ITEM), "missing_id")
        .when(order_date.isNull(), "bad_date")
        .when(order_date > calendar.test_end, "after_test_period")
    )
    return raw.withColumn("reason", reason).filter("reason IS NOT NULL")


def get_latest_updates(
    valid_updates: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the latest update per order and item by export time, breaking ties by the highest update id.

    `n_updates` is the number of input rows for each key.
    """
    value_columns = ", ".join(
        column for column in valid_updates.columns if column not in ORDER_ITEM_KEY
    )
    latest = valid_updates.groupBy(*ORDER_ITEM_KEY).agg(
        *named(
            n_updates="count(1)",
            latest=f"max_by(struct({value_columns}), struct(exported_at, update_id))",
        )
    )
    return with_split(latest.select(*ORDER_ITEM_KEY, "n_updates", "latest.*"), calendar)


def init_update_metadata(lines: DataFrame) -> DataFrame:
    """Add the metadata columns that `filter_newer_updates` compares against to clean order lines."""
    metadata_defaults = {
        "exported_at": "cast(null AS timestamp_ntz)",
        "update_id": "bigint(null)",
        "change": "'kept'",
    }
    return lines.withColumns(to_column_exprs(metadata_defaults))


def filter_newer_updates(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the rows from `get_latest_updates` that are newer than the stored version of their key.

    The result has the same columns as `stored`. `change` is relative to the first version of the table: a key
    inserted by an update stays `inserted` after later updates, so the result does not depend on batching.
    """
    version = "struct(exported_at, update_id)"
    stored_versions = stored.groupBy(*ORDER_ITEM_KEY).agg(
        *named(
            stored_at="max(exported_at)",
            stored_id="max(update_id)",
            was_there="bool_or(change != 'inserted')",
        )
    )
    return (
        latest_updates.join(stored_versions, ORDER_ITEM_KEY, "left")
        .filter(
            f"stored_id IS NULL OR {version} > struct(stored_at AS exported_at, stored_id AS update_id)"
        )
        .withColumn("change", F.expr("if(was_there, 'updated', 'inserted')"))
        .selectExpr(*stored.columns)
    )


def diff_order_versions(
    before: DataFrame, after: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return the rows that updates removed or added between two versions of a stored order table."""
    applied_ids = before.filter("update_id IS NOT NULL").select("update_id")
    added = after.filter("update_id IS NOT NULL").join(
        applied_ids, "update_id", "left_anti"
    )
    return hot_keys.join(
        bloom_filter_by_keys(before, added, ORDER_ITEM_KEY),
        added.select(*ORDER_ITEM_KEY),
        ORDER_ITEM_KEY,
        "left_semi",
    ).unionByName(added)


def compute_history_changes(
    stored: DataFrame, lines: DataFrame, changed_lines: DataFrame
) -> DataFrame:
    """Return the rows that differ between a stored daily history and the history of `lines`.

    `changed_lines` holds the removed or added lines. Only their buyers, sellers and items are recomputed, and
    each is compared from its earliest changed date onward. `change` is `inserted`, `deleted`, `updated`, or
    `repriced` if only the price sum differs. The counters hold the new values.
    """
    affected_keys = materialize(
        unpivot_entities(changed_lines)
        .groupBy(*ENTITY_KEY)
        .agg(*named(touched_from=f"min({DATE})"))
    )
    candidates = bloom_filter_by_keys(
        unpivot_entities(lines), affected_keys, ENTITY_KEY
    )
    activity = daily_activity(candidates, ENTITY_KEY).join(
        affected_keys, ENTITY_KEY, "left_semi"
    )

    def select_affected_rows(history: DataFrame, alias: str) -> DataFrame:
        rows = history.join(affected_keys, ENTITY_KEY).filter(f"{DATE} >= touched_from")
        return rows.selectExpr(
            *ENTITY_KEY, DATE, f"struct({', '.join(COUNTERS)}) AS {alias}"
        )

    new_history = select_affected_rows(
        running_history(activity, ENTITY_KEY).withColumnRenamed(AS_OF, DATE), "new"
    )
    same_counts = " AND ".join(
        f"old.{c} <=> new.{c}" for c in COUNTERS if c != "past_price_sum"
    )
    change = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                      WHEN {same_counts} THEN 'repriced' ELSE 'updated' END"""
    return (
        select_affected_rows(
            bloom_filter_by_keys(stored, affected_keys, ENTITY_KEY), "old"
        )
        .join(new_history, [*ENTITY_KEY, DATE], "full")
        .filter("NOT old <=> new")
        .selectExpr(*ENTITY_KEY, DATE, f"{change} AS change", "new.*")
    )


def _is_recent(date_column: str, as_of: date, days: int = max(WINDOW_DAYS)) -> str:
    return f"{date_column} >= {date_sql(as_of)} - {days}"


def build_snapshot_state(lines: DataFrame, as_of: date) -> DataFrame:
    """Build the state for incremental snapshots: each entity's totals and its daily counts for the last 30 days."""
    recent = f"collect_list(if({_is_recent(AS_OF, as_of)}, struct({AS_OF} AS day, orders, returns), null))"
    return (
        daily_activity(unpivot_entities(lines), ENTITY_KEY)
        .groupBy(*ENTITY_KEY)
        .agg(
            *named(
                past_orders="sum(orders)",
                past_returns="sum(returns)",
                past_price_sum="sum(price_sum)",
                last_order_date=f"max({AS_OF})",
                recent=recent,
                new_orders="0L",
            )
        )
    )


def update_snapshot_state(
    stored: DataFrame, new_lines: DataFrame, as_of: date
) -> DataFrame:
    """Return the updated snapshot state for entities with new lines; other entities need no rewrite."""
    previous_state = stored.selectExpr(*ENTITY_KEY, "struct(*) AS old")
    all_days = "concat(coalesce(old.recent, array()), recent)"
    return (
        build_snapshot_state(new_lines, as_of)
        .join(previous_state, ENTITY_KEY, "left")
        .selectExpr(
            *ENTITY_KEY,
            *(
                f"{total} + coalesce(old.{total}, 0) AS {total}"
                for total in _TOTAL_COLUMNS
            ),
            "greatest(last_order_date, old.last_order_date) AS last_order_date",
            f"filter({all_days}, d -> {_is_recent('d.day', as_of)}) AS recent",
            "past_orders + coalesce(old.new_orders, 0) AS new_orders",
        )
    )


def snapshot_from_state(state: DataFrame, as_of: date) -> DataFrame:
    """Derive the counters at `as_of` from the snapshot state, recomputing rolling windows for every entity."""

    def window_sum(days: int, measure: str) -> Column:
        merge_expr = f"total + if({_is_recent('d.day', as_of, days)}, d.{measure}, 0)"
        return F.expr(
            f"aggregate(recent, 0L, (total, d) -> {merge_expr}) AS past_{days}d_{measure}"
        )

    return state.select(
        *ENTITY_KEY,
        *_TOTAL_COLUMNS,
        "last_order_date",
        *(
            window_sum(days, measure)
            for days in WINDOW_DAYS
            for measure in ("orders", "returns")
        ),
        "new_orders",
        F.expr("new_orders = past_orders AS is_new"),
    )
