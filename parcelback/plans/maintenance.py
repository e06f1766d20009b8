"""Incremental updates to stored tables. Each job is idempotent when rerun on the same output folder."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import CALENDAR, DATE, ORDER, ORDER_ITEM_KEY, Calendar
from parcelback.operators import updates
from parcelback.operators.history import ENTITY_KEY
from parcelback.plans.history import build_daily_entity_history
from parcelback.plans.inputs import Exports
from parcelback.session import run_concurrently
from parcelback.sources.sinks import publish_audit, write_table
from parcelback.sources.upsert import UpsertTable
from parcelback.sources.workspace import materialize, output_folder


def apply_updates(orders: UpsertTable, updates_df: DataFrame) -> None:
    """Upsert the output of `get_latest_updates` into `orders`, skipping updates no newer than the stored rows."""
    matched_df = orders.hot.join(
        orders.read(), updates_df.select(*ORDER_ITEM_KEY), ORDER_ITEM_KEY, "left_semi"
    )
    orders.upsert(updates.filter_newer_updates(matched_df, updates_df))


def _prepare_merge(exports: Exports, output_path: str) -> tuple[UpsertTable, DataFrame]:
    """Create the clean orders table if it is missing, quarantine invalid updates, and select the latest valid ones."""
    orders = UpsertTable(
        exports.spark, f"{output_path}/orders", ORDER_ITEM_KEY, exports.hot_keys(ORDER)
    )
    raw_df = exports.raw("order_updates")
    calendar = exports.calendar
    updates_df, *_ = run_concurrently(
        exports.spark,
        lambda: materialize(
            updates.get_latest_updates(
                updates.filter_valid_updates(raw_df, calendar), calendar
            )
        ),
        lambda: publish_audit(
            write_table(
                updates.filter_invalid_updates(raw_df, calendar),
                f"{output_path}/quarantine",
            ),
            output_path,
            "quarantine",
        ),
        lambda: orders.create(updates.init_update_metadata(exports.lines())),
    )
    return orders, updates_df


def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Upsert finalized labels and late-arriving orders from later exports into `orders` and return the table."""
    output_path = output_folder(spark, output_dir, "merge_order_updates")
    orders, updates_df = _prepare_merge(Exports(spark, data_dir, calendar), output_path)
    apply_updates(orders, updates_df)
    return orders.read().drop("exported_at", "update_id")


def refresh_daily_history(daily_history: UpsertTable, orders: UpsertTable) -> DataFrame:
    """Sync the stored daily history with the latest version of `orders` and return the changed rows."""
    version = orders.version()
    previous_df = orders.read(daily_history.note()["orders_version"])
    current_df = orders.read(version)
    is_labelled = "split != 'test'"
    diff_df = updates.diff_order_versions(previous_df, current_df, orders.hot).filter(
        is_labelled
    )
    changes_df = materialize(
        updates.compute_history_changes(
            daily_history.read(), current_df.filter(is_labelled), diff_df
        )
    )
    daily_history.upsert(
        changes_df,
        delete_where=F.col("change") == "deleted",
        note={"orders_version": version},
    )
    return changes_df


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Merge the order updates, backfill the stored `history_daily`, and return the rows whose counts changed.

    The history tracks the `orders` version it reflects, so a failure between the two steps loses no updates.
    """
    output_path = output_folder(spark, output_dir, "backfill_history")
    orders, updates_df = _prepare_merge(Exports(spark, data_dir, calendar), output_path)
    daily_history = UpsertTable(
        spark, f"{output_path}/history_daily", [*ENTITY_KEY, DATE]
    )
    daily_history.create(
        build_daily_entity_history(orders.read().filter("split != 'test'")),
        {"orders_version": orders.version()},
    )
    apply_updates(orders, updates_df)
    return (
        refresh_daily_history(daily_history, orders)
        .filter("change != 'repriced'")
        .drop("past_price_sum")
    )


def merge_days(snapshot: UpsertTable, lines: DataFrame, days: Sequence[date]) -> None:
    """Merge the order lines for `days` into a stored snapshot, skipping days it already includes.

    The applied days are committed atomically with the rows, so a restart never double-counts a day.
    """
    metadata = snapshot.note()
    new_days = [
        day
        for day in days
        if str(day) >= metadata["started_on"]
        and str(day) not in metadata["days_applied"]
    ]
    if not new_days:
        return
    as_of = max(
        date.fromisoformat(metadata["as_of"]), max(new_days) + timedelta(days=1)
    )
    changes_df = updates.update_snapshot_state(
        snapshot.read(), lines.filter(F.col(DATE).isin(new_days)), as_of
    )
    days_applied = sorted({*metadata["days_applied"], *map(str, new_days)})
    snapshot.upsert(
        changes_df, note=metadata | {"as_of": as_of, "days_applied": days_applied}
    )


def init_snapshot(snapshot: UpsertTable, lines: DataFrame, as_of: date) -> None:
    """Create the snapshot from the order lines before `as_of`, unless it already exists."""
    state = updates.build_snapshot_state(lines.filter(F.col(DATE) < as_of), as_of)
    snapshot.create(state, {"started_on": as_of, "as_of": as_of, "days_applied": []})


def read_snapshot(snapshot: UpsertTable) -> DataFrame:
    """Return a stored snapshot's counters as of the day after its last included day."""
    return updates.snapshot_from_state(
        snapshot.read(), date.fromisoformat(snapshot.note()["as_of"])
    )


def merge_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Merge the holdout days into the train period's stored `history_snapshot` without a full recompute."""
    exports = Exports(spark, data_dir, calendar)
    output_path = output_folder(spark, output_dir, "merge_history_snapshot")
    start = calendar.holdout_start
    end = calendar.test_start
    snapshot = UpsertTable(spark, f"{output_path}/history_snapshot", ENTITY_KEY)
    init_snapshot(snapshot, exports.lines(before=start), start)
    merge_days(
        snapshot,
        exports.lines(start, end),
        [start + timedelta(days=n) for n in range((end - start).days)],
    )
    return read_snapshot(snapshot)
