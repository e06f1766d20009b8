"""Input sources for most jobs: the clean tables as lazy DataFrames, independent of the underlying storage."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelback.config import (
    CALENDAR,
    DATE,
    ENTITIES,
    ITEM,
    LINE_IDS,
    ORDER,
    PRICE,
    Calendar,
)
from parcelback.functions.dates import date_sql
from parcelback.operators import cleaning
from parcelback.operators.features import with_listing
from parcelback.operators.joins import HotKeys
from parcelback.operators.payments import find_hot_order_keys, payment_totals
from parcelback.session import limit_task_size
from parcelback.sources import files
from parcelback.sources.readers import read_table, table_path
from parcelback.sources.schemas import EXPORT_FIELDS
from parcelback.sources.workspace import Store, scratch_tables

JOIN_KEYS = (ORDER, *ENTITIES.values())


def make_cache_key(*parts: object) -> str:
    """Hash the dependencies of a cached result into a short cache key."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def hot_order_keys(orders: DataFrame, *columns: str) -> HotKeys:
    """Find the hot keys of `columns` (default: all join keys) in a stored table of raw or clean order lines."""
    return HotKeys.of_table(
        orders, columns or JOIN_KEYS, [*LINE_IDS, "buyer_id", "seller_id", PRICE]
    )


@dataclass(frozen=True)
class Tables(ABC):
    """Interface for reading clean orders, payments, listings and users from `folder`."""

    spark: SparkSession
    folder: str
    calendar: Calendar = CALENDAR

    @abstractmethod
    def lines(self, since: date | None = None, before: date | None = None) -> DataFrame:
        """Return the clean order lines of all splits, optionally filtered to a date range."""

    @abstractmethod
    def listings(self) -> DataFrame: ...

    @abstractmethod
    def users(self) -> DataFrame: ...

    @abstractmethod
    def payments(self) -> DataFrame: ...

    @abstractmethod
    def hot_keys(self, *columns: str) -> HotKeys: ...

    @abstractmethod
    def paths(self) -> list[str]:
        """Return the input paths of the tables."""

    def history_lines(self) -> DataFrame:
        """Return the clean order lines of the labelled period (train and holdout)."""
        return self.lines(before=self.calendar.test_start)

    def order_days(self) -> DataFrame:
        """Return all (order id, date) pairs. The result may contain duplicates."""
        return self.lines().select(ORDER, DATE)

    def listed(self, lines: DataFrame) -> DataFrame:
        """Enrich `lines` with the category and micro-category of their listing."""
        return with_listing(lines, self.listings(), self.hot_keys(ITEM))

    def lines_with(self, hot_keys: HotKeys, *item_lookups: DataFrame) -> DataFrame:
        """Join all clean order lines to lookup tables with one row per item, and drop the leakage columns."""
        return hot_keys.join_all(self.lines(), item_lookups, [ITEM]).drop(
            *cleaning.LEAKING_FIELDS
        )

    def payment_totals(self) -> DataFrame:
        return payment_totals(self.payments(), find_hot_order_keys(self.payments()))

    @contextmanager
    def workspace(self) -> Iterator[Store]:
        """Yield a `scratch_tables` store for a job over all order lines, capping task size at any data volume."""
        max_table_bytes = max(
            files.total_bytes(self.spark, path) for path in self.paths()
        )
        with limit_task_size(self.spark, max_table_bytes), scratch_tables(
            self.spark
        ) as store:
            yield store

    def fingerprint(self, settings: object = None) -> str:
        """Return a cache key over the input files, the calendar and `settings`, used to detect stale results."""
        return make_cache_key(self._files, self.calendar, settings)

    @cached_property
    def _files(self) -> str:
        return files.fingerprint(self.spark, self.paths())


class Exports(Tables):
    """Tables backed by the raw exports in `folder` and cleaned on read."""

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def lines(self, since: date | None = None, before: date | None = None) -> DataFrame:
        return cleaning.clean_orders(
            self.raw("order_lines"), self.calendar, since, before
        )

    def lines_with(self, hot_keys: HotKeys, *item_lookups: DataFrame) -> DataFrame:
        deduplicate_and_join = partial(
            hot_keys.join_distinct, lookups=item_lookups, key=ITEM
        )
        lines = cleaning.clean_orders(
            self.raw("order_lines"), self.calendar, distinct=deduplicate_and_join
        )
        return lines.drop(*cleaning.LEAKING_FIELDS)

    def order_days(self) -> DataFrame:
        return cleaning.filter_orders_by_date(
            self.raw("order_lines"), self.calendar.after_test
        ).select(ORDER, DATE)

    def listings(self) -> DataFrame:
        return cleaning.clean_listings(self.raw("listings"))

    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw("user_accounts"), self.calendar)

    def payments(self) -> DataFrame:
        return cleaning.clean_payments(self.raw("payments"))

    def hot_keys(self, *columns: str) -> HotKeys:
        return hot_order_keys(self.raw("order_lines"), *columns)

    def paths(self) -> list[str]:
        return [table_path(self.folder, name) for name in EXPORT_FIELDS]


@dataclass(frozen=True, kw_only=True)
class PartiallyMaterializedExports(Exports):
    """Raw exports that reuse materialized clean listings, users and payment totals instead of recomputing them."""

    stored_listings: DataFrame
    stored_users: DataFrame
    stored_totals: DataFrame

    def listings(self) -> DataFrame:
        return self.stored_listings

    def users(self) -> DataFrame:
        return self.stored_users

    def payment_totals(self) -> DataFrame:
        return self.stored_totals


@dataclass(frozen=True, kw_only=True)
class PointInTimeTables(Tables):
    """A view of `full` that excludes events on or after `cutoff`. Events with a null timestamp are kept."""

    full: Tables
    cutoff: date

    def lines(self, since: date | None = None, before: date | None = None) -> DataFrame:
        return self.full.lines(
            since, min(before or self.calendar.after_test, self.cutoff)
        )

    def listings(self) -> DataFrame:
        return cleaning.with_listing_attributes(
            self._forget(self.full.listings(), "close_date")
        )

    def users(self) -> DataFrame:
        return cleaning.with_user_attributes(
            self._forget(self.full.users(), "firstlistingdate"), self.calendar
        )

    def payments(self) -> DataFrame:
        return self.full.payments().filter(
            f"created_txtime IS NULL OR created_txtime < {date_sql(self.cutoff)}"
        )

    def hot_keys(self, *columns: str) -> HotKeys:
        return self.full.hot_keys(*columns)

    def paths(self) -> list[str]:
        return self.full.paths()

    def fingerprint(self, settings: object = None) -> str:
        return self.full.fingerprint((self.cutoff, settings))

    def _forget(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn(
            time_col,
            F.expr(f"if({time_col} < {date_sql(self.cutoff)}, {time_col}, null)"),
        )
