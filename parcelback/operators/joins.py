"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.config import MAX_SKETCHES
from parcelback.session import shuffle_partitions
from parcelback.sources import files
from parcelback.sources.workspace import Store

BROADCAST_BYTES = 8 << 20

_MAX_HOT_KEYS = 256
_SKETCH_SIZE = 4096
_MIN_SHARES = 32
_SALTS_PER_SHARE = 4
_SALT = "_salt"
_MAX_BLOOM_FILTER_WORDS = 1 << 21


def is_small(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast or to process in one task."""
    return files.table_size_bytes(table) <= BROADCAST_BYTES


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that would overload a single task, with the number of salts for each.

    `salts` maps a column to its (value, number of salts) pairs; the value may be null. Salts are derived from
    a hash of the `spread_by` columns, so partitioning is deterministic across task retries.
    The listed keys affect how a join is balanced, never its result. Milder skew is left to adaptive query
    execution.
    """

    salts: Mapping[str, Sequence[tuple[object, int]]] = field(default_factory=dict)
    spread_by: Sequence[str] = ()

    @classmethod
    def measure(
        cls, rows: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
    ) -> "HotKeys":
        """Detect keys with more rows than an average partition, in one scan with a fixed-size sketch per column."""
        n_partitions = max(shuffle_partitions(rows.sparkSession), _MIN_SHARES)
        sketches = [
            f"approx_top_k({column}, {_MAX_HOT_KEYS}, {_SKETCH_SIZE})"
            for column in columns
        ]
        n_rows, *top_k_counts = (
            rows.coalesce(MAX_SKETCHES).selectExpr("count(1)", *sketches).first()
        )
        salts = {
            column: [
                (value, math.ceil(_SALTS_PER_SHARE * n_partitions * count / n_rows))
                for value, count in counts
                if count > 1 and count * n_partitions > n_rows
            ]
            for column, counts in zip(columns, top_k_counts, strict=True)
        }
        return cls(salts, tuple(spread_by))

    @classmethod
    def of_table(
        cls, table: DataFrame, columns: Sequence[str], spread_by: Sequence[str]
    ) -> "HotKeys":
        """Detect hot keys in a materialized table, skipping the scan if the whole table fits in one task."""
        return cls() if is_small(table) else cls.measure(table, columns, spread_by)

    def join(
        self, rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Compute `rows.join(lookup, keys, how)`, salting the hot values of the first join key.

        Only lookup rows with hot keys are replicated, once per salt. `how` may be left, inner, semi or anti.
        """
        return self.join_all(rows, [lookup], keys, how)

    def join_all(
        self,
        rows: DataFrame,
        lookups: Sequence[DataFrame],
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Apply `join` to several lookups on the same keys, shuffling `rows` only once."""
        rows, lookups, keys = self._salted(rows, lookups, keys)
        for lookup in lookups:
            rows = rows.join(lookup, keys, how)
        return rows.drop(_SALT)

    def join_distinct(
        self, rows: DataFrame, lookups: Sequence[DataFrame], key: str
    ) -> DataFrame:
        """Deduplicate `rows` and left-join the lookups, sharing one shuffle between both steps.

        Only hot keys can have enough duplicates to overload a task, so their rows are deduplicated beforehand.
        """
        if self.salts.get(key):
            is_hot = self._n_salts(key) > 1
            rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
        rows, lookups, keys = self._salted(rows, lookups, [key])
        return NO_HOT_KEYS.join_all(rows.repartition(*keys).distinct(), lookups, keys)

    def reduce(
        self, rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return `aggregate(rows)` partitioned by `key`, so later windows, aggregations and joins on it skip a shuffle.

        `aggregate` groups by `key` and other columns, and must accept its own output as input. Only hot keys are
        pre-aggregated before the shuffle.
        """
        if self.salts.get(key):
            is_hot = self._n_salts(key) > 1
            rows = rows.filter(~is_hot).unionByName(aggregate(rows.filter(is_hot)))
        return aggregate(rows.repartition(key))

    def _salted(
        self, rows: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
    ) -> tuple[DataFrame, Sequence[DataFrame], list[str]]:
        if not self.salts.get(keys[0]):
            return rows, lookups, list(keys)
        n_salts = self._n_salts(keys[0])
        row_hash = F.xxhash64(
            *keys, *(column for column in self.spread_by if column in rows.columns)
        )
        salted = rows.withColumn(_SALT, F.pmod(row_hash, n_salts).cast("int"))
        replicated = [
            lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
            for lookup in lookups
        ]
        return salted, replicated, [*keys, _SALT]

    def _n_salts(self, column: str) -> Column:
        salts = dict(self.salts[column])
        key = F.col(column)
        n_salts = F.when(key.isNull(), salts.pop(None, 1))
        if salts:
            salts_by_value = F.create_map(
                *map(F.lit, chain.from_iterable(salts.items()))
            )
            n_salts = n_salts.when(key.isin(*salts), salts_by_value[key])
        return n_salts.otherwise(1)


NO_HOT_KEYS = HotKeys()


def join_with_auto_broadcast(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table that is usually small, such as one row per city or per model.

    The lookup is broadcast if its files fit within `BROADCAST_BYTES`. Otherwise a salted shuffle join is used,
    because such join keys are always skewed.
    """
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    hot_keys = (
        NO_HOT_KEYS
        if rows.isStreaming
        else HotKeys.measure(rows, keys[:1], hashable_cols)
    )
    return hot_keys.join(rows, lookup, keys, how)


@dataclass(frozen=True)
class Codebook:
    """Dictionary encoding that replaces low-cardinality string `columns` with one integer code in shuffle joins.

    Null is encoded like any other value. If the dictionary `table` is too large to broadcast, encoding would cost
    more than it saves, so rows pass through unchanged.
    """

    columns: Sequence[str]
    table: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str], store: Store) -> "Codebook":
        """Build a codebook that can encode the materialized `rows` or any subset of them."""
        combinations = (
            rows.select(*columns).distinct().select(F.struct(*columns).alias("_texts"))
        )
        table = store(combinations)
        if not is_small(table):
            return cls(columns, None)
        # A single partition yields consecutive ids, so the codes need few bits.
        return cls(
            columns,
            store(
                table.coalesce(1).withColumn(
                    f"_{columns[0]}_code", F.monotonically_increasing_id()
                )
            ),
        )

    def pack(self, rows: DataFrame) -> DataFrame:
        if self.table is None:
            return rows
        encoded = rows.withColumn("_texts", F.struct(*self.columns)).join(
            F.broadcast(self.table), "_texts", "left"
        )
        return encoded.drop("_texts", *self.columns)

    def unpack(self, rows: DataFrame) -> DataFrame:
        if self.table is None:
            return rows
        struct_col, code_col = self.table.columns
        return (
            rows.join(F.broadcast(self.table), code_col, "left")
            .select("*", f"{struct_col}.*")
            .drop(struct_col, code_col)
        )


def bloom_filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys occur in `wanted`, plus some false positives, without shuffling `rows`.

    The broadcast Bloom filter has at most `_MAX_BLOOM_FILTER_WORDS` words, regardless of the number of keys.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {_MAX_BLOOM_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    shape: tuple[int, int],
) -> DataFrame:
    """Inner-join with every key salted over a 2D grid. Intended for streams, where any key may become hot later.

    `salt_col` assigns each left row to one of the `shape[0]` grid rows and each right row to one of the `shape[1]`
    grid columns. Each side is replicated along the other axis, so every matching pair joins in exactly one cell.
    """

    def add_grid_salts(rows: DataFrame, axis: int) -> DataFrame:
        salt = F.pmod(salt_col, F.lit(shape[axis])) if shape[axis] > 1 else F.lit(0)
        replica = F.explode(F.lit(list(range(shape[1 - axis]))))
        return rows.select(
            "*",
            salt.cast("int").alias(f"_axis_{axis}"),
            replica.alias(f"_axis_{1 - axis}"),
        ).drop(salt_col)

    return (
        add_grid_salts(left, 0)
        .join(add_grid_salts(right, 1), [*keys, "_axis_0", "_axis_1"])
        .drop("_axis_0", "_axis_1")
    )
