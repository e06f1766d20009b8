"""Data profiling: null counts, value ranges, frequent values, order sizes and duplicate keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.config import ITEM, LABEL, ORDER, ORDER_ITEM_KEY
from parcelback.functions.dates import parse_timestamp
from parcelback.functions.numbers import count_distinct_with_null
from parcelback.functions.reshape import named
from parcelback.operators.cleaning import ORDER_COLUMNS
from parcelback.operators.encoding import value_counts
from parcelback.operators.ranking import median_sql, value_at_sql, with_row_number

EXAMPLE_SIZES = (2, 3, 5, 10)
EXAMPLES_PER_SIZE = 2


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Return one row of statistics per column from a single aggregation. `{0}` is the placeholder for the column."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    structs = ", ".join(
        f"struct('{column}' AS column_name, {fields.format(f'`{column}`')})"
        for column in columns
    )
    return df.selectExpr(f"array({structs}) AS statistics").selectExpr(
        "inline(statistics)"
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and null percentage."""
    return _aggregate_per_column(
        df,
        df.columns,
        data_type="typeof(first({0}))",
        n_rows="count(1)",
        n_null="count(1) - count({0})",
        null_pct="coalesce(try_divide(100 * (count(1) - count({0})), count(1)), 0)",
    )


def profile_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, parseable and unparseable counts and the time range of each date string column."""
    parsed = df.select(
        *(
            F.struct(F.col(c).alias("text"), parse_timestamp(c).alias("time")).alias(c)
            for c in columns
        )
    )
    return _aggregate_per_column(
        parsed,
        columns,
        n_null="count(1) - count({0}.text)",
        n_readable="count({0}.time)",
        n_unreadable="count({0}.text) - count({0}.time)",
        earliest="min({0}.time)",
        latest="max({0}.time)",
    )


def profile_value_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, minimum, maximum and mean of numeric or boolean columns."""
    return _aggregate_per_column(
        df,
        columns,
        n_rows="count(1)",
        n_null="count(1) - count({0})",
        min_value="min(double({0}))",
        max_value="max(double({0}))",
        mean_value="avg(double({0}))",
    )


def top_values(tables: Sequence[DataFrame], limits: Mapping[str, int]) -> DataFrame:
    """Rank the values of every column in `tables` by frequency, keeping only the top N for columns in `limits`."""
    counts = reduce(
        DataFrame.union, (value_counts(table, table.columns) for table in tables)
    )
    ranked = with_row_number(
        counts, ["column_name"], [F.desc("n"), F.asc_nulls_last("category")], "rank"
    )
    for column, limit in limits.items():
        ranked = ranked.filter(f"column_name != '{column}' OR rank <= {limit}")
    return ranked.selectExpr("column_name", "int(rank) AS value_rank", "category", "n")


def slice_stats(df: DataFrame) -> DataFrame:
    """Count rows, null labels, and distinct orders and items. Null counts as one distinct value."""
    return df.agg(
        *named(n_rows="count(1)", n_null_labels=f"count(1) - count({LABEL})"),
        count_distinct_with_null(ORDER).alias("n_orders"),
        count_distinct_with_null(ITEM).alias("n_items"),
    )


def _group_size_cumulative_counts(
    sizes: DataFrame, group_col: str, weight: str = "1"
) -> DataFrame:
    """Compute the equivalent of `cumulative_value_counts` for group sizes.

    Range bucketing is unnecessary because n rows can form at most sqrt(2n) distinct group sizes.
    """
    window_prefix = (
        f"PARTITION BY {group_col} ORDER BY size ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        sizes.groupBy(group_col, "size")
        .agg(*named(n=f"sum({weight})"))
        .withColumn("n_so_far", F.expr(f"sum(n) OVER ({window_prefix} CURRENT ROW)"))
        .withColumn(
            "n_total", F.expr(f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING)")
        )
    )


def summarize_order_sizes(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Summarize the number of distinct listings and of payments per order. Null ids are grouped as one order."""
    items = (
        raw_orders.select(*ORDER_ITEM_KEY)
        .distinct()
        .selectExpr("'items_per_order' AS measure", ORDER)
    )
    sizes = (
        items.union(raw_payments.selectExpr("'payments_per_order'", ORDER))
        .groupBy(ORDER, "measure")
        .agg(*named(size="count(1)", weight="1"))
        .drop(ORDER)
    )
    # Zero-weight placeholder rows keep each measure in the report even if its source table is empty.
    placeholders = raw_orders.sparkSession.sql(
        "VALUES ('items_per_order', null, 0), ('payments_per_order', null, 0)"
    )
    return (
        _group_size_cumulative_counts(sizes.union(placeholders), "measure", "weight")
        .groupBy("measure")
        .agg(
            *named(
                n_orders="sum(n)",
                n_multi="sum(if(size > 1, n, 0))",
                mean_size="try_divide(sum(size * n), sum(n))",
                median_size=median_sql("size"),
                max_size="max(size)",
            )
        )
    )


def summarize_duplicate_pairs(raw_orders: DataFrame) -> DataFrame:
    """Summarize duplicated (order, item) pairs in one row: count, size distribution and exact-duplicate count."""
    row_counts = raw_orders.groupBy(*ORDER_COLUMNS).agg(*named(n="count(1)"))
    pairs = (
        row_counts.groupBy(*ORDER_ITEM_KEY)
        .agg(*named(size="sum(n)", is_copy="count(1) = 1"))
        .filter("size > 1")
    )
    sizes_by_kind = pairs.selectExpr(
        "explode(if(is_copy, array('all', 'copy'), array('all'))) AS kind", "size"
    )
    cumulative_counts = _group_size_cumulative_counts(sizes_by_kind, "kind").selectExpr(
        "if(kind = 'all', size, null) AS size", "kind", "n", "n_so_far", "n_total"
    )
    pair_count = "sum(if(kind = 'all', n, 0))"
    total_rows = "sum(size * n)"
    squared_deviations = (
        f"greatest(sum(pow(size, 2) * n) - pow({total_rows}, 2) / {pair_count}, 0)"
    )
    return cumulative_counts.agg(
        *named(
            n_pairs=f"coalesce({pair_count}, 0)",
            n_rows=f"coalesce({total_rows}, 0)",
            n_copy_pairs="coalesce(sum(if(kind = 'copy', n, 0)), 0)",
            min_rows="min(size)",
            max_rows="max(size)",
            mean_rows=f"{total_rows} / {pair_count}",
            stddev_rows=f"sqrt(try_divide({squared_deviations}, {pair_count} - 1))",
            **{
                f"p{q}_rows": value_at_sql(
                    "size", f"({q} * (n_total - 1) + 50) div 100"
                )
                for q in (25, 50, 75)
            },
        )
    )


def sample_duplicate_pairs(
    raw_orders: DataFrame, sizes: Sequence[int] = EXAMPLE_SIZES
) -> DataFrame:
    """Return all raw rows of two example pairs for each of `sizes` and for the largest observed size.

    If no pair has a requested size, the next larger pairs are used instead. Ties go to the smallest ids.
    """
    valid_orders = raw_orders.filter(f"{ORDER} IS NOT NULL AND {ITEM} IS NOT NULL")
    pairs = (
        valid_orders.groupBy(*ORDER_ITEM_KEY)
        .agg(*named(n_rows="count(1)"))
        .filter("n_rows > 1")
    )
    # `wanted` = 0 is a sentinel for the largest size. Spark applies the rank filter before the window's shuffle.
    size_window = (
        f"PARTITION BY wanted ORDER BY if(wanted = 0, -n_rows, n_rows), {ORDER}, {ITEM}"
    )
    examples = (
        pairs.withColumn("wanted", F.explode(F.lit([0, *sizes])))
        .filter("n_rows >= wanted")
        .withColumn("place", F.expr(f"row_number() OVER ({size_window})"))
        .filter(f"place <= {EXAMPLES_PER_SIZE}")
        .withColumn("nearest_size", F.expr(f"first(n_rows) OVER ({size_window})"))
        .withColumn("target_n", F.expr("if(wanted = 0, nearest_size, wanted)"))
        .filter("n_rows = target_n OR nearest_size != target_n")
        .select("target_n", "n_rows", *ORDER_ITEM_KEY)
        .distinct()
    )
    # Safe to broadcast: at most EXAMPLES_PER_SIZE rows per requested size.
    return valid_orders.join(F.broadcast(examples), ORDER_ITEM_KEY).selectExpr(
        "target_n", "n_rows", *raw_orders.columns
    )
