"""Smoothed target encoding and dictionary encoding for categorical features, plus class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelback.config import DIMENSIONS, LABEL, SMOOTHING, Smoothing
from parcelback.functions.numbers import smoothed_rate
from parcelback.functions.reshape import to_column_exprs, unpivot_expressions
from parcelback.functions.text import category_text_sql
from parcelback.operators.history import COUNTERS
from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.operators.ranking import with_row_number

CATEGORY_KEY = ["dimension", "category"]
MISSING = "__missing__"

_DOWNCAST_TYPES = {"double": "float", "bigint": "int"}


def unpivot_dimensions(lines_with_listing: DataFrame) -> DataFrame:
    """Unpivot micro-category and city into `dimension` and `category`, dropping null categories."""
    return lines_with_listing.select(
        unpivot_expressions(DIMENSIONS, *CATEGORY_KEY), "*"
    ).filter("category IS NOT NULL")


def target_encoding(
    history: DataFrame, name: str, smoothing: Smoothing = SMOOTHING
) -> DataFrame:
    """Replace the counters of a daily or frozen history with the smoothed return rate `name` and `<name>_count`."""
    rate = smoothed_rate("past_returns", "past_orders", smoothing)
    return history.withColumns(
        {name: rate, f"{name}_count": F.col("past_orders")}
    ).drop(*COUNTERS)


def category_text_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each categorical column to a SQL expression that converts it to a string."""
    return {
        column: category_text_sql(column, df.schema[column].dataType)
        for column in columns
    }


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `column_name` and `category`, including nulls, in a single pass."""
    unpivoted_df = df.select(
        unpivot_expressions(category_text_exprs(df, columns), "column_name", "category")
    )
    return unpivoted_df.groupBy("column_name", "category").agg(F.expr("count(1) AS n"))


def build_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct non-null values, in code point order."""
    categories = value_counts(df, columns).filter("category IS NOT NULL").drop("n")
    ranked_df = with_row_number(categories, ["column_name"], ["category"], "rank")
    return ranked_df.selectExpr("column_name", "category", "int(rank - 1) AS code")


def apply_dictionary(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace categories with their codes from a materialized dictionary. Null and unseen values map to -1."""
    encoded_df = df.withColumns(to_column_exprs(category_text_exprs(df, columns)))
    for column in columns:
        codes = dictionary.filter(f"column_name = '{column}'")
        codes = codes.selectExpr(f"category AS {column}", f"code AS {column}_code")
        encoded_df = join_with_auto_broadcast(encoded_df, codes, [column])
    return encoded_df.selectExpr(
        *(f"coalesce({c}_code, -1) AS {c}" if c in columns else c for c in df.columns)
    )


def downcast_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Downcast the 64-bit numeric columns in `columns` to 32 bits."""
    casts = {
        c: f"{_DOWNCAST_TYPES[dtype]}({c})"
        for c, dtype in df.dtypes
        if c in columns and dtype in _DOWNCAST_TYPES
    }
    return df.withColumns(to_column_exprs(casts))


def positive_class_weight(n_positive: int, n_negative: int) -> float:
    """Return the weight that balances the positive class (returned lines) against the negative class."""
    return n_negative / n_positive if n_positive else 1.0


def class_weight(positive_weight: float) -> Column:
    """Build the sample weight column: `positive_weight` for positives, 1 for negatives and null if unlabelled."""
    is_return = F.col(LABEL).cast("boolean")
    return F.when(is_return, float(positive_weight)).when(~is_return, 1.0)
