"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def null_to_empty(name: str) -> Column:
    return F.coalesce(column(name), F.lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(name: str) -> Column:
    """Count the words in a column, delimited by ASCII whitespace. Return 0 for null."""
    return F.size(words(null_to_empty(name))).cast("long")


def null_safe_key(*names: str) -> Column:
    """Build a single null-safe join key from the given columns."""
    return F.to_json(F.struct(*map(column, names)))


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_row_struct(rows: DataFrame) -> tuple[DataFrame, str]:
    """Add a struct of all columns, for filters that pass rows unchanged. Return the DataFrame and the struct's name."""
    name = "whole_row"
    while name in map(str.lower, rows.columns):
        name += "_"
    return rows.withColumn(name, F.struct(*map(column, rows.columns))), name


class PassthroughColumns:
    """Input columns passed through an operator under temporary aliases, to avoid collisions with its internal columns.

    `keep` lists the columns, or None for all. An operator output in `output_cols` replaces any input of the same name.
    """

    def __init__(
        self, rows: DataFrame, keep: Sequence[str] | None, output_cols: Iterable[str]
    ) -> None:
        replaced_cols = {name.lower() for name in output_cols}
        keep_cols = [
            name
            for name in (rows.columns if keep is None else keep)
            if name.lower() not in replaced_cols
        ]
        self.names = [f"carried_{i}" for i in range(len(keep_cols))]
        self.renamed = [
            column(name).alias(alias) for name, alias in zip(keep_cols, self.names)
        ]
        self.restored = [
            F.col(alias).alias(name) for name, alias in zip(keep_cols, self.names)
        ]
