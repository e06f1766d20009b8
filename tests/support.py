"""Test helpers for comparing results with reference SQL and brute-force implementations."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb

from parcelback.sources.readers import create_small_df
from parcelback.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def _sort_key(row):
    """Sort by non-floats, then rounded floats (so noise in one column cannot override the next), then exact floats."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value if isinstance(value, float) else -math.inf for value in row]
    return (
        non_floats,
        [float(f"{value + 1e-7 * math.pi:.7g}") for value in floats],
        floats,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, wanted {expected_row}"


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types)), (
        result_df.dtypes,
        expected.columns,
        types,
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def pairwise_auc(scored) -> float:
    """Compute the AUC of (score, label) rows by comparing every positive with every negative."""
    positives = [score for score, label in scored if label]
    negatives = [score for score, label in scored if not label]
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def f1_at(scored, threshold: float) -> float:
    flagged_labels = [label for score, label in scored if score >= threshold]
    return (
        2
        * sum(flagged_labels)
        / (len(flagged_labels) + sum(label for _, label in scored))
    )


def best_threshold(scored) -> float:
    """Return the lowest threshold that maximizes F1, trying every distinct score."""
    return max(
        {score for score, _ in scored},
        key=lambda threshold: (f1_at(scored, threshold), -threshold),
    )


@contextmanager
def settings(spark, values: dict):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_input_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with an input table's schema; omitted columns are null."""
    return create_small_df(spark, rows, TABLE_SCHEMAS[table_name])


def make_order(day: str | None, **overrides) -> dict:
    """Build a raw order row; all IDs default to 1."""
    ids = dict.fromkeys(["deliveryorder_id", "item_id", "buyer_id", "seller_id"], 1)
    return ids | {"order_create_date": day} | overrides


def read_report(output_dir, name: str):
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def get_physical_plan(df) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()
