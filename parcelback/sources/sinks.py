"""Writers for tables and reports. Audit metrics are collected during the write to avoid a second scan."""

import logging
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from parcelback.config import LABEL, SPLITS
from parcelback.functions.reshape import named
from parcelback.session import with_defaults
from parcelback.sources import files

log = logging.getLogger(__name__)

COMPRESSION = "zstd"


class WriteResult(NamedTuple):
    """A written table, read back from storage, and the audit metrics collected during the write."""

    rows: DataFrame
    audit: dict


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        stored_df
        if stored_df.columns == rows.columns
        else stored_df.selectExpr(*rows.columns)
    )


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: Mapping[str, str],
    partition_by: list[str],
    **options,
) -> WriteResult:
    """Overwrite `path` with compressed Parquet, recording the SQL aggregates in `metrics` as the audit."""
    observation = Observation()
    writer = rows.observe(observation, *named(**metrics)).write.options(**options)
    with with_defaults(rows.sparkSession):
        writer.parquet(
            path, mode="overwrite", partitionBy=partition_by, compression=COMPRESSION
        )
    return WriteResult(_read_back(rows, path), observation.get)


def write_table(
    rows: DataFrame, path: str, row_group_bytes: int | None = None
) -> WriteResult:
    """Overwrite `path` with a compressed Parquet table, recording `n_rows` in the audit."""
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    result = write_with_metrics(rows, path, {"n_rows": "count(1)"}, [], **options)
    log.info("wrote %s: %s", path, result.audit)
    return result


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, partition_values: Iterable[str]
) -> WriteResult:
    """Write a partitioned table in a single pass, with each partition at `<path>/<partition_col>=<value>`.

    For each of `partition_values`, the audit records `n_rows` and, if the label column is present, `return_rate`.
    """
    templates = {"n_rows": "count_if({})"}
    if LABEL in rows.columns:
        templates["return_rate"] = f"avg(if({{}}, int({LABEL}), null))"
    metrics = {
        f"{value}_{name}": template.format(f"{partition_col} = '{value}'")
        for value in partition_values
        for name, template in templates.items()
    }
    stored_df, observed = write_with_metrics(rows, path, metrics, [partition_col])
    audit = {
        value: {name: observed[f"{value}_{name}"] for name in templates}
        for value in partition_values
    }
    log.info("wrote %s: %s", path, audit)
    return WriteResult(stored_df, audit)


def write_splits(labelled_df: DataFrame, test_df: DataFrame, path: str) -> WriteResult:
    """Write one partition per split. The test partition omits the label column, which reads back as null."""
    audit = write_partitioned(labelled_df, path, "split", SPLITS).audit
    audit["test"] |= write_table(
        test_df.drop("split", LABEL), f"{path}/split=test"
    ).audit
    return WriteResult(_read_back(labelled_df, path), audit)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header."""
    rows.write.csv(path, mode="overwrite", header=True, escape='"')
    log.info("wrote %s", path)


def write_report(spark: SparkSession, folder: str, name: str, content: object) -> None:
    """Write a small report as `<folder>/<name>.json`."""
    files.write_json(spark, f"{folder}/{name}.json", content)
    log.info("wrote %s/%s.json", folder, name)


def publish_audit(result: WriteResult, folder: str, name: str) -> DataFrame:
    """Write a table's audit metrics and schema to `<folder>/<name>_audit.json` and return its DataFrame."""
    write_report(
        result.rows.sparkSession,
        folder,
        f"{name}_audit",
        result.audit | {"schema": dict(result.rows.dtypes)},
    )
    return result.rows


def log_failed_checks(results: Iterable[Mapping]) -> None:
    """Log a warning for each failed check. The caller decides whether to abort."""
    for result in results:
        if not result["passed"]:
            log.warning("check failed: %s", dict(result))
