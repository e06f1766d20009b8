"""Where outputs and intermediate tables go: the shared folder named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from parcelback.session import is_local, with_defaults
from parcelback.sources import files

Store = Callable[..., DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return this library's path in the shared directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelback-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/parcelback"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for this run of `job_name`."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


@cache
def _scratch_folder(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def _materialize_to_folder(
    folder: str, rows: DataFrame, parts_by: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    with with_defaults(rows.sparkSession):
        rows.write.parquet(path, partitionBy=parts_by, compression="zstd")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.selectExpr(*rows.columns) if parts_by else stored_df


def materialize(rows: DataFrame, parts_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a temporary Parquet table that is deleted when the application exits.

    Unlike a cache, it survives executor loss. It also supports column pruning and has a known size.
    If `parts_by` is given, the table is partitioned by that column to enable partition pruning.
    """
    spark = rows.sparkSession
    return _materialize_to_folder(
        _scratch_folder(spark, shared_folder(spark)), rows, parts_by
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a `materialize` function whose tables are deleted on context exit. Write final results elsewhere."""
    with files.temporary_folder(spark, shared_folder(spark)) as folder:
        yield partial(_materialize_to_folder, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves the partitioning and row order seeded training needs."""
    folder = shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    with with_defaults(rows.sparkSession):
        return rows.checkpoint()
