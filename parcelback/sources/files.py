"""Small-file I/O and directory listings via the Hadoop FileSystem API, supporting any path that Spark can read."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path or glob pattern, or zero if there are none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def move_part_files(spark: SparkSession, folder: str, table: str) -> None:
    """Move the Parquet files in `folder` to the `table` directory. Spark part file names are unique per write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, table)
    fs.mkdirs(hadoop_path)
    for name in (
        name for name in list_names(spark, folder) if name.endswith(".parquet")
    ):
        if not fs.rename(
            *(
                _resolve_hadoop_path(spark, f"{parent}/{name}")[1]
                for parent in (folder, table)
            )
        ):
            raise OSError(f"could not move {folder}/{name} into {table}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted when the application exits."""
    folder = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory in `parent` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small JSON document, serializing dates as strings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(content, indent=2, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()


def commit_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a JSON document atomically, raising `FileExistsError` if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was committed by another run")


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON completion marker. Return an empty dict if it is missing or truncated by an interrupted write."""
    try:
        return read_json(spark, path) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def table_size_bytes(table: DataFrame) -> int:
    """Estimate the size of a stored table, or of its selected columns, from Spark's file-based plan statistics."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
