"""Batch and streaming readers. Each table is a single file or a directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelback.sources import files
from parcelback.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the physical lines of a UTF-8 file, directory or glob, and each file's first line as its `header`."""
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.expr(
            "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS raw_line"
        ),
        *(
            F.col(f"_metadata.{field}").alias(field)
            for field in ("file_path", "file_name", "file_block_start")
        ),
    )
    first_block_df = lines_df.where("file_block_start = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers_df = first_block_df.groupBy("file_path").agg(
        F.min_by("raw_line", "place").alias("header")
    )
    return lines_df.drop("file_block_start"), headers_df


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
