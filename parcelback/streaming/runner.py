"""Sources, sinks and settings shared by all streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from parcelback.functions.text import digest_sql
from parcelback.session import (
    EXECUTION_SETTINGS,
    is_local,
    shuffle_partitions,
    with_defaults,
)
from parcelback.sources import files
from parcelback.sources.readers import create_small_df, stream_table
from parcelback.sources.sinks import COMPRESSION, write_table
from parcelback.sources.upsert import UpsertTable
from parcelback.sources.workspace import Store, scratch_tables

ORIGIN = "origin"

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Coalescing small partitions would reintroduce skew for a hot key, whose join output can far exceed its input.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and state partitioning options for a streaming job.

    `files_per_batch` limits the micro-batch size. Without an `interval`, the job processes the available files and
    returns; with one, such as "5 minutes", it keeps running. `state_partitions` only takes effect on a job's first
    run. It defaults to the session's shuffle partition count, capped at the number of cores in local mode.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however far apart they arrive. As in batch mode, -0.0 equals 0.0.

    The state holds one digest per distinct row. Unlike in batch mode, Spark does no map-side deduplication before
    shuffling a stream. Deduplicating each Arrow batch first keeps millions of duplicates from skewing one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    normalized_df = df.withColumns(
        {name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    pre_deduped_df = normalized_df.mapInArrow(deduplicate_batches, df.schema)
    return (
        pre_deduped_df.withColumn("digest", F.expr(digest_sql(df.columns)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def with_origin(source_df: DataFrame) -> DataFrame:
    """Add `origin`, a hash of the file path and row index that distinguishes duplicates and is stable on replay."""
    return source_df.withColumn(
        ORIGIN, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads from `data_dir` and writes its tables and checkpoints to `folder`."""

    spark: SparkSession
    data_dir: str
    folder: str
    pace: TriggerConfig = AVAILABLE_NOW

    def source(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, self.pace.files_per_batch)

    def append(
        self, df: DataFrame, table: str, quarantine_df: DataFrame | None = None
    ) -> DataFrame:
        """Append `df` to a Parquet table with exactly-once semantics and return the full table."""
        self._run({table: self._appender(df, table)}, quarantine_df)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{table}")

    def append_batches(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, Store], DataFrame],
        table: str,
        schema: str | StructType,
    ) -> DataFrame:
        """Apply `transform` to each micro-batch, append the result and return the full table.

        Each micro-batch writes to its own directory, which is overwritten on replay, giving exactly-once output.
        """
        path = f"{self.folder}/{table}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_tables(batch_df.sparkSession) as materialize:
                write_table(
                    transform(materialize(batch_df), materialize),
                    f"{path}/batch={batch_id}",
                )

        self._run({table: df.writeStream.foreachBatch(write_batch)}, None)
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch")

    def append_with_past(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, DataFrame | None, Store], DataFrame],
        table: str,
        schema: str,
    ) -> DataFrame:
        """Apply `transform` to each micro-batch and any earlier input, append the result and return the full table.

        Input rows are retained in `<table>_arrivals`. Each result is committed to a staging directory and then moved
        into the table. A replay moves only the remaining staged files, giving exactly-once output.
        """
        path = f"{self.folder}/{table}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            staging_path = f"{path}_pending/batch={batch_id}"
            if not files.exists(spark, f"{staging_path}.json"):
                new_df = write_table(batch_df, f"{path}_arrivals/batch={batch_id}").rows
                arrivals_df = spark.read.schema(batch_df.schema).parquet(
                    f"{path}_arrivals"
                )
                history_df = (
                    arrivals_df.filter(f"batch < {batch_id}").drop("batch")
                    if batch_id
                    else None
                )
                with scratch_tables(spark) as materialize, with_defaults(
                    spark, _NO_COALESCE_SETTINGS
                ):
                    files.commit_json(
                        spark,
                        f"{staging_path}.json",
                        write_table(
                            transform(new_df, history_df, materialize), staging_path
                        ).audit,
                    )
            files.move_part_files(spark, staging_path, path)

        self._run({table: df.writeStream.foreachBatch(write_batch)}, None)
        if not files.exists(self.spark, path):
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def upsert(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        quarantine_df: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert an aggregation's updated rows after each micro-batch and return the full table.

        The rows are totals, not increments, so replaying a batch after a restart is idempotent.
        """
        target = UpsertTable(self.spark, f"{self.folder}/{table}", keys)
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: target.upsert(batch_df)
        )
        self._run({table: writer}, quarantine_df)
        return (
            target.read()
            if target.version()
            else create_small_df(self.spark, [], df.schema)
        )

    def _appender(self, df: DataFrame, table: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").options(
            path=f"{self.folder}/{table}", compression=COMPRESSION
        )

    @contextmanager
    def _state_partitions(self) -> Iterator[None]:
        """Temporarily set the number of state partitions. Each opens its own stores, and AQE cannot coalesce them."""
        key = "spark.sql.shuffle.partitions"
        sc = self.spark.sparkContext
        with _query_start_lock:
            previous, default = self.spark.conf.get(key, None), shuffle_partitions(
                self.spark
            )
            if is_local(self.spark):
                default = min(default, sc.defaultParallelism)
            self.spark.conf.set(key, self.pace.state_partitions or default)
            try:
                yield
            finally:
                if previous is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, previous)

    def _run(
        self, writers: dict[str, DataStreamWriter], quarantine_df: DataFrame | None
    ) -> None:
        if quarantine_df is not None:
            writers = writers | {
                "quarantine": self._appender(quarantine_df, "quarantine")
            }
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with with_defaults(
                self.spark, EXECUTION_SETTINGS | _STATE_SETTINGS
            ), self._state_partitions():
                for name, writer in writers.items():
                    checkpoint_path = f"{self.folder}/checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_path
                        )
                    )
            # Poll the queries in turn so a failure in either is raised even while the other is still running.
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
