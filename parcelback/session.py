"""Spark session creation, temporary configuration and concurrent job submission."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults applied while the library writes a table, unless already set on the session.
EXECUTION_SETTINGS = {
    # Use a shuffled hash join to avoid sorting wide rows when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have at most three partition values, so a task can write them all without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
# The JVM never JIT-compiles methods over 8,000 bytes, and whole-stage codegen for model inputs exceeds that.
# Excluding operators on wide rows from codegen lets the narrow joins between them still run as one compiled loop.
MODEL_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "25",
}
SESSION_SETTINGS = {
    **EXECUTION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows expand to about twenty times their on-disk size when a task sorts or hashes them.
_STORED_BYTES_PER_TASK = 8 << 20

_settings_ref_counts: Counter = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("parcelback").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_defaults(
    spark: SparkSession, settings: Mapping[str, str] = EXECUTION_SETTINGS
) -> Iterator[None]:
    """Apply the settings not already set on the session, and unset each when the last context using it exits."""
    with _ref_counts_lock:
        keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _settings_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_task_size(
    spark: SparkSession, stored_bytes: int
) -> AbstractContextManager[None]:
    """Scale the partition count with input size to avoid spills. Explicit session settings take precedence."""
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(stored_bytes / _STORED_BYTES_PER_TASK)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": _STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * _STORED_BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return with_defaults(spark, {key: str(value) for key, value in settings.items()})


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
