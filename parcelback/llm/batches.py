"""Helpers for applying vectorized functions to a column in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from parcelback.llm.columns import PassthroughColumns

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class _CloudpickleWrapper:
    """Wrapper that unpickles as its value. Uses cloudpickle to include the class definition, which pickle omits."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each slice is a single row or its first column is at most `SLICE_BYTES`."""
    if batch.num_rows > 1 and batch.column(0).nbytes > SLICE_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` over slices of at most `SLICE_BYTES`, measured on the first column.

    With Spark's default batch size, text would cost each task on the order of 100 MB of off-heap memory, so a small
    size is set unless the session already configures one. The setting is not restored, because evaluation is lazy.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    return df.mapInArrow(
        lambda batches: func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ),
        schema,
    )


def map_column(
    df: DataFrame,
    value: Column,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] | None,
) -> DataFrame:
    """Apply `kernel` to slices of `value`. Return the `keep` columns plus the results, whose schema is `output_ddl`."""
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = PassthroughColumns(df, keep, output_schema.names)
    input_df = df.select(value.alias("value"), *passthrough.renamed)
    schema = StructType([*input_df.schema.fields[1:], *output_schema.fields])
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                (
                    result.cast(arrow_type)
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
                for result, arrow_type in zip(
                    kernel(batch.column(0)), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *results], names)

    return map_slices(input_df, apply_kernel, schema).select(
        *passthrough.restored, *output_schema.names
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on all input bits."""
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
