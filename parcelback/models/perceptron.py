"""Loss and gradient of MLlib's binary perceptron with one hidden layer, aggregated in Spark over cached blocks.

MLlib converts, scales and stacks all rows again each time training resumes. This module builds the blocks once.
"""

import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from parcelback.models.lbfgs import Point
from parcelback.models.passes import freeze_imports

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, each partition is split into stacks of rows, and the training loss is the mean of the per-stack means.
_STACK_ROWS = 128
_BLOCK_ROWS = 64 * _STACK_ROWS


def _build_blocks(lines: pa.Table, row_weight: float) -> Iterator[pa.RecordBatch]:
    """Split sparse and dense rows into separate blocks, dropping each block's all-zero features."""
    inputs = (
        lines["inputs"].combine_chunks().flatten().to_numpy().reshape(len(lines), -1)
    )
    labels = lines["returned"].to_numpy()
    is_sparse = 2 * np.count_nonzero(inputs, axis=1) < inputs.shape[1]
    for mask in filter(np.any, (is_sparse, ~is_sparse)):
        values = inputs[mask].T
        feature_indices = np.flatnonzero(values.any(axis=1))
        block = (
            feature_indices,
            np.ascontiguousarray(values[feature_indices]),
            labels[mask],
            row_weight,
        )
        yield pa.record_batch([[pickle.dumps(block)]], ["block"])


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= _BLOCK_ROWS:
            yield from _build_blocks(table[:_BLOCK_ROWS], 1 / _STACK_ROWS)
            table = table[_BLOCK_ROWS:]
        buffer = table.to_batches()
    if buffer:
        n_stacked = len(table) - len(table) % _STACK_ROWS
        for chunk in filter(len, (table[:n_stacked], table[n_stacked:])):
            yield from _build_blocks(chunk, 1 / min(len(chunk), _STACK_ROWS))


@contextmanager
def cached_blocks(lines: DataFrame) -> Iterator[RDD]:
    """Yield a cached RDD of (feature indices, feature values, labels, row weight) blocks.

    `lines` is a materialized DataFrame with `inputs` and `returned` columns.
    """
    blocks = lines.mapInArrow(_to_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def _unpack_layers(weights: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> tuple:
    """Unpack MLlib's weights into a hidden layer over unscaled inputs and a single output, the logit of a return."""
    n_hidden = (len(weights) - 2) // (len(mean) + 3)
    hidden_params, output_params = np.split(weights, [(len(mean) + 1) * n_hidden])
    hidden_params = hidden_params.reshape(-1, n_hidden)
    logit_params = output_params[1::2] - output_params[::2]
    hidden_weights = hidden_params[:-1] * scale[:, None]
    return (
        hidden_weights,
        hidden_params[-1] - mean @ hidden_weights,
        logit_params[:-1],
        logit_params[-1],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _forward(
    layers: tuple, feature_indices: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> tuple:
    """Run the forward pass on a block and return its per-row hidden activations, logits and total loss."""
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = hidden_weights[feature_indices].T @ inputs
    hidden += hidden_bias[:, None]
    logits = output_weights @ _sigmoid(hidden) + output_bias
    return (
        hidden,
        logits,
        (
            np.maximum(logits, 0) - logits * labels + np.log1p(np.exp(-np.abs(logits)))
        ).sum(),
    )


def _loss_sums(layers: tuple, block: tuple) -> np.ndarray:
    feature_indices, inputs, labels, _ = block
    return np.array(
        [
            len(labels),
            _forward(layers, feature_indices, inputs.astype(float), labels)[2],
        ]
    )


def _gradient_sums(layers: tuple, block: tuple) -> np.ndarray:
    """Return a block's weighted row count, total loss and gradient with respect to each parameter in `layers`."""
    (hidden_weights, _, output_weights, _), (
        feature_indices,
        inputs,
        labels,
        row_weight,
    ) = (layers, block)
    inputs = inputs.astype(float)
    hidden, logits, loss = _forward(layers, feature_indices, inputs, labels)
    errors = _sigmoid(logits) - labels
    hidden_errors = 1 - hidden
    hidden_errors *= hidden
    hidden_errors *= errors
    hidden_grad = np.zeros((len(hidden_weights) + 1, len(output_weights)))
    hidden_grad[feature_indices], hidden_grad[-1] = (
        inputs @ hidden_errors.T,
        hidden_errors.sum(axis=1),
    )
    return row_weight * np.concatenate(
        [
            [len(errors), loss],
            (hidden_grad * output_weights).ravel(),
            hidden @ errors,
            [errors.sum()],
        ]
    )


def _average_over_blocks(
    blocks: RDD, sum_fn: Callable[[tuple], np.ndarray]
) -> np.ndarray:
    """Sum `sum_fn` over all blocks and divide by the leading count. A fixed summation order keeps it deterministic."""

    def sum_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        freeze_imports()
        yield sum(map(sum_fn, partition))

    total = sum(blocks.mapPartitions(sum_partition).collect())
    return total[1:] / total[0]


def log_loss(
    blocks: RDD, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray
) -> float:
    """Compute the mean log loss over all rows, with inputs standardized as `(inputs - mean) * scale`."""
    return float(
        _average_over_blocks(
            blocks, partial(_loss_sums, _unpack_layers(weights, mean, scale))
        )[0]
    )


def training_loss(
    blocks: RDD, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray
) -> Point:
    """Compute the training loss and its gradient, with inputs standardized as `(inputs - mean) * scale`."""
    layers = hidden_weights, hidden_bias, _, _ = _unpack_layers(weights, mean, scale)
    means = _average_over_blocks(blocks, partial(_gradient_sums, layers))
    (loss,), weight_grad, bias_grad, output_grad = np.split(
        means, np.cumsum([1, hidden_weights.size, hidden_bias.size])
    )
    weight_grad = (
        weight_grad.reshape(hidden_weights.shape) - np.outer(mean, bias_grad)
    ) * scale[:, None]
    return Point(
        weights,
        loss,
        np.concatenate(
            [weight_grad.ravel(), bias_grad, np.outer(output_grad, [-1, 1]).ravel()]
        ),
    )
