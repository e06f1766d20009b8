"""Tests for network training, which should match MLlib's weights while preparing the input rows only once."""

from dataclasses import replace

import pytest

from parcelback.models import sequence

SETTINGS = sequence.NetworkSettings(hidden_units=3, max_iterations=20)
N_TRAIN = 31_000


@pytest.fixture
def sequences(spark):
    """Return labeled sequences where one feature is constant and four are zero in every other row."""
    return spark.range(N_TRAIN + 2000).selectExpr(
        f"if(id < {N_TRAIN}, 'train', 'holdout') AS split",
        "transform(sequence(0, 5), i -> float(if(i = 5, 7, if(i = 0, 1, id % 2) * hash(id, i) / 2e9))) AS sequence",
        "sequence[0] + sequence[1] * sequence[2] + hash(id) / 2e9 > 0.8 AS is_return",
    )


def test_extra_training_rounds_do_not_rescan_checkpoint(spark, sequences, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_checkpoint = sequence.checkpoint

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        sequence,
        "checkpoint",
        lambda df: original_checkpoint(df).mapInArrow(count_rows, df.schema),
    )
    sequence.fit_network(sequences, replace(SETTINGS, spell=1, max_iterations=3))
    assert rows_read.value == 2 * N_TRAIN + 2000
