"""Tests for packing the input tables of a join chain."""

import threading

from parcelback.operators import features, packing
from parcelback.plans.features import FeatureInputs
from parcelback.plans.inputs import Exports
from tests.support import assert_same_rows


def test_packing_profiles_tables_concurrently_and_preserves_rows(
    spark, odd_dir, monkeypatch
):
    def number_fields_after_barrier(table):
        barrier.wait()
        return original_number_fields(table)

    inputs = FeatureInputs.prepare(Exports(spark, odd_dir), 1)
    # One thread per table: order lines, payments, sellers and buyers.
    barrier = threading.Barrier(4, timeout=20)
    original_number_fields = packing._number_fields
    monkeypatch.setattr(packing, "_number_fields", number_fields_after_barrier)
    baseline_df, packed_df = (
        features.add_layers(inputs.listed, inputs.lookups, 1, packed=flag)
        for flag in (False, True)
    )
    assert_same_rows(
        packed_df.select(*baseline_df.columns).collect(), baseline_df.collect()
    )
