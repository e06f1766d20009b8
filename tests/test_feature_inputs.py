"""Test the preparation of order lines and lookup tables for a feature table."""

import threading

from parcelback.plans.features import FeatureInputs
from parcelback.plans.inputs import Exports


def test_hot_key_detection_runs_concurrently_for_orders_and_payments(spark, odd_dir):
    barrier = threading.Barrier(2, timeout=20)

    class BarrierExports(Exports):
        def hot_keys(self, *columns):
            barrier.wait()
            return super().hot_keys(*columns)

        def payment_totals(self):
            barrier.wait()
            return super().payment_totals()

    inputs = FeatureInputs.prepare(BarrierExports(spark, odd_dir), 1)
    source = Exports(spark, odd_dir)
    assert inputs.listed.count() == source.lines().count()
    assert inputs.lookups["paid"].count() == source.payment_totals().count()
