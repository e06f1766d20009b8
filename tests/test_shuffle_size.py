"""Tests for shuffle counts and partition sizing in the feature jobs."""

import re

import pytest

from parcelback import session
from parcelback.operators import features, payments
from parcelback.operators.joins import NO_HOT_KEYS, HotKeys
from parcelback.plans.inputs import JOIN_KEYS, Exports
from parcelback.sources.workspace import materialize
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    settings,
)


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\b", get_physical_plan(df), re.MULTILINE))


@pytest.fixture(scope="module")
def source(spark, odd_dir):
    return Exports(spark, odd_dir)


@pytest.fixture(scope="module")
def lines(source):
    return materialize(source.lines())


def test_shuffle_partitions_scale_with_input_size_only_inside_workspace(
    source, monkeypatch
):
    def get_partition_count() -> int:
        return int(
            re.search(
                r"hashpartitioning\(.*, (\d+)\)",
                get_physical_plan(source.users().repartition("user_id")),
            )[1]
        )

    monkeypatch.setattr(session, "_STORED_BYTES_PER_TASK", 100)
    default_count = get_partition_count()
    with source.workspace():
        assert get_partition_count() > 2 * default_count
    assert get_partition_count() == default_count


def test_payment_totals_use_one_shuffle(source):
    assert count_shuffles(source.payment_totals()) == 1
    payments_df = source.payments()
    hot_keys = HotKeys(
        {"deliveryorder_id": [(payments_df.first().deliveryorder_id, 4)]}
    )
    assert_same_rows(
        payments.payment_totals(payments_df, hot_keys).collect(),
        payments.payment_totals(payments_df).collect(),
    )


def test_each_entity_history_uses_one_shuffle(lines):
    assert [
        count_shuffles(history_df)
        for history_df in features.entity_history(lines, hot=NO_HOT_KEYS).values()
    ] == [1, 1, 1]
    hot_keys = HotKeys.measure(lines, JOIN_KEYS, ())
    assert any(hot_keys.salts.values())
    for entity, history_df in features.entity_history(lines, hot=hot_keys).items():
        assert_same_rows(
            history_df.collect(), features.entity_history(lines)[entity].collect()
        )


def test_payment_totals_as_of_order_use_one_shuffle_per_join_side(spark, source, lines):
    with settings(spark, LARGE_INPUT_SETTINGS):
        totals_df = payments.payment_totals_as_of_order(
            lines, source.payments(), NO_HOT_KEYS
        )
        assert count_shuffles(totals_df) == 2
    assert_same_rows(
        totals_df.collect(),
        payments.payment_totals_as_of_order(lines, source.payments()).collect(),
    )
