from datetime import date, timedelta

import pytest

from parcelback.operators import cleaning, encoding, features, history
from parcelback.plans import features as jobs
from parcelback.sources.readers import create_small_df
from parcelback.sources.workspace import materialize
from tests import odd_tables
from tests.support import assert_same_rows, make_input_df, make_order, read_report

DAY = date(2025, 9, 15)


def make_lines_at_day_offsets(spark, *days_ago, **fields):
    rows = [
        make_order(str(DAY - timedelta(days=n)), deliveryorder_id=i, **fields)
        for i, n in enumerate(days_ago)
    ]
    return cleaning.clean_orders(make_input_df(spark, "order_lines", rows))


def get_latest_row(history_df):
    return max(history_df.collect(), key=lambda row: row.as_of_date)


def test_windows_include_start_date_and_exclude_current_date(spark):
    lines_df = make_lines_at_day_offsets(
        spark, 31, 30, 8, 7, 1, 0, 0, is_return=True, order_price=2.0
    )
    row = get_latest_row(history.daily_history(lines_df, ["buyer_id"]))
    assert (
        row.past_orders,
        row.past_30d_orders,
        row.past_7d_returns,
        row.past_price_sum,
    ) == (5, 4, 2, 10)
    assert row.last_order_date == DAY - timedelta(days=1)


def test_missing_labels_and_prices_aggregate_to_zero(spark):
    first, second = sorted(
        history.daily_history(
            make_lines_at_day_offsets(spark, 1, 0), ["buyer_id"]
        ).collect()
    )
    assert (
        first.past_orders,
        first.past_returns,
        first.past_price_sum,
        first.last_order_date,
    ) == (0, 0, 0, None)
    assert (second.past_orders, second.past_returns, second.past_price_sum) == (1, 0, 0)


@pytest.mark.parametrize(("lag_days", "settled"), [(0, 3), (6, 2), (7, 1), (8, 0)])
def test_labels_are_counted_only_after_lag(spark, lag_days, settled):
    lines_df = make_lines_at_day_offsets(spark, 8, 7, 1, 0, is_return=True)
    row = get_latest_row(history.lagged_label_history(lines_df, ["buyer_id"], lag_days))
    assert (row.past_orders, row.settled_orders, row.settled_returns) == (
        3,
        settled,
        settled,
    )


def test_features_do_not_leak_same_day_or_future_labels(spark, tmp_path):
    tables = odd_tables.generate_tables()
    distinct = [
        row | {"buyer_terminal": str(i)} for i, row in enumerate(tables["order_lines"])
    ]

    def build_features_to_cutoff(name: str, orders: list[dict]):
        data_dir = odd_tables.write(tmp_path / name, tables | {"order_lines": orders})
        return (
            jobs.build_feature_table(spark, data_dir)
            .filter(f"order_create_date <= '{DAY}'")
            .drop("is_return")
        )

    flipped = [
        (
            row | {"is_return": not row["is_return"]}
            if (row["order_create_date"] or "") >= str(DAY)
            else row
        )
        for row in distinct
    ]
    assert_same_rows(
        build_features_to_cutoff("flipped", flipped).collect(),
        build_features_to_cutoff("plain", distinct).collect(),
    )


def test_layers_have_expected_feature_counts_and_reject_leaky_columns(spark):
    assert [
        len(set(features.get_features_up_to_layer(layer)))
        for layer in features.FEATURES_BY_LAYER
    ] == [24, 51, 55, 65]
    with pytest.raises(ValueError, match="cancel_date"):
        features.select_features(
            make_lines_at_day_offsets(spark, 0), ["order_price", "cancel_date"]
        )


def test_splits_are_written_separately_and_audited(spark, odd_dir, tmp_path):
    rows = jobs.features_base(spark, odd_dir, str(tmp_path)).collect()
    audit = read_report(tmp_path, "features_base_audit")
    for split in ("train", "holdout", "test"):
        labels = [row.is_return for row in rows if row.split == split]
        stored_df = spark.read.parquet(f"{tmp_path}/features_base/split={split}")
        assert stored_df.count() == audit[split]["n_rows"] == len(labels)
        assert ("is_return" in stored_df.columns) == (split != "test")
    train_labels = [
        row.is_return
        for row in rows
        if row.split == "train" and row.is_return is not None
    ]
    assert audit["train"]["return_rate"] == pytest.approx(
        sum(train_labels) / len(train_labels)
    )


def test_builds_individual_splits_and_does_not_read_incomplete_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    full_df = jobs.build_feature_table(spark, odd_dir, layer=2)
    for split in ("holdout", "test"):
        jobs.build_feature_table(spark, odd_dir, str(tmp_path), layer=2, splits=[split])
        stored_df = jobs.read_feature_table(spark, str(tmp_path))
        assert_same_rows(
            stored_df.collect(), full_df.filter(f"split = '{split}'").collect()
        )
    monkeypatch.setattr(jobs, "write_splits", interrupt_write)
    with pytest.raises(InterruptedError):
        jobs.build_feature_table(spark, odd_dir, str(tmp_path), layer=1)
    assert jobs.read_feature_table(spark, str(tmp_path)) is None


def test_unseen_and_null_categories_are_encoded_as_minus_one(spark):
    def make_cities_df(*names):
        return create_small_df(
            spark,
            [{"name": name, "city": name} for name in names],
            "name string, city string",
        )

    dictionary_df = materialize(
        encoding.build_dictionary(make_cities_df("b", "B", "", None), ["city"])
    )
    encoded_df = encoding.apply_dictionary(
        make_cities_df("", "B", "b", "new", None), dictionary_df, ["city"]
    )
    assert dict(encoded_df.collect()) == {"": 0, "B": 1, "b": 2, "new": -1, None: -1}
