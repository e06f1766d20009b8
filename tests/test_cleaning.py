from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from parcelback import Calendar
from parcelback.functions.dates import parse_timestamp
from parcelback.operators import cleaning
from parcelback.operators.payments import payment_totals
from parcelback.plans import cleaning as jobs
from parcelback.sources.readers import create_small_df
from tests.odd_tables import UNPARSEABLE_DATES
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_order,
    read_report,
    settings,
)


def test_parse_timestamp_accepts_only_valid_values_in_strict_format(spark):
    parseable = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-08-01 23:59:59": datetime(2025, 8, 1, 23, 59, 59),
        "2025-08-01 00:00:00.5": datetime(2025, 8, 1, 0, 0, 0, 500000),
        "2025-08-01 00:00:00.000001": datetime(2025, 8, 1, 0, 0, 0, 1),
    }
    expected = parseable | dict.fromkeys(
        [*UNPARSEABLE_DATES, "2025", "2025-08-01 10:00:00Z", "２０２５-08-01", None]
    )
    input_df = create_small_df(
        spark, [{"text": text} for text in expected], "text string"
    )
    assert dict(input_df.select("text", parse_timestamp("text")).collect()) == expected


def test_deduplicates_after_parsing_dates_and_before_masking_test_labels(spark):
    rows = [
        make_order("2025-08-01", is_pod=True, row_index=1),
        make_order("2025-08-01 10:00:00", is_pod=False, row_index=2),
        make_order("2025-08-01", order_price=5.0),
        make_order("2025-10-01", is_return=False),
        make_order("2025-10-01"),
        make_order("2025-10-10 23:59:59"),
        make_order("2025-10-11"),
        make_order("2025-02-30"),
    ]
    lines_df = cleaning.clean_orders(make_input_df(spark, "order_lines", rows))
    assert dict(lines_df.groupBy("split").count().collect()) == {"train": 2, "test": 3}
    assert lines_df.filter("split = 'test' AND is_return IS NOT NULL").isEmpty()


def test_split_calendar_is_configurable(spark):
    calendar = Calendar(
        date(2030, 1, 1), date(2030, 1, 2), date(2030, 1, 3), date(2030, 1, 3)
    )
    raw_df = make_input_df(
        spark, "order_lines", [make_order(f"2030-01-0{day}") for day in range(1, 5)]
    )
    lines_df = cleaning.clean_orders(raw_df, calendar).orderBy("order_create_date")
    assert [line.split for line in lines_df.collect()] == ["train", "holdout", "test"]
    with pytest.raises(ValueError, match="periods"):
        Calendar(holdout_start=date(2025, 10, 5))


def test_lifetime_days_truncates_toward_zero_regardless_of_time_zone(spark):
    spans = [
        ("2025-03-29 02:30:00", "2025-03-30 02:29:59"),
        ("2025-03-30 02:30:00", "2025-03-31 02:30:00"),
        ("2025-08-03 12:00:00", "2025-08-02"),
    ]
    rows = [
        {"item_id": i, "starttime": start, "close_date": end}
        for i, (start, end) in enumerate(spans)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        listings = (
            cleaning.clean_listings(make_input_df(spark, "listings", rows))
            .orderBy("item_id")
            .collect()
        )
    assert [listing.lifetime_days for listing in listings] == [0, 1, -1]


@pytest.mark.parametrize(
    ("methods", "dominant"),
    [
        (["b", "a", None, None], "a"),
        (["СБП", "SBP", "A"], "SBP"),
        ([None], None),
        (["", "a"], ""),
    ],
)
def test_dominant_method(spark, methods, dominant):
    raw_df = make_input_df(
        spark,
        "payments",
        [{"deliveryorder_id": 1, "payment_method": method} for method in methods],
    )
    (totals,) = payment_totals(cleaning.clean_payments(raw_df)).collect()
    assert (totals.dominant_payment_method, totals.n_pay, totals.sum_amount) == (
        dominant,
        len(methods),
        0,
    )


def test_writes_test_split_without_label(spark, odd_dir, tmp_path):
    lines_df = jobs.clean_orders(spark, odd_dir, str(tmp_path))
    assert "is_return" not in spark.read.parquet(f"{tmp_path}/orders_test").columns
    assert (
        read_report(tmp_path, "orders_test_audit")["n_rows"]
        == lines_df.filter("split = 'test'").count()
    )
    assert list(tmp_path.glob("orders_train/*.zstd.parquet"))


def test_rerun_overwrites_partial_output(spark, odd_dir, tmp_path):
    first_run_rows = jobs.build_clean_layer(spark, odd_dir, str(tmp_path)).collect()
    # Simulate a corrupt part file left by an interrupted write.
    (tmp_path / "payments" / "part-torn.parquet").write_text("torn")
    assert_same_rows(
        jobs.build_clean_layer(spark, odd_dir, str(tmp_path)).collect(), first_run_rows
    )


def test_quality_checks_detect_invalid_tables_and_still_write_report(
    spark, odd_dir, tmp_path
):
    jobs.build_clean_layer(spark, odd_dir, f"{tmp_path}/good")
    valid_layer = jobs.CleanLayer(spark, f"{tmp_path}/good")
    invalid_tables = {
        "orders_train": valid_layer.table("orders_test"),
        "orders_test": valid_layer.table("orders_train"),
        "payments": spark.read.parquet(f"{odd_dir}/payments.parquet"),
        "payments_agg": valid_layer.payment_totals(),
        "listings": valid_layer.listings().union(
            valid_layer.listings().withColumn("is_active", ~F.col("is_active"))
        ),
        "user_accounts": valid_layer.users().union(valid_layer.users()),
    }
    for name, df in invalid_tables.items():
        df.write.parquet(f"{tmp_path}/bad/{name}")

    checks = {
        row.check_name: row
        for row in jobs.CleanLayer(spark, f"{tmp_path}/bad").check().collect()
    }
    assert len(checks) == 11 and not any(row.passed for row in checks.values())
    assert (
        checks["listing_key"].n_violations
        == checks["listing_active"].n_violations
        == valid_layer.listings().count()
    )
    report = read_report(tmp_path / "bad", "check_report")
    assert report["verdict"] == "failed" and set(report["schemas"]) == set(
        jobs.CLEAN_TABLES
    )
