"""Tests that compare job output with hand-computed values for four synthetic orders from one seller."""

import math
from datetime import date

import pytest

from parcelback.plans import (
    audits,
    encoding,
    evaluation,
    features,
    history,
    monitoring,
    profiling,
)
from tests import odd_tables
from tests.support import assert_same_rows

SEP_1 = date(2025, 9, 1)
SEP_10 = date(2025, 9, 10)
SEP_25 = date(2025, 9, 25)
OCT_5 = date(2025, 10, 5)
MISSING = "__missing__"


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "order_lines": make_records(
        "deliveryorder_id item_id buyer_id seller_id order_create_date order_price city is_return",
        (1, 1, 1, 10, "2025-09-01", 100.0, "X", True),
        (1, 1, 1, 10, "2025-09-01", 100.0, "X", True),
        (2, 2, 1, 10, "2025-09-10", 300.0, "X", False),
        (3, 1, 2, 10, "2025-09-25", 50.0, "Y", True),
        (4, 2, 1, 10, "2025-10-05", 200.0, "Y", False),
    ),
    "payments": make_records(
        "deliveryorder_id created_txtime payment_method amount",
        (1, "2025-08-31 10:00:00", "card", 60.0),
        (1, "2025-09-01 23:59:59", "СБП", 40.0),
        (1, "2025-09-09", "card", -100.0),
        (2, "2025-09-17 23:00:00", "SBP", 300.0),
        (3, "n/a", "cash", 0.0),
    ),
    "listings": make_records(
        "item_id category_name microcat_name", (1, "c", "m"), (2, "d", "m")
    ),
    "user_accounts": make_records(
        "user_id registrationtime firstlistingdate",
        (1, "2025-08-01", "2025-09-05"),
        (10, "2023-10-01", None),
    ),
    "holdout_scores": make_records(
        "deliveryorder_id item_id order_create_date model_name prob_return is_return",
        (3, 1, SEP_25, "model_a", 0.9, True),
        (9, 1, SEP_25, "model_a", 0.95, False),
        (9, 2, SEP_25, "model_a", 0.2, False),
    ),
}

# Maps each job to (columns to compare, expected rows).
EXPECTED = {
    encoding.seller_encoding: (
        "as_of_date seller_te seller_te_count",
        [
            (SEP_1, 0.0456, 0),
            (SEP_10, 5.56 / 101, 1),
            (SEP_25, 5.56 / 102, 2),
            (date(2025, 10, 1), 6.56 / 103, 3),
        ],
    ),
    encoding.buyer_encoding: (
        "deliveryorder_id buyer_te buyer_te_count",
        [(1, 0.0456, 0), (2, 1.912 / 21, 1), (3, 0.0456, 0), (4, 1.912 / 22, 2)],
    ),
    encoding.price_median_as_of: (
        "order_create_date n_prices median_price",
        [(SEP_1, 0, None), (SEP_10, 1, 100.0), (SEP_25, 2, 200.0), (OCT_5, 3, 100.0)],
    ),
    history.payments_as_of_order: (
        "deliveryorder_id n_pay n_excluded sum_amount dominant_payment_method",
        [
            (1, 2, 1, 100.0, "SBP"),
            (2, 0, 1, 0.0, None),
            (3, 0, 1, 0.0, None),
            (4, 0, 0, 0.0, None),
        ],
    ),
    audits.payment_leak_audit: (
        "*",
        [
            *(
                ("sign", bucket, n)
                for bucket, n in {"pos": 3, "neg": 1, "zero": 1}.items()
            ),
            *(
                ("timing", bucket, n)
                for bucket, n in {"before": 1, "same_day": 1, "after": 3}.items()
            ),
            ("late_returned", "late", 1),
            ("late_returned", "unknown", 1),
            ("late_kept", "on_time", 1),
        ],
    ),
    features.features_advanced: (
        "deliveryorder_id buyer_dynamics_30d_diff seller_dynamics_7d_diff log_price_to_microcat_median is_first_sale",
        [
            (1, None, None, 0.0, 1),
            (2, 0.0, None, math.log(301 / 101), 1),
            (3, None, None, math.log(51 / 101), 0),
            (4, 0.0, 1 - 2 / 3, math.log(201 / 101), 0),
        ],
    ),
    features.build_strict_feature_table: (
        "deliveryorder_id pay_sum_amount buyer_tenure_days buyer_is_seller buyer_past_30d_orders microcat_median_price",
        [
            (1, 100.0, 31, 0, 0, None),
            (2, 0.0, 40, 1, 1, 100.0),
            (3, 0.0, None, None, 0, 200.0),
            (4, 0.0, 65, 1, 1, 100.0),
        ],
    ),
    evaluation.errors_by_segment: (
        "dimension segment tp fp fn tn",
        [
            ("city", "Y", 1, 0, 0, 0),
            ("city", MISSING, 0, 1, 0, 1),
            ("category", "c", 1, 1, 0, 0),
            ("category", "d", 0, 0, 0, 1),
            ("seller_tenure_years", "2", 1, 0, 0, 0),
            ("seller_tenure_years", MISSING, 0, 1, 0, 1),
        ],
    ),
    profiling.duplicate_examples: (
        "target_n n_rows deliveryorder_id",
        [(2, 2, 1), (2, 2, 1)],
    ),
    profiling.duplicate_pair_stats: ("*", [(1, 2, 1, 2, 2, 2.0, None, 2, 2, 2)]),
    profiling.order_size_stats: (
        "*",
        [
            ("items_per_order", 4, 0, 1.0, 1.0, 1),
            ("payments_per_order", 3, 1, 5 / 3, 1.0, 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("example"), TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_output_matches_expected_values(spark, example_dir, job):
    columns, expected_rows = EXPECTED[job]
    assert_same_rows(
        job(spark, example_dir).select(*columns.split()).collect(), expected_rows
    )


def test_lookahead_audit_detects_leakage_from_future_refund_and_first_listing(
    spark, example_dir
):
    audit_df = monitoring.lookahead_audit(
        spark, example_dir, cutoff=date(2025, 9, 5)
    ).filter("looks_ahead")
    leaky_features = [
        "n_pay",
        "pay_sum_amount",
        "dominant_payment_method",
        "pay_to_price_ratio",
        "buyer_is_seller",
    ]
    assert_same_rows(
        audit_df.collect(), [(feature, 1, 1, True) for feature in leaky_features]
    )
