"""Test that each approximation is within its documented error bound of the exact result."""

import random
from collections import Counter

import pytest

from parcelback.operators import sketches
from parcelback.operators.metrics import evaluate
from parcelback.plans import estimates
from parcelback.plans.evaluation import holdout_metrics
from parcelback.plans.inputs_sql import CLEAN_CTES, assign_split_sql
from tests.support import f1_at, make_input_df, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_dir", "odd_dir", "empty_dir"]
)


@parametrize_datasets
def test_price_quartiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""{CLEAN_CTES} SELECT microcat_name, list(order_price ORDER BY order_price) FROM listed
                WHERE split != 'test' AND order_price IS NOT NULL AND microcat_name IS NOT NULL GROUP BY ALL"""
    prices = dict(run_sql(query, data_dir).fetchall())
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row.microcat_name: row.n_prices for row in rows} == {
        name: len(p) for name, p in prices.items()
    }
    for name, n, *quartiles in rows:
        for q, value in zip((0.25, 0.5, 0.75), quartiles):
            assert any(
                abs(i - q * n) <= 0.01 * n + 1
                for i, p in enumerate(prices[name], start=1)
                if p == value
            )


@parametrize_datasets
def test_distinct_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""{CLEAN_CTES}
        SELECT period, count(*), count(DISTINCT deliveryorder_id), count(DISTINCT item_id), count(DISTINCT buyer_id),
               count(DISTINCT seller_id)
        FROM (SELECT *, unnest([order_create_date::VARCHAR, {assign_split_sql("order_create_date")}, 'all']) AS period
              FROM typed_orders WHERE order_create_date <= DATE '2025-10-10') GROUP BY ALL"""
    exact_counts = {
        period: counts for period, *counts in run_sql(query, data_dir).fetchall()
    }
    rows = estimates.approx_distinct_entities(spark, data_dir).collect()
    assert {row.period: row.n_rows for row in rows} == {
        period: counts[0] for period, counts in exact_counts.items()
    }
    for period, *counts in rows:
        assert counts == pytest.approx(exact_counts[period], rel=0.05, abs=2)


@pytest.mark.parametrize("n_ids", [1000, 60_000])
def test_duplicates_and_row_order_do_not_change_distinct_counts(spark, n_ids):
    ids = spark.range(n_ids, numPartitions=1).selectExpr(
        "id", "DATE '2025-08-01' AS order_create_date"
    )

    def estimate(df):
        return sorted(
            sketches.count_distinct_by_period(df, {"n": "id"}).drop("n_rows").collect()
        )

    assert (
        estimate(ids)
        == estimate(ids.union(ids).repartition(7))
        == estimate(ids.orderBy(-ids.id).coalesce(1))
    )


def assert_frequent_keys(result_df, raw_df):
    results = result_df.collect()
    raw_rows = raw_df.collect()
    for entity in ("buyer", "seller", "item"):
        exact_counts = Counter(
            row[f"{entity}_id"] for row in raw_rows if row[f"{entity}_id"] is not None
        )
        top_k = sorted(
            (row for row in results if row.entity == entity),
            key=lambda row: (-row.est_rows, row.entity_id),
        )
        ids = {row.entity_id for row in top_k}
        assert [row.key_rank for row in top_k] == list(
            range(1, min(20, len(exact_counts)) + 1)
        )
        assert len(ids) == len(top_k) and ids <= set(exact_counts)
        max_excluded_count = max(
            (n for key, n in exact_counts.items() if key not in ids), default=0
        )
        for row in top_k:
            assert row.n_rows == exact_counts.total()
            assert row.est_rows == exact_counts[row.entity_id]
            assert (
                max_excluded_count <= exact_counts[row.entity_id] + 0.002 * row.n_rows
            )


@parametrize_datasets
def test_frequent_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw_df = spark.read.parquet(f"{data_dir}/order_lines.parquet").select(
        "buyer_id", "seller_id", "item_id"
    )
    assert_frequent_keys(estimates.approx_frequent_keys(spark, data_dir), raw_df)


def test_frequent_keys_with_few_heavy_hitters(spark):
    id_exprs = [
        "id AS buyer_id",
        "if(id % 3 = 0, 0, id) AS seller_id",
        "id % 5 AS item_id",
    ]
    raw_df = spark.range(90_000).selectExpr(*id_exprs)
    assert_frequent_keys(sketches.find_frequent_entities(raw_df, 20), raw_df)


def test_approx_holdout_metrics_match_exact_within_tolerance(spark, large_dir):
    estimated = sorted(estimates.approx_holdout_metrics(spark, large_dir).collect())
    exact = sorted(holdout_metrics(spark, large_dir).collect())
    assert [row.auc for row in estimated] == pytest.approx(
        [row.auc for row in exact], abs=0.002
    )
    assert [row.f1 for row in estimated] == pytest.approx(
        [row.best_f1 for row in exact], abs=0.005
    )


@pytest.mark.parametrize(
    "shape",
    [lambda x: x, lambda x: 0.5 + x * 1e-9, lambda x: round(x, 1)],
    ids=["spread", "crowded", "tied"],
)
def test_binned_metrics_stay_within_error_bounds(spark, shape):
    rng = random.Random(5)
    scored = [
        (shape(x), rng.random() < x**3) for x in (rng.random() for _ in range(40_000))
    ]
    rows = [
        {"model_name": "m", "prob_return": score, "is_return": label}
        for score, label in scored
    ]
    rows.append({"model_name": "no returns", "prob_return": 0.1, "is_return": False})
    scores_df = make_input_df(spark, "holdout_scores", rows)
    estimate, single_class = sorted(
        sketches.compute_binned_metrics(scores_df).collect()
    )
    exact, _ = sorted(evaluate(scores_df).collect())
    assert (estimate.n_rows, estimate.n_returns) == (exact.n_rows, exact.n_returns)
    assert estimate.auc == pytest.approx(exact.auc, abs=0.002)
    assert estimate.f1 == f1_at(scored, estimate.threshold) >= exact.best_f1 - 0.005
    assert (single_class.auc, single_class.f1) == (None, 0)
