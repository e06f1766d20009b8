"""Test the linear, isotonic, stacked and neural models against reference implementations and holdout labels."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from parcelback.models.calibration import apply_isotonic
from parcelback.models.logistic import fit_logistic
from parcelback.models.stacking import MetaModel
from parcelback.plans import calibration, partner_models
from parcelback.plans.blending_sql import score_pairs_sql
from parcelback.plans.features_sql import FEATURES
from parcelback.sources.readers import read_table, create_small_df
from tests import odd_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    pairwise_auc,
    read_report,
    run_sql,
    settings,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def reference_logistic_regression(inputs, labels):
    """Fit a maximum-likelihood logistic regression and return a function that predicts one row's probability."""
    x = np.column_stack([np.ones(len(labels)), inputs])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * (p * (1 - p))) @ x, x.T @ (np.array(labels, float) - p)
        )
    return lambda *row: float(1 / (1 + np.exp(-weights @ [1, *row])))


def reference_isotonic_regression(n_rows, n_returns):
    """Compute the isotonic fit at each point as the max over range starts of the min over ends of the mean label."""
    cum_rows = np.cumsum([0, *n_rows])
    cum_returns = np.cumsum([0, *n_returns])
    fitted = np.zeros(len(n_rows))
    for start in range(len(n_rows)):
        means = (cum_returns[start + 1 :] - cum_returns[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


@parametrize_datasets
def test_isotonic_calibration_matches_reference_and_can_be_reloaded(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    with settings(spark, LARGE_INPUT_SETTINGS):
        result_df = calibration.isotonic_calibration(spark, data_dir, str(tmp_path))
    expected = []
    for model in ("model_a", "model_b"):
        sql = f"""SELECT prob_return, count(*), count(*) FILTER (is_return) FROM holdout_scores
                  WHERE model_name = '{model}' GROUP BY ALL ORDER BY 1"""
        levels = run_sql(sql, data_dir).fetchall()
        fitted = reference_isotonic_regression(*list(zip(*levels))[1:]).tolist()
        expected += [
            (model, rank, *level, value)
            for rank, (level, value) in enumerate(zip(levels, fitted), start=1)
        ]
    assert_same_rows(result_df.collect(), expected)
    reloaded = calibration.load_isotonic(spark, str(tmp_path))
    assert_same_rows(
        apply_isotonic(result_df.drop("calibrated"), reloaded).collect(), expected
    )
    test_rows = apply_isotonic(
        read_table(spark, data_dir, "test_scores"), reloaded
    ).collect()
    assert test_rows and all(
        (row.calibrated is None) == np.isnan(row.prob_return) for row in test_rows
    )


@parametrize_datasets
def test_platt_calibration_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calibrators = {}
    for model in ("model_a", "model_b"):
        scored = run_sql(
            f"SELECT prob_return, is_return FROM holdout_scores WHERE model_name = '{model}'",
            data_dir,
        )
        calibrators[model] = reference_logistic_regression(*zip(*scored.fetchall()))
    expected = [
        (*ids, model, None if np.isnan(score) else calibrators[model](score))
        for *ids, model, score in run_sql(
            "SELECT * FROM test_scores", data_dir
        ).fetchall()
    ]
    assert_same_rows(calibration.platt_calibration(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        calibration.isotonic_calibration,
        calibration.platt_calibration,
        partner_models.linear_model_on_encodings,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


GRID = [(a, b) for a in range(5) for b in range(5)]


@pytest.mark.parametrize(
    "rows",
    [
        [(a, b, True) for a, b in GRID],
        [(a, 1, (a + b) % 2 == 0) for a, b in GRID],
        [(a, 2 * a + 1, (a + b) % 2 == 0) for a, b in GRID],
        [(a, b, a > 2) for a, b in GRID],
        [(a, b, a > b) for a, b in GRID],
        [(a, b, label) for a, b in GRID for label in {a > b, a >= b}],
    ],
    ids=[
        "one class",
        "constant",
        "collinear",
        "separable",
        "separable aslant",
        "touching",
    ],
)
def test_fit_logistic_returns_none_without_unique_finite_optimum(spark, rows):
    records = [dict(zip(["a", "b", "is_return"], row)) for row in rows]
    assert (
        fit_logistic(
            create_small_df(spark, records, "a double, b double, is_return boolean"),
            ["a", "b"],
        )
        is None
    )


@parametrize_datasets
def test_linear_model_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""{FEATURES} SELECT deliveryorder_id, item_id, order_create_date, split, is_return::BOOLEAN,
                                microcat_te, city_te, seller_te FROM features"""
    rows = run_sql(sql, data_dir).fetchall()
    train_rows = [row for row in rows if row[3] == "train" and row[4] is not None]
    predict = reference_logistic_regression(
        [row[5:] for row in train_rows], [row[4] for row in train_rows]
    )
    expected = [(*row[:5], predict(*row[5:])) for row in rows if row[3] != "train"]
    assert_same_rows(
        partner_models.linear_model_on_encodings(spark, data_dir).collect(), expected
    )


def test_stacked_holdout_auc_is_no_worse_than_weaker_base_model(spark, large_dir):
    sql = f"SELECT p_a, p_b, is_return FROM ({score_pairs_sql('holdout_scores')}) WHERE order_create_date >= '2025-09-26'"
    base_scores = run_sql(sql, large_dir).fetchall()
    min_base_auc = min(
        pairwise_auc([(row[model], row[2]) for row in base_scores]) for model in (0, 1)
    )
    stacked_df = (
        partner_models.stack_models(spark, large_dir)
        .filter("split = 'holdout'")
        .select("p_stack", "is_return")
    )
    assert (
        stacked_df.count() == len(base_scores)
        and pairwise_auc(stacked_df.collect()) > min_base_auc - 0.005
    )


def test_stacking_keeps_all_score_pairs_and_ignores_evaluation_labels(
    spark, odd_dir, tmp_path
):
    result_df = partner_models.stack_models(spark, odd_dir, f"{tmp_path}/out")
    expected = [
        (*ids, bool(np.isnan(a + b)))
        for *ids, a, b in run_sql(score_pairs_sql("test_scores"), odd_dir).fetchall()
    ]
    assert_same_rows(
        [
            (*row[:3], row.p_stack is None)
            for row in result_df.filter("split = 'test'").collect()
        ],
        expected,
    )
    assert (
        MetaModel.load(spark, f"{tmp_path}/out/meta_model").weights.coefficients[
            "first_log_odds"
        ]
        > 0
    )

    tables = odd_tables.generate_tables()
    flipped = [
        row | {"is_return": row["is_return"] ^ (row["order_create_date"].day >= 26)}
        for row in tables["holdout_scores"]
    ]
    flipped_df = partner_models.stack_models(
        spark, odd_tables.write(tmp_path / "in", tables | {"holdout_scores": flipped})
    )
    assert sorted(row.p_stack or 0 for row in flipped_df.collect()) == pytest.approx(
        sorted(row.p_stack or 0 for row in result_df.collect())
    )


def test_sequence_model_learns_from_order_of_past_returns(spark, tmp_path):
    rng, orders = random.Random(1), []
    for buyer_id in range(300):
        is_return = rng.random() < 0.5
        for day in range(1, 31, 2):
            is_return = is_return if rng.random() < 0.05 else not is_return
            ids = {
                "deliveryorder_id": len(orders),
                "item_id": 1,
                "buyer_id": buyer_id or None,
            }
            orders.append(
                ids
                | {"order_create_date": f"2025-09-{day:02d}", "is_return": is_return}
            )
    orders.append(
        {"buyer_id": 5, "order_create_date": "2025-10-04", "order_price": -9.0}
    )

    data_dir = odd_tables.write(tmp_path / "in", {"order_lines": orders})
    rows = partner_models.buyer_sequence_model(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert len(rows) == 300 * 5 + 1 and all(0 <= row.prob_return <= 1 for row in rows)
    auc = pairwise_auc(
        [(row.prob_return, row.is_return) for row in rows if row.split == "holdout"]
    )
    assert 0.9 < auc < 0.99 and read_report(tmp_path / "out", "metrics")[
        "auc"
    ] == pytest.approx(auc)


def test_sequence_model_learns_signal_lagged_by_seven_order_days(spark, tmp_path):
    rng, orders = random.Random(2), []
    for buyer_id in range(300):
        labels = []
        for step in range(60):
            labels.append(
                rng.random() < 0.5 if step < 7 else labels[-7] ^ (rng.random() < 0.9)
            )
            day = date(2025, 9, 30) - timedelta(days=59 - step)
            ids = {"deliveryorder_id": len(orders), "item_id": 1, "buyer_id": buyer_id}
            orders.append(
                ids | {"order_create_date": str(day), "is_return": labels[-1]}
            )
    data_dir = odd_tables.write(tmp_path / "in", {"order_lines": orders})
    partner_models.buyer_sequence_model(spark, data_dir, f"{tmp_path}/out")
    assert read_report(tmp_path / "out", "metrics")["auc"] > 0.85


def test_meta_model_learns_separate_effect_for_rarest_of_twenty_services(spark):
    pairs_df = spark.range(19_300).selectExpr(
        "0.5D AS p_first",
        "0.5D AS p_second",
        "1D AS order_price",
        "1L AS n_pairs",
        "string(id div 1000) AS delivery_service",
        "id % 10 < if(id >= 19000, 8, 1) AS is_return",
    )
    unseen_df = pairs_df.replace({"0": "never seen"}, subset=["delivery_service"])
    scores = dict(
        MetaModel.fit(pairs_df)
        .score(unseen_df)
        .select("delivery_service", "p_stack")
        .distinct()
        .collect()
    )
    assert scores["19"] > 0.5 and max(scores["18"], scores["never seen"]) < 0.15
