import csv
import logging
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from parcelback.operators.metrics import evaluate
from tests.support import best_threshold, f1_at, make_input_df, pairwise_auc

scored_rows = st.lists(
    st.tuples(st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1), st.booleans()),
    min_size=1,
    max_size=30,
)


def score(
    model_name: str, line_id: int, probability: float, label: bool = False
) -> dict:
    ids = {
        "deliveryorder_id": line_id,
        "item_id": line_id,
        "order_create_date": date(2025, 9, 25),
    }
    return ids | {
        "model_name": model_name,
        "prob_return": probability,
        "is_return": label,
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(scored_rows, min_size=1, max_size=8))
@example([[(0.3, False), (0.7, False)], [(0.3, True)], [(0.5, True), (0.5, False)]])
def test_metrics_match_brute_force(spark, scores_by_model):
    rows = [
        score(str(model_id), 0, *row)
        for model_id, scores in enumerate(scores_by_model)
        for row in scores
    ]
    results = {
        int(row.model_name): row
        for row in evaluate(make_input_df(spark, "holdout_scores", rows)).collect()
    }
    for model_id, scores in enumerate(scores_by_model):
        has_both_classes = len({label for _, label in scores}) == 2
        assert results[model_id].auc == (
            pytest.approx(pairwise_auc(scores)) if has_both_classes else None
        )
        assert results[model_id].threshold == best_threshold(scores)
        assert results[model_id].best_f1 == f1_at(scores, best_threshold(scores))
