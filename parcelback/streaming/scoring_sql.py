"""DuckDB reference queries for the final output of the feature and score blending streams."""

from parcelback.operators.features import HISTORY_FEATURES
from parcelback.plans.blending_sql import score_pairs_sql
from parcelback.plans.evaluation_sql import is_nan
from parcelback.plans.features_sql import FEATURES

STREAM_TEST_FEATURES = f"""{FEATURES}
SELECT deliveryorder_id, item_id, order_create_date, {", ".join(HISTORY_FEATURES)} FROM features WHERE split = 'test'
"""

STREAM_BLEND_SCORES = f"""
SELECT deliveryorder_id, item_id, order_create_date,
       CASE WHEN NOT {is_nan("p_a + p_b")} THEN 0.3::DOUBLE * p_a + 0.7::DOUBLE * p_b END AS p_blend,
       coalesce(p_blend >= 0.77::DOUBLE, false) AS is_return
FROM ({score_pairs_sql("test_scores")})
"""
