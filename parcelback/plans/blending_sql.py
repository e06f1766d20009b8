"""DuckDB reference queries for the blending jobs."""

from parcelback.plans.evaluation_sql import threshold_curve_ctes, is_nan, rank_auc_sql


def score_pairs_sql(table: str) -> str:
    return f"""
        SELECT a.* EXCLUDE (model_name, prob_return), a.prob_return AS p_a, b.prob_return AS p_b
        FROM {table} a JOIN {table} b USING (deliveryorder_id, item_id, order_create_date)
        WHERE a.model_name = 'model_a' AND b.model_name = 'model_b'"""


def _join_coverage_sql(split: str) -> str:
    min_row_count = "least(count(*) FILTER (model_name = 'model_a'), count(*) FILTER (model_name = 'model_b'))"
    return f"(SELECT count(*) FROM {split}_pairs) / (SELECT nullif({min_row_count}, 0) FROM {split}_scores)"


_BLEND = "(weight_pct / 100) * p_a + (1 - weight_pct / 100) * p_b"

_SWEEP = f"""
WITH holdout_pairs AS ({score_pairs_sql("holdout_scores")}),
test_pairs AS ({score_pairs_sql("test_scores")}),
blended AS (
    SELECT weight_pct, {_BLEND} AS prob_return, is_return
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS weight_pct FROM holdout_pairs)
),
{threshold_curve_ctes("blended", "weight_pct")},
sweep AS (
    SELECT weight_pct, n_rows AS n_pairs, auc, f1 AS best_f1, threshold,
           row_number() OVER (ORDER BY f1 DESC, weight_pct) = 1 AS is_best
    FROM best JOIN ({rank_auc_sql("blended", "weight_pct")}) USING (weight_pct)
),
submission AS (
    SELECT item_id::VARCHAR AS item_id, deliveryorder_id::VARCHAR AS deliveryorder_id,
           order_create_date::VARCHAR AS order_create_date, coalesce(p_blend >= threshold, false) AS is_return, p_blend
    FROM (SELECT *, CASE WHEN NOT {is_nan("p_a + p_b")} THEN {_BLEND} END AS p_blend
          FROM test_pairs JOIN sweep ON is_best)
)"""

BLEND_WEIGHT_SWEEP = f"{_SWEEP} SELECT * FROM sweep"
BLEND_SUBMISSION = f"{_SWEEP} SELECT * FROM submission"

CHECK_SUBMISSION = f"""{_SWEEP},
checks(check_name, observed) AS (
    SELECT 'holdout_join', {_join_coverage_sql("holdout")}
    UNION ALL SELECT 'test_join', {_join_coverage_sql("test")}
    UNION ALL SELECT 'rate_drift',
        abs((SELECT avg(is_return::INT) FROM submission) - (SELECT avg(is_return::INT) FROM holdout_pairs))
    UNION ALL SELECT 'nan_scores', count(*) FILTER ({is_nan("p_a + p_b")}) FROM test_pairs
    UNION ALL SELECT 'repeated_pairs', count(*) - count(DISTINCT (deliveryorder_id, item_id)) FROM test_pairs
)
SELECT *, coalesce(CASE WHEN check_name LIKE '%join' THEN observed >= 0.99
                        WHEN check_name = 'rate_drift' THEN observed <= 0.01 ELSE observed = 0 END, false) AS passed
FROM checks
"""


def _placement_value_sql(score: str) -> str:
    """Build the SQL expression for a pair's DeLong placement value.

    The overall mid-rank minus the within-class mid-rank counts the opposite-class rows ranked below the pair.
    """
    mid_rank = "(rank() OVER ({0} ORDER BY {1}) + count(*) OVER ({0} ORDER BY {1})) / 2"
    n_below = f"{mid_rank.format('', score)} - {mid_rank.format('PARTITION BY is_return', score)}"
    fraction_below = f"({n_below}) / nullif(count(*) OVER () - count(*) OVER (PARTITION BY is_return), 0)"
    return f"CASE WHEN is_return THEN {fraction_below} ELSE 1 - {fraction_below} END"


AUC_GAP_SIGNIFICANCE = f"""
WITH placed AS (
    SELECT is_return, unnest(['model_a', 'model_b', 'gap']) AS subject, unnest([a, b, a - b]) AS place
    FROM (SELECT is_return, {_placement_value_sql("p_a")} AS a, {_placement_value_sql("p_b")} AS b FROM ({score_pairs_sql("holdout_scores")}))
)
SELECT subject, count(*) FILTER (is_return) AS n_returns, count(*) FILTER (NOT is_return) AS n_non_returns,
       avg(place) FILTER (is_return) AS estimate,
       sqrt(var_samp(place) FILTER (is_return) / n_returns + var_samp(place) FILTER (NOT is_return) / n_non_returns)
           AS std_error,
       estimate - 1.96 * std_error AS ci_low, estimate + 1.96 * std_error AS ci_high
FROM (SELECT unnest(['model_a', 'model_b', 'gap']) AS subject) LEFT JOIN placed USING (subject) GROUP BY subject
"""
