"""DuckDB reference queries for the evaluation jobs."""

from parcelback.plans.inputs_sql import CLEAN_CTES

_PRECISION_RECALL = (
    'tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall'
)
_CONFUSION = """
    count(*) FILTER (prob_return >= threshold AND is_return) AS tp,
    count(*) FILTER (prob_return >= threshold AND NOT is_return) AS fp,
    count(*) FILTER (prob_return < threshold AND is_return) AS fn,
    count(*) FILTER (prob_return < threshold AND NOT is_return) AS tn"""


def is_nan(expr: str) -> str:
    """Build a NaN check using a string cast, since DuckDB can fold `isnan` to false from Parquet min/max statistics."""
    return f"(({expr})::VARCHAR LIKE '%nan')"


def rank_auc_sql(table: str, group_by: str) -> str:
    """Build a query for AUC per group from the rank sum of the positive class, using average ranks for ties."""
    return f"""
        SELECT {group_by}, count(*) AS n_rows, count(*) FILTER (is_return) AS n_returns,
               (sum(mean_rank) FILTER (is_return) - n_returns * (n_returns + 1) / 2)
                   / nullif(n_returns * (n_rows - n_returns), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY prob_return)
                        + (count(*) OVER (PARTITION BY {group_by}, prob_return) - 1) / 2 AS mean_rank FROM {table})
        GROUP BY {group_by}"""


def threshold_curve_ctes(table: str, group_by: str) -> str:
    """Build the CTEs `curve` (one point per distinct score) and `best` (the best-F1 point per group)."""
    return f"""
        curve AS (
            SELECT {group_by}, row_number() OVER from_top AS score_rank, prob_return AS threshold,
                   (sum(count(*) FILTER (is_return)) OVER from_top)::BIGINT AS tp,
                   (sum(count(*) FILTER (NOT is_return)) OVER from_top)::BIGINT AS fp,
                   (sum(count(*) FILTER (is_return)) OVER (PARTITION BY {group_by}))::BIGINT - tp AS fn,
                   (sum(count(*) FILTER (NOT is_return)) OVER (PARTITION BY {group_by}))::BIGINT - fp AS tn,
                   2 * tp / (2 * tp + fp + fn) AS f1
            FROM {table} GROUP BY {group_by}, prob_return
            WINDOW from_top AS (PARTITION BY {group_by} ORDER BY prob_return DESC)
        ),
        best AS (SELECT DISTINCT ON ({group_by}) * FROM curve ORDER BY f1 DESC, threshold)"""


_BY_MODEL = threshold_curve_ctes("holdout_scores", "model_name")

HOLDOUT_METRICS = f"""WITH {_BY_MODEL}
SELECT model_name, n_rows, n_returns, n_returns / n_rows AS base_rate, auc, f1 AS best_f1, threshold,
       tp, fp, fn, tn, {_PRECISION_RECALL}
FROM best JOIN ({rank_auc_sql("holdout_scores", "model_name")}) USING (model_name)
"""

SCORE_CURVE = f"""WITH {_BY_MODEL}
SELECT model_name, score_rank, threshold, tp, fp, {_PRECISION_RECALL},
       fp / nullif(fp + tn, 0) AS false_positive_rate, f1
FROM curve
"""

TEST_PREDICTION_STATS = f"""WITH {_BY_MODEL}
SELECT model_name, count(*) AS n_rows, count(*) - count(p) AS n_nan, min(p) AS min_prob, max(p) AS max_prob,
       avg(p) AS mean_prob, threshold,
       CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (p >= threshold) END AS n_positive,
       n_positive / n_rows AS positive_rate
FROM (SELECT model_name, CASE WHEN NOT {is_nan("prob_return")} THEN prob_return END AS p FROM test_scores)
LEFT JOIN best USING (model_name) GROUP BY model_name, threshold
"""

THRESHOLD_RULES = f"""WITH {_BY_MODEL},
chosen AS (
    SELECT model_name, first(threshold ORDER BY f1 DESC, threshold) AS by_f1,
           first(threshold ORDER BY tp::HUGEINT * (fp + tn) - fp::HUGEINT * (tp + fn) DESC, threshold) AS by_youden
    FROM curve WHERE tp + fn > 0 AND fp + tn > 0 GROUP BY model_name
),
rules AS (
    SELECT model_name, unnest(['f1', 'youden', 'midpoint', 'half']) AS rule,
           unnest([by_f1, by_youden, (by_f1 + by_youden) / 2, 0.5]) AS threshold FROM chosen
)
SELECT *, {_PRECISION_RECALL}, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT model_name, rule, threshold, {_CONFUSION} FROM holdout_scores JOIN rules USING (model_name) GROUP BY ALL)
"""

DAILY_MODEL_METRICS = f"""WITH {_BY_MODEL}
SELECT *, 2 * tp / nullif(n_flagged + n_returns, 0) AS f1
FROM ({rank_auc_sql("holdout_scores", "model_name, order_create_date")})
JOIN (SELECT model_name, order_create_date, count(*) FILTER (prob_return >= threshold) AS n_flagged,
             count(*) FILTER (prob_return >= threshold AND is_return) AS tp
      FROM holdout_scores JOIN best USING (model_name) GROUP BY ALL) USING (model_name, order_create_date)
"""

ERRORS_BY_SEGMENT = f"""{CLEAN_CTES}, {_BY_MODEL},
segmented AS (
    SELECT model_name, prob_return, is_return, threshold,
           unnest(['city', 'category', 'seller_tenure_years']) AS dimension,
           unnest([city, category_name, floor(tenure_days / 365)::BIGINT::VARCHAR]) AS found
    FROM holdout_scores JOIN best USING (model_name)
    LEFT JOIN (SELECT deliveryorder_id, item_id, order_create_date, min(city) AS city, min(seller_id) AS user_id
               FROM lines GROUP BY ALL) USING (deliveryorder_id, item_id, order_create_date)
    LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
)
SELECT *, {_PRECISION_RECALL}
FROM (SELECT model_name, dimension, coalesce(found, '__missing__') AS segment, {_CONFUSION} FROM segmented GROUP BY ALL)
"""
