"""DuckDB SQL equivalents of the accuracy queries."""

from scorewatch.plans.common_sql import BIAS, CATEGORICAL, MAE, MSE, R2, unpivot_columns

CURRENT_LABELS = """
SELECT request_id, outcome_id, purchase, reported_at FROM purchase_outcomes
QUALIFY isfinite(purchase) AND row_number() OVER (
    PARTITION BY request_id ORDER BY reported_at DESC, outcome_id DESC) = 1"""

PREDICTION_OUTCOME_PAIRS = f"""(
    FROM prediction_log JOIN ({CURRENT_LABELS}) USING (request_id) WHERE isfinite(prediction))"""

REGRESSION_METRICS = f"""
SELECT count(*) AS pair_count, {MSE} AS mse, sqrt({MSE}) AS rmse, {MAE} AS mae, {R2} AS r2
FROM {PREDICTION_OUTCOME_PAIRS}"""

ACCURACY_BY_BATCH = f"""
WITH errors AS (
    SELECT pred_table, batch_id, count(*) AS pairs,
        sqrt({MSE}) AS rmse, {MAE} AS mae, {BIAS} AS bias
    FROM {PREDICTION_OUTCOME_PAIRS} GROUP BY ALL)
SELECT pred_table, batch_id, row_count, coalesce(pairs, 0) AS pair_count, rmse, mae, bias,
    rmse / nullif(first_rmse, 0) AS rmse_ratio
FROM (SELECT pred_table, batch_id, count(*) AS row_count FROM prediction_log GROUP BY ALL)
LEFT JOIN errors USING (pred_table, batch_id)
LEFT JOIN (SELECT pred_table, arg_min(rmse, batch_id) AS first_rmse FROM errors GROUP BY ALL)
    USING (pred_table)"""


def _share_reported_within(days: int) -> str:
    horizon = f"INTERVAL {24 * days} HOURS"
    return f"""if(max(scored_at) + {horizon} <= (SELECT max(reported_at) FROM purchase_outcomes),
        count(*) FILTER (paired AND reported_at <= scored_at + {horizon}) / count(*), NULL)
        AS share_within_{days}d"""


OUTCOME_DELAY_BY_BATCH = f"""
SELECT pred_table, batch_id, count(*) AS row_count,
    {_share_reported_within(1)}, {_share_reported_within(7)}, {_share_reported_within(30)},
    count(*) FILTER (reported) / count(*) AS share_reported,
    count(*) FILTER (paired) / count(*) AS share_paired
FROM (
    SELECT *, isfinite(prediction) AND purchase IS NOT NULL AS paired,
        request_id IN (SELECT request_id FROM purchase_outcomes) AS reported
    FROM prediction_log LEFT JOIN ({CURRENT_LABELS}) USING (request_id))
GROUP BY pred_table, batch_id"""

ACCURACY_BY_SEGMENT = f"""
WITH pairs AS {PREDICTION_OUTCOME_PAIRS}
SELECT run_id, feature, category, count(*) AS pair_count,
    sqrt({MSE}) AS rmse, {MAE} AS mae, {BIAS} AS bias, {R2} AS r2
FROM {unpivot_columns("pairs", CATEGORICAL, "category")} GROUP BY ALL"""

CALIBRATION_DECILES = f"""
SELECT run_id, decile, count(*) AS pair_count,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    avg(prediction) AS mean_prediction, avg(purchase) AS mean_purchase
FROM (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY run_id ORDER BY prediction) - 1)
        // count(*) OVER (PARTITION BY run_id))::INT AS decile
    FROM {PREDICTION_OUTCOME_PAIRS})
GROUP BY ALL"""

WORST_PREDICTED_PRODUCTS = f"""
WITH products AS (
    SELECT product_id, count(*) AS pair_count, sqrt({MSE}) AS rmse, {BIAS} AS bias,
        sum((prediction - purchase) ^ 2) AS sse
    FROM {PREDICTION_OUTCOME_PAIRS} GROUP BY ALL)
SELECT product_id, (row_number() OVER (ORDER BY sse DESC, product_id))::INT AS place,
    pair_count, rmse, bias, sse / (SELECT nullif(sum(sse), 0) FROM products) AS error_share
FROM products WHERE product_id IS NOT NULL QUALIFY place <= 100"""

PREDICTION_INTERVAL_COVERAGE = f"""
WITH batches AS (
    SELECT pred_table, batch_id, count(*) AS pair_count,
        list_sort(list(abs(prediction - purchase))) AS misses
    FROM {PREDICTION_OUTCOME_PAIRS} GROUP BY ALL),
bands AS (
    SELECT *, lag(misses[(9 * pair_count + 9) // 10]) OVER (
        PARTITION BY pred_table ORDER BY batch_id) AS half_width
    FROM batches)
SELECT pred_table, batch_id, pair_count, half_width, CASE WHEN half_width IS NOT NULL
    THEN len([miss FOR miss IN misses IF miss <= half_width]) / pair_count END AS coverage
FROM bands"""
