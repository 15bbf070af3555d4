"""SQL definitions of the batch scoring queries."""

from scorewatch.plans.common_sql import (
    REQUESTS,
    SCORED_REQUESTS,
    SUMMARY_AGGREGATES,
    drifted,
    scored,
    status,
)
from scorewatch.plans.preparation_sql import CLEAN_SCORING_ROWS

_EXPERIMENT_MODELS = """(
    SELECT experiment_name, run_id AS model_id
    FROM saved_models JOIN training_runs USING (run_id) JOIN experiments USING (experiment_id)
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) = 1)"""

SCORE_JOB = f"""
WITH routed AS (
    SELECT *, (SELECT model_id FROM {_EXPERIMENT_MODELS}
        WHERE experiment_name = '/shared/purchase-amount') AS model_id
    FROM ({CLEAN_SCORING_ROWS}))
SELECT * EXCLUDE (row_no, model_id, predicted), predicted AS prediction, model_id AS run_id
FROM {scored("routed")}"""

SCORE_ALL_JOBS = f"""
WITH jobs AS (
    SELECT job_id, test_table, model_id, CASE WHEN experiment_id IS NULL THEN 'no_experiment'
        WHEN model_id IS NULL THEN 'no_model' ELSE 'scored' END AS status
    FROM scoring_jobs LEFT JOIN experiments USING (experiment_name)
    LEFT JOIN {_EXPERIMENT_MODELS} USING (experiment_name)),
routed AS (FROM {REQUESTS} JOIN jobs USING (test_table) WHERE status = 'scored'),
summaries AS (
    SELECT job_id, {SUMMARY_AGGREGATES} FROM (SELECT job_id, predicted AS prediction FROM {scored("routed")})
    GROUP BY ALL)
SELECT job_id, status, model_id AS run_id,
    CASE WHEN status = 'scored' THEN coalesce(row_count, 0) END AS row_count,
    pred_mean, pred_stddev, pred_min, pred_max
FROM jobs LEFT JOIN summaries USING (job_id)"""

SCORE_DAILY_WITH_RESTART = f"""
WITH days AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS score_day, run_id, {SUMMARY_AGGREGATES}
    FROM {SCORED_REQUESTS} GROUP BY ALL)
SELECT * EXCLUDE (first_mean, first_stddev), {status(drifted("pred", "first"))} AS status
FROM (SELECT *, first_value(pred_mean) OVER (ORDER BY score_day) AS first_mean,
    first_value(pred_stddev) OVER (ORDER BY score_day) AS first_stddev FROM days)"""

SCORE_NEW_REQUESTS = f"""
SELECT request_id, received_at, run_id, prediction FROM {SCORED_REQUESTS}
WHERE request_id NOT IN (SELECT request_id FROM prediction_log WHERE isfinite(prediction))
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY received_at DESC, prediction DESC) = 1"""

UPSERT_CURRENT_PREDICTIONS = """
SELECT user_id, product_id, prediction, scored_at, batch_id, request_id,
    min(scored_at) OVER (PARTITION BY user_id, product_id) AS first_scored_at
FROM prediction_log WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(prediction)
QUALIFY row_number() OVER (PARTITION BY user_id, product_id
    ORDER BY scored_at DESC, batch_id DESC, request_id DESC, prediction DESC) = 1"""

JOIN_PREDICTIONS_BACK = """
SELECT r.request_id, r.user_id, r.product_id,
    count(l.prediction) OVER (PARTITION BY row_no) AS match_count, l.prediction, l.scored_at
FROM (SELECT *, row_number() OVER () AS row_no FROM score_requests) r
LEFT JOIN (FROM prediction_log WHERE isfinite(prediction)) l
    ON l.user_id = r.user_id AND l.product_id = r.product_id AND l.scored_at <= r.received_at
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY l.scored_at DESC, l.prediction DESC) = 1"""
