"""SQL definitions of the model release queries."""

from scorewatch.plans.accuracy_sql import CURRENT_LABELS
from scorewatch.plans.common_sql import drifted, finite_or_null, scored, stddev

_STORED_MODELS = """(FROM saved_models UNION ALL BY NAME
    FROM archived_models ANTI JOIN saved_models USING (run_id))"""

_SERVING_VERSIONS = """(
    SELECT model_name, model_version AS old_version FROM model_aliases WHERE alias_name = 'serving'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY set_at DESC, change_id DESC) = 1)"""

_BATCH_SUMMARIES = f"""(
    SELECT pred_table, batch_id, max(run_id) AS run_id, count(*) AS row_count,
        avg(usable) AS pred_mean, {stddev("usable")} AS pred_stddev,
        row_number() OVER (PARTITION BY pred_table ORDER BY batch_id) AS batch_no
    FROM (SELECT *, {finite_or_null("prediction")} AS usable FROM prediction_log)
    GROUP BY pred_table, batch_id)"""

PROMOTE_MODEL_JOB = f"""
WITH candidates AS (
    SELECT coalesce(registered_model, 'retail.models.purchase_amount') AS model_name,
        first(run_id ORDER BY start_time DESC, run_id DESC) AS candidate_run_id
    FROM saved_models JOIN training_runs USING (run_id) LEFT JOIN experiments USING (experiment_id)
    GROUP BY ALL),
contests AS (
    SELECT c.*, old_version, v.run_id AS serving_run_id
    FROM candidates c LEFT JOIN {_SERVING_VERSIONS} USING (model_name)
    LEFT JOIN model_versions v ON v.model_name = c.model_name AND model_version = old_version),
routed AS (
    FROM prediction_log JOIN ({CURRENT_LABELS}) USING (request_id),
        (SELECT DISTINCT unnest([candidate_run_id, serving_run_id]) AS model_id FROM contests)),
errors AS MATERIALIZED (
    SELECT model_id, sqrt(avg((predicted - purchase) ^ 2)) AS rmse
    FROM {scored("routed", _STORED_MODELS)} GROUP BY ALL),
decisions AS (
    SELECT model_name, candidate_run_id, old_version, c.rmse AS candidate_rmse,
        s.rmse AS serving_rmse,
        old_version IS NULL OR coalesce(c.rmse < 0.99 * s.rmse, false) AS promoted
    FROM contests LEFT JOIN errors c ON c.model_id = candidate_run_id
    LEFT JOIN errors s ON s.model_id = serving_run_id)
SELECT *, if(promoted, (
    SELECT coalesce(
        max(model_version) FILTER (run_id = candidate_run_id), max(model_version) + 1, 1)
    FROM model_versions v WHERE v.model_name = d.model_name), old_version) AS new_version
FROM decisions d"""

ROLL_BACK_ON_DRIFT_JOB = f"""
WITH batches AS {_BATCH_SUMMARIES},
changes AS (
    SELECT b.pred_table, b.batch_id AS first_batch, p.run_id,
        {drifted("b.pred", "p.pred")} AS has_drifted
    FROM batches b JOIN batches p ON p.pred_table = b.pred_table AND p.batch_no = b.batch_no - 1
    WHERE b.run_id != p.run_id
    QUALIFY b.batch_id = max(b.batch_id) OVER (PARTITION BY b.pred_table)),
restored AS (
    SELECT pred_table, first_batch, run_id AS model_id, model_name, model_version
    FROM changes JOIN model_versions USING (run_id) SEMI JOIN {_STORED_MODELS} USING (run_id)
    WHERE has_drifted
    QUALIFY row_number() OVER (
        PARTITION BY pred_table ORDER BY created_at DESC, model_name DESC, model_version DESC) = 1),
routed AS (FROM prediction_log JOIN restored USING (pred_table) WHERE batch_id >= first_batch)
SELECT pred_table, batch_id, request_id, prediction AS old_prediction, predicted AS prediction,
    model_id AS run_id, model_name, model_version, old_version,
    max(model_version) OVER (PARTITION BY model_name) AS new_version
FROM {scored("routed", _STORED_MODELS)} LEFT JOIN {_SERVING_VERSIONS} USING (model_name)"""

PUBLISH_CHECKED_BATCHES_JOB = f"""
WITH RECURSIVE batches AS MATERIALIZED {_BATCH_SUMMARIES},
decisions AS (
    SELECT DISTINCT pred_table, 0::BIGINT AS batch_no, NULL::BIGINT AS baseline_batch_id,
        NULL::VARCHAR AS status, NULL::BIGINT AS live_id
    FROM batches
    UNION ALL
    SELECT b.pred_table, b.batch_no, d.live_id,
        CASE WHEN b.pred_mean IS NULL THEN 'held_empty'
            WHEN {drifted("b.pred", "live.pred")} THEN 'held_drift' ELSE 'published' END AS verdict,
        if(verdict = 'published', b.batch_id, d.live_id)
    FROM decisions d JOIN batches b ON b.pred_table = d.pred_table AND b.batch_no = d.batch_no + 1
    LEFT JOIN batches live ON live.pred_table = d.pred_table AND live.batch_id = d.live_id)
SELECT pred_table, batch_id, pred_mean, pred_stddev, baseline_batch_id, status,
    if(batch_id = max(live_id) OVER (PARTITION BY pred_table), row_count, 0) AS live_rows,
    if(status = 'published', 0, row_count) AS quarantined_rows
FROM batches JOIN decisions USING (pred_table, batch_no)"""

ALIAS_TIMELINE = """
WITH changes AS (
    SELECT *, lag(model_version) OVER in_order AS previous_version
    FROM (SELECT DISTINCT * FROM model_aliases)
    WINDOW in_order AS (PARTITION BY model_name, alias_name ORDER BY set_at, change_id)),
periods AS (
    SELECT change_id, model_name, alias_name, model_version, previous_version,
        CASE WHEN model_version IS NULL THEN 'removed' WHEN previous_version IS NULL THEN 'set'
            WHEN model_version > previous_version THEN 'promotion' ELSE 'rollback'
        END AS change_kind,
        set_at AS valid_from, lead(set_at) OVER in_order AS valid_to, run_id
    FROM changes LEFT JOIN model_versions USING (model_name, model_version)
    WHERE model_version IS DISTINCT FROM previous_version
    WINDOW in_order AS (PARTITION BY model_name, alias_name ORDER BY set_at, change_id))
SELECT p.*, count(h.run_id) AS scoring_runs, coalesce(sum(row_count), 0)::BIGINT AS rows_scored
FROM periods p
LEFT JOIN (SELECT *, try_cast(timestamp_utc AS TIMESTAMPTZ) AS time FROM monitor_history) h
    ON h.run_id = p.run_id AND time >= valid_from AND coalesce(time < valid_to, true)
GROUP BY ALL"""
