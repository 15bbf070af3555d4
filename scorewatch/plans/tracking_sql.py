"""SQL definitions of the run log, model registry and saved model queries."""

from scorewatch.plans.accuracy_sql import PREDICTION_OUTCOME_PAIRS
from scorewatch.plans.common_sql import (
    CATEGORICAL,
    MAE,
    MSE,
    LATEST_MODEL_RUN_ID,
    NUMERIC,
    R2,
    TRAINING,
    drifted,
    unpivot_columns,
    scored,
    status,
    stddev,
)

_ORDER_BY_LATEST = "ORDER BY start_time DESC, run_id DESC"
_HAS_MODEL = "run_status = 'FINISHED' AND model_path IS NOT NULL"


def _last_logged_value_sql(entry_type: str, name: str) -> str:
    return f"[e.{entry_type}_value FOR e IN {entry_type}s IF e.{entry_type}_name = '{name}'][-1] AS {name}"


LATEST_RUN_PER_EXPERIMENT = f"""
SELECT experiment_id, experiment_name, count(run_id) AS run_count,
    first(run_id {_ORDER_BY_LATEST}) AS latest_run_id,
    first(run_status {_ORDER_BY_LATEST}) AS latest_status,
    first(run_id {_ORDER_BY_LATEST}) FILTER ({_HAS_MODEL}) AS model_run_id,
    first(model_path {_ORDER_BY_LATEST}) FILTER ({_HAS_MODEL}) AS model_path
FROM experiments LEFT JOIN training_runs USING (experiment_id) GROUP BY ALL"""

RUN_LEADERBOARD = f"""
WITH finished AS (
    SELECT *, {_last_logged_value_sql("param", "model_type")}, {_last_logged_value_sql("param", "max_iter")},
        {_last_logged_value_sql("metric", "rmse")}, {_last_logged_value_sql("metric", "mae")}, {_last_logged_value_sql("metric", "r2")}
    FROM training_runs WHERE run_status = 'FINISHED')
SELECT experiment_id, model_type, (row_number() OVER (PARTITION BY experiment_id, model_type
    ORDER BY rmse, start_time DESC, run_id DESC))::INT AS place, run_id, rmse, mae, r2, max_iter
FROM finished WHERE model_type IS NOT NULL AND isfinite(rmse) QUALIFY place <= 3"""

REGISTER_MODEL_VERSIONS = f"""
WITH pending AS (
    SELECT *, coalesce(registered_model, 'retail.models.purchase_amount') AS model_name
    FROM training_runs ANTI JOIN model_versions USING (run_id)
    LEFT JOIN experiments USING (experiment_id) WHERE {_HAS_MODEL}),
newest AS (SELECT model_name, max(model_version) AS version FROM model_versions GROUP BY ALL)
SELECT model_name, model_version, run_id, model_path, false AS is_new FROM model_versions
UNION ALL
SELECT model_name, coalesce(version, 0)
    + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id),
    run_id, model_path, true
FROM pending LEFT JOIN newest USING (model_name)"""

MODEL_SIGNATURE_CHECK = f"""
WITH entries AS (
    SELECT run_id, entry.data_type, CASE
        WHEN entry.feature IN ('request_id', 'user_id') THEN 'long'
        WHEN entry.feature IN {("product_id", *CATEGORICAL)} THEN 'string'
        WHEN entry.feature IN {NUMERIC} THEN 'double' END AS offered
    FROM (SELECT run_id, unnest(signature) AS entry FROM training_runs)),
counts AS (
    SELECT run_id, count(*) FILTER (offered IS NULL) AS missing,
        count(offered) FILTER (offered IS DISTINCT FROM data_type) AS mistyped
    FROM entries GROUP BY ALL)
SELECT run_id, coalesce(missing, 0)::INT AS missing_count,
    coalesce(mistyped, 0)::INT AS mistyped_count,
    CASE WHEN missing IS NULL THEN 'no_signature'
        WHEN missing + mistyped = 0 THEN 'compatible' ELSE 'incompatible' END AS verdict
FROM training_runs LEFT JOIN counts USING (run_id) WHERE model_path IS NOT NULL"""

MODEL_VERSION_USAGE = """
SELECT model_name, model_version, run_id, experiment_name,
    model_version = max(model_version) OVER (PARTITION BY model_name) AS is_newest,
    count(timestamp_utc) AS scoring_runs, coalesce(sum(row_count), 0)::BIGINT AS rows_scored,
    min(timestamp_utc) AS first_used, max(timestamp_utc) AS last_used
FROM model_versions LEFT JOIN training_runs USING (run_id)
LEFT JOIN experiments USING (experiment_id) LEFT JOIN monitor_history USING (run_id)
GROUP BY model_name, model_version, run_id, experiment_name"""

COMPARE_SAVED_MODELS = f"""
WITH routed AS (
    SELECT *, unnest((SELECT list(run_id) FROM saved_models)) AS model_id
    FROM {TRAINING} WHERE purchase IS NOT NULL),
predictions AS (
    SELECT model_id AS run_id, predicted AS prediction, purchase FROM {scored("routed")})
SELECT run_id, model_type, count(purchase) AS row_count,
    {MSE} AS mse, sqrt({MSE}) AS rmse, {MAE} AS mae, {R2} AS r2
FROM saved_models LEFT JOIN predictions USING (run_id) GROUP BY ALL"""

MODEL_SWAP_IMPACT = f"""
WITH routed AS (
    SELECT *, {LATEST_MODEL_RUN_ID} AS model_id FROM prediction_log WHERE isfinite(prediction))
SELECT *, {status(drifted("new", "old"))} AS status FROM (
    SELECT pred_table, run_id, count(*) AS row_count,
        avg(prediction) AS old_mean, {stddev("prediction")} AS old_stddev,
        avg(predicted) AS new_mean, {stddev("predicted")} AS new_stddev,
        avg(abs(predicted - prediction)) AS mean_abs_shift
    FROM {scored("routed")} GROUP BY ALL)"""

CHALLENGER_BACKTEST = f"""
WITH routed AS (SELECT *, {LATEST_MODEL_RUN_ID} AS model_id FROM {PREDICTION_OUTCOME_PAIRS}),
errors AS (
    SELECT run_id, request_id,
        avg((prediction - purchase) ^ 2) AS served, avg((predicted - purchase) ^ 2) AS rival
    FROM (
        SELECT DISTINCT run_id, request_id, prediction, round(predicted, 9) AS predicted, purchase
        FROM {scored("routed")})
    GROUP BY ALL)
SELECT run_id, request_count, served_rmse, challenger_rmse, saving / nullif(noise, 0) AS z_score,
    CASE WHEN saving > 1.96 * noise THEN 'challenger_better'
        WHEN saving < -1.96 * noise THEN 'served_better' ELSE 'undecided' END AS verdict
FROM (
    SELECT run_id, count(*) AS request_count,
        sqrt(avg(served)) AS served_rmse, sqrt(avg(rival)) AS challenger_rmse,
        avg(served - rival) AS saving, {stddev("served - rival")} / sqrt(count(*)) AS noise
    FROM errors GROUP BY ALL)"""

PARTIAL_DEPENDENCE = f"""
WITH training AS (SELECT * EXCLUDE (remark) FROM {TRAINING}),
probes AS (
    SELECT feature, value, count(*) AS row_count
    FROM {unpivot_columns("training", ("product_category_1", "occupation"), "value")}
    WHERE value IS NOT NULL GROUP BY ALL),
routed AS (
    SELECT * REPLACE (
        if(probe.feature = 'occupation', probe.value, occupation) AS occupation,
        if(probe.feature = 'occupation', product_category_1, probe.value) AS product_category_1),
        {LATEST_MODEL_RUN_ID} AS model_id
    FROM (SELECT *, unnest((SELECT list(probes) FROM probes)) AS probe FROM training))
SELECT probe.feature AS feature, probe.value AS feature_value, probe.row_count AS row_count,
    avg(predicted) AS mean_prediction
FROM {scored("routed")} GROUP BY ALL"""
