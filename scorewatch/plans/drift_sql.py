"""Reference SQL for the drift queries."""

from scorewatch.plans.common_sql import (
    DRIFT_STATUS_COLUMNS,
    CATEGORICAL,
    ORDERED_HISTORY,
    RUN_ORDER,
    exceeds_threshold,
    relative_change_sql,
    drifted,
    finite_or_null,
    unpivot_columns,
    status,
    stddev,
)


def _drift_reason_sql(metric: str, threshold: str) -> str:
    return f"CASE WHEN {exceeds_threshold(metric, threshold)} THEN printf('{metric}=%.3f exceeds {threshold}', {metric}) END"


def _drift_check_sql(mode: str, baseline_run_no: str, order_by: str = RUN_ORDER) -> str:
    return f"""
    WITH runs AS (
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS run_no FROM monitor_history),
    pair AS (
        SELECT '{mode}' AS baseline_mode,
            l.timestamp_utc AS latest_timestamp, b.timestamp_utc AS baseline_timestamp,
            l.pred_mean AS latest_pred_mean, b.pred_mean AS baseline_pred_mean,
            {relative_change_sql("l.pred_mean", "b.pred_mean")} AS mean_pct_change,
            l.pred_stddev AS latest_pred_stddev, b.pred_stddev AS baseline_pred_stddev,
            {relative_change_sql("l.pred_stddev", "b.pred_stddev")} AS std_pct_change
        FROM runs l JOIN runs b ON b.run_no = {baseline_run_no}
        WHERE l.run_no = (SELECT count(*) FROM runs))
    SELECT {status(drifted("latest_pred", "baseline_pred"), "latest_timestamp IS NULL")} AS status,
        *, if(latest_timestamp IS NULL, 'insufficient_history', nullif(concat_ws(', ',
            {_drift_reason_sql("mean_pct_change", "0.150")}, {_drift_reason_sql("std_pct_change", "0.250")}), ''))
        AS reasons
    FROM (SELECT '{mode}' AS baseline_mode) LEFT JOIN pair USING (baseline_mode)"""


DRIFT_CHECK_FIRST = _drift_check_sql("first", "1")

DRIFT_CHECK_PREVIOUS = _drift_check_sql("previous", "l.run_no - 1")

_ORDER_WITHOUT_RUN_ID = RUN_ORDER.replace("run_id, ", "")

DRIFT_CHECK_IMPORTED_HISTORY = f"""
SELECT baseline_mode, latest_timestamp, baseline_timestamp, mean_pct_change, std_pct_change, status
FROM (({_drift_check_sql("first", "1", _ORDER_WITHOUT_RUN_ID)})
    UNION ALL ({_drift_check_sql("previous", "l.run_no - 1", _ORDER_WITHOUT_RUN_ID)}))"""

DRIFT_GATE_BY_JOB = f"""
WITH latest AS (FROM {ORDERED_HISTORY} WHERE run_no = run_count),
pairs AS (
    SELECT *, if(baseline_mode = 'previous', 'previous', 'first') AS mode_used,
        if(mode_used = 'first', first_timestamp, previous_timestamp) AS baseline_timestamp,
        if(mode_used = 'first', first_mean, previous_mean) AS baseline_mean,
        if(mode_used = 'first', first_stddev, previous_stddev) AS baseline_stddev,
        coalesce(max_mean_pct_change, 0.15) AS mean_limit,
        coalesce(max_std_pct_change, 0.25) AS std_limit
    FROM scoring_jobs LEFT JOIN latest USING (pred_table))
SELECT job_id, pred_table, mode_used,
    if(baseline_timestamp IS NULL, NULL, timestamp_utc) AS latest_timestamp, baseline_timestamp,
    {relative_change_sql("pred_mean", "baseline_mean")} AS mean_pct_change,
    {relative_change_sql("pred_stddev", "baseline_stddev")} AS std_pct_change,
    {status(drifted("pred", "baseline", "mean_limit", "std_limit"), "baseline_timestamp IS NULL")}
        AS status
FROM pairs"""

DRIFT_HISTORY_REPLAY = f"""
SELECT pred_table, run_no, timestamp_utc, {DRIFT_STATUS_COLUMNS} FROM {ORDERED_HISTORY}"""

DRIFT_EPISODES = f"""
WITH runs AS MATERIALIZED {ORDERED_HISTORY},
drifting AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY pred_table ORDER BY run_no) AS stretch
    FROM runs WHERE {drifted("pred", "first")}),
episodes AS (
    SELECT pred_table, stretch, arg_min(timestamp_utc, run_no) AS started_at,
        arg_max(timestamp_utc, run_no) AS last_seen_at, count(*) AS length,
        max(run_no) + 1 AS run_no
    FROM drifting GROUP BY pred_table, stretch)
SELECT pred_table, row_number() OVER (PARTITION BY pred_table ORDER BY stretch) AS episode_no,
    started_at, last_seen_at, length AS run_count, timestamp_utc AS cleared_at
FROM episodes LEFT JOIN runs USING (pred_table, run_no)"""

DRIFT_BY_MODEL_CHANGE = f"""
SELECT pred_table, count(*) FILTER (changed) AS model_change_checks,
    count(*) FILTER (changed AND alert) AS model_change_alerts,
    count(*) FILTER (NOT changed) AS same_model_checks,
    count(*) FILTER (NOT changed AND alert) AS same_model_alerts
FROM (
    SELECT pred_table, {drifted("pred", "previous")} AS alert,
        run_id <> lag(run_id) OVER (PARTITION BY pred_table ORDER BY run_no) AS changed
    FROM {ORDERED_HISTORY})
GROUP BY ALL"""

DRIFT_ROLLING_BASELINE = f"""
SELECT pred_table, run_no, timestamp_utc, baseline_mean, baseline_stddev,
    {status(drifted("pred", "baseline"), "baseline_mean IS NULL AND baseline_stddev IS NULL")}
        AS status
FROM (
    SELECT *, avg({finite_or_null("pred_mean")}) OVER recent AS baseline_mean,
        avg({finite_or_null("pred_stddev")}) OVER recent AS baseline_stddev
    FROM {ORDERED_HISTORY} WINDOW recent AS (
        PARTITION BY pred_table ORDER BY run_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))"""

DRIFT_LIMIT_SWEEP = f"""
WITH runs AS {ORDERED_HISTORY},
checks AS (
    SELECT 'first' AS baseline_mode, pred_table, pred_mean, pred_stddev,
        first_mean AS baseline_mean, first_stddev AS baseline_stddev FROM runs
    UNION ALL
    SELECT 'previous', pred_table, pred_mean, pred_stddev, previous_mean, previous_stddev
    FROM runs WHERE run_no > 1),
settings AS (
    SELECT *, unnest([15, 25, 50]) AS std_limit_pct FROM (
        SELECT *, unnest([5, 10, 15, 20, 30]) AS mean_limit_pct FROM (
            SELECT unnest(['first', 'previous']) AS baseline_mode))),
verdicts AS (
    SELECT *, {drifted("pred", "baseline", "mean_limit_pct / 100", "std_limit_pct / 100")} AS alert
    FROM settings LEFT JOIN checks USING (baseline_mode))
SELECT baseline_mode, mean_limit_pct, std_limit_pct, count(pred_table) AS check_count,
    count(*) FILTER (alert) AS alert_count,
    count(DISTINCT pred_table) FILTER (alert) AS tables_alerted
FROM verdicts GROUP BY ALL"""

_FINITE_PREDICTIONS = "(FROM prediction_log WHERE isfinite(prediction))"

_FIRST_AND_LATEST_BATCH = f"""(
    SELECT *, if(batch_id = min(batch_id) OVER batches, prediction, NULL) AS baseline,
        if(batch_id = max(batch_id) OVER batches, prediction, NULL) AS latest
    FROM {_FINITE_PREDICTIONS} WINDOW batches AS (PARTITION BY pred_table)
    QUALIFY (baseline IS NULL) <> (latest IS NULL))"""

SEGMENT_DRIFT = f"""
WITH sides AS {_FIRST_AND_LATEST_BATCH}
SELECT *, {status(drifted("latest", "baseline"), "baseline_rows = 0 OR latest_rows = 0")} AS status
FROM (
    SELECT pred_table, feature, category, count(baseline) AS baseline_rows,
        avg(baseline) AS baseline_mean, {stddev("baseline")} AS baseline_stddev,
        count(latest) AS latest_rows,
        avg(latest) AS latest_mean, {stddev("latest")} AS latest_stddev
    FROM {unpivot_columns("sides", CATEGORICAL, "category")} WHERE category IS NOT NULL GROUP BY ALL)"""

DRIFT_MIX_ATTRIBUTION = f"""
WITH groups AS (
    SELECT pred_table, {finite_or_null("product_category_1")} AS category,
        count(baseline) AS old_rows, count(latest) AS new_rows,
        avg(baseline) AS old_mean, avg(latest) AS new_mean
    FROM {_FIRST_AND_LATEST_BATCH} GROUP BY ALL)
SELECT pred_table, category AS product_category_1,
    old_rows / sum(old_rows) OVER (PARTITION BY pred_table) AS baseline_share,
    new_rows / sum(new_rows) OVER (PARTITION BY pred_table) AS latest_share,
    coalesce(old_mean, new_mean) AS baseline_mean, coalesce(new_mean, old_mean) AS latest_mean,
    (latest_share - baseline_share) * baseline_mean AS mix_effect,
    latest_share * (latest_mean - baseline_mean) AS level_effect
FROM groups"""

PREDICTION_STABILITY_INDEX = f"""
WITH batches AS (
    SELECT pred_table, batch_id, count(*) AS n, list(prediction ORDER BY prediction) AS sorted
    FROM {_FINITE_PREDICTIONS} GROUP BY ALL),
baselines AS (
    SELECT pred_table, batch_id AS baseline_batch_id,
        [sorted[(k * n + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM batches QUALIFY batch_id = min(batch_id) OVER (PARTITION BY pred_table)),
counts AS (
    SELECT pred_table, batch_id, len([cut FOR cut IN cuts IF cut < prediction]) AS bin,
        count(*) AS in_bin
    FROM {_FINITE_PREDICTIONS} JOIN baselines USING (pred_table) GROUP BY 1, 2, 3),
shares AS (
    SELECT *, greatest(coalesce(in_bin, 0) / n, 0.0001) AS share
    FROM (SELECT pred_table, batch_id, n, unnest(range(10)) AS bin FROM batches)
    LEFT JOIN counts USING (pred_table, batch_id, bin))
SELECT p.pred_table, p.batch_id, baseline_batch_id, p.n AS value_count,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares p JOIN baselines USING (pred_table)
JOIN shares q ON q.pred_table = p.pred_table AND q.batch_id = baseline_batch_id AND q.bin = p.bin
GROUP BY ALL"""

PREDICTION_KS_DISTANCE = f"""
WITH batches AS (
    SELECT pred_table, batch_id, lag(batch_id) OVER earlier AS baseline_batch_id,
        count(*) AS value_count, lag(count(*)) OVER earlier AS baseline_count
    FROM {_FINITE_PREDICTIONS} GROUP BY pred_table, batch_id
    WINDOW earlier AS (PARTITION BY pred_table ORDER BY batch_id)),
gaps AS (
    SELECT b.*, abs(count(*) FILTER (p.batch_id = b.batch_id) OVER upto / value_count
        - count(*) FILTER (p.batch_id < b.batch_id) OVER upto / baseline_count) AS gap
    FROM batches b JOIN {_FINITE_PREDICTIONS} p
        ON p.pred_table = b.pred_table AND p.batch_id IN (b.batch_id, b.baseline_batch_id)
    WINDOW upto AS (PARTITION BY b.pred_table, b.batch_id ORDER BY prediction))
SELECT pred_table, batch_id, baseline_batch_id, value_count, max(gap) AS ks_distance
FROM gaps GROUP BY ALL"""
