"""Reference SQL for the prediction statistics and monitoring queries."""

from scorewatch.plans.common_sql import SUMMARY_AGGREGATES, finite_or_null

PREDICTION_STATS = f"SELECT {SUMMARY_AGGREGATES} FROM prediction_log"

PREDICTION_STATS_BY_SEGMENT = f"""
SELECT grouping(gender, age, city_category)::INT AS rolled_up, gender, age, city_category, {SUMMARY_AGGREGATES}
FROM prediction_log GROUP BY CUBE (gender, age, city_category) HAVING count(*) > 0"""

MONITOR_BACKFILL = f"""
SELECT pred_table, batch_id,
    strftime(make_timestamp(epoch_us(max(scored_at))), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_utc,
    max(run_id) AS run_id, max(test_table) AS test_table, {SUMMARY_AGGREGATES}
FROM prediction_log GROUP BY pred_table, batch_id"""

MONITOR_APPEND_JOB = f"""
FROM monitor_history
UNION ALL BY NAME
SELECT * REPLACE ('2025-04-10T00:00:00Z' AS timestamp_utc) FROM ({MONITOR_BACKFILL})
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY pred_table)"""

MONITOR_MONTHLY_ROLLUP = f"""
WITH runs AS (
    SELECT pred_table, left(timestamp_utc, 7) AS run_month, row_count AS n, pred_mean AS m,
        coalesce({finite_or_null("pred_stddev")}, 0) AS s,
        {finite_or_null("pred_min")} AS low, {finite_or_null("pred_max")} AS high
    FROM monitor_history WHERE row_count > 0 AND isfinite(pred_mean)),
centred AS (
    SELECT *, sum(n * m) OVER month / sum(n) OVER month AS month_mean
    FROM runs WINDOW month AS (PARTITION BY pred_table, run_month))
SELECT pred_table, run_month, count(*) AS run_count, sum(n)::BIGINT AS row_count,
    any_value(month_mean) AS pred_mean,
    sqrt(sum((n - 1) * s ^ 2 + n * (m - month_mean) ^ 2) / nullif(sum(n) - 1, 0)) AS pred_stddev,
    min(low) AS pred_min, max(high) AS pred_max
FROM centred GROUP BY ALL"""

SCORING_SCHEDULE_HEALTH = """
WITH runs AS (
    SELECT *, epoch(TRY_CAST(timestamp_utc AS TIMESTAMPTZ)) AS seconds, row_number() OVER (
        PARTITION BY pred_table ORDER BY timestamp_utc DESC, row_count DESC) = 1 AS is_latest
    FROM monitor_history),
tables AS (
    SELECT pred_table, count(*) AS run_count, max(timestamp_utc) AS latest_timestamp,
        max(row_count) FILTER (is_latest) AS latest_rows,
        avg(row_count) FILTER (NOT is_latest) AS usual_rows,
        coalesce(min(plan), (max(seconds) - min(seconds)) / nullif(count(*) - 1, 0)) / 3600
            AS usual_gap_hours,
        ((SELECT max(seconds) FROM runs) - max(seconds)) / 3600 AS silent_hours
    FROM runs LEFT JOIN (
        SELECT pred_table, min(interval_seconds) AS plan
        FROM scoring_jobs JOIN scoring_schedules USING (job_id)
        WHERE interval_seconds > 0 GROUP BY ALL) USING (pred_table)
    GROUP BY pred_table)
SELECT *, CASE WHEN silent_hours > 3 * usual_gap_hours THEN 'overdue'
    WHEN run_count = 1 THEN 'skipped'
    WHEN abs((latest_rows - usual_rows) / nullif(usual_rows, 0)) > 0.5 THEN 'volume_changed'
    ELSE 'ok' END AS status
FROM tables"""
