"""SQL definitions of the streaming jobs' expected output after processing all available input."""

from scorewatch.plans.accuracy_sql import CURRENT_LABELS
from scorewatch.plans.common_sql import (
    DRIFT_STATUS_COLUMNS,
    CATEGORICAL,
    NUMERIC,
    ORDERED_HISTORY,
    REQUESTS,
    SCORED_REQUESTS,
    SUMMARY_AGGREGATES,
    render_each,
    number,
    scored,
    normalize_text,
)


def _is_malformed_sql(name: str) -> str:
    return f"""({normalize_text(name)} NOT IN ('', 'null', 'nan')
        AND NOT coalesce(isfinite({number(name)}), false))"""


def _is_unseen_category_sql(name: str) -> str:
    return f"""({name} IS NOT NULL
        AND {name} NOT IN (SELECT {name} FROM train_purchases WHERE {name} IS NOT NULL))"""


STREAM_SCORE_REQUESTS = f"""
SELECT request_id, user_id, product_id, received_at, run_id, prediction FROM {SCORED_REQUESTS}"""

STREAM_SCORE_WITH_MODEL_REFRESH = f"""
WITH routed AS (
    SELECT *, (SELECT run_id FROM saved_models JOIN training_runs USING (run_id)
        WHERE end_time <= received_at ORDER BY start_time DESC, run_id DESC LIMIT 1) AS model_id
    FROM {REQUESTS})
SELECT request_id, received_at, model_id AS run_id, predicted AS prediction
FROM {scored("routed")}"""

STREAM_PREDICTION_STATS = f"""
SELECT pred_table, date_trunc('hour', make_timestamp(epoch_us(scored_at))) AT TIME ZONE 'UTC'
    AS hour_start, {SUMMARY_AGGREGATES}
FROM prediction_log GROUP BY ALL"""

STREAM_DRIFT_STATE = f"""
SELECT pred_table, run_count, timestamp_utc AS latest_timestamp, {DRIFT_STATUS_COLUMNS}
FROM {ORDERED_HISTORY} WHERE run_no = run_count"""

STREAM_INPUT_QUALITY = f"""
SELECT test_table, received_day, count(*) AS row_count,
    count(*) FILTER (malformed) AS malformed_rows, count(*) FILTER (unseen) AS unseen_rows,
    count(*) FILTER (epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS late_rows
FROM (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day,
        {render_each(NUMERIC, _is_malformed_sql, " OR ")} AS malformed,
        {render_each(CATEGORICAL, _is_unseen_category_sql, " OR ")} AS unseen
    FROM score_requests)
GROUP BY ALL"""

STREAM_MATCH_OUTCOMES = """
SELECT request_id, batch_id, outcome_id, prediction, purchase, purchase - prediction AS residual
FROM prediction_log JOIN (SELECT DISTINCT * FROM purchase_outcomes) USING (request_id)
WHERE isfinite(prediction) AND isfinite(purchase)
    AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOUR"""

STREAM_UPSERT_OUTCOMES = CURRENT_LABELS
