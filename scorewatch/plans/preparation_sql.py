"""Reference SQL for the cleaning and auditing queries."""

from scorewatch.plans.common_sql import (
    CATEGORY_LIST,
    NUMERIC,
    render_each,
    finite_or_null,
    number,
    normalize_text,
    union_each,
)

_NUMERIC_CASTS = render_each(NUMERIC, lambda name: f"{number(name)} AS {name}")

CLEAN_TRAINING_ROWS = f"""
SELECT {CATEGORY_LIST}, {_NUMERIC_CASTS}, {number("purchase")} AS purchase FROM train_purchases"""

CLEAN_SCORING_ROWS = f"""
SELECT request_id, user_id, product_id, {CATEGORY_LIST}, {_NUMERIC_CASTS} FROM score_requests"""


def _cast_audit_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (word IS NULL) AS null_rows,
        count(*) FILTER (word IN ('', 'null')) AS marker_rows,
        count(*) FILTER (isfinite(value)) AS valid_rows,
        count(*) FILTER (NOT isfinite(value)) AS non_finite_rows,
        count(*) FILTER (value IS NULL AND word NOT IN ('', 'null')) AS malformed_rows,
        min({finite_or_null("value")}) AS min_value, max({finite_or_null("value")}) AS max_value
    FROM (SELECT {normalize_text(column)} AS word, {number(column)} AS value FROM {table})"""


NUMERIC_CAST_AUDIT = f"""
{union_each((*NUMERIC, "purchase"), lambda name: _cast_audit_sql("train_purchases", name))}
UNION ALL {union_each(NUMERIC, lambda name: _cast_audit_sql("score_requests", name))}"""

QUARANTINE_TRAINING_ROWS = f"""
SELECT record_id, purchase, CASE
    WHEN purchase IS NULL OR {normalize_text("purchase")} IN ('', 'null') THEN 'label_absent'
    WHEN {number("purchase")} IS NULL THEN 'label_malformed'
    WHEN NOT isfinite({number("purchase")}) THEN 'label_not_finite'
    WHEN {render_each(NUMERIC, lambda name: f"isinf({number(name)})", " OR ")} THEN 'feature_infinite'
    END AS reason
FROM train_purchases WHERE reason IS NOT NULL"""
