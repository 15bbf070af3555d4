"""Shared DuckDB SQL fragments for the reference queries.

The reference queries favor readability over scalability. They share no logic with the Spark
implementation, so matching results cross-validate both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from scorewatch.spec import PURCHASES

CATEGORICAL = PURCHASES.categorical
NUMERIC = PURCHASES.numeric
CATEGORY_LIST = ", ".join(CATEGORICAL)
RUN_ORDER = "timestamp_utc, run_id, pred_mean NULLS FIRST, pred_stddev NULLS FIRST"


def render_each(
    names: Iterable[str], template: Callable[[str], str], separator: str = ", "
) -> str:
    """Render ``template`` for each name and join the results with ``separator``."""
    return separator.join(map(template, names))


def union_each(names: Iterable[str], template: Callable[[str], str]) -> str:
    """Render one query per name and combine them with UNION ALL."""
    return render_each(names, template, "\nUNION ALL ")


def normalize_text(expr: str) -> str:
    """Return SQL that lowercases ``expr`` and trims leading and trailing ASCII whitespace."""
    return f"lower(trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"


def number(expr: str) -> str:
    """Return SQL that casts a numeric string to a double, or to null if it is malformed."""
    normalized = normalize_text(expr)
    return f"""CASE
        WHEN regexp_full_match({normalized}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?[df]?')
            THEN CAST(rtrim({normalized}, 'df') AS DOUBLE)
        WHEN {normalized} = 'nan' THEN 'nan'::DOUBLE
        WHEN {normalized} IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
        WHEN {normalized} IN ('-inf', '-infinity') THEN '-inf'::DOUBLE END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces non-finite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def usable(table: str, columns: Iterable[str] = NUMERIC) -> str:
    """Return a subquery that casts a raw table's string ``columns`` to finite doubles or null."""
    parsed = render_each(columns, lambda name: f"{number(name)} AS {name}")
    masked = render_each(columns, lambda name: f"{finite_or_null(name)} AS {name}")
    return (
        f"(SELECT * REPLACE ({masked}) FROM (SELECT * REPLACE ({parsed}) FROM {table}))"
    )


def unpivot_columns(table: str, columns: Iterable[str], value_column: str) -> str:
    """Return a subquery that unpivots ``columns`` into ``feature`` and ``value_column``."""
    union_sql = union_each(
        columns,
        lambda name: f"SELECT *, '{name}' AS feature, {name} AS {value_column} FROM {table}",
    )
    return f"({union_sql})"


def stddev(expr: str) -> str:
    """Return SQL for the sample standard deviation; non-finite input yields NaN, not an error."""
    return f"""CASE WHEN count({expr}) < 2 THEN NULL
        WHEN NOT bool_and(isfinite({expr})) THEN 'nan'::DOUBLE
        WHEN min({expr}) = max({expr}) THEN 0 ELSE stddev_samp({finite_or_null(expr)}) END"""


def relative_change_sql(current: str, baseline: str) -> str:
    """Return SQL for the relative change from ``baseline``, or null if the baseline is zero."""
    return f"(({current} - {baseline}) / nullif({baseline}, 0))"


def exceeds_threshold(relative_change: str, threshold: str) -> str:
    """Return a predicate for ``abs(relative_change) > threshold`` that is false for null or NaN."""
    return f"coalesce(NOT isnan({relative_change}) AND abs({relative_change}) > {threshold}, false)"


def drifted(
    current: str,
    baseline: str,
    mean_threshold: str = "0.15",
    std_threshold: str = "0.25",
) -> str:
    """Return a drift predicate comparing the ``_mean`` and ``_stddev`` columns of two prefixes."""
    mean_drift = exceeds_threshold(
        relative_change_sql(f"{current}_mean", f"{baseline}_mean"), mean_threshold
    )
    std_drift = exceeds_threshold(
        relative_change_sql(f"{current}_stddev", f"{baseline}_stddev"), std_threshold
    )
    return f"({mean_drift} OR {std_drift})"


def status(is_drift: str, is_skipped: str = "false") -> str:
    """Return a CASE expression for the drift check status."""
    return f"""CASE WHEN {is_skipped} THEN 'skipped'
        WHEN {is_drift} THEN 'drift_detected' ELSE 'ok' END"""


def scored(source: str, models: str = "saved_models") -> str:
    """Return a subquery that scores each row with its model, adding a ``predicted`` column.

    ``source`` must contain cleaned features and a ``model_id`` column.
    """
    categorical_cases = render_each(
        CATEGORICAL, lambda name: f"WHEN '{name}' THEN r.{name}", " "
    )
    numeric_cases = render_each(
        NUMERIC, lambda name: f"WHEN '{name}' THEN {finite_or_null('r.' + name)}", " "
    )
    model_input = f"""CASE WHEN p.category IS NULL
        THEN coalesce(CASE p.feature {numeric_cases} END, p.fill_number)
        WHEN coalesce(CASE p.feature {categorical_cases} END, p.fill_text) = p.category THEN 1 ELSE 0 END"""
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
    fills AS (SELECT run_id, unnest(fills, recursive := true) FROM {models}),
    terms AS (
        FROM (SELECT run_id, unnest(terms, recursive := true) FROM {models})
        LEFT JOIN fills USING (run_id, feature)),
    nodes AS MATERIALIZED (
        FROM (SELECT run_id, unnest(nodes, recursive := true) FROM {models})
        LEFT JOIN fills USING (run_id, feature)),
    walk AS (
        SELECT r.row_no, p.run_id, p.tree_no, p.node_no
        FROM numbered r JOIN nodes p ON p.run_id = r.model_id AND p.node_no = 0
        UNION ALL
        SELECT r.row_no, p.run_id, p.tree_no,
            CASE WHEN {model_input} <= p.threshold THEN p.left_no ELSE p.right_no END
        FROM walk w JOIN nodes p USING (run_id, tree_no, node_no)
        JOIN numbered r ON r.row_no = w.row_no
        WHERE p.leaf_value IS NULL),
    parts AS (
        SELECT row_no, leaf_value AS part FROM walk JOIN nodes USING (run_id, tree_no, node_no)
        UNION ALL
        SELECT row_no, p.weight * ({model_input})
        FROM numbered r JOIN terms p ON p.run_id = r.model_id
        UNION ALL
        SELECT row_no, m.intercept FROM numbered r JOIN {models} m ON m.run_id = r.model_id)
    FROM numbered
    LEFT JOIN (SELECT row_no, fsum(part) AS predicted FROM parts GROUP BY ALL) USING (row_no))"""


SUMMARY_AGGREGATES = f"""count(*) AS row_count, avg(prediction) AS pred_mean,
    {stddev("prediction")} AS pred_stddev,
    min(prediction) AS pred_min, max(prediction) AS pred_max"""

MSE = "avg((prediction - purchase) ^ 2)"
MAE = "avg(abs(prediction - purchase))"
BIAS = "avg(prediction - purchase)"
R2 = f"CASE WHEN min(purchase) < max(purchase) THEN 1 - {MSE} / var_pop(purchase) END"

TRAINING = usable("train_purchases", (*NUMERIC, "purchase"))
REQUESTS = usable("score_requests")

LATEST_MODEL_RUN_ID = """(SELECT run_id FROM saved_models JOIN training_runs USING (run_id)
    ORDER BY start_time DESC, run_id DESC LIMIT 1)"""

SCORED_REQUESTS = f"""(SELECT *, model_id AS run_id, predicted AS prediction
    FROM {scored(f"(SELECT *, {LATEST_MODEL_RUN_ID} AS model_id FROM {REQUESTS})")})"""

ORDERED_HISTORY = f"""(
    SELECT *, row_number() OVER runs AS run_no,
        count(*) OVER (PARTITION BY pred_table) AS run_count,
        first_value(timestamp_utc) OVER runs AS first_timestamp,
        first_value(pred_mean) OVER runs AS first_mean,
        first_value(pred_stddev) OVER runs AS first_stddev,
        lag(timestamp_utc) OVER runs AS previous_timestamp,
        lag(pred_mean) OVER runs AS previous_mean,
        lag(pred_stddev) OVER runs AS previous_stddev
    FROM monitor_history WINDOW runs AS (PARTITION BY pred_table ORDER BY {RUN_ORDER}))"""

DRIFT_STATUS_COLUMNS = f"""
    {relative_change_sql("pred_mean", "first_mean")} AS first_mean_change,
    {relative_change_sql("pred_stddev", "first_stddev")} AS first_std_change,
    {status(drifted("pred", "first"))} AS first_status,
    {relative_change_sql("pred_mean", "previous_mean")} AS previous_mean_change,
    {relative_change_sql("pred_stddev", "previous_stddev")} AS previous_std_change,
    {status(drifted("pred", "previous"), "run_no = 1")} AS previous_status"""
