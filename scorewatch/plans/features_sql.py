"""Reference SQL for the imputation, encoding and input drift queries."""

from scorewatch.plans.common_sql import (
    CATEGORICAL,
    NUMERIC,
    REQUESTS,
    TRAINING,
    drifted,
    render_each,
    unpivot_columns,
    status,
    stddev,
)


def _impute_numeric_sql(aggregate: str) -> str:
    return render_each(
        NUMERIC,
        lambda name: f"coalesce({name}, (SELECT {aggregate}({name}) FROM training)) AS {name}_imp",
    )


def _impute_category_sql(name: str) -> str:
    return f"""coalesce({name}, (SELECT {name} FROM train_purchases WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"""


def _slot(name: str) -> str:
    return (
        f"(SELECT slot FROM dictionary WHERE feature = '{name}' AND category = {name})"
    )


def _numeric_profile_sql(prefix: str) -> str:
    return f"""avg(value) AS {prefix}_mean, {stddev("value")} AS {prefix}_stddev,
        1 - count(value) / count(*) AS {prefix}_missing_share"""


IMPUTE_MEAN = f"""
WITH training AS {TRAINING} SELECT record_id, {_impute_numeric_sql("avg")} FROM training"""

IMPUTE_MEDIAN = f"""
WITH training AS {TRAINING} SELECT request_id, {_impute_numeric_sql("median")} FROM {REQUESTS}"""

IMPUTE_MODE = f"SELECT request_id, {render_each(CATEGORICAL, _impute_category_sql)} FROM score_requests"

CATEGORY_DICTIONARY = f"""
SELECT feature, category,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_index,
    (row_number() OVER (ORDER BY list_position({list(CATEGORICAL)}, feature), category) - 1)::INT
        AS slot,
    count(*) AS row_count
FROM {unpivot_columns("train_purchases", CATEGORICAL, "category")}
WHERE category IS NOT NULL GROUP BY feature, category"""

ONE_HOT_REQUESTS = f"""
WITH dictionary AS ({CATEGORY_DICTIONARY}),
looked_up AS (SELECT request_id, [{render_each(CATEGORICAL, _slot)}] AS found FROM score_requests)
SELECT request_id, (SELECT count(*) FROM dictionary)::INT AS width,
    [slot FOR slot IN found IF slot IS NOT NULL] AS slots
FROM looked_up"""

ASSEMBLE_TREE_FEATURES = f"""
WITH training AS {TRAINING}, dictionary AS ({CATEGORY_DICTIONARY}),
filled AS (
    SELECT request_id, {render_each(CATEGORICAL, _impute_category_sql)}, {_impute_numeric_sql("median")},
        (SELECT count(*) FROM dictionary) AS categories
    FROM {REQUESTS}),
entries AS (
    SELECT request_id, categories + {len(NUMERIC)} AS width, list_zip(
        [{render_each(CATEGORICAL, _slot)}] || range(categories, categories + {len(NUMERIC)}),
        [{render_each(CATEGORICAL, lambda _: "1")}, {render_each(NUMERIC, lambda name: name + "_imp")}]) AS pairs
    FROM filled)
SELECT request_id, width::INT AS width,
    [pair[1]::INT FOR pair IN pairs IF pair[1] IS NOT NULL AND pair[2] <> 0] AS slots,
    [pair[2] FOR pair IN pairs IF pair[1] IS NOT NULL AND pair[2] <> 0] AS slot_values
FROM entries"""

NUMERIC_FEATURE_DRIFT = f"""
WITH training AS {TRAINING}, requests AS {REQUESTS},
baseline AS (
    SELECT feature, {_numeric_profile_sql("train")} FROM {unpivot_columns("training", NUMERIC, "value")} GROUP BY ALL),
inputs AS (
    SELECT test_table, feature, {_numeric_profile_sql("request")}
    FROM {unpivot_columns("requests", NUMERIC, "value")} GROUP BY ALL)
SELECT test_table, feature, train_mean, train_stddev, train_missing_share,
    request_mean, request_stddev, request_missing_share,
    {status(drifted("request", "train"))} AS status
FROM inputs LEFT JOIN baseline USING (feature)"""

CATEGORY_DRIFT = f"""
WITH sides AS (
    SELECT test_table, feature, value, 1 AS asked, 0 AS trained
    FROM {unpivot_columns("score_requests", CATEGORICAL, "value")}
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT test_table) FROM score_requests)),
        feature, value, 0, trained
    FROM (SELECT feature, value, count(*) AS trained
        FROM {unpivot_columns("train_purchases", CATEGORICAL, "value")} GROUP BY ALL)),
counts AS (
    SELECT test_table, feature, value, sum(asked) AS asked, sum(trained) AS trained
    FROM sides GROUP BY ALL),
gaps AS (
    SELECT *, abs(asked / sum(asked) OVER input - trained / sum(trained) OVER input) AS gap,
        value IS NOT NULL AND trained = 0 AS unseen
    FROM counts WINDOW input AS (PARTITION BY test_table, feature))
SELECT test_table, feature, sum(asked)::BIGINT AS row_count,
    sum(if(value IS NULL, asked, 0))::BIGINT AS null_rows,
    sum(if(unseen, asked, 0))::BIGINT AS unseen_rows,
    count(*) FILTER (unseen) AS unseen_values, sum(gap) / 2 AS share_distance
FROM gaps GROUP BY ALL"""
