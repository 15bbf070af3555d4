"""Schema definitions for all warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from scorewatch.spec import PURCHASES

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(record(**fields))


_RAW_FEATURES = dict.fromkeys(PURCHASES.features, STRING)
_CLEAN_FEATURES = _RAW_FEATURES | dict.fromkeys(PURCHASES.numeric, DOUBLE)
SUMMARY_FIELDS = {
    "row_count": LONG,
    "pred_mean": DOUBLE,
    "pred_stddev": DOUBLE,
    "pred_min": DOUBLE,
    "pred_max": DOUBLE,
}

SCHEMAS = {
    "train_purchases": record(
        record_id=LONG,
        user_id=LONG,
        product_id=STRING,
        **_RAW_FEATURES,
        purchase=STRING,
        purchased_at=TIMESTAMP,
        remark=STRING,
    ),
    "score_requests": record(
        request_id=LONG,
        test_table=STRING,
        user_id=LONG,
        product_id=STRING,
        **_RAW_FEATURES,
        requested_at=TIMESTAMP,
        received_at=TIMESTAMP,
        remark=STRING,
    ),
    "prediction_log": record(
        request_id=LONG,
        batch_id=LONG,
        scored_at=TIMESTAMP,
        run_id=STRING,
        test_table=STRING,
        pred_table=STRING,
        user_id=LONG,
        product_id=STRING,
        **_CLEAN_FEATURES,
        prediction=DOUBLE,
    ),
    "purchase_outcomes": record(
        outcome_id=LONG, request_id=LONG, purchase=DOUBLE, reported_at=TIMESTAMP
    ),
    "monitor_history": record(
        timestamp_utc=STRING,
        run_id=STRING,
        test_table=STRING,
        pred_table=STRING,
        **SUMMARY_FIELDS,
    ),
    "experiments": record(
        experiment_id=LONG,
        experiment_name=STRING,
        registered_model=STRING,
        created_at=TIMESTAMP,
    ),
    "training_runs": record(
        run_id=STRING,
        experiment_id=LONG,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        run_status=STRING,
        params=_array_of_structs(param_name=STRING, param_value=STRING),
        metrics=_array_of_structs(metric_name=STRING, metric_value=DOUBLE),
        signature=_array_of_structs(feature=STRING, data_type=STRING),
        model_path=STRING,
    ),
    "model_versions": record(
        model_name=STRING,
        model_version=LONG,
        run_id=STRING,
        model_path=STRING,
        created_at=TIMESTAMP,
    ),
    "saved_models": record(
        run_id=STRING,
        model_type=STRING,
        intercept=DOUBLE,
        fills=_array_of_structs(feature=STRING, fill_text=STRING, fill_number=DOUBLE),
        terms=_array_of_structs(feature=STRING, category=STRING, weight=DOUBLE),
        nodes=_array_of_structs(
            tree_no=INT,
            node_no=INT,
            feature=STRING,
            category=STRING,
            threshold=DOUBLE,
            left_no=INT,
            right_no=INT,
            leaf_value=DOUBLE,
        ),
    ),
    "scoring_jobs": record(
        job_id=LONG,
        experiment_name=STRING,
        test_table=STRING,
        pred_table=STRING,
        baseline_mode=STRING,
        max_mean_pct_change=DOUBLE,
        max_std_pct_change=DOUBLE,
    ),
    "scoring_schedules": record(job_id=LONG, interval_seconds=LONG),
    "model_aliases": record(
        change_id=LONG,
        model_name=STRING,
        alias_name=STRING,
        model_version=LONG,
        set_at=TIMESTAMP,
    ),
}
SCHEMAS["archived_models"] = SCHEMAS["saved_models"]
