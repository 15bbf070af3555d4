"""Tests for batch scoring job writes, including failures, interruptions and reruns."""

import logging
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import avg, col, collect_set, lit

from scorewatch.errors import DriftError
from scorewatch.functions.drift import DriftLimits
from scorewatch.jobs.daily_scoring import DailyScoring
from scorewatch.jobs.scheduled_scoring import output_location, score_scheduled_jobs
from scorewatch.jobs.scoring import ScoringSettings, score_job, score_new_requests
from scorewatch.jobs.training import TrainingSettings, train_job
from scorewatch.models.linear import LinearSettings
from scorewatch.operators.cleaning import prepare_scoring
from scorewatch.plans import scoring_sql, tracking
from scorewatch.sources.tables import open_replaceable_table
from scorewatch.sources.versioned import VersionedTable
from scorewatch.spec import PURCHASES
from scorewatch.streaming import standard
from scorewatch.tracking.artifacts import load_latest_model
from tests import awkward
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    constant_model,
    create_df,
    to_sorted_tuples,
)

JOB_SCHEMA = "job_id long, experiment_name string, test_table string, pred_table string"


@pytest.mark.parametrize("location", ["replaced_predictions", "{folder}/predictions"])
def test_drift_fails_job_after_writing_predictions_and_history(
    spark, awkward_data, store, location, caplog
):
    predictions = open_replaceable_table(spark, location.format(folder=store.root))
    tables = (
        awkward_data.table("score_requests"),
        predictions,
        store.table("monitor_history"),
    )
    with caplog.at_level(logging.INFO, "scorewatch"):
        assert score_job(*tables, awkward_data, ScoringSettings()).status == "ok"
    assert sum(message.startswith("Preview") for message in caplog.messages) == 5

    strict_settings = ScoringSettings(sample_n="7", limits=DriftLimits(0.0, 0.0))
    with pytest.raises(DriftError, match="DRIFT DETECTED: mean_pct_change="):
        score_job(*tables, awkward_data, strict_settings)
    assert predictions.read().count() == 7
    row_counts = [(7,), (awkward_data.read("score_requests").count(),)]
    assert_rows_equal(store.read("monitor_history").select("row_count"), row_counts)


def test_job_without_id_columns_checks_drift_against_own_history(
    spark, awkward_data, store
):
    unrelated_run = {
        "timestamp_utc": "2020",
        "run_id": "old",
        "pred_table": "other",
        "pred_mean": 1.0,
    }
    append_parquet_file(store.root, "monitor_history", [unrelated_run])
    store.table("bare").append(
        awkward_data.read("score_requests").select(*PURCHASES.features)
    )
    predictions = VersionedTable(spark, store.path("predictions"))
    tables = store.table("bare"), predictions, store.table("monitor_history")
    assert (
        score_job(*tables, awkward_data, ScoringSettings(own_history_only=True)).status
        == "ok"
    )
    assert predictions.read().columns == [*PURCHASES.features, "prediction", "run_id"]


def test_incremental_scoring_skips_already_scored_requests(awkward_data, store):
    requests_df = awkward_data.read("score_requests")
    log_df = awkward_data.read("prediction_log")
    predictions = store.table("predictions")
    model = load_latest_model(awkward_data)
    for batch_df in (requests_df.filter("request_id < 150"), requests_df, requests_df):
        score_new_requests(batch_df, log_df, predictions, model)
    assert_matches_sql(
        predictions.read(), scoring_sql.SCORE_NEW_REQUESTS, awkward_data.root
    )


def test_daily_scoring_resumes_after_interruption_between_writes(
    spark, awkward_data, tmp_path
):
    requests_df = awkward_data.read("score_requests")
    model = load_latest_model(awkward_data)
    interrupted_job = DailyScoring(spark, str(tmp_path), model)
    pending_days = interrupted_job.open_days(requests_df)
    interrupted_job.write_predictions(requests_df, pending_days[:2])
    interrupted_job.record(pending_days[:1])

    restarted_job = DailyScoring(spark, str(tmp_path), model)
    assert restarted_job.open_days(requests_df) == pending_days[1:]
    restarted_job.catch_up(requests_df, days_per_pass=2)
    assert_rows_equal(
        restarted_job.predictions.read().select("request_id"),
        requests_df.select("request_id"),
    )
    assert_matches_sql(
        restarted_job.report(), scoring_sql.SCORE_DAILY_WITH_RESTART, awkward_data.root
    )

    paths_before_rerun = sorted(tmp_path.rglob("*"))
    restarted_job.catch_up(requests_df)
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_scheduled_job_overwrites_only_its_own_output(spark, awkward_data, store):
    def run_jobs(*jobs: tuple) -> dict:
        input_dfs = create_df(spark, JOB_SCHEMA, jobs), awkward_data.read(
            "score_requests"
        )
        score_scheduled_jobs(
            *input_dfs, awkward_data, store.root, store.table("monitoring")
        )
        output_df = spark.read.parquet(store.path("out"))
        return dict(
            to_sorted_tuples(output_df.groupBy("job_id").agg(collect_set("test_table")))
        )

    initial_output = run_jobs(*((job_id, "lab", "web", "out") for job_id in (1, 2, 3)))
    assert initial_output == {1: ["web"], 2: ["web"], 3: ["web"]}
    updated_output = run_jobs(
        (1, "lab", "app", "out"), (2, "gone", "app", "out"), (3, "lab", "empty", "out")
    )
    assert updated_output == {1: ["app"], 2: ["web"]}
    assert store.read("monitoring").count() == 5


def test_corrupt_model_fails_only_its_own_job(spark, awkward_data, store):
    # Deliberately corrupt synthetic model: its only node references missing child nodes.
    dangling_node = {
        "tree_no": 0,
        "node_no": 0,
        "feature": "occupation",
        "left_no": 1,
        "right_no": 2,
    }
    models = [
        constant_model("sound", 5.0),
        constant_model("damaged", 1.0) | {"nodes": [dangling_node]},
    ]
    for experiment_id, model in enumerate(models):
        for table in ("saved_models", "training_runs", "experiments"):
            row = model | {
                "experiment_id": experiment_id,
                "experiment_name": model["run_id"],
            }
            append_parquet_file(store.root, table, [row])
    jobs = [
        (1, "sound", "web", "a.web"),
        (2, "damaged", "web", "x"),
        (3, "sound", "app", "../ü"),
    ]
    requests_df = awkward_data.read("score_requests")
    monitoring = store.table("monitoring")
    report_df = score_scheduled_jobs(
        create_df(spark, JOB_SCHEMA, jobs),
        requests_df,
        store,
        store.path("out"),
        monitoring,
    )
    assert_rows_equal(
        report_df.select("job_id", "status"),
        [(1, "scored"), (2, "failed"), (3, "scored")],
    )
    assert monitoring.read().count() == 2
    for run in monitoring.read().collect():
        output_df = spark.read.parquet(
            output_location(store.path("out"), run.pred_table)
        )
        job_requests_df = requests_df.filter(col("test_table") == run.test_table)
        expected_df = job_requests_df.select("request_id", lit(5.0))
        assert_rows_equal(output_df.select("request_id", "prediction"), expected_df)


def test_new_linear_model_is_used_for_batch_streaming_and_analysis(spark, store):
    for name, records in awkward.tables().items():
        append_parquet_file(store.root, name, records)
    settings = TrainingSettings(LinearSettings(hash_dim=64), experiment="lab")
    run_id = train_job(store.table("train_purchases"), store, settings)
    new_request = {
        "request_id": -1,
        "age": "A",
        "received_at": datetime.now(timezone.utc),
    }
    append_parquet_file(store.root, "score_requests", [new_request])
    requests_df = prepare_scoring(store.read("score_requests"))
    scored_df = (
        load_latest_model(store)
        .score(requests_df)
        .select("request_id", "run_id", "prediction")
    )
    assert scored_df.first().run_id == run_id

    input_dfs = create_df(spark, JOB_SCHEMA, [(1, "lab", "web", "out")]), store.read(
        "score_requests"
    )
    report_df = score_scheduled_jobs(
        *input_dfs, store, store.root, store.table("monitoring")
    )
    assert report_df.first()[1:3] == ("scored", run_id)
    streamed_df = standard.refreshing_scoring(store, store.path("stream")).catch_up()
    assert_rows_equal(
        *(
            df.filter("request_id < 0").select(*scored_df.columns)
            for df in (streamed_df, scored_df)
        )
    )

    comparison_df = tracking.compare_saved_models(spark, store.root).filter(
        col("run_id") == run_id
    )
    importance_row = tracking.permutation_importance(spark, store.root).first()
    assert importance_row.base_rmse == pytest.approx(comparison_df.first().rmse)
    explanations = tracking.explain_predictions(spark, store.root).collect()
    assert_rows_equal(
        [(row[0], sum(row[2:])) for row in explanations], scored_df.drop("run_id")
    )
    feature, value, _, mean = tracking.partial_dependence(spark, store.root).tail(1)[0]
    fixed_feature_df = prepare_scoring(store.read("train_purchases")).withColumn(
        feature, lit(value)
    )
    assert_rows_equal(
        load_latest_model(store).score(fixed_feature_df).agg(avg("prediction")),
        [(mean,)],
    )
