"""Tests that streaming matches batch results across micro-batch boundaries, crashes and restarts."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scorewatch.errors import SchemaError
from scorewatch.plans import streams_sql
from scorewatch.sources.versioned import VersionedTable
from scorewatch.streaming import standard
from scorewatch.streaming.job import StreamingJob
from scorewatch.streaming.outcomes import OutcomeMatching
from scorewatch.streaming.scoring import RequestScoring
from scorewatch.tracking.artifacts import load_latest_model
from tests import awkward
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    constant_model,
    get_query_plan,
    run_sql,
)

STREAMING_TABLES = (
    "score_requests",
    "prediction_log",
    "purchase_outcomes",
    "monitor_history",
)
SQL_STATEMENTS = {
    standard.request_scoring: streams_sql.STREAM_SCORE_REQUESTS,
    standard.refreshing_scoring: streams_sql.STREAM_SCORE_WITH_MODEL_REFRESH,
    standard.hourly_stats: streams_sql.STREAM_PREDICTION_STATS,
    standard.drift_state: streams_sql.STREAM_DRIFT_STATE,
    standard.input_quality: streams_sql.STREAM_INPUT_QUALITY,
    standard.outcome_matching: streams_sql.STREAM_MATCH_OUTCOMES,
    standard.current_labels: streams_sql.STREAM_UPSERT_OUTCOMES,
}


def crash_before_checkpoint_commit(job: StreamingJob) -> None:
    """Crash the job after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up()


@pytest.mark.parametrize("name", standard.STREAMS)
def test_replayed_micro_batch_is_written_exactly_once(store, name):
    make_job = standard.STREAMS[name]
    tables = awkward.tables()
    stream_dir = store.path("stream")
    for table, records in tables.items():
        append_parquet_file(
            store.root, table, records[::2] if table in STREAMING_TABLES else records
        )
    make_job(store, stream_dir).catch_up()
    for table in STREAMING_TABLES:
        append_parquet_file(store.root, table, tables[table][1::2])
    crash_before_checkpoint_commit(make_job(store, stream_dir))

    expected = run_sql(SQL_STATEMENTS[make_job], store.root)
    assert_rows_equal(
        make_job(store, stream_dir).catch_up().select(*expected.column_names), expected
    )


def test_scoring_writes_one_monitoring_row_per_micro_batch(awkward_data, tmp_path):
    request_stream = awkward_data.stream("score_requests", max_files=1)
    job = RequestScoring(
        request_stream, str(tmp_path), load_latest_model(awkward_data), "requests"
    )
    scored_count = job.catch_up().count()
    row_counts = [row.row_count for row in job.monitoring.read().collect()]
    assert (len(row_counts), sum(row_counts)) == (awkward.FILES_PER_TABLE, scored_count)


def test_outcome_matching_reads_stored_events_once_and_compacts_them(
    awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("scorewatch.sources.versioned.LEAST_FOLDED_WRITES", 2)
    original_append, plans = VersionedTable.append, []

    def capture_plan_and_append(table, df, number):
        plans.append(get_query_plan(df))
        original_append(table, df, number)

    monkeypatch.setattr(VersionedTable, "append", capture_plan_and_append)
    streams = (
        awkward_data.stream(name, 1) for name in ("prediction_log", "purchase_outcomes")
    )
    matches_df = OutcomeMatching(*streams, str(tmp_path)).catch_up()
    assert_rows_equal(
        matches_df, run_sql(streams_sql.STREAM_MATCH_OUTCOMES, awkward_data.root)
    )
    assert not [plan for plan in plans if "table_version" in plan]
    assert list(tmp_path.glob("events/*-fold-*"))


def test_missing_columns_fail_before_the_stream_starts(awkward_data, store):
    store.table("score_requests").append(
        awkward_data.read("score_requests").drop("age")
    )
    with pytest.raises(SchemaError, match=r"\['age'\]"):
        standard.refreshing_scoring(store, store.path("stream"))
    assert not Path(store.path("stream")).exists()


def test_running_stream_loads_newly_published_model(store):
    def publish_model(run_id: str, hour: int, prediction: float) -> None:
        timestamp = awkward.START + timedelta(hours=hour)
        model = constant_model(run_id, prediction)
        append_parquet_file(store.root, "saved_models", [model])
        append_parquet_file(
            store.root,
            "training_runs",
            [model | {"start_time": timestamp, "end_time": timestamp}],
        )

    def append_requests(*hours: int) -> None:
        timestamps = {hour: awkward.START + timedelta(hours=hour) for hour in hours}
        requests = [
            {"request_id": hour, "received_at": timestamp}
            for hour, timestamp in timestamps.items()
        ]
        append_parquet_file(store.root, "score_requests", requests)

    publish_model("old", 1, 10.0)
    append_requests(0, 1)
    job = standard.refreshing_scoring(store, store.path("stream"))
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        publish_model("new", 3, 20.0)
        append_requests(2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.read().select("request_id", "run_id", "prediction"),
        [(0, None, None), (1, "old", 10.0), (2, "old", 10.0), (3, "new", 20.0)],
    )
