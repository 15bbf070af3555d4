"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

import shlex

import pytest

from scorewatch.cli import main
from scorewatch.sources.versioned import VersionedTable
from tests.support import create_df


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


def test_train_and_score_catalog_tables_with_custom_columns(
    spark, store, run, monkeypatch
):
    flats = [(i, "ns"[i % 2], str(i), 3.0 * i + 50 * (i % 2)) for i in range(100)]
    flats_df = create_df(
        spark, "flat long, side string, area string, rent double", flats
    )
    flats_df.write.saveAsTable("flats")
    flats_df.filter("flat > 80").drop("rent").write.saveAsTable("large_flats")
    env_vars = {
        "MODEL_STORE": store.root,
        "CATEGORICAL_COLUMNS": "side",
        "NUMERIC_COLUMNS": "area",
        "LABEL_COLUMN": "rent",
        "ID_COLUMNS": "flat",
        "PRED_TABLE": "rents",
        "MONITOR_TABLE": "rent_runs",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)

    assert run("score --test-table flats") == 1
    assert run("train-linear --train-table flats --reg-param 0.001 --hash-dim 100") == 0
    assert run("score --test-table flats --sample-n all") == 0
    predictions = dict(spark.table("rents").select("flat", "prediction").collect())
    assert predictions == pytest.approx(
        {flat: rent for flat, _, _, rent in flats}, abs=0.1
    )

    assert run("score --test-table large_flats") == 1
    assert run("drift --drift-baseline-mode previous") == 1
    assert run("drift --max-mean-pct-change 9 --max-std-pct-change 9") == 0
    assert run("monitor --run-id manual --extra-columns team=lettings") == 0
    assert spark.table("rent_runs").filter("team = 'lettings'").first().row_count == 19
    assert run("register") == 0
    assert store.read("model_versions").count() == 1


def test_commands_on_path_based_tables(spark, awkward_data, store, run, monkeypatch):
    env_vars = {
        "DATA_DIR": awkward_data.root,
        "MODEL_STORE": awkward_data.root,
        "TEST_TABLE": awkward_data.table("score_requests").location,
        "JOBS_TABLE": awkward_data.table("scoring_jobs").location,
        "PRED_TABLE": awkward_data.table("prediction_log").location,
        "MONITOR_TABLE": store.table("monitoring").location,
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)

    assert run(f"score-all --output-dir {store.path('all')}") == 0
    assert run("backfill") == run("backfill") == 0
    batches_df = (
        awkward_data.read("prediction_log").select("pred_table", "batch_id").distinct()
    )
    history_df = store.table("monitoring", merge_schema=True).read()
    assert history_df.dropna(subset="batch_id").count() == batches_df.count()

    assert run(f"score-daily --output-dir {store.path('daily')}") == 0
    assert run(f"stream request-scoring --output-dir {store.path('stream')}") == 0
    assert (
        run(f"query clean_scoring_rows --output-table {store.table('clean').location}")
        == 0
    )
    streamed_df = VersionedTable(spark, store.path("stream/predictions")).read()
    assert streamed_df.count() == store.read("clean").count() > 0


@pytest.mark.parametrize(
    "command",
    [
        "drift --drift-baseline-mode median",
        "monitor --run-id run --extra-columns team",
        "query no_such_query --data-dir /data",
        "train-trees",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
