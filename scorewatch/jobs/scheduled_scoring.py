"""Run all scheduled scoring jobs with per-job failure isolation."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit, when

from scorewatch.operators.cleaning import prepare_scoring
from scorewatch.operators.monitoring import (
    build_monitoring_rows,
    compute_prediction_stats,
)
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.session import run_concurrently
from scorewatch.sources import files
from scorewatch.sources.local import collect_bounded, create_local_dataframe
from scorewatch.sources.schemas import INT, LONG, STRING, SUMMARY_FIELDS, record
from scorewatch.sources.scratch import new_folder
from scorewatch.sources.tables import Table
from scorewatch.sources.versioned import VersionedTable
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES, FeatureSpec
from scorewatch.tracking.artifacts import load_model, get_servable_runs
from scorewatch.tracking.runs import RUN_ORDER_COLUMNS

logger = logging.getLogger(__name__)

SCORED = "scored"
FAILED = "failed"
MAX_JOBS = 10_000
_STRING_FIELDS = dict.fromkeys(["status", "run_id", "test_table", "pred_table"], STRING)
_JOB_RESULT_SCHEMA = record(job_id=LONG, **_STRING_FIELDS, **SUMMARY_FIELDS)


def assign_models(jobs: DataFrame, store: Warehouse) -> DataFrame:
    """Return each job with the ``run_id`` of its experiment's latest model and a ``status``."""
    runs = get_servable_runs(store).select("experiment_id", *RUN_ORDER_COLUMNS)
    status = (
        when(col("experiment_id").isNull(), "no_experiment")
        .when(col("run_id").isNull(), "no_model")
        .otherwise(SCORED)
    )
    return (
        jobs.join(store.read_or_empty("experiments"), "experiment_name", "left")
        .join(
            get_max_row_per_group(runs, ["experiment_id"], RUN_ORDER_COLUMNS),
            "experiment_id",
            "left",
        )
        .select("job_id", "test_table", "pred_table", "run_id", status.alias("status"))
    )


def output_location(output_folder: str, pred_table: str) -> str:
    """Return the path of the given predictions table."""
    return f"{output_folder}/{files.escape_path_name(pred_table)}"


def score_scheduled_jobs(
    jobs: DataFrame,
    requests: DataFrame,
    store: Warehouse,
    output_folder: str,
    monitoring: Table,
    spec: FeatureSpec = PURCHASES,
) -> DataFrame:
    """Run every scoring job that has a model, and return a report covering all jobs.

    Requests are read once and staged, partitioned by input table. Each job then loads its model,
    reads its input and overwrites its own partition of ``pred_table``, even if the result is empty.
    A job that fails is logged and reported as ``failed``. Failed jobs and jobs without a model
    leave their existing output unchanged.
    """
    schedule = collect_bounded(assign_models(jobs, store), MAX_JOBS, "scoring jobs")
    results, jobs_by_output = [], defaultdict(list)
    for job in schedule:
        if job.status == SCORED:
            jobs_by_output[job.pred_table].append(job)
        else:
            logger.warning("Scoring job %d was not run: %s", job.job_id, job.status)
            results.append(job.asDict())
    input_tables = {job.test_table for job in schedule if job.status == SCORED}
    inputs = _split_by_input(
        prepare_scoring(requests, spec, ["test_table"]), input_tables
    )

    def run_serially(job_group: Sequence[Row]) -> list[dict[str, Any]]:
        return [
            _run_single_job(job, inputs[job.test_table], store, output_folder)
            for job in job_group
        ]

    for group_results in run_concurrently(
        store.spark, *(partial(run_serially, x) for x in jobs_by_output.values())
    ):
        results += group_results
    report = create_local_dataframe(store.spark, results, _JOB_RESULT_SCHEMA).coalesce(
        1
    )
    monitoring.append(build_monitoring_rows(report.filter(col("status") == SCORED)))
    return report.drop("test_table", "pred_table")


def _split_by_input(
    df: DataFrame, table_names: Collection[str]
) -> dict[str, DataFrame]:
    """Stage each given ``test_table`` in its own partition, so a job scans only its own input."""
    spark = df.sparkSession
    staging_dir = new_folder(df.sparkSession)
    index_rows = [
        {"test_table": name, "input_no": i} for i, name in enumerate(table_names)
    ]
    input_index = create_local_dataframe(
        spark, index_rows, record(test_table=STRING, input_no=INT)
    )
    indexed = df.join(broadcast(input_index), "test_table")
    indexed.write.parquet(staging_dir, partitionBy="input_no")
    staged = spark.read.schema(indexed.schema).parquet(staging_dir)
    return {
        name: staged.filter(col("input_no") == i).select(*df.columns)
        for i, name in enumerate(table_names)
    }


def _run_single_job(
    job: Row, df: DataFrame, store: Warehouse, output_folder: str
) -> dict[str, Any]:
    try:
        model = load_model(store, job.run_id)
        scored = model.score(df).withColumn("job_id", lit(job.job_id).cast("long"))
        location = output_location(output_folder, job.pred_table)
        output = VersionedTable(
            store.spark, location, scored.schema, partition_by="job_id"
        )
        output.replace(scored, partitions=[job.job_id])
        written = output.read().filter(col("job_id") == job.job_id)
        return job.asDict() | compute_prediction_stats(written).first().asDict()
    except Exception:
        logger.exception("Scoring job %d failed", job.job_id)
        return job.asDict() | {"status": FAILED}
