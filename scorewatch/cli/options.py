"""Reusable option groups for CLI commands."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from dataclasses import fields
from typing import Any

from scorewatch.functions.drift import DEFAULT_LIMITS
from scorewatch.jobs.promotion import MIN_RMSE_IMPROVEMENT
from scorewatch.models.boosting import TreeSettings
from scorewatch.models.linear import LinearSettings
from scorewatch.operators.drift import FIRST, check_baseline_mode
from scorewatch.plans.catalog import get_named_queries
from scorewatch.spec import PURCHASES
from scorewatch.streaming.standard import STREAMS
from scorewatch.tracking.registry import DEFAULT_MODEL_NAME
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT

_MODEL_SETTINGS_HELP = {
    "reg_param": "strength of the penalty",
    "elastic_net": "mix from ridge (0) to lasso (1)",
    "max_iter": "most solver iterations",
    "hash_dim": "slots that categories are hashed into",
    "max_rounds": "most trees",
    "learning_rate": "share of each tree's fit that is kept",
    "max_depth": "most splits on any path",
    "min_leaf_rows": "fewest rows in a leaf",
    "least_signal": "stop at a tree that explains less than this many times noise; 0 never stops",
}


def store(parser: ArgumentParser) -> None:
    _add_option(parser, "model-store", "folder with the run log, models and registry")


def experiment(parser: ArgumentParser) -> None:
    store(parser)
    _add_option(
        parser, "experiment", "the experiment that runs belong to", DEFAULT_EXPERIMENT
    )


def columns(parser: ArgumentParser) -> None:
    _add_option(
        parser,
        "categorical-columns",
        "comma-separated",
        PURCHASES.categorical,
        _parse_list,
    )
    _add_option(
        parser, "numeric-columns", "comma-separated", PURCHASES.numeric, _parse_list
    )
    _add_option(parser, "label-column", "what is predicted", PURCHASES.label)
    _add_option(
        parser,
        "id-columns",
        "kept with the predictions if present",
        PURCHASES.ids,
        _parse_list,
    )
    _add_option(
        parser, "record-id-column", "decides the split if present", PURCHASES.record_id
    )


def row_cap(parser: ArgumentParser) -> None:
    _add_option(
        parser, "sample-n", "row cap; 0 or anything but digits means all rows", "0"
    )


def linear_training(parser: ArgumentParser) -> None:
    _add_training_options(parser, LinearSettings)


def tree_training(parser: ArgumentParser) -> None:
    _add_training_options(parser, TreeSettings)


def requests(parser: ArgumentParser) -> None:
    _add_option(parser, "test-table", "the rows to score", "score_requests")


def predictions(parser: ArgumentParser) -> None:
    _add_option(parser, "pred-table", "the predictions", "predictions")


def serving_model(parser: ArgumentParser) -> None:
    _add_option(
        parser,
        "serving-model",
        "use this name's serving version, not the newest run",
        "",
    )


def log(parser: ArgumentParser) -> None:
    _add_option(parser, "log-table", "the predictions of all batches", "prediction_log")


def feedback(parser: ArgumentParser) -> None:
    log(parser)
    _add_option(
        parser, "outcomes-table", "the amounts really paid", "purchase_outcomes"
    )


def required_gain(parser: ArgumentParser) -> None:
    _add_option(
        parser,
        "required-gain",
        "share by which the RMSE must fall",
        MIN_RMSE_IMPROVEMENT,
        float,
    )


def tree_settings(parser: ArgumentParser) -> None:
    _add_model_options(parser, TreeSettings)


def schedule(parser: ArgumentParser) -> None:
    _add_option(
        parser, "jobs-table", "one row per scheduled scoring job", "scoring_jobs"
    )


def output_folder(parser: ArgumentParser) -> None:
    _add_option(
        parser, "output-dir", "folder for the results; a later start resumes from it"
    )


def history(parser: ArgumentParser) -> None:
    _add_option(parser, "monitor-table", "one row per scoring run", "monitor_history")
    _add_table_format_option(parser)


def monitoring_row(parser: ArgumentParser) -> None:
    _add_option(parser, "run-id", "the training run whose model made the predictions")
    _add_option(
        parser,
        "extra-columns",
        "name=value pairs to store with the row",
        {},
        _parse_key_value_pairs,
    )


def drift_rule(parser: ArgumentParser) -> None:
    _add_option(
        parser, "drift-baseline-mode", "first or previous", FIRST, check_baseline_mode
    )
    drift_limits(parser)


def drift_limits(parser: ArgumentParser) -> None:
    _add_option(
        parser, "max-mean-pct-change", "as a fraction", DEFAULT_LIMITS.mean, float
    )
    _add_option(
        parser, "max-std-pct-change", "as a fraction", DEFAULT_LIMITS.stddev, float
    )


def gate(parser: ArgumentParser) -> None:
    for add_options in (predictions, history, drift_rule):
        add_options(parser)
    _add_option(
        parser,
        "own-history-only",
        "compare only runs of this pred-table",
        False,
        _parse_bool,
    )


def stream(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=list(STREAMS))
    _add_warehouse_options(parser)
    _add_option(
        parser,
        "every",
        "interval such as '1 minute'; without one, stop when caught up",
        "",
    )


def query(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    _add_warehouse_options(parser)
    _add_option(
        parser, "output-table", "append the result here instead of showing it", ""
    )
    _add_table_format_option(parser)


def _add_training_options(
    parser: ArgumentParser, settings_cls: type[LinearSettings | TreeSettings]
) -> None:
    for add_options in (experiment, columns, row_cap):
        add_options(parser)
    _add_option(parser, "train-table", "the labelled rows", "train_purchases")
    _add_option(
        parser, "registered-model", "the name to register under", DEFAULT_MODEL_NAME
    )
    _add_option(
        parser,
        "drop-unlabelled",
        "if false, rows without a label fail the job",
        True,
        _parse_bool,
    )
    _add_model_options(parser, settings_cls)


def _add_model_options(
    parser: ArgumentParser, settings_cls: type[LinearSettings | TreeSettings]
) -> None:
    for field in fields(settings_cls):
        name = field.name.replace("_", "-")
        help_text = _MODEL_SETTINGS_HELP[field.name]
        _add_option(parser, name, help_text, field.default, type(field.default))


def _add_warehouse_options(parser: ArgumentParser) -> None:
    _add_option(parser, "data-dir", "folder that holds <table>.parquet for each table")


def _add_table_format_option(parser: ArgumentParser) -> None:
    _add_option(parser, "table-format", "the format of catalog tables", "parquet")


def _add_option(
    parser: ArgumentParser,
    name: str,
    help_text: str,
    default: Any = None,
    converter: Callable[[str], Any] = str,
) -> None:
    """Add an option; it is required if it has neither a default nor an environment variable."""
    value = os.environ.get(name.upper().replace("-", "_"), default)
    help_suffix = "" if value is None else " (default: %(default)s)"
    parser.add_argument(
        f"--{name}",
        default=value,
        required=value is None,
        type=converter,
        help=help_text + help_suffix,
    )


def _parse_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(",") if item.strip())


def _parse_key_value_pairs(text: str) -> dict[str, str]:
    if not all("=" in item for item in _parse_list(text)):
        raise ArgumentTypeError(f"expected name=value pairs, not {text!r}")
    return dict(item.split("=", 1) for item in _parse_list(text))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"
