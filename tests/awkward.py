"""A small edge-case warehouse with ties, duplicates, nulls, non-finite numbers and unusual strings.

All data is synthetic, including the deliberately corrupted values.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from scorewatch.spec import PURCHASES
from scorewatch.tracking.registry import DEFAULT_MODEL_NAME
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT
from tests.support import INF, NAN, append_parquet_file

FILES_PER_TABLE = 3

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "null",
    "a",
    "A ",
    "é",
    "é",
    "it's\\",
    "${x}",
    "k=v",
    "？",
    "😀",
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "null",
        " NULL ",
        "NaN",
        "nan",
        "-NaN",
        "inf",
        "+Infinity",
        "-INF",
        "1e999",
    ),
    *(" 3 ", "\t2\n", "03", "+3e0", "2d", "4F", ".5", "5.", "-0", "-2"),
    *("0x1p1", "1_0", "1,250", "７", "12 kr", "3.4.1", "e5", "infd", "\x011"),
]
# The test session's time zone has a DST transition a few hours after this timestamp.
START = datetime(2025, 3, 9, tzinfo=timezone.utc)
TABLES = ["web", "web", "web", "app", "App", "ü/=%"]
RUN_IDS = [f"run{index:02d}" for index in range(40)]


def write_warehouse(warehouse_dir: Path) -> None:
    for name, records in tables().items():
        for file_index in range(FILES_PER_TABLE):
            append_parquet_file(
                warehouse_dir, name, records[file_index::FILES_PER_TABLE]
            )


def tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = _TestDataGenerator(seed)
    return {
        "train_purchases": gen.with_repeats(
            [gen.purchase(record_id) for record_id in range(-5, 300)]
        ),
        "score_requests": gen.with_repeats([gen.request() for _ in range(200)]),
        "prediction_log": gen.with_repeats([gen.prediction() for _ in range(500)]),
        "purchase_outcomes": gen.with_repeats(
            [gen.outcome(outcome_id) for outcome_id in range(250)]
        ),
        "monitor_history": gen.with_repeats([gen.monitoring_row() for _ in range(150)])
        + [gen.monitoring_row() | {"pred_table": "lone"}],
        "experiments": [
            {"experiment_id": 0, "experiment_name": DEFAULT_EXPERIMENT},
            {"experiment_id": 1, "experiment_name": "lab", "registered_model": "lab"},
            {
                "experiment_id": 2,
                "experiment_name": "Lab",
                "registered_model": "brand new",
            },
            {"experiment_id": 9, "experiment_name": "idle", "registered_model": "lab"},
        ],
        "training_runs": [gen.training_run(index) for index in range(len(RUN_IDS))],
        "model_versions": [
            gen.version(model_name, model_version)
            for model_name in (DEFAULT_MODEL_NAME, "lab", "Lab")
            for model_version in (1, 2, 5)
        ],
        "saved_models": [
            gen.model(RUN_IDS[index], index % 3 > 0) for index in range(7)
        ],
        "scoring_jobs": [gen.job(job_id) for job_id in range(-1, 15)],
        "archived_models": [gen.model(RUN_IDS[index], True) for index in (0, 8)],
        "model_aliases": gen.with_repeats(
            [gen.alias_change(change_id) for change_id in range(40)]
        ),
        "scoring_schedules": [gen.schedule(job_id) for job_id in range(0, 20, 3)],
    }


class _TestDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_repeats(self, records: list[dict]) -> list[dict]:
        records = (
            records + self.choices(records, k=len(records) // 10) + records[:1] * 12
        )
        self.shuffle(records)
        return records

    def instant(self, num_steps: int, step_hours: int) -> datetime:
        jitter = timedelta(microseconds=self.mostly(0, [-1, 1]))
        return START + timedelta(hours=step_hours * self.randrange(num_steps)) + jitter

    def ids(self) -> dict:
        return {
            "user_id": self.choice([None, 1, 1, 1, 2, 3, -4]),
            "product_id": self.choice([None, "", "p", "p", "p", "P", "p "]),
        }

    def categories(self, *unseen_categories: str) -> dict:
        edge_cases = [*EDGE_CASE_CATEGORIES, *unseen_categories]
        return {
            name: self.mostly(self.choice("ABC"), edge_cases)
            for name in PURCHASES.categorical
        }

    def numeric_text(self) -> dict:
        return {
            name: self.mostly(str(self.randrange(5)), EDGE_CASE_NUMBERS)
            for name in PURCHASES.numeric
        }

    def purchase(self, record_id: int) -> dict:
        features = self.categories() | self.numeric_text()
        amount = self.gauss(1000, 100) + 400 * (features["age"] == "A")
        amount += 900 * (features["product_category_1"] in ("1", "3"))
        return {
            "record_id": record_id,
            **self.ids(),
            **features,
            "purchase": self.mostly(f"{amount:.2f}", EDGE_CASE_NUMBERS, 0.15),
            "purchased_at": self.mostly(self.instant(5, 23 * 24), [None], 0.05),
        }

    def request(self) -> dict:
        received_at = self.instant(12, 6)
        delay = timedelta(seconds=self.choice([-5, 0, 3600, 3600.000001, 90000]))
        return {
            "request_id": self.randrange(60, 200),
            "test_table": self.choice(TABLES),
            **self.ids(),
            **self.categories("never seen", "B "),
            **self.numeric_text(),
            "requested_at": self.mostly(received_at - delay, [None]),
            "received_at": received_at,
        }

    def prediction(self) -> dict:
        table = self.choice([*TABLES, "once"])
        batch_id = self.choice([-1, 0, 3, 4, 10])
        prediction = self.mostly(
            self.uniform(-100, 3000), [None, 0.0, 1200.0, 1200.0, 1500.0], 0.5
        )
        if table == "app":
            prediction = {-1: None, 0: 0.1}.get(batch_id, prediction)
        if table == "App":
            prediction = self.mostly(prediction, [NAN, INF, -INF], 0.1)
        edge_cases = [None, NAN, INF, -0.0]
        return {
            "request_id": self.mostly(self.randrange(120), [5], 0.3),
            "batch_id": 7 if table == "once" else batch_id,
            "scored_at": self.instant(16, 6)
            - timedelta(days=self.mostly(0, [7, 21_000], 0.1)),
            "run_id": self.choice(RUN_IDS[:3]),
            "test_table": self.choice(TABLES),
            "pred_table": table,
            **self.ids(),
            **self.categories(),
            **{
                name: self.mostly(self.randrange(5), edge_cases)
                for name in PURCHASES.numeric
            },
            "prediction": prediction,
        }

    def outcome(self, outcome_id: int) -> dict:
        return {
            "outcome_id": outcome_id,
            "request_id": self.randrange(140),
            "purchase": self.mostly(
                self.uniform(0, 3000), [None, NAN, INF, 0.0, 1200.0]
            ),
            "reported_at": self.instant(14, 24),
        }

    def monitoring_row(self) -> dict:
        edge_cases = [None, NAN, INF, 0.0, -100.0]
        return {
            "timestamp_utc": f"2024-0{self.randint(1, 3)}-0{self.randint(1, 3)}T00:00:00Z",
            "run_id": self.choice(RUN_IDS[:2]),
            "test_table": "requests",
            "pred_table": self.choice(TABLES),
            "row_count": self.choice([0, 1, 10, 5000]),
            "pred_mean": self.mostly(self.uniform(80, 130), edge_cases),
            "pred_stddev": self.mostly(self.uniform(8, 12), edge_cases),
            "pred_min": self.mostly(self.uniform(0, 50), edge_cases),
            "pred_max": self.mostly(self.uniform(150, 200), edge_cases),
        }

    def training_run(self, index: int) -> dict:
        def sample_entries(entries):
            return self.mostly(
                self.choices(entries, k=self.randint(1, 6)), [None, []], 0.15
            )

        start_time = START + timedelta(hours=12 * self.randrange(5))
        end_time = start_time + timedelta(hours=self.choice([6, 30]))
        return {
            "run_id": RUN_IDS[index],
            "experiment_id": index % 4,
            "start_time": start_time,
            "end_time": self.mostly(end_time, [None], 0.1),
            "run_status": self.mostly("FINISHED", ["FAILED", "RUNNING", "finished"]),
            "params": sample_entries(
                [("model_type", "linear")] * 4
                + [
                    ("model_type", "trees"),
                    ("model_type", None),
                    ("max_iter", "50"),
                    None,
                ]
            ),
            "metrics": sample_entries(
                [("rmse", 1.0), ("rmse", 2.0)] * 3
                + [
                    ("rmse", NAN),
                    ("rmse", None),
                    ("mae", 0.5),
                    ("r2", NAN),
                    (None, 1.0),
                ]
            ),
            "signature": sample_entries(
                [("gender", "string"), ("user_id", "long"), ("occupation", "double")]
                * 3
                + [
                    ("Gender", "string"),
                    ("occupation", "long"),
                    ("age", None),
                    (None, None),
                    None,
                ]
            ),
            "model_path": self.mostly(f"runs/{RUN_IDS[index]}/model", [None]),
        }

    def version(self, model_name: str, model_version: int) -> dict:
        run_id = self.choice([None, "deleted", *RUN_IDS[:4]])
        return {
            "model_name": model_name,
            "model_version": model_version,
            "run_id": run_id,
            "created_at": START,
        }

    def alias_change(self, change_id: int) -> dict:
        return {
            "change_id": change_id,
            "model_name": self.choice([DEFAULT_MODEL_NAME, "lab", "Lab"]),
            "alias_name": self.mostly("serving", ["Serving", "challenger"]),
            "model_version": self.mostly(self.choice([1, 2, 5]), [None, 9]),
            "set_at": datetime(
                2024, self.randint(1, 3), self.randint(1, 3), tzinfo=timezone.utc
            ),
        }

    def schedule(self, job_id: int) -> dict:
        return {
            "job_id": job_id,
            "interval_seconds": self.choice([None, 0, 3600, 10**8]),
        }

    def job(self, job_id: int) -> dict:
        return {
            "job_id": job_id,
            "experiment_name": [DEFAULT_EXPERIMENT, "lab", "Lab", "idle", "gone"][
                job_id % 5
            ],
            "test_table": self.choice([*TABLES, "no requests"]),
            "pred_table": self.choice([*TABLES, "lone", "lone", "no history"]),
            "baseline_mode": self.choice(
                [None, "first", "previous", "previous", "Previous"]
            ),
            "max_mean_pct_change": self.choice([None, 0.0, 0.5, NAN]),
            "max_std_pct_change": self.choice([None, 0.01, 5.0]),
        }

    def model_input(self) -> dict:
        feature = self.choice(PURCHASES.features)
        category = self.mostly(self.choice("ABC"), EDGE_CASE_CATEGORIES[1:], 0.4)
        return {
            "feature": feature,
            "category": None if feature in PURCHASES.numeric else category,
        }

    def model(self, run_id: str, has_trees: bool) -> dict:
        fill_values = [
            (name, None, self.randrange(8) / 2) for name in PURCHASES.numeric
        ]
        fill_values += [
            (name, self.choice("AB"), None)
            for name in self.sample(PURCHASES.categorical, 2)
        ]
        terms = [self.model_input() | {"weight": self.gauss(0, 100)} for _ in range(30)]
        nodes = [
            node
            for tree_no in range(6)
            for node in self.tree(tree_no, 0, depth=tree_no)
        ]
        return {
            "run_id": run_id,
            "model_type": "trees" if has_trees else "linear",
            "intercept": self.gauss(1000, 100),
            "fills": fill_values,
            "terms": [] if has_trees else terms,
            "nodes": self.sample(nodes, len(nodes)) if has_trees else [],
        }

    def tree(self, tree_no: int, node_no: int, depth: int) -> list[dict]:
        node = {"tree_no": tree_no, "node_no": node_no}
        if depth <= 0:
            return [node | {"leaf_value": self.gauss(0, 100)}]
        node |= self.model_input() | {
            "left_no": 2 * node_no + 2,
            "right_no": 2 * node_no + 1,
        }
        is_numeric_split = node["category"] is None
        node["threshold"] = (
            self.randrange(8) / 2 if is_numeric_split else self.mostly(0.5, [-1, 0, 1])
        )
        left_subtree = self.tree(tree_no, node["left_no"], depth - 1)
        return [
            node,
            *left_subtree,
            *self.tree(tree_no, node["right_no"], depth - self.randint(1, 2)),
        ]
