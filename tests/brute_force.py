"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

import math
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from scorewatch.models.forest import Node
from scorewatch.models.portable import PortableModel, Term
from scorewatch.plans.common_sql import TRAINING
from scorewatch.spec import PURCHASES
from scorewatch.tracking.registry import DEFAULT_MODEL_NAME
from tests.support import run_sql


def load_labelled_purchases(warehouse_dir: str) -> pd.DataFrame:
    return run_sql(
        f"FROM {TRAINING} WHERE purchase IS NOT NULL", warehouse_dir
    ).to_pandas()


def next_version(warehouse_dir: str) -> int:
    versions = run_sql(
        f"FROM model_versions WHERE model_name = '{DEFAULT_MODEL_NAME}'", warehouse_dir
    )
    return max(versions["model_version"].to_pylist(), default=0) + 1


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def category_mean_rmse(df: pd.DataFrame) -> float:
    """Return the baseline RMSE for tree models, from predicting each main product category's mean."""
    category_means = df.groupby("product_category_1", dropna=False)[
        "purchase"
    ].transform("mean")
    return rmse(df["purchase"] - category_means)


def murmur3(text: str, seed: int = 42) -> int:
    """Return the unsigned 32-bit MurmurHash3 (x86) of the text's UTF-8 bytes."""

    def mul32(a: int, b: int) -> int:
        return a * b % 2**32

    def rotl32(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) % 2**32

    def scramble(block: int) -> int:
        return mul32(rotl32(mul32(block, 0xCC9E2D51), 15), 0x1B873593)

    data, state = text.encode(), seed
    aligned_length = len(data) // 4 * 4
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotl32(state ^ scramble(block), 13) * 5 + 0xE6546B64) % 2**32
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    state = mul32(state ^ state >> 16, 0x85EBCA6B)
    state = mul32(state ^ state >> 13, 0xC2B2AE35)
    return state ^ state >> 16


def model_input(model: PortableModel, component: Term | Node, row: Mapping) -> float:
    value = row[component.feature]
    if component.category is not None:
        return (
            model.text_fills.get(component.feature) if value is None else value
        ) == component.category
    is_valid = value is not None and math.isfinite(value)
    return value if is_valid else model.number_fills[component.feature]


def find_leaf_nodes(model: PortableModel, row: Mapping) -> list[Node]:
    """Traverse each tree for a cleaned row and return the leaf nodes reached."""
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    leaves = []
    for node in (node for node in model.nodes if node.node_no == 0):
        while node.leaf_value is None:
            goes_left = model_input(model, node, row) <= node.threshold
            node = nodes[node.tree_no, node.left_no if goes_left else node.right_no]
        leaves.append(node)
    return leaves


def predict(model: PortableModel, row: Mapping) -> float:
    weighted_sum = sum(
        term.weight * model_input(model, term, row) for term in model.terms
    )
    return (
        model.intercept
        + weighted_sum
        + sum(leaf.leaf_value for leaf in find_leaf_nodes(model, row))
    )


@dataclass
class LinearProblem:
    """Dense linear regression with mean-imputed numeric and one-hot categorical features."""

    rows: pd.DataFrame
    numeric: Sequence[str] = PURCHASES.numeric

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        fill_values = self.rows[list(self.numeric)].mean().fillna(0)
        indicators = {
            f"{name}={value}": df[name] == value
            for name in PURCHASES.categorical
            for value in self.rows[name].dropna().unique()
        }
        return (
            df[list(self.numeric)]
            .fillna(fill_values)
            .join(pd.DataFrame(indicators))
            .astype(float)
        )

    def errors(self, weights: Mapping[str, float], df: pd.DataFrame) -> np.ndarray:
        features_df = self.inputs(df)
        predictions = (
            features_df.to_numpy() @ [weights[name] for name in features_df]
            + weights["intercept"]
        )
        return predictions - df["purchase"].to_numpy()

    def objective(
        self, weights: Mapping[str, float], reg_param: float, l1_ratio: float
    ) -> float:
        features_df = self.inputs(self.rows)
        label_std = self.rows["purchase"].std(ddof=0)
        scaled_weights = features_df.std(ddof=0).to_numpy() * [
            weights[name] for name in features_df
        ]
        penalty = l1_ratio * np.abs(scaled_weights).sum() + (1 - l1_ratio) * (
            scaled_weights**2
        ).sum() / (2 * label_std)
        return rmse(self.errors(weights, self.rows)) ** 2 / 2 + reg_param * penalty

    def solve(self, reg_param: float, l1_ratio: float) -> dict[str, float]:
        """Solve in closed form for ridge, or by coordinate descent if there is an L1 penalty."""
        features_df = self.inputs(self.rows)
        labels = self.rows["purchase"].to_numpy()
        scale = features_df.std(ddof=0).where(features_df.nunique() > 1, np.inf)
        x_scaled = ((features_df - features_df.mean()) / scale).to_numpy()
        gram = x_scaled.T @ x_scaled / len(labels)
        xty = x_scaled.T @ labels / len(labels)
        l1 = reg_param * l1_ratio
        l2 = reg_param * (1 - l1_ratio) / (labels.std() or 1)
        scaled_weights = np.linalg.lstsq(
            gram + l2 * np.eye(len(gram)), xty, rcond=1e-12
        )[0]
        for _ in range(500 if l1 else 0):
            for j in range(len(scaled_weights)):
                rho = xty[j] - gram[j] @ scaled_weights + gram[j, j] * scaled_weights[j]
                scaled_weights[j] = math.copysign(max(abs(rho) - l1, 0), rho) / (1 + l2)
        if l1 and not l2:
            # Collinear rare features make the lasso solution non-unique; use the minimum-norm one.
            active = np.abs(xty - gram @ scaled_weights) > 0.99 * l1
            scaled_weights[active] = (
                np.linalg.pinv(x_scaled[:, active], 1e-10)
                @ x_scaled[:, active]
                @ scaled_weights[active]
            )
        weights = scaled_weights / scale
        return {
            "intercept": labels.mean() - weights @ features_df.mean(),
            **weights.to_dict(),
        }
