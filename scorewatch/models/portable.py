"""Models serialised as table rows, and the column expressions used to score with them.

A portable model predicts its intercept, plus weight times input for each term, plus one leaf
value per tree. An input is either a numeric feature or a 0/1 indicator for a category. Tree
traversal goes left when the input is at most the node's threshold. Missing features are first
imputed with the model's fill values.

Linear terms compile to SQL. Trees use an Arrow UDF: as nested conditionals, a few dozen trees
exceed what the JVM compiles efficiently, and query planning alone takes longer than scoring.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, expr, lit

from scorewatch.functions.literals import (
    sql_number,
    sql_sum,
    sql_string_literal,
    sql_weights,
)
from scorewatch.models.forest import Forest, Node
from scorewatch.operators.cleaning import mask_non_finite
from scorewatch.sources.schemas import DOUBLE
from scorewatch.spec import PREDICTION

LINEAR = "linear"
TREES = "trees"
# Lookup table size is quadratic in the number of trees per forest.
TREES_PER_FOREST = 64


class Term(NamedTuple):
    feature: str
    category: str | None
    weight: float


@dataclass(frozen=True)
class PortableModel:
    """A model stored as one row of ``saved_models``."""

    model_type: str
    intercept: float
    number_fills: Mapping[str, float]
    text_fills: Mapping[str, str] = field(default_factory=dict)
    terms: Sequence[Term] = ()
    nodes: Sequence[Node] = ()

    @classmethod
    def from_row(cls, row: Row) -> PortableModel:
        return cls(
            row.model_type,
            row.intercept,
            {
                fill.feature: fill.fill_number
                for fill in row.fills
                if fill.fill_number is not None
            },
            {
                fill.feature: fill.fill_text
                for fill in row.fills
                if fill.fill_text is not None
            },
            [Term(**term.asDict()) for term in row.terms],
            [Node(**node.asDict()) for node in row.nodes],
        )

    def as_record(self) -> dict[str, Any]:
        """Serialise the model as a ``saved_models`` record, excluding ``run_id``."""
        fills_by_field = {
            "fill_text": self.text_fills,
            "fill_number": self.number_fills,
        }
        return {
            "model_type": self.model_type,
            "intercept": self.intercept,
            "fills": [
                {"feature": name, field_name: fill}
                for field_name, fills in fills_by_field.items()
                for name, fill in fills.items()
            ],
            "terms": [term._asdict() for term in self.terms],
            "nodes": [node._asdict() for node in self.nodes],
        }

    @property
    def fills(self) -> dict[str, str | float]:
        return {**self.text_fills, **self.number_fills}

    @cached_property
    def signature(self) -> dict[str, str]:
        """The model's input features and their required data types."""
        splits = [node for node in self.nodes if node.leaf_value is None]
        return {
            component.feature: "double" if component.category is None else "string"
            for component in (*self.terms, *splits)
        }

    @cached_property
    def weights(self) -> Mapping[str, Mapping[str | None, float]]:
        """Term weights by feature and category; a feature without terms maps to an empty dict."""
        weights: dict[str, dict[str | None, float]] = defaultdict(dict)
        for feature, category, weight in self.terms:
            weights[feature][category] = weights[feature].get(category, 0.0) + weight
        return weights

    @cached_property
    def forests(self) -> list[Forest]:
        """The trees grouped into forests for scoring on executors."""
        nodes_by_forest = defaultdict(list)
        for node in self.nodes:
            nodes_by_forest[node.tree_no // TREES_PER_FOREST].append(node)
        return [
            Forest(nodes_by_forest[idx], self.fills) for idx in sorted(nodes_by_forest)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a cleaned DataFrame."""
        return model_inputs(df, [self]).withColumn(
            PREDICTION, Predictor([self]).prediction()
        )


@dataclass(frozen=True)
class Predictor:
    """Builds scoring expressions for a DataFrame prepared by ``model_inputs``.

    ``choice`` is a SQL expression for each row's model index. Weights are looked up by that index,
    so the generated code does not grow with the number of models. ``substitutes`` overrides the
    source column for selected features.
    """

    models: Sequence[PortableModel]
    choice: str = "0"
    substitutes: Mapping[str, str] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the full prediction, or null where the index matches no model."""
        return self.without_trees() + self.trees()

    def without_trees(self) -> Column:
        """Return the sum of the intercept and the linear terms."""
        intercept = self._chosen(sql_number(model.intercept) for model in self.models)
        return expr(sql_sum([f"double({intercept})", *self.terms().values()]))

    def terms(self) -> dict[str, str]:
        """Return SQL for each feature's linear contribution to the prediction."""
        features = dict.fromkeys(
            term.feature for model in self.models for term in model.terms
        )
        return {name: self._terms_of(name) for name in features}

    def trees(self) -> Column:
        """Return the sum of the tree predictions."""
        forests_by_model = {
            idx: model.forests for idx, model in enumerate(self.models) if model.nodes
        }
        if not forests_by_model:
            return lit(0.0)
        features = sorted(
            {name for idx in forests_by_model for name in self.models[idx].signature}
        )

        @arrow_udf(DOUBLE)
        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            batch = pa.record_batch(list(columns), ["_choice", *features])
            sums = np.zeros(batch.num_rows)
            for idx, forests in forests_by_model.items():
                row_indices = pc.indices_nonzero(pc.equal(batch["_choice"], idx))
                model_batch = (
                    batch
                    if len(row_indices) == batch.num_rows
                    else batch.take(row_indices)
                )
                sums[row_indices.to_numpy()] = sum(
                    forest.predict(model_batch) for forest in forests
                )
            return pa.array(sums)

        return sum_leaf_values(expr(self.choice), *map(self._column, features))

    def _terms_of(self, feature: str) -> str:
        models = self.models
        column = f"`{self._column(feature)}`"
        weights_by_model = [model.weights[feature] for model in models]
        if any(None in weights for weights in weights_by_model):
            weight = self._chosen(
                sql_number(weights.get(None, 0.0)) for weights in weights_by_model
            )
            fill = self._chosen(
                sql_number(model.number_fills.get(feature, 0.0)) for model in models
            )
            return f"{weight} * coalesce({column}, {fill})"
        weight_map = self._chosen(map(sql_weights, weights_by_model))
        fill = self._chosen(
            sql_string_literal(model.text_fills.get(feature)) for model in models
        )
        return f"coalesce(try_element_at({weight_map}, coalesce({column}, {fill})), 0D)"

    def _chosen(self, literals: Iterable[str]) -> str:
        return f"get(array({', '.join(literals)}), {self.choice})"

    def _column(self, feature: str) -> str:
        return self.substitutes.get(feature, feature)


def model_inputs(df: DataFrame, models: Iterable[PortableModel]) -> DataFrame:
    """Prepare a cleaned DataFrame for scoring by replacing non-finite numeric inputs with null."""
    numeric_features = {
        name
        for model in models
        for name, dtype in model.signature.items()
        if dtype == "double"
    }
    return mask_non_finite(df, sorted(numeric_features))
