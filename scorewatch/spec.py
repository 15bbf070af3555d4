"""Feature, label and ID column definitions for training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

PREDICTION = "prediction"
SEED = 42


@dataclass(frozen=True)
class FeatureSpec:
    """The feature, label and optional ID columns of a regression problem.

    ``ids``, if present in the input, are passed through to the scored output. ``record_id``, if
    present, determines a row's train/validation split. Neither is used as a model input.
    """

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    ids: tuple[str, ...] = ()
    record_id: str | None = None

    def __post_init__(self) -> None:
        if not self.categorical or not self.numeric:
            raise ValueError(
                "At least one categorical and one numeric feature are needed"
            )
        names = [*self.features, self.label, *self.ids]
        if len(set(names)) < len(names):
            raise ValueError(f"A column can play only one role: {names}")
        if invalid_names := [name for name in names if not name.isidentifier()]:
            raise ValueError(
                f"Column names must be letters, digits and underscores: {invalid_names}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


# Columns of the purchase tables, in the order the models expect.
PURCHASES = FeatureSpec(
    categorical=("gender", "age", "city_category", "stay_in_current_city_years"),
    numeric=(
        "occupation",
        "marital_status",
        "product_category_1",
        "product_category_2",
        "product_category_3",
    ),
    label="purchase",
    ids=("request_id", "user_id", "product_id"),
    record_id="record_id",
)
