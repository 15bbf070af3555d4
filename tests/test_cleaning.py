"""Tests for type casting, column validation and quarantine."""

import pytest

from scorewatch.errors import SchemaError
from scorewatch.operators import cleaning, quality
from scorewatch.spec import PURCHASES, FeatureSpec
from tests.support import INF, NAN, assert_rows_equal, create_df, get_query_plan

SPEC = FeatureSpec(("colour",), ("size",), "price", ids=("item",))

# The malformed values are synthetic test data.
NUMERIC_STRINGS = {
    7.0: ["7", " 7 ", "07", "7.0", "+7e0", "\t7\n", "7d", "7F", "7.", ".7e1"],
    INF: ["inf", "+INF", "Infinity", "1e999"],
    -INF: ["-inf", " -infinity "],
    NAN: ["NaN", "nan"],
    None: [
        None,
        "",
        " ",
        "null",
        "1,250",
        "７",
        "12 kr",
        "1_000",
        "0x1p1",
        "-NaN",
        "e5",
        "7dd",
    ],
}


def test_clean_cast_parses_numeric_strings_without_raising(spark):
    cases = [
        (text, number) for number, texts in NUMERIC_STRINGS.items() for text in texts
    ]
    df = create_df(
        spark, "text string, number string", [(text, text) for text, _ in cases]
    )
    assert_rows_equal(cleaning.clean_cast(df, ["number"]), cases)


def test_prepare_training_casts_non_string_columns(spark):
    df = create_df(
        spark, "colour int, size long, price float", [(3, 4, 0.5), (None, None, None)]
    )
    assert_rows_equal(
        cleaning.prepare_training(df, SPEC), [("3", 4.0, 0.5), (None, None, None)]
    )


@pytest.mark.parametrize(
    "prepare", [cleaning.prepare_training, cleaning.prepare_scoring]
)
def test_schema_validation_is_case_sensitive_and_lists_all_missing_columns(
    spark, prepare
):
    df = create_df(spark, "Colour string, price string", [])
    with pytest.raises(
        SchemaError, match=r"Missing required columns \['colour', 'size'\]"
    ):
        prepare(df, SPEC)


def test_id_columns_are_optional_for_scoring_and_dropped_for_training(spark):
    df = create_df(
        spark, "item long, colour string, size string, price string, note string", []
    )
    assert cleaning.prepare_scoring(df, SPEC).columns == ["item", "colour", "size"]
    assert cleaning.prepare_scoring(df.drop("item"), SPEC).columns == ["colour", "size"]
    assert cleaning.prepare_training(df, SPEC).columns == ["colour", "size", "price"]


def test_unused_columns_are_pruned(awkward_data):
    plan = get_query_plan(
        cleaning.prepare_training(awkward_data.read("train_purchases"))
    )
    assert "remark" not in plan
    assert "Exchange" not in plan


def test_quarantine_splits_input_without_losing_rows(awkward_data):
    raw_df = awkward_data.read("train_purchases")
    accepted_df, rejected_df = quality.quarantine(raw_df)
    assert rejected_df.columns == [*raw_df.columns, "reason"]
    assert_rows_equal(
        accepted_df.union(cleaning.prepare_training(rejected_df)),
        cleaning.prepare_training(raw_df),
    )
    assert cleaning.labelled_rows(accepted_df).count() == accepted_df.count() > 0


def test_feature_spec_rejects_column_with_multiple_roles():
    with pytest.raises(ValueError, match="only one role"):
        FeatureSpec(PURCHASES.categorical, PURCHASES.numeric, label="occupation")
