import datetime

import numpy as np
import pytest

from ogive.operators import profiling, readiness, shapes, variable_types
from ogive.tasks import BINARY, COUNT_REGRESSION
from tests.support.comparison import assert_close
from tests.support.frames import (
    NAN,
    matrix_to_df,
    to_sorted_pandas,
    make_df,
    null_numeric_array,
)

TYPED_COLUMNS = {
    "blank": ("constant", null_numeric_array(30)),
    "currency": ("constant", ["EUR", None] * 15),
    "answer": ("binary", ["yes", "no"] * 15),
    "day": ("datetime", [datetime.date(2024, 1, i + 1) for i in range(30)]),
    "seen": ("datetime", [f"01/{i + 1:02}/2024" for i in range(24)] + ["never"] * 6),
    "order code": ("id_like", [f"A{i}" for i in range(30)]),
    "comment": (
        "text",
        [f"A remark that runs on for quite a while, number {i}" for i in range(30)],
    ),
    "opinion": (
        "ordinal_categorical_candidate",
        ["Strongly_Agree", " neutral", "strongly-disagree"] * 10,
    ),
    "rating": ("ordinal_categorical_candidate", [1, 3, 5] * 10),
    "visits": ("discrete_numeric", list(range(10)) * 3),
    "limit": ("continuous_numeric", [f" {i}.5 " for i in range(30)]),
    "colour": ("nominal_categorical", ["red", "green", "low"] * 10),
}


@pytest.fixture
def typed(spark):
    return make_df(spark, {name: values for name, (_, values) in TYPED_COLUMNS.items()})


def test_summary_handles_special_column_names_and_breaks_ties_by_value(spark):
    columns = {
        "net.amount": [1.0, NAN, 3.0, None],
        "全名 分组": ["b", "B", "", ""],
        "n`": [10, 9, 10, 9],
    }
    df = make_df(spark, columns, blank=null_numeric_array(4))
    summary = to_sorted_pandas(
        profiling.column_summary(df, [*columns, "blank"], ["net.amount", "blank"]),
        "variable",
    )
    assert_close(
        summary.loc["net.amount", :"kurtosis"],
        [2, 50, 2, 2, 2**0.5, 1, 1.5, 2, 2.5, 3, NAN, NAN],
    )
    assert summary.loc["全名 分组", "top_value":].tolist() == ["", 2, 50]
    assert summary.top_value["n`"] == "9"
    assert summary.loc["blank"].dropna().tolist() == [4, 100, 0]


def test_duplicate_count_treats_null_and_nan_as_equal_and_is_position_sensitive(spark):
    df = make_df(spark, a=[None, NAN, 1.0, 0.0, -0.0], b=[1.0, 1.0, None, 2.0, 2.0])
    assert tuple(profiling.overview(df, ["a", "b"]).first()) == (5, 2, 2, 3)
    df = make_df(
        spark,
        a=["ab", "a", "x", "x"],
        b=["c", "bc", "", ""],
        c=[[], [], [1, None], [None, 1]],
    )
    assert profiling.overview(df, ["a", "b", "c"]).first().duplicated_rows == 0


def test_profile_of_empty_input_includes_all_columns(spark):
    empty_df = make_df(spark, x=[1.0], label=["a"]).limit(0)
    assert tuple(profiling.overview(empty_df, ["x", "label"]).first()) == (0, 2, 0, 0)
    for summarize in (profiling.column_summary, profiling.sketch_summary):
        assert to_sorted_pandas(
            summarize(empty_df, ["x", "label"], ["x"]), "variable"
        ).unique_count.tolist() == [0, 0]


def test_profiles_wide_table(spark):
    df, columns = matrix_to_df(spark, np.arange(5 * 200.0).reshape(5, 200))
    summary = to_sorted_pandas(
        profiling.column_summary(df.repartition(2), columns, columns), "variable"
    ).loc[columns]
    assert_close(
        summary[["unique_count", "median", "skewness"]],
        [(5, 400 + i, 0) for i in range(200)],
    )
    assert tuple(profiling.overview(df.repartition(2), columns).first()) == (
        5,
        200,
        0,
        0,
    )


def test_every_semantic_type_is_detected(typed):
    detected = to_sorted_pandas(
        variable_types.detect_types(typed, list(TYPED_COLUMNS)), "variable"
    )
    assert detected.detected_type.to_dict() == {
        name: semantic_type for name, (semantic_type, _) in TYPED_COLUMNS.items()
    }
    assert detected.target_type["visits"] == "count_like_numeric"
    roles = {
        "day": "datetime",
        "limit": "numeric",
        "answer": "categorical",
        "comment": "other",
    }
    assert detected.role[list(roles)].to_dict() == roles


def test_model_readiness_reports_warnings_per_planned_model(typed):
    plans = [
        readiness.PlannedModel("currency", ["order code", "day"], BINARY),
        readiness.PlannedModel("debt", ["rating"], COUNT_REGRESSION),
        readiness.PlannedModel("blank", ["rating"]),
    ]
    readiness_df = readiness.model_readiness(
        typed.selectExpr("*", "visits / 2 - 1 AS debt"), plans
    )
    warnings = to_sorted_pandas(readiness_df, "target").warnings.map(" ".join)
    for expected in (
        "identifiers: order code",
        "dates: day",
        "a single class",
        "few rows per predictor",
    ):
        assert expected in warnings["currency"]
    assert warnings["debt"] == "Some counts are negative. Some counts are fractional."
    assert warnings["blank"] == "No row is complete."


def test_histogram_handles_constant_and_all_null_columns(spark):
    df = make_df(
        spark, x=[0.0, 1.0, 4.0, NAN], same=[2, 2, 2, 2], blank=null_numeric_array(4)
    )
    counts = to_sorted_pandas(
        shapes.compute_histogram(df, ["x", "same", "blank"], bins=4), "variable", "bin"
    ).row_count
    assert counts.groupby("variable").agg(list).to_dict() == {
        "same": [4, 0, 0, 0],
        "x": [1, 1, 0, 1],
    }


def test_every_distribution_issue_is_detected(spark):
    right_skewed = [1, 1, 1, 2, 2, 3, 4, 5, 9, 40]
    columns = {
        "all_missing": null_numeric_array(10),
        "too_few_unique_values": [1, 2, 3, 4, 500] * 2,
        "count_like_right_skew": right_skewed,
        "skewed_with_negative_values": [value - 3 for value in right_skewed],
        "right_skewed_with_zero_values": [(value - 1) * 10 for value in right_skewed],
        "positive_high_skew": [value + 0.5 for value in right_skewed],
        "many_iqr_outliers": [-50, 1, 2, 3, 4, 5, 6, 7, 8, 59],
        "roughly_symmetric": list(range(10)),
        "mild_skew": [1, 2, 2, 3, 3, 4, 5, 6, 8, 10],
    }
    issues = to_sorted_pandas(
        shapes.suggest_transformations(make_df(spark, columns), list(columns)),
        "variable",
    ).detected_issue
    assert issues.tolist() == issues.index.tolist()
