from functools import partial

import numpy as np
import pytest

from ogive.operators import cleaning, transformations
from ogive.operators.steps import apply_steps
from ogive.operators.transformations import Transformation
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df, null_numeric_array


@pytest.fixture
def gappy(spark):
    columns = {
        "net.amount": [1.0, NAN, 2.0, 9.0, None],
        "the plan": ["b", "a", None, "b", "a"],
    }
    return make_df(spark, columns, blank=null_numeric_array(5))


@pytest.mark.parametrize(
    "fill, column, expected",
    [
        (cleaning.fill_mean, "net.amount", [1, 4, 2, 9, 4]),
        (cleaning.fill_median, "net.amount", [1, 2, 2, 9, 2]),
        (cleaning.fill_mode, "net.amount", [1, 1, 2, 9, 1]),
        (cleaning.fill_mode, "the plan", ["b", "a", "a", "b", "a"]),
        (cleaning.fill_label, "the plan", ["b", "a", "Missing", "b", "a"]),
    ],
)
def test_imputation_changes_only_missing_values(gappy, fill, column, expected):
    result = fill(gappy, column)
    assert result.table.columns == gappy.columns
    assert to_sorted_pandas(result.table)[column].tolist() == expected
    assert result.entries[0].missing_after == 0


@pytest.mark.parametrize(
    "fill", [cleaning.fill_mean, cleaning.fill_median, cleaning.fill_mode]
)
def test_imputation_leaves_all_null_column_unchanged(gappy, fill):
    result = fill(gappy, "blank")
    assert to_sorted_pandas(result.table).blank.isna().all()
    assert (result.entries[0].missing_after, result.entries[0].parameters) == (5, {})


def test_numeric_strings_can_be_cast_and_imputed(spark):
    steps = [
        partial(step, column="limit")
        for step in (cleaning.read_as_numbers, cleaning.fill_mean)
    ]
    result = apply_steps(make_df(spark, limit=[" 10 ", "3e1", "tbd", None]), steps)
    assert to_sorted_pandas(result.table).limit.tolist() == [10, 30, 20, 20]
    assert [
        (entry.missing_before, entry.missing_after) for entry in result.entries
    ] == [(1, 2), (2, 0)]


def test_steps_are_applied_sequentially(gappy):
    steps = [
        partial(cleaning.drop_missing_rows, column="the plan"),
        cleaning.drop_incomplete_rows,
    ]
    result = apply_steps(gappy.drop("blank"), steps)
    assert to_sorted_pandas(result.table).index.tolist() == [0, 3]
    assert [
        (e.rows_before, e.rows_after, e.missing_before) for e in result.entries
    ] == [(5, 4, 1), (4, 2, 2)]


def test_rejects_transformation_if_any_value_is_outside_domain(spark):
    df = make_df(
        spark,
        zero=[0.0, 2.0, NAN],
        minus=[-1, 3, None],
        same=[4, 4, 4],
        text=["1", "12d", None],
    )
    invalid = [
        ("log", "zero"),
        ("log1p", "minus"),
        ("sqrt", "minus"),
        ("reciprocal", "zero"),
        ("square", "text"),
    ]
    invalid += [("ratio", "minus", "zero"), ("boxcox", "zero"), ("yeojohnson", "same")]
    valid = [
        ("log1p", "zero"),
        ("sqrt", "zero"),
        ("ratio", "zero", "minus"),
        ("cube_root", "minus"),
    ]
    results = transformations.prepare(
        df, [Transformation(method, columns) for method, *columns in invalid + valid]
    )
    assert [bool(result.refusal) for result in results] == [True] * len(invalid) + [
        False
    ] * len(valid)
    with pytest.raises(ValueError, match="log needs zero > 0"):
        transformations.transform(df, Transformation("log", ["zero"]))


def test_rejects_output_column_name_collision(gappy):
    with pytest.raises(ValueError, match="exist already"):
        transformations.transform(
            gappy, Transformation("square", ["net.amount"], name="BLANK")
        )


def test_large_integers_do_not_overflow(spark):
    result = transformations.transform(
        make_df(spark, n=[2**62]), Transformation("interaction", ["n", "n"])
    )
    assert result.table.first().n_x_n_interaction == 2.0**124


def test_invertible_transformations_round_trip_with_logged_parameters(spark):
    values = np.random.default_rng(5).lognormal(size=200)
    transforms = [
        Transformation(method, ["x"])
        for method in (*transformations.TARGET_METHODS, "cube_root")
    ]
    result = transformations.transform(make_df(spark, x=values), *transforms)
    inverse_exprs = (
        transformations.inverse(e.operation, *e.new_columns, e.parameters)
        for e in result.entries
    )
    assert_close(
        to_sorted_pandas(result.table.selectExpr("row_id", *inverse_exprs)).T,
        [values] * len(transforms),
        1e-10,
    )
    with pytest.raises(ValueError, match="cannot be inverted"):
        transformations.inverse("square", "x", {})


@pytest.mark.parametrize("power, scale", [(-2.0, 1.0), (0.5, 1e9), (9.0, 1e-6)])
def test_boxcox_fit_recovers_true_power(spark, power, scale):
    values = scale * np.random.default_rng(6).normal(10, 2, 20_000) ** (1 / power)
    (result,) = transformations.prepare(
        make_df(spark, x=values), [Transformation("boxcox", ["x"])]
    )
    assert result.transformation.power == pytest.approx(power, rel=0.1)
