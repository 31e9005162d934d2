import datetime
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ogive.functions import moments, parsing, power, sql
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df


def evaluate(spark, expression, values):
    return [
        row.y
        for row in make_df(spark, x=values).selectExpr(f"{expression} AS y").collect()
    ]


def test_literals_round_trip_exactly(spark):
    # These strings are designed to break out of an improperly escaped SQL literal.
    strings = [
        "",
        "it's",
        "back\\slash",
        "${spark.master}",
        "'); --",
        "line\nbreak",
        "门店",
    ]
    values = [
        None,
        True,
        -3,
        2**62,
        0.1 + 0.2,
        -math.inf,
        Decimal("1.50"),
        datetime.date(2024, 2, 29),
        *strings,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values
    assert (
        spark.range(1).selectExpr(sql.constant(strings, "array<string>")).first()[0]
        == strings
    )


def test_quotes_column_names_with_dots_spaces_and_backticks(spark):
    name = "net.amount `in` €"
    assert [
        row[0]
        for row in make_df(spark, {name: [1.0, NAN]})
        .selectExpr(sql.number(name))
        .collect()
    ] == [1.0, None]


@pytest.mark.parametrize("length", [0, 1, 7, 200])
def test_count_bounds_below_matches_searchsorted(spark, length):
    bounds = np.arange(length) * 2
    keys = list(range(-1, 2 * length + 1))
    actual = evaluate(
        spark, sql.count_bounds_below([f"{bound}L" for bound in bounds], "x"), keys
    )
    assert actual == np.searchsorted(bounds, keys).tolist()


@pytest.mark.parametrize("length", [3, 100])
def test_dot_and_distance_match_numpy_for_short_and_long_arrays(spark, length):
    left, right = np.random.default_rng(0).normal(size=(2, length))
    actual = (
        make_df(spark, a=[left], b=[right])
        .selectExpr(sql.dot("a", right), sql.distance("a", "b", length))
        .first()
    )
    assert_close(actual, [left @ right, np.linalg.norm(left - right)])


def test_parse_number_accepts_only_decimal_strings(spark):
    expected = {" 1500 ": 1500.0, "2.5e3": 2500.0, "+3.": 3.0, "-.5": -0.5}
    expected |= dict.fromkeys(["12d", "1,200", "", "NaN", "inf", "1\n", "0x10", "１"])
    assert evaluate(spark, parsing.parse_number("x"), list(expected)) == list(
        expected.values()
    )


def test_parse_date_accepts_only_well_formed_valid_dates(spark):
    expected = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 23:59:59 ", "02/29/2024"],
        datetime.date(2024, 2, 29),
    )
    expected |= dict.fromkeys(
        ["2025-02-29", "2024-2-9", "20240229", "2024-02-29 24:00:00", "13/01/2024", "x"]
    )
    assert evaluate(spark, parsing.parse_date("x"), list(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize("exponent", [-1.5, 0.0, 1e-12, 0.5, 2.0])
def test_power_transformations_round_trip(spark, exponent):
    positive = [0.01, 1.0, 250.0]
    signed = [-40.0, -0.5, 0.0, 0.5, 40.0]
    assert_close(
        evaluate(
            spark,
            power.inverse_box_cox(power.box_cox("x", exponent), exponent),
            positive,
        ),
        positive,
    )
    assert_close(
        evaluate(
            spark,
            power.inverse_yeo_johnson(power.yeo_johnson("x", exponent), exponent),
            signed,
        ),
        signed,
    )


def test_skewness_and_kurtosis_are_bias_corrected(spark):
    input_df = pd.DataFrame(
        {
            "g": list("aabbbccccddddd"),
            "x": [1, 2, 1, 2, 9, 5, 5, 5, 5, 1, 2, 3, 5, 40.0],
        }
    )
    agg_exprs = sql.columns(moments.sample_skewness("x"), moments.sample_kurtosis("x"))
    actual = to_sorted_pandas(
        make_df(spark, dict(input_df)).groupBy("g").agg(*agg_exprs), "g"
    )
    assert_close(
        actual, [(group.skew(), group.kurt()) for _, group in input_df.groupby("g").x]
    )
