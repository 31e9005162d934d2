import json
from dataclasses import asdict

import numpy as np
import pytest

from ogive.operators import batches, encoding
from ogive.operators.encoding import Encoder, learn_encoders
from ogive.operators.indicators import learn_levels, with_indicators
from ogive.operators.sampling import Samples
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df


def test_encoders_are_fitted_independently_per_sample(spark):
    df = make_df(spark, x=[1.0, 3.0, NAN, 100.0, 300.0], g=["b", "a", None, "z", "z"])
    first, second = learn_encoders(
        df, ["x", "g"], samples=Samples.where(["row_id < 3", "row_id >= 3"])
    )
    assert (first.terms, first.numbers[0].fill, first.categories[0].fill) == (
        ["x", "g_a", "g_b"],
        2,
        "a",
    )
    assert (second.terms, second.numbers[0].centre, second.numbers[0].scale) == (
        ["x", "g_z"],
        200,
        100,
    )
    restored = Encoder.from_dict(json.loads(json.dumps(asdict(first))))
    assert_close(
        to_sorted_pandas(restored.with_numbers(df)).x_scaled,
        np.array([-1, 1, 0, 98, 298]) * 1.5**0.5,
    )


def test_indicator_indices_are_contiguous_across_columns(either):
    cities = [None, "unseen", *["Zoo"] * 98, *(f"é{i:03}" for i in range(100))]
    df = make_df(either, {"the plan": list("ba") * 100}, city=cities)
    levels = learn_levels(df.where("row_id > 1"), ["the plan", "city"])
    result = to_sorted_pandas(with_indicators(df, levels, ["the plan", "city"]))
    assert result["the plan_index"].tolist() == [1, 0] * 100
    assert_close(result.city_index, [2, NAN, *[2] * 98, *range(3, 103)])
    assert set(result.indicator_count) == {103}


@pytest.mark.parametrize("levels", [3, 150])
def test_sql_encoding_matches_arrow_batch_encoding(spark, levels):
    rng = np.random.default_rng(14)
    categories = [None, "unseen", *(f"é'{i % levels}" for i in range(298))]
    df = make_df(
        spark,
        x=[NAN, *rng.normal(size=299)],
        flag=rng.random(300) < 0.5,
        g=categories,
        h=list("pq") * 150,
    )
    (encoder,) = learn_encoders(df.where("row_id <> 1"), ["x", "flag", "g", "h"])
    (batch,) = (
        df.selectExpr(*encoder.raw_inputs()).toArrow().combine_chunks().to_batches()
    )
    x = np.insert(encoder.matrix(batch), 0, 1, axis=1)
    weights = rng.normal(size=x.shape[1])
    matrix = np.cov(rng.normal(size=(x.shape[1], 9)))
    exprs = (
        f"{encoder.point} AS p",
        f"{encoder.linear(weights)} AS l",
        f"{encoder.quadratic(matrix)} AS q",
    )
    result = to_sorted_pandas(df.repartition(2).selectExpr("row_id", *exprs))
    assert_close(np.vstack(result.p), x[:, 1:])
    assert_close([result.l, result.q], [x @ weights, np.diag(x @ matrix @ x.T)])


@pytest.mark.parametrize(
    "features, message", [([], "at least one"), (["y"], "Unknown"), (["g"], "too many")]
)
def test_rejects_invalid_features(spark, monkeypatch, features, message):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 2)
    with pytest.raises(ValueError, match=message):
        learn_encoders(make_df(spark, g=list("abc")), features)


def test_multilevel_moment_merge_preserves_precision(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 3)
    points = 1e9 + np.random.default_rng(15).normal(size=(500, 2))
    moments = batches.compute_point_moments(
        make_df(spark, point=list(points)).repartition(11), "point"
    )
    assert_close([moments.count, *moments.mean], [500, *points.mean(axis=0)], 1e-14)
    assert_close(moments.scatter / 499, np.cov(points.T), 1e-5)
