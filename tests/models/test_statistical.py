import math
from functools import partial

import numpy as np
import pytest

from ogive.models import diagnostics, likelihoods
from ogive.models.intervals import with_intervals
from ogive.models.statistical import fit_statistical
from ogive.models.target import Target
from ogive.tasks import BINARY, COUNT_REGRESSION, MULTICLASS, ORDINAL
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df


@pytest.mark.parametrize(
    "likelihood, classes, parameters",
    [
        (likelihoods.logistic, 2, [0.2, -0.5, 0.3]),
        (likelihoods.poisson, 9, [0.2, -0.5, 0.3]),
        (likelihoods.negative_binomial, 9, [0.2, -0.5, 0.3, -1.0]),
        (likelihoods.negative_binomial, 300_000, [11.0, -0.5, 0.3, -1.0]),
        (
            partial(likelihoods.multinomial, fixed=1),
            3,
            [0.2, -0.5, 0.3, 0.1, 0.4, -0.2],
        ),
        (likelihoods.proportional_odds, 3, [0.2, -0.5, -0.4, 0.9]),
    ],
)
def test_derivatives_match_finite_differences(likelihood, classes, parameters):
    rng = np.random.default_rng(16)
    data = (
        np.c_[np.ones(40), rng.normal(size=(40, 2))],
        rng.integers(classes, size=40) * 1.0,
        rng.random(40),
    )
    _, gradient, information = likelihood(np.array(parameters), *data)
    for i, step in enumerate(np.eye(len(parameters)) * 1e-4):
        forward = likelihood(parameters + step, *data)
        backward = likelihood(parameters - step, *data)
        assert_close(gradient[i], (forward[0] - backward[0]) / 2e-4, 1e-4)
        assert_close(information[i], (backward[1] - forward[1]) / 2e-4, 1e-4)


@pytest.mark.parametrize("rows", [3, 50])
def test_collinear_terms_get_minimum_norm_estimates(spark, rows):
    a, b, y = np.random.default_rng(17).normal(size=(3, rows))
    columns = {"a": a, "b": b, "total": 9 - a - b, "same": np.full(rows, 2.0)}
    fit = fit_statistical(
        make_df(spark, columns, y=y), Target("y"), list(columns), "ols"
    )
    expected = (
        np.linalg.pinv(np.column_stack([np.ones(rows), *columns.values()]), rcond=1e-12)
        @ y
    )
    assert_close([row["estimate"] for row in fit.coefficients], expected)
    assert "collinear" in fit.warnings[0]


def test_vif_is_infinite_only_for_collinear_columns(spark):
    a, b, c = np.random.default_rng(18).normal(size=(3, 50))
    result = diagnostics.compute_collinearity(
        make_df(spark, a=a, b=b, c=c, d=a + b, e=[1] * 50), list("abcde")
    )
    assert np.isinf(to_sorted_pandas(result.inflation, "feature").vif).to_dict() == {
        "a": True,
        "b": True,
        "c": False,
        "d": True,
    }
    assert "above 30" in result.warnings[0]


def test_leave_one_out_measures_are_undefined_for_singleton_category(spark):
    x, y = np.random.default_rng(19).normal(size=(2, 20))
    df = make_df(spark, x=x, y=y, g=["rare", *["usual", "Usual", "USUAL"] * 6, "usual"])
    row = to_sorted_pandas(
        diagnostics.compute_influence(
            df, fit_statistical(df, Target("y"), ["x", "g"], "ols").model
        )
    ).loc[0]
    assert list(dict(row.dfbetas)) == ["const", "x", "g_Usual", "g_rare", "g_usual"]
    assert (row.leverage, row.influential) == (pytest.approx(1), True)
    assert (
        row[
            [
                "standardized_residual",
                "studentized_residual",
                "cooks_distance",
                "max_abs_dfbetas",
            ]
        ]
        .isna()
        .all()
    )


def test_prediction_is_independent_of_other_rows(spark):
    train_df = make_df(
        spark,
        x=[1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
        g=list("ababab"),
        y=[1.1, 11.9, 3.2, 14.0, 4.9, 16.1],
    )
    model = fit_statistical(train_df, Target("y"), ["x", "g"], "ols").model
    test_df = make_df(
        spark, x=[3.0, 3.0, 3.0, 3.0, NAN], g=["b", "a", "unseen", None, "a"]
    )
    batch_predictions = to_sorted_pandas(with_intervals(test_df, model)).loc[
        :, "estimate":
    ]
    assert_close(
        to_sorted_pandas(with_intervals(test_df.limit(1), model)).loc[0, "estimate":],
        batch_predictions.loc[0],
    )
    assert_close(batch_predictions.loc[[2, 3]], batch_predictions.loc[[1, 1]])
    assert batch_predictions.loc[4].isna().all()


@pytest.mark.parametrize("x", [[1, 2, 3, 4, 5, 6], [1, 2, 3, 3, 5, 6]])
def test_logit_warns_on_class_separation(spark, x):
    df = make_df(spark, x=x, y=["no"] * 3 + ["yes"] * 3)
    fit = fit_statistical(
        df, Target.of_classes(df, "y", positive="yes"), ["x"], "logit"
    )
    assert "separate" in fit.warnings[0]


def test_slope_is_invariant_to_large_feature_offset(spark):
    rng = np.random.default_rng(20)
    x = rng.normal(size=500)
    y = (x + rng.logistic(size=500) > 0) * 1
    target = Target("y", BINARY, (0, 1))
    baseline_fit, shifted_fit = (
        fit_statistical(make_df(spark, x=x + shift, y=y), target, ["x"], "logit")
        for shift in (0, 1e9)
    )
    assert not shifted_fit.warnings
    assert_close(
        *(
            [fit.coefficients[1][name] for name in ("estimate", "std_error")]
            for fit in (baseline_fit, shifted_fit)
        ),
        1e-6,
    )


def test_negative_binomial_matches_poisson_without_overdispersion(spark):
    rng = np.random.default_rng(21)
    df = make_df(spark, x=rng.normal(size=300), y=rng.binomial(4, 0.5, 300))
    target = Target("y", COUNT_REGRESSION)
    poisson_fit, negbin_fit = (
        fit_statistical(df, target, ["x"], family)
        for family in ("poisson", "negative_binomial")
    )
    assert (
        negbin_fit.statistics["alpha"] < 1e-6
        and "overdispersed" in negbin_fit.warnings[0]
    )
    assert_close(
        negbin_fit.model.predictor.coefficients,
        poisson_fit.model.predictor.coefficients,
        1e-5,
    )


def test_reports_unlisted_ordinal_labels(spark):
    df = make_df(spark, y=["low", "Low", "Low", None, "high"])
    target = Target("y", ORDINAL, ("low", "mid", "high"))
    assert [tuple(row) for row in target.unlisted_labels(df).collect()] == [("Low", 2)]


@pytest.mark.parametrize(
    "y, target, family, message",
    [
        ([1.0, 2.0], Target("y"), "ols", "at least 3 usable rows"),
        ([1, 1, 1], Target("y", BINARY, (0, 1)), "logit", "too few rows have: 0"),
        (
            [0, 1, 1],
            Target("y", MULTICLASS, (0, 1, 2)),
            "multinomial_logit",
            "too few rows have: 2",
        ),
        (
            [0, -1, 2],
            Target("y", COUNT_REGRESSION),
            "poisson",
            "negative or fractional",
        ),
        (
            [0, 1.5, 2],
            Target("y", COUNT_REGRESSION),
            "negative_binomial",
            "negative or fractional",
        ),
        ([0, 1, math.inf], Target("y"), "ols", "infinite"),
        ([0, 1, 2], Target("y"), "logit", "needs a binary_classification target"),
    ],
)
def test_rejects_invalid_targets(spark, y, target, family, message):
    with pytest.raises(ValueError, match=message):
        fit_statistical(make_df(spark, x=range(len(y)), y=y), target, ["x"], family)


def test_binary_target_requires_exactly_two_classes(spark):
    with pytest.raises(ValueError, match="exactly two classes"):
        Target.of_classes(make_df(spark, y=list("abc")), "y", positive="a")


@pytest.mark.parametrize(
    "measure, limit",
    [
        ("cooks_distance", "3p/n"),
        ("cooks_distance", NAN),
        ("leverage", -1),
        ("size", 1),
    ],
)
def test_influence_threshold_rejects_invalid_measure_or_limit(measure, limit):
    with pytest.raises(ValueError, match="measure|limit"):
        diagnostics.InfluenceThreshold(measure, limit)
