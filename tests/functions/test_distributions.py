from statistics import NormalDist

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ogive.functions import distributions
from tests.support.comparison import assert_close
from tests.support.frames import to_sorted_pandas, make_df


@pytest.fixture(scope="module")
def commons_math(spark):
    return spark._jvm.org.apache.commons.math3.distribution


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 2_000_000])
def test_tail_probabilities_match_commons_math(commons_math, degrees):
    t_dist = commons_math.TDistribution(float(degrees))
    chi2_dist = commons_math.ChiSquaredDistribution(float(degrees))
    f_dist = commons_math.FDistribution(3.0, float(degrees))
    for x in (0.01, 0.999, 1.002, 4.0):
        assert_close(
            distributions.two_sided_p_value(x, degrees),
            2 * t_dist.cumulativeProbability(-x),
        )
        assert_close(
            distributions.f_survival(x, 3, degrees), 1 - f_dist.cumulativeProbability(x)
        )
        expected = 1 - chi2_dist.cumulativeProbability(x * degrees)
        assert_close(distributions.chi_square_survival(x * degrees, degrees), expected)


def test_quantiles_match_reference_tables():
    assert distributions.critical_value(0.95) == pytest.approx(1.959964)
    assert distributions.critical_value(0.95, 10) == pytest.approx(2.228139)
    assert distributions.chi_square_quantile(0.975, 8) == pytest.approx(17.534546)


@given(st.floats(0.5, 0.999), st.integers(1, 10**12))
def test_critical_value_inverts_two_sided_p_value(level, degrees):
    assert distributions.two_sided_p_value(
        distributions.critical_value(level, degrees), degrees
    ) == pytest.approx(1 - level)


def test_normal_quantile_is_accurate_in_centre_and_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-4, 0.074, 0.076, 0.5, 0.9, 0.975, 1 - 1e-12]
    actual = to_sorted_pandas(
        distributions.with_normal_quantile(make_df(spark, p=probabilities), "p", "z")
    )
    assert_close(actual.z, [NormalDist().inv_cdf(p) for p in probabilities], 1e-14)
