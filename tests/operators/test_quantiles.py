import numpy as np
import pandas as pd
import pytest

from ogive.operators import describe, quantiles
from ogive.operators.sampling import Samples
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df, null_numeric_array

PROBABILITIES = (0, 0.1, 0.25, 0.5, 1 / 3, 0.9, 1)
DESCRIBE_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


@pytest.fixture
def awkward_series():
    rng = np.random.default_rng(1)
    return {
        "signed": rng.normal(size=3000),
        "far_from_zero": 1e12 + rng.normal(size=3000),
        "many_magnitudes": rng.choice([-1, 1], 3000)
        * 10 ** rng.uniform(-100, 100, 3000),
        "mostly_one_value": np.where(
            rng.random(3000) < 0.6, 7.0, rng.exponential(10, 3000)
        ),
        "constant": np.full(3000, 0.1),
    }


@pytest.mark.parametrize("bins", [quantiles.HISTOGRAM_BINS, 4])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, awkward_series, monkeypatch, bins
):
    monkeypatch.setattr(quantiles, "HISTOGRAM_BINS", bins)
    monkeypatch.setattr(quantiles, "MIN_BINS_PER_SPAN", 4)
    summaries = quantiles.summarize_columns(
        make_df(spark, awkward_series), list(awkward_series), PROBABILITIES
    )
    for summary, values in zip(summaries, awkward_series.values(), strict=True):
        assert_close(summary.quantiles, np.quantile(values, PROBABILITIES), 1e-12)
        assert_close(
            [summary.mean, summary.variance], [values.mean(), values.var()], 1e-6
        )


def test_quantiles_preserve_extreme_values_and_exclude_missing(spark):
    values = [-np.inf, -1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e300, 1.7e308, np.inf]
    (summary,) = quantiles.summarize_columns(
        make_df(spark, x=[None, NAN, *values]), ["x"], np.arange(9) / 8
    )
    assert (summary.count, summary.missing, list(summary.quantiles)) == (9, 2, values)


def test_summaries_apply_sample_weights(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=200)
    weights = rng.poisson(1, (200, 3)) * [1, 1, 0]
    df = make_df(spark, x=values, draws=list(weights))
    *summaries, (empty_summary,) = quantiles.summarize_samples(
        df, ["x"], Samples(3, "draws")
    )
    for (summary,), sample_weights in zip(summaries, weights.T):
        sample = np.repeat(values, sample_weights)
        assert_close(
            [*summary.quantiles, summary.variance], [np.median(sample), sample.var()]
        )
    assert (empty_summary.count, empty_summary.quantiles) == (0, (None,))


@pytest.mark.parametrize(
    "name, message",
    [("text", "not numeric"), ("empty", "only missing"), ("other", "Unknown")],
)
def test_rejects_non_numeric_all_null_and_unknown_columns(spark, name, message):
    with pytest.raises(ValueError, match=message):
        quantiles.summarize_columns(
            make_df(spark, text=["a", "b"], empty=null_numeric_array(2)), [name]
        )


@pytest.mark.parametrize("group_count", [4, 400])
def test_grouped_describe_matches_pandas_at_low_and_high_cardinality(
    spark, group_count
):
    rng = np.random.default_rng(3)
    groups = np.where(rng.random(1500) < 1 / 3, 0, rng.integers(group_count, size=1500))
    pdf = pd.DataFrame({"the group": groups, "x": rng.lognormal(size=1500).round(1)})
    pdf.loc[::17, "x"] = pdf.loc[::19, "the group"] = NAN
    result = to_sorted_pandas(
        describe.describe_columns(make_df(spark, dict(pdf)), ["x"], ["the group"]),
        "the group",
        "variable",
    )
    assert_close(
        result, pdf.dropna().groupby("the group").x.describe()[DESCRIBE_STATISTICS]
    )


def test_describe_returns_no_groups_for_empty_input(spark):
    empty_df = make_df(spark, g=["a"], x=[1.0]).limit(0)
    assert describe.describe_columns(empty_df, ["x"], ["g"]).isEmpty()
    assert describe.describe_groups(empty_df, ["g"], "x").isEmpty()
