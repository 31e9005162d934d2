import numpy as np
import pandas as pd
import pytest

from ogive.operators import association, correlation, metrics
from tests.support import brute_force
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df

REFERENCE_CORRELATIONS = {
    "pearson": lambda x, y: x.corr(y),
    "spearman": lambda x, y: x.rank().corr(y.rank()),
    "kendall": lambda x, y: brute_force.kendall_tau(x.to_numpy(), y.to_numpy()),
}


@pytest.mark.parametrize("method", REFERENCE_CORRELATIONS)
def test_correlations_use_pairwise_complete_rows(either, method):
    rng = np.random.default_rng(7)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "a.b": 1e6 + base,
            "tied": (base + rng.normal(size=600)).round(),
            "falling": -(base**3),
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1).assign(
        same=1.0, lonely=[2.0] + [NAN] * 599
    )
    correlations_df = correlation.compute_pairwise_correlations(
        make_df(either, dict(pdf)), list(pdf), method
    )
    result = to_sorted_pandas(correlations_df, "variable_1", "variable_2")
    assert result.index.tolist() == [
        ("a.b", "falling"),
        ("a.b", "tied"),
        ("tied", "falling"),
    ]
    for (x_col, y_col), row in result.iterrows():
        complete_pdf = pdf[[x_col, y_col]].dropna()
        assert_close(
            row[:2],
            [
                len(complete_pdf),
                REFERENCE_CORRELATIONS[method](
                    complete_pdf[x_col], complete_pdf[y_col]
                ),
            ],
        )


def test_pearson_preserves_precision_when_complete_rows_have_large_offset(spark):
    rng = np.random.default_rng(3)
    is_offset = np.arange(400) % 4 == 3
    noise = rng.normal(size=(2, 400))
    pdf = pd.DataFrame(
        {
            "x": noise[0] + 1e8 * is_offset,
            "y": np.where(is_offset, noise.sum(axis=0), NAN),
        }
    )
    pdf["level"] = np.where(is_offset, 0.1, noise[1])
    result = to_sorted_pandas(
        correlation.pearson(make_df(spark, dict(pdf)), list(pdf)),
        "variable_1",
        "variable_2",
    )
    assert result.index.tolist() == [("x", "level"), ("x", "y")]
    x, y = pdf.x[is_offset] - 1e8, pdf.y[is_offset]
    slope, intercept = np.polyfit(x, y, 1)
    assert_close(
        result.loc["x", "y"], [100, x.corr(y), slope, intercept - 1e8 * slope], 1e-7
    )


def test_pearson_omits_regression_line_or_pair_with_too_few_rows(spark):
    df = make_df(spark, x=[1.0, 2.0, np.inf], y=[5.0, 3.0, 4.0])
    assert_close(
        to_sorted_pandas(
            correlation.pearson(df, ["x", "y"]), "variable_1", "variable_2"
        ).iloc[0],
        [2, -1, NAN, NAN],
    )
    assert correlation.pearson(df.limit(0), ["x", "y"]).isEmpty()


def test_chi_square_applies_yates_correction_and_skips_constant_columns(either):
    df = make_df(either, a=list("xxxxxxyyyy"), b=list("pppppqqqqq"), one=["k"] * 10)
    result = to_sorted_pandas(
        association.run_chi_square_tests(df, ["a", "b", "one"]),
        "variable_1",
        "variable_2",
    )
    assert_close(result.loc["a", "b"], [10, 3.75, 1, 0.05280751], 1e-6)
    assert_close(result.loc["a", "one"], [10, NAN, NAN, NAN])


def test_chi_square_includes_empty_cells_of_sparse_contingency_table(cramped):
    df = make_df(cramped, a=list(range(60)) * 2, b=list(range(60)) * 2)
    assert_close(
        association.run_chi_square_tests(df, ["a", "b"]).first()[2:5],
        [120, 120 * 59, 59**2],
    )


def test_auc_handles_tied_scores_and_single_class_runs(spark):
    scored_df = make_df(
        spark,
        run=["mixed"] * 4 + ["positive", "negative"],
        probability=[0.9, 0.5, 0.5, 0.1, 0.4, 0.4],
        is_positive=[True, True, False, False, True, False],
    )
    summary = to_sorted_pandas(
        metrics.summarize_curves(
            metrics.compute_threshold_curves(scored_df, ["run"]), ["run"]
        ),
        "run",
    )
    assert_close(summary.loc["mixed"], [4, 0.875, 5 / 6, 11 / 12, 0.5, 0.8])
    assert_close(summary.loc["positive"], [1, NAN, NAN, 1, 0, 1])
    assert_close(summary.loc["negative"], [1, NAN, NAN, NAN, 0, 0])


def test_calibration_bins_are_right_closed_and_histogram_bins_are_left_closed(spark):
    scored_df = make_df(
        spark,
        run=["r"] * 4,
        probability=[0.0, 0.3, 0.7, 1.0],
        is_positive=[False, False, True, True],
    )
    bins = to_sorted_pandas(
        metrics.compute_calibration(
            metrics.aggregate_probability_bins(scored_df, ["run"]), ["run"]
        ),
        "bin",
    )
    assert bins.index[bins.row_count > 0].tolist() == [1, 3, 7, 10]
    assert bins.index[bins.histogram_count > 0].tolist() == [1, 4, 8, 10]
