import math

import numpy as np
import pytest

from ogive.operators import sampling
from ogive.operators.sampling import SplitConfig
from tests.support import brute_force
from tests.support.frames import to_sorted_pandas, make_df


@pytest.mark.parametrize("share, digits", [(0.2, 3), (0.2, 1), (0.5, 1), (0.0001, 3)])
def test_stratified_split_holds_out_first_shuffled_rows_per_class(
    spark, monkeypatch, share, digits
):
    monkeypatch.setattr(sampling, "PREFIX_DIGITS", digits)
    df = make_df(spark, label=np.repeat([0, 1, 2], [4000, 303, 1]))
    result = to_sorted_pandas(
        sampling.with_split(df, SplitConfig(share), "label")
    ).reset_index()
    for _, class_rows in brute_force.shuffle_rows(result).groupby("label"):
        test_size = round(len(class_rows) * share)
        assert class_rows.split.tolist() == ["test"] * test_size + ["train"] * (
            len(class_rows) - test_size
        )


def test_split_depends_on_the_seed_but_not_on_partitioning(spark):
    df = make_df(spark, x=range(101))
    config = SplitConfig(rounding=math.ceil)
    baseline = to_sorted_pandas(sampling.with_split(df, config)).split
    assert (baseline == "test").sum() == 21
    assert baseline.equals(
        to_sorted_pandas(sampling.with_split(df.repartition(17), config)).split
    )
    assert not baseline.equals(
        to_sorted_pandas(
            sampling.with_split(df, SplitConfig(seed=1, rounding=math.ceil))
        ).split
    )


def test_bootstrap_weights_are_independent_poisson_draws(spark):
    input_df = make_df(spark, x=range(4000))
    weights_col = sampling.bootstrap_weights(10)
    weights, repartitioned_weights = (
        to_sorted_pandas(df.withColumn("w", weights_col)).w
        for df in (input_df, input_df.repartition(5))
    )
    weights = np.vstack(weights)
    assert (weights == np.vstack(repartitioned_weights)).all()
    assert np.mean(weights == 0) == pytest.approx(math.exp(-1), abs=0.01)
    assert np.cov(weights.T) == pytest.approx(np.eye(10), abs=0.1)


def test_warns_about_class_imbalance_in_splits(spark):
    df = make_df(spark, split=["train"] * 20 + ["test"] * 3, y=[1] + [0] * 22)
    single_class_warning, minority_warning = sampling.class_balance_warnings(df, "y")
    assert "test" in single_class_warning and "only one class" in single_class_warning
    assert "train" in minority_warning and "5.0%" in minority_warning


def test_rejects_invalid_split_settings(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        SplitConfig(1.0)
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_splits(make_df(spark, y=[0, 1]), "y", folds=1)
    with pytest.raises(ValueError, match="exist already"):
        sampling.with_split(make_df(spark, Split=[0, 1]), SplitConfig())
