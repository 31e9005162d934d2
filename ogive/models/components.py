"""Principal component regression for every component count, using a single pass over the train/test split."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ogive.models.design import Design
from ogive.models.least_squares import mean_squared_error, fit_ols
from ogive.models.target import Target
from ogive.operators.encoding import Encoder, NumberInput
from ogive.operators.pca import PrincipalComponents
from ogive.operators.sampling import Samples, SplitConfig, with_split
from ogive.session import run_concurrently
from ogive.tables import create_small_df


def evaluate_component_regressions(
    df: DataFrame,
    target: Target,
    features: Sequence[str],
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Return OLS fit statistics and test RMSE for the first 1, 2, ... principal components, with PCA fit on all rows."""
    pca, split_df = run_concurrently(
        partial(PrincipalComponents.fit, df, features, len(features)),
        partial(with_split, target.usable_rows(df, features, split.key), split),
    )
    encoder = Encoder([NumberInput(name) for name in pca.score_columns])
    samples = Samples.where(["split = 'train'", "split = 'test'"])
    train_moments, test_moments = Design(
        pca.transform(split_df), target.label, [encoder] * 2, samples
    ).moments()
    results = []
    for n_components in range(1, len(features) + 1):
        column_indices = [*range(n_components), len(features)]
        fit = fit_ols(train_moments.of_columns(column_indices))
        statistics = fit.statistics()
        test_rmse = math.sqrt(
            mean_squared_error(
                test_moments.of_columns(column_indices), fit.coefficients
            )
        )
        cumulative_ratio = pca.variance_ratios[:n_components].sum()
        results.append(
            (
                n_components,
                cumulative_ratio,
                statistics["R-squared"],
                statistics["AIC"],
                test_rmse,
            )
        )
    schema = "components int, cumulative_ratio double, r_squared double, aic double, test_rmse double"
    return create_small_df(df.sparkSession, results, schema)
