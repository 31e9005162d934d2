"""Prediction uncertainty: classical intervals for statistical models and bootstrap intervals for any regressor."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.distributions import critical_value
from ogive.functions.sql import array, literal, quoted
from ogive.models.linear import INVERSE_LINKS
from ogive.models.model import Model, add_prediction_columns
from ogive.models.target import Target
from ogive.models.training import ModelSpec, Trainer
from ogive.operators.encoding import UNSCALED_PREPROCESSING, Preprocessing
from ogive.operators.sampling import DEFAULT_SEED, Samples, bootstrap_weights
from ogive.session import cached, spread
from ogive.tables import ROW_ID
from ogive.validation import require


def with_intervals(
    df: DataFrame, model: Model, confidence_level: float = 0.95
) -> DataFrame:
    """Add ``estimate``, ``mean_ci_lower`` and ``mean_ci_upper`` columns for a linear, logistic or count model.

    The confidence interval is computed on the link scale and transformed to the response scale.
    Least squares models also get ``obs_ci_lower`` and ``obs_ci_upper``, the prediction interval for a
    single new observation. All added columns are null for rows with a missing numeric feature.
    """
    predictor = model.predictor
    encoder = model.encoder
    require(0 < confidence_level < 1, "The confidence level must lie between 0 and 1.")
    require(
        getattr(predictor, "covariance", None) is not None,
        f"A {model.name} model has no classical intervals.",
    )
    encoder.require_inputs(df)
    inverse_link = INVERSE_LINKS[predictor.link]
    critical_expr = literal(critical_value(confidence_level, predictor.degrees))
    variances = {"mean": "_leverage"} | (
        {"obs": "(_leverage + 1)"} if predictor.link == "identity" else {}
    )
    bound_exprs = []
    for interval_type, variance in variances.items():
        margin = (
            f"{critical_expr} * sqrt({literal(predictor.error_variance)} * {variance})"
        )
        bound_exprs.append(
            inverse_link.format(f"_eta - {margin}") + f" AS {interval_type}_ci_lower"
        )
        bound_exprs.append(
            inverse_link.format(f"_eta + {margin}") + f" AS {interval_type}_ci_upper"
        )
    eta = encoder.linear(predictor.coefficients[0])
    leverage = encoder.quadratic(np.asarray(predictor.covariance))
    scored_df = df.selectExpr("*", f"{eta} AS _eta", f"abs({leverage}) AS _leverage")
    return scored_df.selectExpr(
        *map(quoted, df.columns),
        f"{inverse_link.format('_eta')} AS estimate",
        *bound_exprs,
    )


def bootstrap_intervals(
    train_df: DataFrame,
    new_df: DataFrame,
    target: Target,
    features: Sequence[str],
    spec: ModelSpec,
    resamples: int = 100,
    confidence_level: float = 0.95,
    preprocessing: Preprocessing = UNSCALED_PREPROCESSING,
    seed: int = DEFAULT_SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Add a point prediction, bootstrap mean and bootstrap percentile interval to ``new_df``.

    Each resample is represented by a Poisson weight per row rather than a copy of the data, so linear
    models and their preprocessing are refitted for all resamples in the same three passes.
    """
    require(resamples >= 2, "A bootstrap needs at least two resamples.")
    require(0 < confidence_level < 1, "The confidence level must lie between 0 and 1.")
    require(not target.classes, "Bootstrap intervals are for numeric targets.")
    # The first sample is the original data (all weights 1), used for the point prediction.
    weights = F.array_prepend(
        bootstrap_weights(resamples, key, seed), F.lit(1).cast("tinyint")
    )
    with cached(
        spread(target.usable_rows(train_df, features, key)).withColumn(
            "_draws", weights
        )
    ) as weighted_df:
        target.check(weighted_df)
        trainer = Trainer(
            weighted_df,
            target,
            features,
            [spec],
            preprocessing,
            Samples(resamples + 1, "_draws"),
            seed,
            key,
        )
        models = [
            fitted.model
            for fitted in sorted(trainer.fit(), key=lambda fitted: fitted.sample)
        ]
    prepared_df, (point_expr, *bootstrap_exprs) = add_prediction_columns(new_df, models)

    def quantile_expr(probability: float) -> str:
        lower_index, fraction = divmod(probability * (resamples - 1), 1)
        return f"_refits[{int(lower_index)}] * {literal(1 - fraction)} + _refits[{int(lower_index) + 1}] * {literal(fraction)}"

    return prepared_df.selectExpr(
        "*", f"sort_array({array(bootstrap_exprs)}) AS _refits"
    ).selectExpr(
        *map(quoted, new_df.columns),
        f"{point_expr} AS point_prediction",
        f"aggregate(_refits, 0D, (total, one) -> total + one) / {resamples} AS bootstrap_mean",
        f"{quantile_expr((1 - confidence_level) / 2)} AS lower_bound",
        f"{quantile_expr((1 + confidence_level) / 2)} AS upper_bound",
        f"{resamples} AS n_bootstrap",
    )
