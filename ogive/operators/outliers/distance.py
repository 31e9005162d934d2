"""Outlier detection by distance from the centre: IQR fences, z-scores and Mahalanobis distance.

Each method computes a few summary statistics and applies them as a projection, so no rows are shuffled.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.distributions import chi_square_quantile
from ogive.functions.sql import dot, greatest_of, literal, number
from ogive.operators.batches import compute_point_moments
from ogive.operators.encoding import NumberInput, build_feature_array_sql
from ogive.operators.outliers.detection import OutlierDetection
from ogive.operators.quantiles import FENCE_TOLERANCE, summarize, summarize_columns
from ogive.validation import require

# The standard normal's third quartile, which puts a median absolute deviation (MAD) on the z-score scale.
MAD_TO_Z = 0.6745
Z_THRESHOLD = 3.0
MODIFIED_Z_THRESHOLD = 3.5


def iqr_outliers(
    df: DataFrame, features: Sequence[str], multiplier: float = 1.5
) -> OutlierDetection:
    """Flag values outside the IQR fences, and score rows by their largest distance beyond a fence, in IQRs.

    Missing values are never flagged. A column with an IQR of 0 can flag a row but does not affect its score.
    """
    require(multiplier > 0, "The IQR multiplier must be positive.")
    quartiles = [
        summary.quantiles for summary in summarize_columns(df, features, (0.25, 0.75))
    ]
    limits, excess_exprs = _compute_iqr_fences(
        features, [number(name) for name in features], quartiles, multiplier
    )
    outlier_conditions = [
        f"{excess} > {literal(FENCE_TOLERANCE)}" for excess in excess_exprs
    ]
    scores = (
        f"IF({condition}, {excess} / {literal(q3 - q1)}, 0D)" if q3 > q1 else "0D"
        for condition, excess, (q1, q3) in zip(
            outlier_conditions, excess_exprs, quartiles, strict=True
        )
    )
    return OutlierDetection(
        "iqr",
        df,
        features,
        {"multiplier": multiplier},
        df,
        greatest_of(scores),
        " OR ".join(outlier_conditions),
        limits,
    )


def iqr_anomalies(
    df: DataFrame, features: Sequence[str], multiplier: float = 1.5
) -> OutlierDetection:
    """Like :func:`iqr_outliers`, but use median-imputed values and treat an IQR of 0 as 1 when scoring."""
    require(multiplier > 0, "The IQR multiplier must be positive.")
    value_exprs = [
        feature.value
        for feature in _fit_median_imputed_inputs(df, features, scale=False)
    ]
    quartiles = [
        summary.quantiles for summary in summarize(df, value_exprs, (0.25, 0.75))
    ]
    limits, excess_exprs = _compute_iqr_fences(
        features, value_exprs, quartiles, multiplier
    )
    iqrs = (literal(q3 - q1 or 1.0) for q1, q3 in quartiles)
    score = greatest_of(
        f"{excess} / {iqr}" for excess, iqr in zip(excess_exprs, iqrs, strict=True)
    )
    return OutlierDetection(
        "filled_iqr",
        df,
        features,
        {"multiplier": multiplier},
        df,
        score,
        f"{score} > 0",
        limits,
    )


def z_scores(
    df: DataFrame, features: Sequence[str], threshold: float = Z_THRESHOLD
) -> OutlierDetection:
    """Score median-imputed rows by their largest absolute z-score, using the population standard deviation."""
    return _build_threshold_detection(
        "z_score",
        df,
        _fit_median_imputed_inputs(df, features, scale=True),
        1.0,
        threshold,
    )


def modified_z_scores(
    df: DataFrame, features: Sequence[str], threshold: float = MODIFIED_Z_THRESHOLD
) -> OutlierDetection:
    """Score median-imputed rows by their largest absolute modified z-score, based on the median and scaled MAD."""
    return standard_and_modified_z_scores(df, features, modified_threshold=threshold)[1]


def standard_and_modified_z_scores(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = Z_THRESHOLD,
    modified_threshold: float = MODIFIED_Z_THRESHOLD,
) -> tuple[OutlierDetection, OutlierDetection]:
    """Compute both :func:`z_scores` and :func:`modified_z_scores` for the cost of the latter alone."""
    standard_inputs = _fit_median_imputed_inputs(df, features, scale=True)
    centred_inputs = [
        NumberInput(feature.name, feature.fill, centre=feature.fill)
        for feature in standard_inputs
    ]
    deviation_summaries = summarize(
        df, [f"abs({feature.value})" for feature in centred_inputs]
    )
    robust_inputs = [
        replace(feature, scale=summary.quantiles[0] or 1.0)
        for feature, summary in zip(centred_inputs, deviation_summaries, strict=True)
    ]
    return (
        _build_threshold_detection("z_score", df, standard_inputs, 1.0, threshold),
        _build_threshold_detection(
            "modified_z_score", df, robust_inputs, MAD_TO_Z, modified_threshold
        ),
    )


def mahalanobis(
    df: DataFrame, features: Sequence[str], probability: float = 0.975
) -> OutlierDetection:
    """Score rows by squared Mahalanobis distance, and flag those above a chi-square quantile.

    Zero-variance directions are ignored, which is equivalent to using the covariance matrix's pseudo-inverse.
    """
    require(0 < probability < 1, "The cutoff probability must lie between 0 and 1.")
    point_sql, row_count = build_feature_array_sql(df, features)
    require(row_count >= 2, "A covariance needs at least two rows.")
    moments = compute_point_moments(df, point_sql)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / (row_count - 1))
    has_variance = eigenvalues > 1e-13 * eigenvalues.max()
    whitening_matrix = (
        eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    ).T
    squared_terms = (
        f"pow({dot('_point', axis)} - {literal(axis @ moments.mean)}, 2)"
        for axis in whitening_matrix
    )
    score = " + ".join(["0D", *squared_terms])
    cutoff = chi_square_quantile(probability, len(features))
    scored_df = df.selectExpr("*", f"{point_sql} AS _point").selectExpr(
        "*", f"{score} AS _score"
    )
    flag = f"_score > {literal(cutoff)}"
    limits = [("outlier_score", None, cutoff)]
    return OutlierDetection(
        "mahalanobis",
        df,
        features,
        {"probability": probability},
        scored_df,
        "_score",
        flag,
        limits,
    )


def _fit_median_imputed_inputs(
    df: DataFrame, features: Sequence[str], scale: bool
) -> list[NumberInput]:
    summaries = summarize_columns(df, features)
    return [
        NumberInput.learned(name, summary, scale)
        for name, summary in zip(features, summaries, strict=True)
    ]


def _compute_iqr_fences(
    names: Sequence[str],
    value_exprs: Sequence[str],
    quartiles: Sequence[tuple],
    multiplier: float,
) -> tuple:
    limits, excess_exprs = [], []
    for name, value, (q1, q3) in zip(names, value_exprs, quartiles, strict=True):
        lower = q1 - multiplier * (q3 - q1)
        upper = q3 + multiplier * (q3 - q1)
        limits.append((name, lower, upper))
        excess_exprs.append(
            f"greatest({literal(lower)} - {value}, {value} - {literal(upper)}, 0D)"
        )
    return limits, excess_exprs


def _build_threshold_detection(
    method: str,
    df: DataFrame,
    inputs: Sequence[NumberInput],
    score_factor: float,
    threshold: float,
) -> OutlierDetection:
    require(threshold > 0, "The threshold must be positive.")
    score = f"{literal(score_factor)} * {greatest_of(f'abs({feature.value})' for feature in inputs)}"
    max_deviation = threshold / score_factor
    limits = [
        (
            feature.name,
            feature.centre - max_deviation * feature.scale,
            feature.centre + max_deviation * feature.scale,
        )
        for feature in inputs
    ]
    flag = f"{score} > {literal(float(threshold))}"
    return OutlierDetection(
        method,
        df,
        [feature.name for feature in inputs],
        {"threshold": threshold},
        df,
        score,
        flag,
        limits,
    )
