"""Bias-corrected sample skewness and kurtosis aggregates. Spark's built-ins compute the population statistics."""


def sample_skewness(x: str) -> str:
    """Return SQL for sample skewness: null for fewer than three values, otherwise 0 if the variance is zero."""
    n = f"DOUBLE(count({x}))"
    return _guarded_moment_sql(
        x, 3, f"skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    )


def sample_kurtosis(x: str) -> str:
    """Return SQL for sample excess kurtosis: null for fewer than four values, otherwise 0 if the variance is zero."""
    n = f"DOUBLE(count({x}))"
    return _guarded_moment_sql(
        x, 4, f"(({n} + 1) * kurtosis({x}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )


def _guarded_moment_sql(x: str, min_count: int, formula: str) -> str:
    return f"CASE WHEN count({x}) < {min_count} THEN NULL WHEN min({x}) = max({x}) THEN 0D ELSE {formula} END"
