"""Maximum-likelihood estimation of Box-Cox and Yeo-Johnson powers for many columns in two or three passes.

A scalar optimizer would scan the table once per candidate power. Instead, each pass evaluates the
profile likelihood on a whole grid. Once the grid is narrow, the likelihood is smooth enough that
maximizing its Chebyshev interpolant gives the optimum to near machine precision.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import Chebyshev, chebpts2
from pyspark.sql import DataFrame

from ogive.operators.batches import as_numbers, compute_batch_moments

GRID_POINTS = 32
MAX_PASSES = 12

# Interpolate only once the grid half-width times the range of the log values is within this threshold.
SMOOTH_WIDTH = 2.0


@dataclass
class _PowerSearch:
    """Grid search state for one column, operating on its signed log values."""

    mirrored: bool
    mean: float
    low: float
    high: float
    power: float = 1.0
    half_width: float = 4.0
    settled: bool = False

    @property
    def grid(self) -> np.ndarray:
        return self.power + self.half_width * chebpts2(GRID_POINTS)

    @property
    def origin(self) -> float:
        """The centring offset, used to prevent overflow: the mean if all values share a transform branch, else 0."""
        return 0.0 if self.mirrored and self.low < 0 <= self.high else self.mean

    def transformed(self, log_values: np.ndarray) -> np.ndarray:
        log_values = log_values[~np.isnan(log_values), None]
        exponents = self.grid - 2.0 * (self.mirrored & (log_values < 0))
        exponents[exponents == 0] = np.finfo(float).eps
        return np.expm1(exponents * (log_values - self.origin)) / exponents

    def advance(self, variances: np.ndarray) -> None:
        grid = self.grid
        log_likelihood = grid * (self.mean - self.origin) - np.log(variances) / 2
        is_finite = np.isfinite(log_likelihood)
        best_index = int(np.argmax(np.where(is_finite, log_likelihood, -np.inf)))
        if best_index in (0, GRID_POINTS - 1):
            self.power = grid[best_index]
            self.half_width = 4 * self.half_width
        elif (
            is_finite.all() and self.half_width * (self.high - self.low) <= SMOOTH_WIDTH
        ):
            critical_points = (
                Chebyshev.fit(grid, log_likelihood, GRID_POINTS - 1).deriv().roots()
            )
            self.power = critical_points[
                np.argmin(abs(critical_points - grid[best_index]))
            ].real
            self.settled = True
        else:
            self.power = (grid[best_index + 1] + grid[best_index - 1]) / 2
            self.half_width = (grid[best_index + 1] - grid[best_index - 1]) / 2


def fit_powers(df: DataFrame, transforms: Sequence[tuple[str, str]]) -> list[float]:
    """Estimate the optimal power for each ``(method, double expression)``, where method is boxcox or yeojohnson.

    Each expression must have two or more distinct values, all positive for Box-Cox.
    """
    if not transforms:
        return []
    yeo_johnson_flags = [method == "yeojohnson" for method, _ in transforms]
    log_values_df = df.selectExpr(
        *(
            f"{f'signum({expr}) * log1p(abs({expr}))' if is_yeo_johnson else f'ln({expr})'} AS u{i}"
            for i, (is_yeo_johnson, (_, expr)) in enumerate(
                zip(yeo_johnson_flags, transforms, strict=True)
            )
        )
    )
    column_stats = log_values_df.selectExpr(
        *(
            f"array(avg({name}), min({name}), max({name}))"
            for name in log_values_df.columns
        )
    ).first()
    searches = [
        _PowerSearch(is_yeo_johnson, *stats)
        for is_yeo_johnson, stats in zip(yeo_johnson_flags, column_stats, strict=True)
    ]

    def transform_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, None]]:
        with np.errstate(all="ignore"):
            for search, column in zip(searches, batch.columns, strict=True):
                if not search.settled:
                    yield search.transformed(as_numbers(column)), None

    for _ in range(MAX_PASSES):
        active_searches = [search for search in searches if not search.settled]
        if not active_searches:
            return [float(search.power) for search in searches]
        with np.errstate(all="ignore"):
            for search, moments in zip(
                active_searches,
                compute_batch_moments(log_values_df, transform_batch),
                strict=True,
            ):
                search.advance(np.diag(moments.scatter) / moments.count)
    raise ValueError(
        "The likelihood of a power transformation has no maximum; check the column for infinite values."
    )
