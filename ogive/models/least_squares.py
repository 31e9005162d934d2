"""OLS, ridge and lasso solvers that work from the joint moments of the terms and the label (ordered last).

The moments are computed in one pass over the data, regardless of how many penalties are tried. All
coefficient vectors start with the intercept, which is never penalized.
"""

import math
from dataclasses import dataclass

import numpy as np

from ogive.operators.batches import Moments
from ogive.validation import warn_if_not_converged

# Eigenvalues of the standardized Gram matrix below this fraction of the largest one indicate collinearity.
COLLINEARITY_TOLERANCE = 1e-12
MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LeastSquaresFit:
    """The minimum-norm solution, with the pseudo-inverse of ``X'X`` and the sums of squares."""

    coefficients: np.ndarray
    gram_inverse: np.ndarray
    rank: int
    rows: float
    residual_squares: float
    total_squares: float

    @property
    def degrees(self) -> float:
        """The residual degrees of freedom."""
        return self.rows - self.rank

    @property
    def residual_variance(self) -> float:
        """The unbiased estimate of the error variance."""
        return self.residual_squares / (self.degrees or math.nan)

    def statistics(self) -> dict[str, float]:
        """Return goodness-of-fit statistics. AIC and BIC count the coefficients but not the error variance."""
        r_squared = 1 - self.residual_squares / (self.total_squares or math.nan)
        model_mean_square = (self.total_squares - self.residual_squares) / (
            self.rank - 1 or math.nan
        )
        log_variance_term = (
            math.log(2 * math.pi * self.residual_squares / self.rows)
            if self.residual_squares
            else -math.inf
        )
        log_likelihood = -self.rows / 2 * (log_variance_term + 1)
        return {
            "R-squared": r_squared,
            "Adjusted R-squared": 1
            - (1 - r_squared) * (self.rows - 1) / (self.degrees or math.nan),
            "F-statistic": (
                model_mean_square / self.residual_variance
                if self.residual_variance
                else model_mean_square * math.inf
            ),
            **information_criteria(log_likelihood, self.rank, self.rows),
        }


def information_criteria(
    log_likelihood: float, num_params: int, row_count: float
) -> dict[str, float]:
    """Return the log-likelihood with the Akaike (AIC) and Bayesian (BIC) information criteria."""
    return {
        "Log-likelihood": log_likelihood,
        "AIC": 2 * num_params - 2 * log_likelihood,
        "BIC": num_params * math.log(row_count) - 2 * log_likelihood,
    }


def invert_gram(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalized inverse of a Gram matrix and a basis of its null space, robust to column scaling."""
    scale = np.sqrt(np.diag(gram))
    scale = np.where(scale > 0, scale, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0)
    eigenvectors = eigenvectors / scale[:, None]
    return (eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]) @ eigenvectors[
        :, is_nonzero
    ].T, eigenvectors[:, ~is_nonzero]


def fit_ols(moments: Moments) -> LeastSquaresFit:
    """Fit ordinary least squares, solving on centred terms for numerical stability."""
    inverse, null_space = invert_gram(moments.scatter[:-1, :-1])
    slopes = inverse @ moments.scatter[:-1, -1]
    uncentring_matrix = np.vstack([-moments.mean[:-1], np.eye(len(slopes))])
    gram_inverse = uncentring_matrix @ inverse @ uncentring_matrix.T
    gram_inverse[0, 0] += 1 / moments.count
    null_basis = np.linalg.qr(uncentring_matrix @ null_space).Q
    projection = np.eye(len(uncentring_matrix)) - null_basis @ null_basis.T
    total_squares = float(moments.scatter[-1, -1])
    return LeastSquaresFit(
        coefficients=projection @ _with_intercept(moments, slopes),
        gram_inverse=projection @ gram_inverse @ projection,
        rank=len(uncentring_matrix) - null_space.shape[1],
        rows=moments.count,
        residual_squares=max(
            total_squares - float(slopes @ moments.scatter[:-1, -1]), 0.0
        ),
        total_squares=total_squares,
    )


def ridge(moments: Moments, penalty: float) -> np.ndarray:
    """Minimize the sum of squared errors plus ``penalty`` times the squared L2 norm of the weights."""
    regularized_gram = moments.scatter[:-1, :-1] + penalty * np.eye(
        len(moments.mean) - 1
    )
    return _with_intercept(
        moments, np.linalg.solve(regularized_gram, moments.scatter[:-1, -1])
    )


def lasso(moments: Moments, penalty: float) -> np.ndarray:
    """Minimize half the mean squared error plus ``penalty`` times the L1 norm of the weights, by coordinate descent."""
    covariance = moments.scatter / moments.count
    variances = np.diag(covariance)[:-1]
    residual_cov = covariance[:-1, -1].copy()
    slopes = np.zeros(len(residual_cov))
    for _ in range(MAX_SWEEPS):
        prev_slopes = slopes.copy()
        for j in np.flatnonzero(variances):
            partial_cov = residual_cov[j] + variances[j] * slopes[j]
            slopes[j] = (
                partial_cov - min(max(partial_cov, -penalty), penalty)
            ) / variances[j]
            residual_cov -= covariance[j, :-1] * (slopes[j] - prev_slopes[j])
        if (
            converged := variances @ (slopes - prev_slopes) ** 2
            <= 1e-26 * covariance[-1, -1]
        ):
            break
    warn_if_not_converged(converged, "The lasso")
    return _with_intercept(moments, slopes)


def mean_squared_error(moments: Moments, coefficients: np.ndarray) -> float:
    """Compute the mean squared error of ``coefficients`` on the data summarized by ``moments``."""
    contrast = np.append(-coefficients[1:], 1.0)
    bias = contrast @ moments.mean - coefficients[0]
    return max(
        float(contrast @ moments.scatter @ contrast / moments.count + bias**2), 0.0
    )


def _with_intercept(moments: Moments, slopes: np.ndarray) -> np.ndarray:
    return np.concatenate([[moments.mean[-1] - moments.mean[:-1] @ slopes], slopes])
