"""Per-batch contributions to a log-likelihood, its gradient and its observed information matrix.

Each function takes the parameters, the design matrix ``x`` with a leading column of ones, the labels
``y`` and the row weights ``w``. All three results are additive across batches.
"""

import math

import numpy as np

Derivatives = tuple[float, np.ndarray, np.ndarray]

# Sums over 0..y-1 use a lookup table up to this count and an integral approximation beyond it.
MAX_TABULATED_COUNT = 100_000


def logistic(
    beta: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray
) -> Derivatives:
    """Binary logistic regression."""
    eta = x @ beta
    p, q = _sigmoid(eta), _sigmoid(-eta)
    return (
        -w @ np.logaddexp(0, (1 - 2 * y) * eta),
        x.T @ (w * np.where(y > 0, q, -p)),
        _weighted_gram(x, w * p * q),
    )


def poisson(
    beta: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray
) -> Derivatives:
    """Poisson regression with a log link."""
    eta = x @ beta
    mean = np.exp(eta)
    return (
        w @ (y * eta - mean - _log_factorial(y)),
        x.T @ (w * (y - mean)),
        _weighted_gram(x, w * mean),
    )


def negative_binomial(
    parameters: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray
) -> Derivatives:
    """Negative binomial regression with variance ``mean + alpha * mean**2``. The last parameter is ``ln alpha``."""
    eta = x @ parameters[:-1]
    alpha = np.exp(parameters[-1])
    mean = np.exp(eta)
    log_ratio = np.log1p(alpha * mean)
    p = 1 / (1 + alpha * mean)
    log_rising, d_log_rising, d2_log_rising = _log_rising_factorial_sums(alpha, y)
    posterior_mean = (1 + alpha * y) * mean * p
    log_likelihood = w @ (
        log_rising + y * eta - (y + 1 / alpha) * log_ratio - _log_factorial(y)
    )
    gradient = np.append(
        x.T @ (w * (y - mean) * p),
        w @ (d_log_rising + log_ratio / alpha - posterior_mean),
    )
    cross_info = x.T @ (w * (y - mean) * alpha * mean * p**2)
    dispersion_info = w @ (
        log_ratio / alpha - d2_log_rising + posterior_mean * p - 2 * mean * p
    )
    return (
        log_likelihood,
        gradient,
        np.block(
            [
                [_weighted_gram(x, w * posterior_mean * p), cross_info[:, None]],
                [cross_info, dispersion_info],
            ]
        ),
    )


def multinomial(
    parameters: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, *, fixed: int
) -> Derivatives:
    """Softmax regression. The first ``fixed`` classes (0, or 1 for a reference class) have no coefficients."""
    eta = np.hstack(
        [np.zeros((len(x), fixed)), x @ parameters.reshape(-1, x.shape[1]).T]
    )
    log_p = eta - np.logaddexp.reduce(eta, axis=1, keepdims=True)
    p = np.exp(log_p)
    one_hot = y[:, None] == np.arange(eta.shape[1])
    free_classes = range(fixed, eta.shape[1])
    information = np.block(
        [
            [
                _weighted_gram(x, w * p[:, a] * ((a == b) - p[:, b]))
                for b in free_classes
            ]
            for a in free_classes
        ]
    )
    return w @ log_p[one_hot], (((one_hot - p).T * w) @ x)[fixed:].ravel(), information


def proportional_odds(
    parameters: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray
) -> Derivatives:
    """Ordinal regression with ``P(y <= k) = logistic(cutpoint_k - x @ beta)``.

    ``parameters`` holds the slopes, without an intercept, followed by the cutpoints.
    """
    x, level = x[:, 1:], y.astype(int)
    slopes = parameters[: x.shape[1]]
    cutpoints = parameters[x.shape[1] :]
    edges = np.concatenate([[-np.inf], cutpoints, [np.inf]])
    eta = x @ slopes
    upper = edges[level + 1] - eta
    lower = edges[level] - eta
    p = _sigmoid(upper) * _sigmoid(-lower) * -np.expm1(lower - upper)
    scores, information = 0.0, 0.0
    for sign, z, cutpoint_index in ((1, upper, level), (-1, lower, level - 1)):
        jacobian = np.hstack([-x, cutpoint_index[:, None] == np.arange(len(cutpoints))])
        density = sign * _sigmoid(z) * _sigmoid(-z) / p
        scores = scores + jacobian * density[:, None]
        information = information + _weighted_gram(
            jacobian, w * density * np.tanh(z / 2)
        )
    return w @ np.log(p), w @ scores, information + _weighted_gram(scores, w)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


def _weighted_gram(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (x.T * weights) @ x


def _log_factorial(y: np.ndarray) -> np.ndarray:
    unique_counts, inverse_indices = np.unique(y, return_inverse=True)
    return np.array([math.lgamma(count + 1) for count in unique_counts])[
        inverse_indices
    ]


def _log_rising_factorial_sums(alpha: float, y: np.ndarray) -> np.ndarray:
    """Compute the sum of ``ln(1 + alpha * j)`` over ``j < y`` and its first two derivatives in ``ln alpha``.

    Unlike differences of gamma functions, these stay accurate as alpha approaches zero.
    """

    def antiderivatives(upper_limit: np.ndarray) -> np.ndarray:
        t = alpha * upper_limit
        log1p_t = np.log1p(alpha * upper_limit)
        return (
            np.array([(1 + t) * log1p_t - t, t - log1p_t, log1p_t - t / (1 + t)])
            / alpha
        )

    clipped_y = np.minimum(y, MAX_TABULATED_COUNT).astype(int)
    t = alpha * np.maximum(np.arange(-1, clipped_y.max()), 0)
    sums = np.cumsum([np.log1p(t), t / (1 + t), t / (1 + t) ** 2], axis=1)[:, clipped_y]
    return (
        sums + antiderivatives(y - 0.5) - antiderivatives(clipped_y - 0.5)
        if (y > clipped_y).any()
        else sums
    )
