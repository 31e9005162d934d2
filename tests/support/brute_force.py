"""Brute-force, in-memory reference implementations that are independent of the library under test."""

import hashlib
import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd

Z_95 = NormalDist().inv_cdf(0.975)


def shuffle_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[
        np.argsort(
            [hashlib.md5(f"42:{key}".encode()).hexdigest() for key in rows.row_id]
        )
    ]


def split(
    rows: pd.DataFrame, rounding: Callable = round, by: str | None = None
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return an 80/20 train/test split, optionally stratified on the ``by`` column."""
    strata = [group for _, group in rows.groupby(by)] if by else [rows]
    is_test = rows.row_id.isin(
        pd.concat(
            shuffle_rows(group)[: rounding(len(group) / 5)] for group in strata
        ).row_id
    )
    return rows[~is_test], rows[is_test]


def folds(
    rows: pd.DataFrame, by: str | None = None
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the shuffled train and validation rows for each of five cross-validation folds."""
    rows = shuffle_rows(rows)
    fold_ids = (
        rows.groupby(by).cumcount().to_numpy() if by else np.arange(len(rows))
    ) % 5
    return [(rows[fold_ids != i], rows[fold_ids == i]) for i in range(5)]


def build_treatment_design(
    rows: pd.DataFrame, train: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    """Build a design matrix with an intercept, raw numeric features and dummies for all but the first training level."""
    terms = {"const": pd.Series(1.0, rows.index)}
    for name in features:
        if train[name].dtype == object:
            terms |= {
                f"{name}_{level}": rows[name] == level
                for level in sorted(set(train[name].dropna()))[1:]
            }
        else:
            terms[name] = rows[name]
    return pd.DataFrame(terms).astype(float)


def filled(
    rows: pd.DataFrame, train: pd.DataFrame, features: Sequence[str]
) -> pd.DataFrame:
    train_columns = train[list(features)].items()
    fill_values = {
        name: col.mode()[0] if col.dtype == object else col.median()
        for name, col in train_columns
    }
    return rows.fillna(fill_values)


def build_preprocessed_design(
    rows: pd.DataFrame, train: pd.DataFrame, features: Sequence[str], scale: bool = True
) -> pd.DataFrame:
    """Build an imputed design matrix with an intercept, optionally standardized numerics and one-hot training levels."""
    rows, train = filled(rows, train, features), filled(train, train, features)
    terms = {"intercept": pd.Series(1.0, rows.index)}
    for name in features:
        if train[name].dtype == object:
            terms |= {
                f"{name}_{level}": rows[name] == level
                for level in sorted(set(train[name]))
            }
        else:
            terms[name] = (
                (rows[name] - train[name].mean()) / (train[name].std(ddof=0) or 1)
                if scale
                else rows[name]
            )
    return pd.DataFrame(terms).astype(float)


def points(
    rows: pd.DataFrame, features: Sequence[str], train: pd.DataFrame | None = None
) -> np.ndarray:
    return build_preprocessed_design(
        rows, rows if train is None else train, features
    ).to_numpy()[:, 1:]


def least_squares(x, y) -> np.ndarray:
    return np.linalg.lstsq(np.asarray(x), np.asarray(y))[0]


def ridge(x, y, penalty: float = 1.0) -> np.ndarray:
    penalty_matrix = math.sqrt(penalty) * np.eye(x.shape[1])[1:]
    return least_squares(
        np.vstack([x, penalty_matrix]), np.append(y, np.zeros(len(penalty_matrix)))
    )


def lasso(x, y, penalty: float = 1.0) -> np.ndarray:
    """Fit a lasso regression by proximal gradient descent on standardized features."""
    x, y = np.asarray(x)[:, 1:], np.asarray(y)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    std = x.std(axis=0)
    gram = z.T @ z / len(z)
    target_cov = z.T @ y / len(z)
    weights = np.zeros(x.shape[1])
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(50_000):
        updated = weights + step_size * (target_cov - gram @ weights)
        weights = np.sign(updated) * np.maximum(
            abs(updated) - step_size * penalty / std, 0
        )
    return np.append(y.mean() - x.mean(axis=0) @ (weights / std), weights / std)


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))


def logistic(x, y, penalty: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression and return the coefficients and their covariance."""
    x, y, beta = np.asarray(x), np.asarray(y), np.zeros(x.shape[1])
    penalty_matrix = penalty * np.diag(np.arange(len(beta)) > 0)
    for _ in range(30):
        p = sigmoid(x @ beta)
        covariance = np.linalg.inv((x.T * p * (1 - p)) @ x + penalty_matrix)
        beta = beta + covariance @ (x.T @ (y - p) - penalty_matrix @ beta)
    return beta, covariance


def maximize(
    log_likelihood: Callable, start: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimum and the inverse information matrix, using Newton's method with finite differences.

    ``scales`` holds the magnitude of each column.
    """
    theta, steps = np.asarray(start, float), np.diag(3e-4 / np.asarray(scales))

    def scaled_gradient(point: np.ndarray, fraction: float = 1.0) -> np.ndarray:
        return (
            np.array(
                [
                    log_likelihood(point + step) - log_likelihood(point - step)
                    for step in fraction * steps
                ]
            )
            / 2
            / fraction
        )

    for _ in range(40):
        information = (
            np.array(
                [
                    scaled_gradient(theta - step) - scaled_gradient(theta + step)
                    for step in steps
                ]
            )
            / 2
        )
        inverse = np.linalg.pinv(information, rcond=1e-7, hermitian=True)
        newton_step = steps @ inverse @ scaled_gradient(theta, 0.05)
        while not log_likelihood(theta + newton_step) >= log_likelihood(theta) - 1e-9:
            newton_step = newton_step / 2
        theta = theta + newton_step
        if abs(newton_step * scales).max() < 1e-7:
            break
    return theta, steps @ inverse @ steps


def column_rms(x) -> np.ndarray:
    return np.sqrt((np.asarray(x) ** 2).mean(axis=0))


def fit_penalized_softmax(x, labels) -> np.ndarray:
    """Return one row of weights per class, in sorted class order, with an L2 penalty of half the squared weights."""
    x, is_class = np.asarray(x), pd.get_dummies(labels).to_numpy()
    shape = is_class.shape[1], x.shape[1]

    def penalized_log_likelihood(parameters: np.ndarray) -> float:
        weights = parameters.reshape(shape)
        return (
            np.log(softmax(x @ weights.T)[is_class]).sum()
            - (weights[:, 1:] ** 2).sum() / 2
        )

    return maximize(
        penalized_log_likelihood,
        np.zeros(shape).ravel(),
        np.tile(column_rms(x), shape[0]),
    )[0].reshape(shape)


def count_log_likelihood(x, y, beta: np.ndarray, alpha: float = 0.0) -> float:
    """Return the Poisson log-likelihood, or the negative binomial log-likelihood if ``alpha`` is positive."""
    mean, y = np.exp(np.asarray(x) @ beta), np.asarray(y).astype(int)
    log_factorials = np.array([math.lgamma(count + 1) for count in range(y.max() + 1)])[
        y
    ]
    if not alpha:
        return np.sum(y * np.log(mean) - mean - log_factorials)
    size = 1 / alpha
    log_gamma_ratios = np.array(
        [math.lgamma(count + size) - math.lgamma(size) for count in range(y.max() + 1)]
    )[y]
    return np.sum(
        log_gamma_ratios
        - log_factorials
        + size * np.log(size / (size + mean))
        + y * np.log(mean / (size + mean))
    )


def poisson(x, y) -> tuple[np.ndarray, np.ndarray]:
    x, y = np.asarray(x), np.asarray(y)
    return maximize(
        lambda beta: count_log_likelihood(x, y, beta),
        np.zeros(x.shape[1]),
        column_rms(x),
    )


def negative_binomial(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Fit a negative binomial regression and return the estimates (coefficients, then alpha) and their covariance."""
    x, y, start = np.asarray(x), np.asarray(y), np.append(poisson(x, y)[0], 0.3)
    return maximize(
        lambda p: count_log_likelihood(x, y, p[:-1], p[-1]),
        start,
        np.append(column_rms(x), 1),
    )


def ordinal_probabilities(x, parameters: np.ndarray) -> np.ndarray:
    """Compute class probabilities from the slopes, the first threshold and the log increments between thresholds."""
    slopes, first_threshold, log_increments = np.split(
        parameters, [x.shape[1], x.shape[1] + 1]
    )
    cumulative_probs = sigmoid(
        np.cumsum([*first_threshold, *np.exp(log_increments)])
        - (np.asarray(x) @ slopes)[:, None]
    )
    return np.diff(cumulative_probs, prepend=0, append=1)


def fit_proportional_odds(x, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x, rows, num_thresholds = np.asarray(x), np.arange(len(levels)), levels.max()
    start = np.zeros(x.shape[1] + num_thresholds)
    scales = np.append(column_rms(x), np.ones(num_thresholds))
    start[x.shape[1]] = -1
    return maximize(
        lambda p: np.log(ordinal_probabilities(x, p)[rows, levels]).sum(), start, scales
    )


def t_two_sided_p_value(t: float, degrees: int) -> float:
    """Return the two-sided p-value by integrating the Student's t density over the angle ``atan(t / sqrt(degrees))``."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_tail(angle: float) -> float:
        half_width = (math.pi / 2 - angle) / 2
        return (
            half_width
            * weights
            @ np.cos(angle + half_width * (nodes + 1)) ** (degrees - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(degrees))) / integrate_tail(0)


def t_critical_95(degrees: int) -> float:
    """Find the 0.975 quantile of Student's t distribution by bisection."""
    quantile = 0.0
    for step in 8 / 2 ** np.arange(45):
        quantile += step * (t_two_sided_p_value(quantile + step, degrees) > 0.05)
    return quantile


def z_tests(
    terms: Sequence[str], estimates: np.ndarray, covariance: np.ndarray
) -> pd.DataFrame:
    tests = pd.DataFrame(
        {"estimate": estimates, "std_error": np.sqrt(np.diag(covariance))}, list(terms)
    )
    tests["z_value"] = tests.estimate / tests.std_error
    tests["p_value"] = [math.erfc(abs(z) / math.sqrt(2)) for z in tests.z_value]
    return tests


def regression_metrics(actual, predicted) -> dict[str, float]:
    residuals = np.asarray(actual) - np.asarray(predicted)
    return {
        "rmse": math.sqrt(np.mean(residuals**2)),
        "mae": np.mean(abs(residuals)),
        "r2": 1 - np.mean(residuals**2) / np.var(actual),
    }


def binary_metrics(actual, probability, predicted) -> dict[str, float]:
    actual = np.asarray(actual) == 1
    probability = np.asarray(probability)
    predicted = np.asarray(predicted)
    true_positives = np.sum(actual & predicted)
    return {
        "accuracy": np.mean(actual == predicted),
        "precision": true_positives / max(predicted.sum(), 1),
        "recall": true_positives / max(actual.sum(), 1),
        "f1": 2 * true_positives / max(actual.sum() + predicted.sum(), 1),
        "roc_auc": (
            np.sign(probability[actual, None] - probability[~actual]).mean() + 1
        )
        / 2,
    }


def kendall_tau(x: np.ndarray, y: np.ndarray) -> float:
    totals = np.zeros(3)
    for i in range(len(x)):
        x_signs = np.sign(x[:i] - x[i])
        y_signs = np.sign(y[:i] - y[i])
        totals += (
            np.sum(x_signs * y_signs),
            np.count_nonzero(x_signs),
            np.count_nonzero(y_signs),
        )
    return totals[0] / math.sqrt(totals[1] * totals[2])


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((a[:, None] - b) ** 2 for a, b in zip(left.T, right.T, strict=True))
    )


def nearest(distance_matrix: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest distances in each row, breaking ties by lowest index."""
    return np.argsort(distance_matrix, axis=1, kind="stable")[:, :count]


def local_outlier_factors(samples: np.ndarray, count: int = 20) -> np.ndarray:
    distance_matrix = distances(samples, samples)
    np.fill_diagonal(distance_matrix, np.inf)
    neighbours = nearest(distance_matrix, min(count, len(samples) - 1))
    knn_distances = np.take_along_axis(distance_matrix, neighbours, axis=1)
    density = 1 / (
        np.maximum(knn_distances, knn_distances[:, -1][neighbours]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def dbscan(
    samples: np.ndarray, radius: float, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster labels (-1 for noise) and a mask of the core points."""
    is_neighbour = distances(samples, samples) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_rows
    labels = np.full(len(samples), -1)
    for seed in np.flatnonzero(is_core):
        frontier = (np.arange(len(samples)) == seed) & (labels < 0)
        cluster_id = labels.max() + 1
        while frontier.any():
            labels[frontier] = cluster_id
            frontier = is_neighbour[frontier & is_core].any(axis=0) & (labels < 0)
    return labels, is_core


def agglomerative_clustering(
    samples: np.ndarray, clusters: int, linkage: str
) -> np.ndarray:
    """Merge the two closest clusters until ``clusters`` remain, and label them in order of first appearance."""
    costs = distances(samples, samples) ** (2 if linkage == "ward" else 1)
    np.fill_diagonal(costs, np.inf)
    labels = np.arange(len(samples))
    sizes = np.ones(len(samples))
    for _ in range(len(samples) - clusters):
        a, b = divmod(costs.argmin(), len(samples))
        merged_costs = {
            "single": np.minimum(costs[a], costs[b]),
            "complete": np.maximum(costs[a], costs[b]),
            "average": (sizes[a] * costs[a] + sizes[b] * costs[b])
            / (sizes[a] + sizes[b]),
            "ward": (
                (sizes[a] + sizes) * costs[a]
                + (sizes[b] + sizes) * costs[b]
                - sizes * costs[a, b]
            )
            / (sizes[a] + sizes[b] + sizes),
        }
        costs[a] = costs[:, a] = merged_costs[linkage]
        costs[b] = costs[:, b] = costs[a, a] = np.inf
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return np.unique(labels, return_inverse=True)[1]


def within_cluster_sum_of_squares(samples: np.ndarray, labels) -> float:
    return float(
        (
            (
                samples
                - pd.DataFrame(samples)
                .groupby(np.asarray(labels))
                .transform("mean")
                .to_numpy()
            )
            ** 2
        ).sum()
    )


def best_kmeans_inertia(samples: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(10):
        centroids = rng.choice(samples, 1)
        while len(centroids) < k:
            weights = distances(samples, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(samples, p=weights / weights.sum())]
            )
        labels, previous_labels = distances(samples, centroids).argmin(axis=1), None
        while not np.array_equal(labels, previous_labels):
            centroids = np.array(
                [samples[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            labels, previous_labels = (
                distances(samples, centroids).argmin(axis=1),
                labels,
            )
        inertias.append(within_cluster_sum_of_squares(samples, labels))
    return min(inertias)


def silhouette_scores(samples: np.ndarray, labels) -> np.ndarray:
    is_member = pd.get_dummies(np.asarray(labels)).to_numpy()
    other_counts = is_member.sum(axis=0) - is_member
    mean_distances = (
        distances(samples, samples) @ is_member / np.maximum(other_counts, 1)
    )
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return (
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300)
        * (other_counts[is_member] > 0)
    )


def greedy_tree_impurity(x: np.ndarray, y: np.ndarray, depth: int) -> float:
    """Return the total leaf Gini impurity, weighted by row count, of a greedy tree with exhaustive split search."""
    best_impurity, left_mask = 2 * y.sum() * (1 - y.mean()), None
    for values in x.T if depth else ():
        order = np.argsort(values)
        left_counts = np.arange(1, len(y))
        left_sums = np.cumsum(y[order])[:-1]
        impurity = 2 * left_sums * (1 - left_sums / left_counts) + 2 * (
            y.sum() - left_sums
        ) * (1 - (y.sum() - left_sums) / left_counts[::-1])
        impurity[np.diff(values[order]) == 0] = np.inf
        if impurity.min(initial=np.inf) < best_impurity:
            best_impurity, left_mask = (
                impurity.min(),
                values <= values[order[impurity.argmin()]],
            )
    if left_mask is None:
        return best_impurity
    return sum(
        greedy_tree_impurity(x[mask], y[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
