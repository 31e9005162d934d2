"""K-means with restarts, using only a few passes over the table.

One pass compresses the rows into weighted micro-clusters, on which restarts are cheap. The best solution for each
requested k is then refined with Lloyd iterations over all rows, with all values of k sharing each pass.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import MAX_INLINE_TERMS, array, constant, distance, quoted
from ogive.operators.batches import to_matrix, map_points, reduce_batches
from ogive.operators.clustering.micro import sketch, squared_distances
from ogive.operators.encoding import build_feature_array_sql
from ogive.operators.sampling import DEFAULT_SEED
from ogive.session import cached
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require, require_new_columns, warn_if_not_converged

MICRO_CLUSTERS_PER_CLUSTER = 32
NUM_RESTARTS = 20
MAX_STEPS = 100

# Refinement stops once an iteration would reduce the inertia by less than this fraction.
LABEL_TOLERANCE = 1e-5
ELBOW_TOLERANCE = 1e-3


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    scale: bool = True,
    seed: int = DEFAULT_SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Add each row's ``cluster`` and its ``distance`` to that cluster's mean."""
    require_new_columns(df, ["cluster", "distance"])
    point, row_count = build_feature_array_sql(df, features, scale)
    require(1 <= k <= row_count, f"Cannot make {k} clusters of {row_count} rows.")
    ((centres, _),) = _fit_centres(df, point, [k], LABEL_TOLERANCE, seed)
    require(
        len(centres) == k,
        f"Cannot make {k} clusters of {len(centres)} distinct points.",
    )
    assigned_df = df.selectExpr("*", f"{point} AS _point").withColumn(
        "_nearest", _nearest_centre(centres)
    )
    clusters = sketch(assigned_df, "_point", len(features), ["_nearest"], key)
    centre_ids_sql = constant([nearest for (nearest,) in clusters.keys], "array<int>")
    mean_sql = f"{constant(clusters.centres, 'array<array<double>>')}[cluster]"
    labelled_df = assigned_df.selectExpr(
        "*", f"INT(array_position({centre_ids_sql}, _nearest)) - 1 AS cluster"
    )
    return labelled_df.selectExpr("*", f"{mean_sql} AS _mean").selectExpr(
        *map(quoted, df.columns),
        "cluster",
        f"{distance('_point', '_mean', len(features))} AS distance",
    )


def compute_elbow_curve(
    df: DataFrame,
    features: Sequence[str],
    max_k: int = 10,
    scale: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the inertia over all rows for each k from 1 to ``max_k``, capped at the row count."""
    require(max_k >= 1, "Ask for at least one cluster.")
    point, row_count = build_feature_array_sql(df, features, scale)
    k_values = range(1, min(max_k, row_count) + 1)
    # A solution for a smaller k is also valid for a larger k, so the curve can be made non-increasing.
    inertias = np.minimum.accumulate(
        [fit[1] for fit in _fit_centres(df, point, k_values, ELBOW_TOLERANCE, seed)]
    )
    rows = [
        (k, row_count, inertia) for k, inertia in zip(k_values, inertias, strict=True)
    ]
    return create_small_df(
        df.sparkSession, rows, "k int, row_count bigint, inertia double"
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to ``_point``, using SQL for few centres and a matrix product for many."""
    if centres.size > MAX_INLINE_TERMS:
        return map_points(
            lambda points: squared_distances(points, centres).argmin(axis=1),
            "long",
            "_point",
        )
    distances = (
        distance("_point", constant(centre), len(centre)) for centre in centres
    )
    return F.expr(
        f"array_min({array(f'struct({dist} AS gap, {i} AS place)' for i, dist in enumerate(distances))}).place"
    )


def _fit_centres(
    df: DataFrame, point: str, k_values: Sequence[int], tolerance: float, seed: int
) -> list[tuple[np.ndarray, float]]:
    """Return the centres and inertia (sum of squared distances to the nearest centre) for each k."""
    compress = partial(
        _build_micro_clusters, MICRO_CLUSTERS_PER_CLUSTER * max(*k_values, 4), seed
    )
    with cached(df.selectExpr(f"{point} AS point")) as points:
        (micro_clusters,) = reduce_batches(
            points,
            lambda batch: [compress(to_matrix(batch[0]), np.ones(batch.num_rows))],
            lambda left, right: compress(
                *map(np.concatenate, zip(left, right, strict=True))
            ),
        )
        active_centres = {
            k: _fit_with_restarts(*micro_clusters, k, np.random.default_rng([seed, k]))
            for k in k_values
        }
        fits = {}
        for _ in range(MAX_STEPS):
            totals = reduce_batches(
                points, partial(_assign_batch, list(active_centres.values()))
            )
            for (k, centres), (sizes, sums, inertia) in zip(
                list(active_centres.items()), totals, strict=True
            ):
                if sizes.all() or k not in fits:
                    fits[k] = centres, float(inertia)
                active_centres[k], improvement = _update_centres(centres, sizes, sums)
                if improvement <= tolerance * inertia or not sizes.all():
                    del active_centres[k]
            if not active_centres:
                break
    warn_if_not_converged(not active_centres, "K-means")
    return [fits[k] for k in k_values]


def _build_micro_clusters(
    count: int, seed: int, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sizes of at most ``count`` micro-clusters. Results can be concatenated and compressed again.

    Seeds are sampled in proportion to squared distance (Ackermann et al. 2012), so outliers get their own micro-clusters.
    """
    rng, seeds, sampling_weights = np.random.default_rng(seed), [], weights
    coords = np.ascontiguousarray(points.T)
    assignments = np.zeros(len(points), int)
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < count and sampling_weights.any():
        new_seed = rng.choice(points, p=sampling_weights / sampling_weights.sum())
        sq_dists = ((coords - new_seed[:, None]) ** 2).sum(axis=0)
        assignments[sq_dists < min_sq_dists] = len(seeds)
        seeds.append(new_seed)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        sampling_weights = weights * min_sq_dists
    # Average the offsets from the seeds so that the mean of identical points has no rounding error.
    seeds, sizes = np.array(seeds), np.bincount(assignments, weights)
    offset_sums = np.column_stack(
        [
            np.bincount(assignments, weights * offsets)
            for offsets in coords - seeds[assignments].T
        ]
    )
    return seeds + offset_sums / sizes[:, None], sizes


def _fit_with_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    runs = []
    if k >= len(points):
        return points
    for _ in range(NUM_RESTARTS):
        centres, sampling_weights = points[:0], weights
        while len(centres) < k:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(points, centres).min(axis=1)
        for _ in range(MAX_STEPS):
            sizes, sums, inertia = _assign_points(points, weights, centres)
            centres, improvement = _update_centres(centres, sizes, sums)
            if improvement <= LABEL_TOLERANCE * inertia:
                break
        runs.append((inertia, centres))
    return min(runs, key=lambda run: run[0])[1]


def _assign_batch(solutions: list[np.ndarray], batch: pa.RecordBatch) -> list[tuple]:
    points = to_matrix(batch[0])
    return [
        _assign_points(points, np.ones(len(points)), centres) for centres in solutions
    ]


def _assign_points(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    sq_dists = squared_distances(points, centres)
    membership = (sq_dists.argmin(axis=1) == np.arange(len(centres))[:, None]) * weights
    return membership.sum(axis=1), membership @ points, weights @ sq_dists.min(axis=1)


def _update_centres(
    centres: np.ndarray, sizes: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, float]:
    means = np.divide(
        sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    return means, sizes @ ((means - centres) ** 2).sum(axis=1)
