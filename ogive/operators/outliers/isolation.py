"""Isolation forest (Liu, Ting and Zhou 2008): trains trees in parallel, then scores rows in one pass."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.functions.sql import literal, quoted
from ogive.operators.batches import to_matrix, map_points
from ogive.operators.encoding import build_feature_array_sql
from ogive.operators.outliers.detection import OutlierDetection, validate_contamination
from ogive.operators.quantiles import summarize
from ogive.operators.sampling import DEFAULT_SEED, uniform
from ogive.session import checkpoint, spread
from ogive.tables import ROW_ID
from ogive.validation import require

# Hash-based sample sizes are approximate, so oversample and then truncate to each tree's exact sample size.
OVERSAMPLING_FACTOR = 2

_TREE_SCHEMA = "tree int, axis array<bigint>, cut array<double>, length array<double>"


def isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    flagged_share: float = 0.1,
    trees: int = 100,
    tree_rows: int = 256,
    scale: bool = True,
    seed: int = DEFAULT_SEED,
    key: str = ROW_ID,
) -> OutlierDetection:
    """Detect outliers with an isolation forest, reporting each anomaly score minus the outlier threshold."""
    validate_contamination(flagged_share)
    features_sql, row_count = build_feature_array_sql(df, features, scale)
    tree_rows = min(tree_rows, row_count)
    require(
        tree_rows >= 2 and trees >= 1,
        "An isolation forest needs at least one tree of two rows.",
    )

    oversample_size = OVERSAMPLING_FACTOR * max(tree_rows, 64)
    pool_size = min(row_count, oversample_size * trees)
    forest = (
        df.selectExpr(f"{quoted(key)} AS id", f"{features_sql} AS point")
        .where(f"{uniform('id', str(seed))} < {literal(pool_size / row_count)}")
        .selectExpr("*", f"explode(sequence(1, {trees})) AS tree")
        .selectExpr("tree", "point", f"{uniform('id', str(seed), 'tree')} AS draw")
        .where(f"draw < {literal(oversample_size / pool_size)}")
        .groupBy("tree")
        .applyInArrow(lambda sample: _grow(sample, tree_rows, seed), _TREE_SCHEMA)
        .toArrow()
        .sort_by("tree")
    )
    axes, cuts, lengths = (
        to_matrix(forest[name]) for name in ("axis", "cut", "length")
    )
    score_col = map_points(
        partial(
            _score, axes.astype(int), cuts, lengths / _average_path_length(tree_rows)
        ),
        "double",
        features_sql,
    )
    scored_df = checkpoint(spread(df).withColumn("_score", score_col))
    (threshold,) = summarize(scored_df, ["_score"], [1 - flagged_share])[0].quantiles
    parameters = {
        "flagged_share": flagged_share,
        "trees": trees,
        "tree_rows": tree_rows,
        "seed": seed,
    }
    margin_sql = f"(_score - {literal(threshold)})"
    limits = [("outlier_score", None, 0.0)]
    return OutlierDetection(
        "isolation_forest",
        df,
        features,
        parameters,
        scored_df,
        margin_sql,
        f"{margin_sql} > 0",
        limits,
    )


def _grow(sample: pa.Table, sample_size: int, seed: int) -> pa.Table:
    """Build one isolation tree, stored in arrays as a complete binary tree.

    Rows always go left below a leaf, so every traversal takes the same number of steps.
    """
    points = to_matrix(sample.sort_by("draw")["point"][:sample_size])
    rng = np.random.default_rng([seed, sample["tree"][0].as_py()])
    max_depth = math.ceil(math.log2(sample_size))
    split_features = np.zeros(2**max_depth, int)
    split_values = np.full(2**max_depth, np.inf)
    path_lengths = np.zeros(2**max_depth)
    stack = [(1, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        candidate_features = (
            np.flatnonzero(np.ptp(node_points, axis=0))
            if depth < max_depth and len(node_points) > 1
            else []
        )
        if not len(candidate_features):
            path_lengths[(node << (max_depth - depth)) - 2**max_depth] = (
                depth + _average_path_length(len(node_points))
            )
            continue
        split_features[node] = candidate_features[rng.integers(len(candidate_features))]
        values = node_points[:, split_features[node]]
        split_values[node] = rng.uniform(values.min(), values.max())
        stack += [
            (
                2 * node + side,
                depth + 1,
                node_points[(values > split_values[node]) == side],
            )
            for side in (0, 1)
        ]
    return pa.table(
        {
            "tree": sample["tree"][:1],
            "axis": [split_features],
            "cut": [split_values],
            "length": [path_lengths],
        }
    )


def _score(
    axes: np.ndarray, cuts: np.ndarray, lengths: np.ndarray, points: np.ndarray
) -> np.ndarray:
    total_path_lengths = np.zeros(len(points))
    row_offsets = np.arange(len(points)) * points.shape[1]
    values = points.ravel()
    for split_features, split_values, path_lengths in zip(
        axes, cuts, lengths, strict=True
    ):
        nodes = np.ones(len(points), int)
        while nodes[0] < len(split_values):
            nodes = 2 * nodes + (
                values[row_offsets + split_features[nodes]] > split_values[nodes]
            )
        total_path_lengths += path_lengths[nodes - len(split_values)]
    return 2 ** (-total_path_lengths / len(axes))


def _average_path_length(row_count: int) -> float:
    """Return the average path length of an unsuccessful search in a binary search tree of ``row_count`` rows."""
    return (
        2 * (math.log(row_count - 1) + np.euler_gamma - (row_count - 1) / row_count)
        if row_count > 2
        else float(row_count == 2)
    )
