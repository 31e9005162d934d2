"""Cluster summaries and quality metrics for compactness and separation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import columns, quoted, text
from ogive.operators.batches import to_matrix
from ogive.operators.clustering.micro import (
    MICRO_CLUSTERS,
    Sketch,
    group_radii,
    sketch,
    squared_distances,
    with_micro_cluster,
)
from ogive.operators.describe import describe_columns
from ogive.operators.encoding import build_feature_array_sql
from ogive.operators.sampling import DEFAULT_SEED
from ogive.session import spread
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require, require_columns, require_new_columns

# Davies-Bouldin and silhouette both compare all pairs of clusters, so the number of summary rows is capped.
MAX_CLUSTERS = 1 << 14
MAX_SUMMARY_ROWS = 1 << 19
DISTANCE_BLOCK_SIZE = 1 << 18


def compute_cluster_sizes(df: DataFrame, label: str = "cluster") -> DataFrame:
    """Return the count and fraction of rows in each cluster."""
    sizes_df = df.groupBy(quoted(label)).agg(*columns("count(*) AS row_count"))
    return sizes_df.selectExpr("*", f"row_count / {df.count()} AS share")


def compute_cluster_profiles(
    df: DataFrame, features: Sequence[str], label: str = "cluster"
) -> DataFrame:
    """Return the count, mean, exact median, standard deviation, min and max of each raw feature per cluster."""
    return describe_columns(df, features, [label]).selectExpr(
        quoted(label),
        "variable AS feature",
        "row_count",
        "mean",
        "median",
        "std",
        "min",
        "max",
    )


def compute_quality_scores(
    df: DataFrame, features: Sequence[str], label: str, scale: bool = True
) -> DataFrame:
    """Return one row with the Davies-Bouldin and Calinski-Harabasz scores of the labelled rows.

    Both are null unless there are at least two clusters and more rows than clusters.
    """
    labelled_df, row_count, cluster_count = _prepare_labelled_points(
        df, features, label, scale
    )
    scores = None, None
    if 2 <= cluster_count < row_count:
        clusters = sketch(labelled_df, "_point", len(features), ["_label"], "_label")
        centres = clusters.centres
        sizes = clusters.sizes
        within_ss = clusters.sizes @ clusters.variances
        between_ss = sizes @ ((centres - sizes @ centres / row_count) ** 2).sum(axis=1)
        variance_ratio = (
            between_ss * (row_count - cluster_count) / (within_ss * (cluster_count - 1))
            if within_ss
            else 1.0
        )
        scores = (
            _davies_bouldin(
                centres, group_radii(labelled_df, "_point", "_label", clusters, "avg")
            ),
            variance_ratio,
        )
    schema = "row_count bigint, cluster_count bigint, davies_bouldin double, calinski_harabasz double"
    return create_small_df(
        df.sparkSession, [(row_count, cluster_count, *scores)], schema
    )


def compute_silhouettes(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    scale: bool = True,
    seed: int = DEFAULT_SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Return the labelled rows with their Euclidean ``silhouette``, or no rows unless 2 <= clusters < rows.

    A row's mean distance to a cluster is estimated from the exact sizes and moments of the cluster's
    micro-clusters rather than from all its rows. This is accurate to about 0.01 and linear in the row count.
    """
    require_new_columns(df, ["silhouette"])
    labelled_df, row_count, cluster_count = _prepare_labelled_points(
        df, features, label, scale
    )
    if not 2 <= cluster_count < row_count:
        return df.limit(0).selectExpr("*", "0D AS silhouette")
    micro_df = with_micro_cluster(spread(labelled_df), "_point", seed)
    if min(row_count, cluster_count * MICRO_CLUSTERS) > MAX_SUMMARY_ROWS:
        summary_count = micro_df.select("_label", "_micro").distinct().count()
        require(
            summary_count <= MAX_SUMMARY_ROWS,
            f"The {cluster_count} clusters of {label} overlap too much to rate accurately.",
        )
    scorer = _SilhouetteScorer(
        sketch(micro_df, "_point", len(features), ["_label", "_micro"], key)
    )

    @F.arrow_udf("double")
    def silhouette(points: pa.Array, labels: pa.Array, micro_ids: pa.Array) -> pa.Array:
        return pa.array(scorer(to_matrix(points), labels, micro_ids.to_numpy()))

    return micro_df.select(
        *map(quoted, df.columns),
        silhouette("_point", "_label", "_micro").alias("silhouette"),
    )


class _SilhouetteScorer:
    def __init__(self, summary: Sketch):
        order = sorted(range(len(summary.keys)), key=summary.keys.__getitem__)
        labels, micro_ids = zip(*(summary.keys[i] for i in order), strict=True)
        self.names = sorted(set(labels))
        self.clusters = pc.index_in(pa.array(labels), pa.array(self.names)).to_numpy()
        self.micros = np.array(micro_ids)
        self.starts = np.searchsorted(self.clusters, np.arange(len(self.names)))
        self.sizes = summary.sizes[order]
        self.centres = summary.centres[order]
        self.variances = summary.variances[order]

    def __call__(
        self, points: np.ndarray, labels: pa.Array, micro_ids: np.ndarray
    ) -> np.ndarray:
        clusters = pc.index_in(labels, pa.array(self.names, labels.type)).to_numpy()
        block_rows = max(DISTANCE_BLOCK_SIZE // len(self.sizes), 1)
        blocks = (
            slice(start, start + block_rows)
            for start in range(0, len(points), block_rows)
        )
        return np.concatenate(
            [
                self._block(points[block], clusters[block], micro_ids[block])
                for block in blocks
            ]
        )

    def _block(
        self, points: np.ndarray, clusters: np.ndarray, micro_ids: np.ndarray
    ) -> np.ndarray:
        sq_dists = squared_distances(points, self.centres)
        mean_square = sq_dists + self.variances + 1e-100
        # RMS distance overestimates mean distance; this is the second-order correction for a spherical micro-cluster.
        correction = (
            self.variances
            * (sq_dists + self.variances / 2)
            / (2 * points.shape[1] * mean_square**2)
        )
        sizes_excl_self = self.sizes - (
            (clusters[:, None] == self.clusters) & (micro_ids[:, None] == self.micros)
        )
        dist_sums = np.sqrt(
            sizes_excl_self * self.sizes * (sq_dists + self.variances)
        ) * (1 - correction * (sizes_excl_self > 1))
        rows = np.arange(len(points))
        member_counts = np.add.reduceat(sizes_excl_self, self.starts, axis=1)
        mean_dists = np.add.reduceat(dist_sums, self.starts, axis=1) / np.maximum(
            member_counts, 1
        )
        intra_dist = mean_dists[rows, clusters]
        mean_dists[rows, clusters] = np.inf
        inter_dist = mean_dists.min(axis=1)
        return (
            (inter_dist - intra_dist)
            / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300)
            * (member_counts[rows, clusters] > 0)
        )


def _prepare_labelled_points(
    df: DataFrame, features: Sequence[str], label: str, scale: bool
) -> tuple[DataFrame, int, int]:
    require_columns(df, [label])
    point, _ = build_feature_array_sql(df, features, scale)
    labelled_df = df.selectExpr(
        "*", f"{text(df, label)} AS _label", f"{point} AS _point"
    ).where("_label IS NOT NULL")
    row_count, cluster_count = labelled_df.selectExpr(
        "count(*)", "count(DISTINCT _label)"
    ).first()
    require(
        cluster_count <= MAX_CLUSTERS or cluster_count == row_count,
        f"{label} has {cluster_count} levels, too many to rate as clusters.",
    )
    return labelled_df, row_count, cluster_count


def _davies_bouldin(centres: np.ndarray, radii: np.ndarray) -> float:
    max_ratios = []
    for centre, radius in zip(centres, radii, strict=True):
        distances = np.linalg.norm(centres - centre, axis=1)
        max_ratios.append(
            np.max(
                (radius + radii[distances > 0]) / distances[distances > 0], initial=0.0
            )
        )
    return float(np.mean(max_ratios))
