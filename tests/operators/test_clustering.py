import numpy as np
import pytest

from ogive.operators.clustering import density, kmeans, quality
from ogive.operators.pca import PrincipalComponents
from ogive.validation import ConvergenceWarning
from tests.support import brute_force
from tests.support.comparison import assert_close
from tests.support.frames import matrix_to_df, to_sorted_pandas, make_df


@pytest.fixture
def ring_and_blob():
    """Return points forming a ring around a blob, with uniform noise and one point duplicated in a third of the rows."""
    rng = np.random.default_rng(12)
    angles = rng.uniform(0, 2 * np.pi, 120)
    ring = 3 * np.c_[np.cos(angles), np.sin(angles)] + rng.normal(0, 0.1, (120, 2))
    parts = (
        ring,
        rng.normal(0, 0.4, (50, 2)),
        rng.uniform(-6, 6, (30, 2)),
        np.full((100, 2), 5.0),
    )
    return rng.permutation(np.vstack(parts))


def test_dbscan_is_exact_when_partitioned(cramped, ring_and_blob):
    result = to_sorted_pandas(
        density.dbscan(
            *matrix_to_df(cramped, ring_and_blob), radius=0.45, min_rows=4, scale=False
        )
    )
    labels, is_core = brute_force.dbscan(ring_and_blob, 0.45, 4)
    assert (result.cluster.tolist(), result.is_core.tolist()) == (
        labels.tolist(),
        is_core.tolist(),
    )


def test_dbscan_without_core_points_labels_all_rows_as_noise(spark):
    result = to_sorted_pandas(
        density.dbscan(make_df(spark, x=[0.0, 10.0, 20.0]), ["x"])
    )
    assert result.cluster.tolist() == [density.NOISE_LABEL] * 3


def test_single_linkage_is_exact_when_partitioned(cramped, ring_and_blob):
    result = to_sorted_pandas(
        density.single_linkage(
            *matrix_to_df(cramped, ring_and_blob), clusters=6, scale=False
        )
    )
    assert (
        result.cluster.tolist()
        == brute_force.agglomerative_clustering(ring_and_blob, 6, "single").tolist()
    )


def test_kmeans_finds_small_distant_cluster_across_arrow_batches(spark):
    session = spark.newSession()
    sizes = [3000, 2000, 3]
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    points = np.repeat(
        [[0, 0], [12, 0], [0, 300]], sizes, axis=0
    ) + np.random.default_rng(2).normal(size=(5003, 2))
    assert (
        np.bincount(
            to_sorted_pandas(kmeans.kmeans(*matrix_to_df(session, points), 3)).cluster
        ).tolist()
        == sizes
    )


def test_kmeans_is_deterministic(spark, ring_and_blob):
    first, second = (
        to_sorted_pandas(kmeans.kmeans(*matrix_to_df(spark, ring_and_blob), 5))
        for _ in range(2)
    )
    assert first.cluster.equals(second.cluster)


def test_elbow_curve_caps_k_at_row_count(spark):
    assert_close(
        to_sorted_pandas(
            kmeans.compute_elbow_curve(
                make_df(spark, x=[0.0, 0.0, 3.0]), ["x"], scale=False
            ),
            "k",
        ).inertia,
        [6, 0, 0],
    )


def test_silhouettes_are_exact_for_small_input(spark):
    points = np.array([[0.0], [0.0], [1.0], [4.0], [6.0], [20.0]])
    labels = list("aaabbc")
    result = to_sorted_pandas(
        quality.compute_silhouettes(
            make_df(spark, x=points[:, 0], g=labels), ["x"], "g"
        )
    )
    assert_close(result.silhouette, brute_force.silhouette_scores(points, labels), 1e-6)


def test_quality_scores_are_undefined_for_single_cluster(spark):
    df = make_df(spark, x=[0.0, 1.0, 2.0], g=["a", "a", None])
    assert tuple(quality.compute_quality_scores(df, ["x"], "g").first()) == (
        2,
        1,
        None,
        None,
    )
    assert quality.compute_silhouettes(df, ["x"], "g").isEmpty()


def test_quality_scores_handle_zero_variance_clusters(spark):
    df = make_df(spark, x=[0.1] * 3 + [0.7] * 3, g=list("aaabbb"))
    assert tuple(quality.compute_quality_scores(df, ["x"], "g").first()) == (6, 2, 0, 1)


@pytest.mark.parametrize(
    "analyse, message",
    [
        (lambda df: kmeans.kmeans(df, ["x"], 3), "3 clusters of 2 rows"),
        (lambda df: density.single_linkage(df, ["x"], 3), "3 clusters of 2 rows"),
        (lambda df: density.dbscan(df, ["x"], radius=0), "must be positive"),
        (
            lambda df: PrincipalComponents.fit(df, ["x"], 2),
            "2 components of 1 features",
        ),
    ],
)
def test_rejects_invalid_arguments(spark, analyse, message):
    with pytest.raises(ValueError, match=message):
        analyse(make_df(spark, x=[1.0, 2.0]))


@pytest.fixture(scope="module")
def touching_groups():
    centres = np.repeat([[0, 0], [4, 0], [2, 3.5]], [600, 500, 400], axis=0)
    noise_scale = np.random.default_rng(5).random((len(centres), 1)) ** 0.5
    return centres + noise_scale * np.random.default_rng(4).uniform(
        -2, 2, centres.shape
    )


def test_silhouettes_raise_instead_of_losing_accuracy_at_summary_limit(
    spark, touching_groups, monkeypatch
):
    monkeypatch.setattr(quality, "MAX_SUMMARY_ROWS", 600)
    df, features = matrix_to_df(spark, touching_groups)
    with pytest.raises(ValueError, match="overlap too much"):
        quality.compute_silhouettes(
            df.selectExpr("*", "row_id % 9 AS label"), features, "label"
        )


def test_kmeans_warns_when_iteration_limit_is_reached(
    spark, touching_groups, monkeypatch
):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.warns(ConvergenceWarning, match="K-means"):
        kmeans.kmeans(*matrix_to_df(spark, touching_groups), 5)
