import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ogive.operators import neighbours
from ogive.operators.box_tree import PointIndex, SearchParams
from ogive.operators.neighbours import add_nearest_neighbours
from ogive.operators.outliers import distance, isolation, local
from ogive.plans.unsupervised.outliers import NEIGHBOUR_TOLERANCE
from ogive.session import checkpoint
from tests.support import brute_force
from tests.support.comparison import assert_close
from tests.support.frames import NAN, matrix_to_df, to_sorted_pandas, make_df


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 400),
    st.integers(1, 5),
    st.integers(1, 25),
    st.integers(0, 2),
)
def test_index_search_matches_brute_force(seed, count, dimensions, k, decimals):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.standard_t(2, (num_rows, dimensions)).round(decimals)
        for num_rows in (count, 50)
    )
    index = PointIndex(points, np.arange(count), np.zeros(count, int))
    result = index.nearest(queries, None, np.full(50, np.inf), SearchParams(k))
    assert (
        result.positions.reshape(50, -1)
        == brute_force.nearest(brute_force.distances(queries, points), k)
    ).all()


@pytest.mark.parametrize(
    "search, labelled", [(SearchParams(4), False), (SearchParams(3, radius=0.3), True)]
)
def test_knn_join_is_exact_when_broadcast_or_partitioned(either, search, labelled):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(400, 2)).round(1)
    queries = rng.normal(size=(300, 2)).round(1)
    queries[:100], queries[100] = queries[0], 50.0
    labels = {"label": np.arange(300) % 3} if labelled else {}
    points_df = make_df(
        either, point=list(points), label=np.arange(400) % 3
    ).withColumnRenamed("row_id", "id")
    result = to_sorted_pandas(
        add_nearest_neighbours(
            make_df(either, labels, point=list(queries)), points_df, search
        )
    ).neighbours

    distance_matrix = brute_force.distances(queries, points)
    distance_matrix[labelled & (np.arange(300)[:, None] % 3 == np.arange(400) % 3)] = (
        NAN
    )
    for actual, distances, nearest in zip(
        result,
        distance_matrix,
        brute_force.nearest(distance_matrix, search.k),
        strict=True,
    ):
        assert [entry["id"] for entry in actual] == [
            i for i in nearest if distances[i] <= search.radius
        ]


def test_empty_reference_table_returns_no_neighbours(spark):
    points_df = make_df(spark, point=[[1.0]]).withColumnRenamed("row_id", "id")
    assert (
        add_nearest_neighbours(points_df, points_df.limit(0), SearchParams(3))
        .first()
        .neighbours
        == []
    )


def test_partitioned_lof_is_exact_with_duplicate_points(cramped):
    points = np.random.default_rng(9).normal(size=(240, 2))
    points[::3] = points[0]
    detection = local.local_outlier_factor(
        *matrix_to_df(cramped, points), neighbours=5, scale=False
    )
    assert_close(
        to_sorted_pandas(detection.scored()).outlier_score,
        brute_force.local_outlier_factors(points, 5),
    )


def test_lof_caps_neighbour_count_for_small_input(spark):
    points = np.array([[0.0], [1.0], [5.0]])
    detection = local.local_outlier_factor(*matrix_to_df(spark, points), scale=False)
    assert_close(
        to_sorted_pandas(detection.scored()).outlier_score,
        brute_force.local_outlier_factors(points),
    )


def test_zero_iqr_flags_outlier_with_zero_or_unscaled_score(spark):
    df = make_df(spark, x=[1.0, 1.0, 1.0, 1.0, 9.0, NAN])
    for method, expected_score in (
        (distance.iqr_outliers, 0),
        (distance.iqr_anomalies, 8),
    ):
        result = to_sorted_pandas(method(df, ["x"]).scored())
        assert result[result.is_outlier].outlier_score.to_dict() == {4: expected_score}


def test_mahalanobis_ignores_units_and_redundant_columns(spark):
    a, b = np.random.default_rng(10).normal(size=(2, 100))
    baseline = distance.mahalanobis(make_df(spark, a=a, b=b), ["a", "b"])
    transformed = distance.mahalanobis(
        make_df(spark, a=1e6 + a, b=b / 1e6, c=a - b, d=[3] * 100), list("abcd")
    )
    assert_close(
        to_sorted_pandas(transformed.scored()).outlier_score,
        to_sorted_pandas(baseline.scored()).outlier_score,
    )


def test_isolation_forest_is_deterministic_regardless_of_partitioning(spark):
    points = np.vstack([np.random.default_rng(11).normal(size=(600, 2)), [9, 9]])
    points_df, features = matrix_to_df(spark, points)
    first, second = (
        to_sorted_pandas(isolation.isolation_forest(df, features).scored())
        for df in (points_df, points_df.repartition(13))
    )
    assert first.equals(second)
    assert first.outlier_score.idxmax() == 600


@pytest.mark.parametrize(
    "detect, message",
    [
        (lambda df: distance.iqr_outliers(df, ["x"], multiplier=0), "must be positive"),
        (lambda df: distance.z_scores(df, ["x"]).as_column("X"), "exist already"),
        (
            lambda df: isolation.isolation_forest(df, ["x"], flagged_share=0.5),
            "between 0 and 0.5",
        ),
        (lambda df: local.local_outlier_factor(df, ["x"]), "three rows"),
    ],
)
def test_rejects_invalid_arguments(spark, detect, message):
    with pytest.raises(ValueError, match=message):
        detect(make_df(spark, x=[1.0, 2.0]))


@pytest.mark.parametrize("cell_rows", [SearchParams.cell_rows, 300])
def test_approximate_lof_is_within_tolerance_regardless_of_task_size_limit(
    spark, cramped, cell_rows
):
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(1500, 8))
        + 3 * rng.normal(size=(3, 8))[rng.integers(3, size=1500)]
    )
    lof_kwargs = {"slack": NEIGHBOUR_TOLERANCE, "scale": False, "cell_rows": cell_rows}
    baseline, constrained = (
        to_sorted_pandas(
            local.local_outlier_factor(
                *matrix_to_df(session, points), **lof_kwargs
            ).scored()
        )
        for session in (spark, cramped)
    )
    assert_close(constrained.outlier_score, baseline.outlier_score, 1e-12)
    exact_scores = brute_force.local_outlier_factors(points)
    assert np.mean(abs(baseline.outlier_score / exact_scores - 1) <= 0.05) >= 0.95
    assert (
        baseline.is_outlier[exact_scores > np.quantile(exact_scores, 0.9)].mean()
        >= 0.85
    )


def test_rejects_input_exceeding_cell_capacity(cramped, monkeypatch):
    monkeypatch.setattr("ogive.operators.neighbours.MAX_CELLS", 2)
    points_df = cramped.range(100).selectExpr("id", "array(DOUBLE(id)) AS point")
    with pytest.raises(ValueError, match="allow larger cells"):
        add_nearest_neighbours(points_df, points_df, SearchParams(1))


def test_cell_search_does_not_require_second_python_worker(
    cramped, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_checkpoint(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return checkpoint(df)

    monkeypatch.setattr(neighbours, "checkpoint", capture_plan_and_checkpoint)
    monkeypatch.setattr(neighbours, "QUERY_BATCH", 7)
    points_df = cramped.range(200).selectExpr(
        "id", "array(DOUBLE(id * id)) AS point", "id AS label"
    )
    result_df = add_nearest_neighbours(
        points_df, points_df, SearchParams(1)
    ).selectExpr("id", "neighbours[0].id")
    assert dict(result_df.collect()) == {
        point_id: abs(point_id - 1) for point_id in range(200)
    }
    (search_plan,) = (plan for plan in plans if "CoGroups" in plan)
    assert "EvalPython" not in search_plan
