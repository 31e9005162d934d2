import numpy as np
import pandas as pd
import pytest

from ogive.plans.studies import MAIN_MEASUREMENT_COLUMNS, MEASUREMENT_COLUMNS
from ogive.plans.unsupervised import outliers
from tests.support import brute_force
from tests.support.comparison import assert_close
from tests.support.results import parametrize_jobs


@pytest.fixture
def cloud(table):
    return brute_force.points(table("measurements"), MEASUREMENT_COLUMNS)


@pytest.fixture
def narrow_cloud(table):
    return brute_force.points(table("measurements"), MAIN_MEASUREMENT_COLUMNS)


def compute_principal_components(x):
    """Return the explained variance ratio and sign-normalized loadings of each principal component."""
    _, singular_values, components = np.linalg.svd(x, full_matrices=False)
    return singular_values**2 / (singular_values**2).sum(), np.array(
        [
            component * np.sign(component[abs(component).argmax()])
            for component in components
        ]
    )


@parametrize_jobs(outliers.iqr_outlier_flagging)
def test_iqr_flagging_adds_flag_column_and_stores_flagged_rows(result, table):
    flags, (working, (entry,)) = result.by("row_id").is_outlier, result.workspace()
    assert list(working) == [*table("subscribers"), *entry["new_columns"]]
    assert working.is_outlier.tolist() == flags.tolist()
    assert sorted(result.stored("flagged_rows").row_id) == flags.index[flags].tolist()
    assert_close(
        result.stored("summary").iloc[0], [len(flags), flags.sum(), flags.mean()]
    )
    for fence in result.stored("fences").itertuples():
        q1, q3 = working[fence.variable].quantile([0.25, 0.75])
        assert_close(
            [fence.lower, fence.upper], [q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)]
        )


@parametrize_jobs(outliers.mahalanobis_outliers)
def test_mahalanobis_uses_sample_covariance(result, cloud):
    actual = result.by("row_id")
    scores = np.einsum("ij,jk,ik->i", cloud, np.linalg.pinv(np.cov(cloud.T)), cloud)
    assert_close(actual.outlier_score, scores)
    assert actual.is_outlier.tolist() == list(scores > 17.534546)
    assert_close(result.stored("cutoff").upper, [17.534546])


@parametrize_jobs(outliers.isolation_forest_anomalies)
def test_isolation_forest_flags_ten_percent_including_extreme_outliers(result, cloud):
    actual = result.by("row_id")
    is_extreme = (abs(cloud) > 4).sum(axis=1) >= 3
    assert actual.is_anomaly.equals(actual.anomaly_score > 0)
    assert actual.is_anomaly.mean() == pytest.approx(0.1, abs=0.006)
    assert actual.is_anomaly[is_extreme].sum() >= 0.9 * is_extreme.sum()
    assert actual.anomaly_score.groupby(list(cloud.T)).nunique().max() == 1
    assert_close(
        result.stored("top_anomalies").sort_values("rank").outlier_score,
        actual.anomaly_score.nlargest(20),
    )
    assert result.stored("score_histogram").row_count.sum() == len(actual)


@parametrize_jobs(outliers.local_outlier_factor)
def test_local_outlier_factors_match_brute_force(result, narrow_cloud):
    actual = result.by("row_id")
    scores = brute_force.local_outlier_factors(narrow_cloud)
    assert_close(actual.outlier_score, scores)
    assert actual.is_outlier.tolist() == list(scores > np.quantile(scores, 0.9) + 1e-9)


@parametrize_jobs(outliers.approx_local_outlier_factor)
def test_approximate_local_outlier_factors_are_close_to_brute_force(result, cloud):
    actual = result.by("row_id")
    scores = brute_force.local_outlier_factors(cloud)
    assert np.mean(abs(actual.outlier_score / scores - 1) <= 0.05) >= 0.95
    assert actual.is_outlier[scores > np.quantile(scores, 0.9)].mean() >= 0.85


@parametrize_jobs(outliers.outlier_projection)
def test_projection_flags_z_score_outliers(result, cloud):
    scores = abs(cloud).max(axis=1)
    assert_close(
        result.by("row_id"),
        np.c_[cloud @ compute_principal_components(cloud)[1][:2].T, scores, scores > 3],
    )
