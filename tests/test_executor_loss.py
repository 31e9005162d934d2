"""Test that job results are unchanged when shuffle output and cached blocks are lost between actions."""

import pytest

from ogive.plans import get_all_jobs
from tests.support.comparison import assert_same_rows
from tests.support.losses import losing_executors


@pytest.mark.parametrize(
    "name",
    [
        "decision_paths",
        "kendall_correlation_pairs",
        "local_outlier_factor",
    ],
)
def test_results_are_unchanged_after_executor_loss(cramped, small_data_dir, name):
    expected = get_all_jobs()[name](cramped, small_data_dir).toArrow()
    with losing_executors(cramped) as losses:
        assert_same_rows(
            get_all_jobs()[name](cramped, small_data_dir).toArrow(), expected
        )
    assert len(losses) > 1
