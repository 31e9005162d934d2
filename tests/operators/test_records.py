"""Tests for run records and workspace events, using synthetic records that cover edge cases."""

import datetime

import pytest

from ogive.models.registry import RUN_SCHEMA
from ogive.operators import run_reports, workspace_history
from ogive.tables import create_small_df
from ogive.tasks import BINARY, REGRESSION
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas

EVENT_SCHEMA = """
    event_id bigint, workspace_id bigint, occurred_at timestamp_ntz, action string,
    run_id string, artifact_run_id string, artifact_path string
"""


def make_runs_df(spark, task, **metrics_by_run):
    records = [
        {
            "run_id": run_id,
            "task_type": task,
            "train_metrics": train,
            "test_metrics": test,
        }
        for run_id, (train, test) in metrics_by_run.items()
    ]
    return spark.createDataFrame(records, RUN_SCHEMA)


def test_metric_lookup_uses_first_matching_alias(spark):
    runs_df = make_runs_df(
        spark,
        REGRESSION,
        a_own_name=(
            None,
            [(None, "RMSE", 1.0), (None, "test_rmse", 2.0), (None, "test_rmse", 3.0)],
        ),
        b_own_name_null=(None, [None, (None, "RMSE", 1.0), (None, "test_rmse", None)]),
        c_transformed=(
            None,
            [(None, "test_rmse", 1.0), ("transformed_scale", "RMSE", 4.0)],
        ),
        d_other_scale=(None, [("original_scale", "test_rmse", 1.0)]),
        e_no_list=(None, None),
    )
    assert_close(
        to_sorted_pandas(run_reports.compare_regression(runs_df), "run_id").test_rmse,
        [2, NAN, 4, NAN, NAN],
    )


def test_overfitting_risk_uses_per_metric_thresholds(spark):
    train, test = (
        [(None, "accuracy", score), (None, "F1", score)] for score in (1.0, 0.5)
    )
    risk_levels = to_sorted_pandas(
        run_reports.assess_overfitting(make_runs_df(spark, BINARY, run=(train, test))),
        "metric",
    ).risk_level
    assert risk_levels.to_dict() == {
        "accuracy_gap": "warning",
        "f1_gap": "strong_warning",
        "auc_gap": "not_available",
    }


@pytest.mark.parametrize(
    "batches",
    [[range(8)], [[7, 5], [1, 3], [6, 4, 2, 0]], [[0, 2], range(8), [0, 2, 4]]],
)
def test_active_artifacts_are_unaffected_by_out_of_order_or_duplicate_events(
    spark, batches
):
    history = [
        ("save_artifact", "stale", None),
        ("clean", None, None),
        ("save_artifact", "removed", None),
        ("remove_artifact", "removed", None),
        ("save_artifact", "replaced", None),
        ("save_artifact", "replaced", "replaced"),
        ("save_artifact", "replaced", "another run"),
        ("remove_artifact", None, None),
    ]
    events = [
        (i, 1, datetime.datetime(2024, 1, 1 + i // 2), *event, f"path{i}")
        for i, event in enumerate(history)
    ]
    state_df = create_small_df(spark, [], workspace_history.ARTIFACT_STATE_SCHEMA)
    for batch in batches:
        batch_df = create_small_df(spark, [events[i] for i in batch], EVENT_SCHEMA)
        state_df = workspace_history.merge_artifact_events(state_df, batch_df)
    assert to_sorted_pandas(
        workspace_history.get_active_artifacts(state_df), "run_id"
    ).artifact_path.to_dict() == {"replaced": "path5"}
