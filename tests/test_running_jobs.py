"""Test the CLI and job reruns against the same output directory."""

import inspect

import pyarrow.parquet as pq
import pytest

from ogive.__main__ import main, run_job
from ogive.plans import get_all_jobs
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from tests.support.comparison import assert_same_rows


def test_cli_lists_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_all_jobs().keys()
    for job in get_all_jobs().values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]


def test_cli_run_persists_job_result(spark, small_data_dir, tmp_path, capsys):
    main(["run", "top_anomalies", small_data_dir, str(tmp_path), "--show", "3"])
    assert "anomaly_score" in capsys.readouterr().out
    assert JobOutputs(spark, str(tmp_path)).folder.names() == ["result", "summary"]


@pytest.mark.parametrize(
    "name, appended",
    [
        ("csv_upload_ingest", ["originals", "working", "previews", "rejected"]),
        ("batch_score_requests", ["prediction_log", "unscored"]),
        ("artifact_registry_merge", ["rejected_saves"]),
        ("model_run_registry", ["model_runs"]),
        ("workspace_resume", []),
        ("stream_input_profile", []),
        ("saved_run_scoring", ["prediction_log", "model_runs"]),
    ],
)
def test_rerun_is_idempotent(spark, small_data_dir, tmp_path, name, appended):
    def run_and_count_rows():
        result = run_job(
            spark, get_all_jobs()[name], small_data_dir, str(tmp_path)
        ).toArrow()
        return result, [
            JobOutputs(spark, str(tmp_path)).table(table).all_parts().count()
            for table in appended
        ]

    (first, first_counts), (second, second_counts) = (
        run_and_count_rows(),
        run_and_count_rows(),
    )
    assert_same_rows(second, first)
    assert second_counts == first_counts


@pytest.mark.parametrize(
    "name, growing",
    [
        ("artifact_registry_merge", "workspace_events"),
        ("stream_input_profile", "subscribers"),
        ("stream_daily_run_metrics", "predictions"),
        ("stream_score_requests", "score_requests"),
    ],
)
def test_incremental_load_matches_full_load(
    spark, small_data_dir, tmp_path, name, growing
):
    for table_name in {"subscribers", growing}:
        table = pq.read_table(f"{small_data_dir}/{table_name}.parquet")
        pq.write_table(
            table[1::2] if table_name == growing else table,
            tmp_path / f"{table_name}.parquet",
        )
    job = get_all_jobs()[name]
    output_dir = str(tmp_path / "out")

    def run_incrementally():
        return [
            job(spark.newSession(), input_dir, output_dir).toArrow()
            for input_dir in (str(tmp_path), small_data_dir)
        ]

    (partial, incremental), full_load = run_concurrently(
        run_incrementally, lambda: job(spark.newSession(), small_data_dir).toArrow()
    )
    assert_same_rows(incremental, full_load)
    with pytest.raises(AssertionError):
        assert_same_rows(partial, full_load)


def test_predictions_are_logged_once_per_model_and_request(
    spark, small_data_dir, tmp_path
):
    for name in (
        "ols_prediction_intervals",
        "logit_probability_intervals",
        "ols_prediction_intervals",
    ):
        request_count = get_all_jobs()[name](
            spark, small_data_dir, str(tmp_path)
        ).count()
    log_df = JobOutputs(spark, str(tmp_path)).table("prediction_log").all_parts()
    assert [row["count"] for row in log_df.groupBy("run_id").count().collect()] == [
        request_count
    ] * 2


def test_scoring_rejects_a_run_without_a_model(spark, small_data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model is saved for run other"):
        get_all_jobs()["saved_run_scoring"](
            spark, small_data_dir, str(tmp_path), run_id="other"
        )


def test_editing_job_resumes_workspace_from_previous_job(spark, small_data_dir, folder):
    cleaned_count = get_all_jobs()["missing_value_cleaning"](
        spark, small_data_dir, folder.path
    ).count()
    flagged_count = get_all_jobs()["iqr_outlier_flagging"](
        spark, small_data_dir, folder.path
    ).count()
    workspace = Workspace.open(folder / "workspace")
    assert (
        cleaned_count
        == flagged_count
        == workspace.working.count()
        < workspace.original.count()
    )
    assert len(workspace.log) == 6 and "is_outlier" in workspace.working.columns
    assert not Workspace.resume(
        workspace.folder, f"{small_data_dir}/accounts.parquet"
    ).log
