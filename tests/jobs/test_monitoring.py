from ogive.plans.monitoring import predictions, runs, streams, workspaces
from ogive.plans.studies import CHURN_FEATURES
from tests.support import brute_force
from tests.support.brute_force import build_preprocessed_design
from tests.support.comparison import assert_close
from tests.support.results import parametrize_jobs


@parametrize_jobs(streams.stream_score_requests)
def test_stream_scores_each_churn_request_once(result, table):
    labelled = table("subscribers").query("churn in (0, 1)")
    actual = result.by("request_id")
    requests = (
        table("score_requests")
        .query("model_name == 'churn'")
        .drop_duplicates("request_id")
    )
    weights, _ = brute_force.logistic(
        build_preprocessed_design(labelled, labelled, CHURN_FEATURES),
        labelled.churn,
        1.0,
    )
    probability = brute_force.sigmoid(
        build_preprocessed_design(requests, labelled, CHURN_FEATURES) @ weights
    )
    assert actual.requested_at.equals(requests.set_index("request_id").requested_at)
    assert_close(actual.probability, probability)
    assert_close(actual.predicted_class, probability >= requests.threshold.fillna(0.5))


@parametrize_jobs(
    runs.compare_regression_runs,
    runs.compare_binary_runs,
    runs.compare_count_runs,
    runs.compare_multiclass_ordinal_runs,
)
def test_comparisons_are_exported_with_a_header(result):
    exports = [result.exported(folder.name) for folder in result.output_dir.iterdir()]
    assert all(list(export) == result.returned.column_names for export in exports)
    assert (
        sorted(run_id for export in exports for run_id in export.run_id)
        == result.by("run_id").index.tolist()
    )


@parametrize_jobs(predictions.calibration_by_run)
def test_probability_histogram_matches_calibration_row_counts(result):
    calibration_counts = result.by("run_id", "bin").row_count.groupby("run_id").sum()
    histogram_counts = (
        result.stored("probability_histogram").groupby("run_id").row_count.sum()
    )
    assert histogram_counts[calibration_counts.index].equals(calibration_counts)


@parametrize_jobs(workspaces.artifact_registry_merge)
def test_rejected_saves_are_recorded_once(result, table):
    saves = (
        table("workspace_events")
        .query("action == 'save_artifact'")
        .drop_duplicates("event_id")
    )
    run_id_mismatch = saves.artifact_run_id.notna() & (
        saves.artifact_run_id != saves.run_id
    )
    rejected = saves[run_id_mismatch | (saves.run_id.fillna("") == "")]
    assert (
        sorted(result.stored("rejected_saves").event_id) == rejected.event_id.tolist()
    )


@parametrize_jobs(workspaces.analysis_report_tables)
def test_report_lists_each_prediction_once_for_known_runs(result):
    sections = result.stored("sections").set_index("run_id")
    section_predictions = result.stored("section_predictions")
    assert {"train_metrics", "test_metrics", "coefficients", "importances"} <= set(
        sections
    )
    assert (
        section_predictions.run_id.value_counts().to_dict()
        == sections.query("prediction_count > 0").prediction_count.to_dict()
    )
    assert (
        section_predictions.workspace_id.tolist()
        == sections.workspace_id[section_predictions.run_id].tolist()
    )
