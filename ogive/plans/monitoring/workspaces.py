"""Jobs that monitor analyst workspaces."""

from pyspark.sql import DataFrame, SparkSession

from ogive.operators import workspace_history
from ogive.sources.outputs import BucketedTable, JobOutputs
from ogive.streaming.inbox import Inbox
from ogive.streaming.sinks import MergeSink
from ogive.tables import read_table

EVENT_SCHEMA = """
    event_id bigint, workspace_id bigint, occurred_at timestamp_ntz, action string,
    run_id string, artifact_path string, artifact_run_id string
"""
REGISTRY_BUCKETS = 16
SECTION_DETAIL_COLUMNS = (
    "features",
    "train_metrics",
    "test_metrics",
    "coefficients",
    "importances",
)


def artifact_registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge workspace events and return each workspace's active model artifacts.

    Events not yet in ``inbox`` are merged into ``artifact_registry``. Each batch rewrites only the buckets of the
    affected workspaces. Rejected saves are appended to ``rejected_saves``. Replaying a batch is idempotent.
    """
    outputs = JobOutputs(spark, output_dir)
    inbox = Inbox(outputs.folder / "inbox", EVENT_SCHEMA)
    schema = workspace_history.ARTIFACT_STATE_SCHEMA
    registry = BucketedTable(
        outputs.folder / "artifact_registry", schema, "workspace_id", REGISTRY_BUCKETS
    )

    def merge_batch(state: DataFrame, events: DataFrame) -> DataFrame:
        outputs.table("rejected_saves").append_new(
            workspace_history.rejected_saves(events), ["event_id"]
        )
        return workspace_history.merge_artifact_events(state, events)

    for _ in inbox.backfill(read_table(spark, data_dir, "workspace_events")):
        MergeSink(registry, merge_batch).drain(inbox.stream())
    return workspace_history.get_active_artifacts(registry.read())


def reproducibility_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metadata needed to reproduce each workspace's analysis to ``manifest``."""
    events = read_table(spark, data_dir, "workspace_events")
    runs = read_table(spark, data_dir, "model_runs")
    return JobOutputs(spark, output_dir).write(
        "manifest", workspace_history.build_manifests(events, runs)
    )


def analysis_report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each workspace's report: one numbered section per run, with its logged predictions.

    Writes ``sections`` and ``section_predictions``, both sorted by workspace to enable file skipping
    when reading a single workspace.
    """
    runs = read_table(spark, data_dir, "model_runs")
    predictions = read_table(spark, data_dir, "predictions")
    outputs = JobOutputs(spark, output_dir)
    section_predictions = outputs.write(
        "section_predictions",
        workspace_history.get_report_predictions(runs, predictions),
    )
    sections = workspace_history.build_report_sections(
        runs, section_predictions
    ).orderBy("workspace_id", "section_number")
    return outputs.write("sections", sections).drop(*SECTION_DETAIL_COLUMNS)
