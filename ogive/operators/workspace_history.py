"""Derive each workspace's active models, manifest and report sections from the event log.

Events are ordered by timestamp and then id. Last-write-wins is implemented as a max aggregate, so it is
partially aggregated before the shuffle and is unaffected by arrival order, duplicates or batch boundaries.
"""

from pyspark.sql import DataFrame

from ogive.functions.sql import columns, case_when, is_in
from ogive.operators.joins import lookup_join
from ogive.operators.ordering import add_row_numbers
from ogive.operators.run_reports import (
    INFORMATION_CRITERIA,
    build_summary_sources,
    add_metric_values,
)

# Actions that change the working table, which makes every fitted model stale.
TABLE_ACTIONS = ("upload", "clean", "transform", "reset")
CLEARING_ACTIONS = (*TABLE_ACTIONS, "clear_artifacts")

ARTIFACT_STATE_SCHEMA = """
    workspace_id bigint, run_id string, occurred_at timestamp_ntz, event_id bigint, action string, artifact_path string
"""

_EVENT_ORDER_SQL = "struct(occurred_at, event_id)"
_REJECTION_REASON_SQL = case_when(
    [
        ("run_id IS NULL OR run_id = ''", "'The save names no run.'"),
        ("artifact_run_id <> run_id", "'The stored model belongs to another run.'"),
    ]
)


def rejected_saves(events: DataFrame) -> DataFrame:
    """Return the distinct invalid save events with their rejection reasons."""
    saves = events.where("action = 'save_artifact'")
    select_exprs = (
        "event_id",
        "workspace_id",
        "occurred_at",
        "run_id",
        "artifact_run_id",
        f"{_REJECTION_REASON_SQL} AS reason",
    )
    return saves.selectExpr(*select_exprs).where("reason IS NOT NULL").distinct()


def merge_artifact_events(state: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into the artifact registry state, which is initially empty.

    The state holds each run's latest save or removal and, under a null ``run_id``, each workspace's latest
    clearing event. These tombstones prevent a late-arriving save from restoring a deleted model.
    """
    is_clear = is_in("action", CLEARING_ACTIONS)
    is_valid_save = f"action = 'save_artifact' AND {_REJECTION_REASON_SQL} IS NULL"
    is_removal = "action = 'remove_artifact' AND run_id IS NOT NULL"
    changes = events.where(f"{is_clear} OR {is_valid_save} OR {is_removal}").selectExpr(
        "workspace_id",
        f"IF({is_clear}, NULL, run_id) AS run_id",
        "occurred_at",
        "event_id",
        "action",
        "artifact_path",
    )
    latest_event_expr = (
        "max(struct(occurred_at, event_id, action, artifact_path)) AS last"
    )
    grouped = changes.unionByName(state).groupBy("workspace_id", "run_id")
    return grouped.agg(*columns(latest_event_expr)).select(
        "workspace_id", "run_id", "last.*"
    )


def get_active_artifacts(state: DataFrame) -> DataFrame:
    """Return the saved models that have not since been removed or cleared."""
    clear_events = state.where("run_id IS NULL").selectExpr(
        "workspace_id", f"{_EVENT_ORDER_SQL} AS cleared"
    )
    saves = lookup_join(
        state.where("action = 'save_artifact'"), clear_events, ["workspace_id"]
    )
    return saves.where(f"cleared IS NULL OR {_EVENT_ORDER_SQL} > cleared").selectExpr(
        "workspace_id", "run_id", "artifact_path", "event_id", "occurred_at AS saved_at"
    )


def build_manifests(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize each workspace's table sizes, step counts since the last upload or reset, and latest run since upload."""
    latest_size_expr = "max(struct(occurred_at, event_id, row_count, column_count))"
    actions = events.select("workspace_id", "occurred_at", "event_id", "action")
    restart_aggs = columns(f"max({_EVENT_ORDER_SQL}) AS restart")
    restarts = (
        actions.where("action IN ('upload', 'reset')")
        .groupBy("workspace_id")
        .agg(*restart_aggs)
    )
    step_events = actions.where("action IN ('clean', 'transform')")
    step_counts = (
        lookup_join(step_events.distinct(), restarts, ["workspace_id"])
        .where(f"restart IS NULL OR {_EVENT_ORDER_SQL} > restart")
        .groupBy("workspace_id")
        .agg(
            *columns(
                "count_if(action = 'clean') AS cleaned",
                "count_if(action = 'transform') AS transformed",
            )
        )
    )
    table_sizes = events.groupBy("workspace_id").agg(
        *columns(
            f"{latest_size_expr} FILTER (WHERE action = 'upload') AS original",
            f"{latest_size_expr} FILTER (WHERE {is_in('action', TABLE_ACTIONS)}) AS working",
        )
    )
    latest_run_expr = "max(struct(created_at, run_id, model_name, target, split_config, tuning.search_type)) AS latest"
    return (
        table_sizes.join(step_counts, "workspace_id", "left")
        .join(
            runs.groupBy("workspace_id").agg(*columns(latest_run_expr)),
            "workspace_id",
            "left",
        )
        .selectExpr(
            "*", "IF(latest.created_at < original.occurred_at, NULL, latest) AS run"
        )
        .selectExpr(
            "workspace_id",
            "original.row_count AS original_rows",
            "original.column_count AS original_columns",
            "working.row_count AS working_rows",
            "working.column_count AS working_columns",
            "coalesce(cleaned, 0) AS cleaning_steps",
            "coalesce(transformed, 0) AS transformation_steps",
            "run.run_id AS latest_run_id",
            "run.model_name",
            "run.target",
            *(
                f"run.split_config.{setting}"
                for setting in ("test_size", "random_state", "cv_folds")
            ),
            "run.search_type AS tuning_method",
        )
    )


def get_report_predictions(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the logged predictions of known runs, deduplicated and sorted by workspace and run.

    Range partitioning co-locates duplicates, so sorting and deduplication share a single shuffle.
    """
    sort_keys = ["workspace_id", "run_id", "prediction_id"]
    matched_predictions = lookup_join(
        predictions, runs.select("run_id", "workspace_id"), ["run_id"], "inner"
    )
    return (
        matched_predictions.repartitionByRange(*sort_keys)
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def build_report_sections(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build a numbered workspace report section per run, summarizing its rows from :func:`get_report_predictions`."""
    sort_keys = ["created_at", "run_id"]
    section_numbers = add_row_numbers(
        runs.select("workspace_id", *sort_keys),
        sort_keys,
        "section_number",
        ["workspace_id"],
    )
    time_range_exprs = (
        "min(logged_at) AS first_prediction_at",
        "max(logged_at) AS last_prediction_at",
    )
    prediction_stats = predictions.groupBy("run_id").agg(
        *columns("count(*) AS logged", *time_range_exprs)
    )
    section_metadata = section_numbers.select("run_id", "section_number").join(
        prediction_stats, "run_id", "left"
    )
    return add_metric_values(
        runs.join(section_metadata, "run_id"),
        build_summary_sources(INFORMATION_CRITERIA),
    ).selectExpr(
        "run_id",
        "workspace_id",
        "section_number",
        "model_name",
        "task_type",
        "target",
        *INFORMATION_CRITERIA,
        "coalesce(logged, 0) AS prediction_count",
        "first_prediction_at",
        "last_prediction_at",
        "features",
        "train_metrics",
        "test_metrics",
        "coefficients",
        "importances",
    )
