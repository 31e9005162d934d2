"""Score requests with saved models and write the results to the prediction log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    NULL_DOUBLE,
    array,
    case_when,
    literal,
    number,
    is_in,
    quoted,
)
from ogive.models.model import Model, add_prediction_columns
from ogive.models.registry import ModelStore
from ogive.session import checkpoint
from ogive.sources.outputs import VersionedTable
from ogive.tasks import BINARY, DEFAULT_THRESHOLD
from ogive.validation import require, require_columns

LOGGED_COLUMNS = (
    ("request_id", "bigint"),
    ("requested_at", "timestamp_ntz"),
    ("predicted_value", "double"),
    ("probability", "double"),
    ("threshold", "double"),
    ("predicted_class", "string"),
    ("mean_ci_lower", "double"),
    ("mean_ci_upper", "double"),
    ("obs_ci_lower", "double"),
    ("obs_ci_upper", "double"),
)


def request_threshold_sql(requests_df: DataFrame, model: Model) -> str:
    """Return SQL for the request's classification threshold, falling back to the model's and then to 0.5."""
    fallback_sql = literal(
        DEFAULT_THRESHOLD if model.threshold is None else model.threshold
    )
    return (
        f"coalesce({number('threshold')}, {fallback_sql})"
        if "threshold" in requests_df.columns
        else fallback_sql
    )


def predicted_class_sql(model: Model, probability_sql: str, threshold_sql: str) -> str:
    """Return SQL for a binary model's predicted class, using the target's original label values."""
    return f"get({array(map(literal, model.target.classes))}, INT({probability_sql} >= {threshold_sql}))"


def score_requests(requests_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score each request with the regression or binary model specified in its ``model_name`` column.

    Adds ``status`` (scored or no_model), ``predicted_value``, ``probability``, the ``threshold`` used
    and ``predicted_class``. Linear and tree models only add a projection, so they support streaming DataFrames.
    """
    require_columns(requests_df, ["model_name"])
    require(
        not any(m.target.has_many_classes for m in models.values()),
        "Use Model.predict for many classes.",
    )
    prepared_df, estimate_exprs = add_prediction_columns(
        requests_df, list(models.values())
    )
    value_cases = []
    probability_cases = []
    threshold_cases = []
    class_cases = []
    for (name, model), estimate_sql in zip(models.items(), estimate_exprs, strict=True):
        condition = f"model_name = {literal(name)}"
        threshold_sql = request_threshold_sql(requests_df, model)
        if model.target.task == BINARY:
            probability_cases.append((condition, estimate_sql))
            threshold_cases.append((condition, threshold_sql))
            class_cases.append(
                (condition, predicted_class_sql(model, estimate_sql, threshold_sql))
            )
        else:
            value_cases.append((condition, estimate_sql))
    return prepared_df.selectExpr(
        *(quoted(name) for name in requests_df.columns if name != "threshold"),
        f"IF({is_in('model_name', models)}, 'scored', 'no_model') AS status",
        f"{case_when(value_cases, NULL_DOUBLE)} AS predicted_value",
        f"{case_when(probability_cases, NULL_DOUBLE)} AS probability",
        f"{case_when(threshold_cases, NULL_DOUBLE)} AS threshold",
        f"{case_when(class_cases) if class_cases else 'CAST(NULL AS INT)'} AS predicted_class",
    )


def build_prediction_log_rows(
    scored: DataFrame, run_id: str, features: Sequence[str]
) -> DataFrame:
    """Project scored requests onto the prediction log schema: timestamp, run id, inputs and results.

    ``run_id`` is a SQL expression. Any :data:`LOGGED_COLUMNS` missing from ``scored`` are set to null.
    """
    input_entries_sql = ", ".join(
        f"{literal(name)}, STRING({quoted(name)})" for name in features
    )
    result_exprs = (
        f"CAST({name if name in scored.columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in LOGGED_COLUMNS
    )
    logged_at_sql = (
        "convert_timezone(current_timezone(), 'UTC', localtimestamp()) AS logged_at"
    )
    return scored.selectExpr(
        logged_at_sql,
        f"{run_id} AS run_id",
        f"map({input_entries_sql}) AS inputs",
        *result_exprs,
    )


def append_to_log(
    log: VersionedTable, scored: DataFrame, run_id: str, features: Sequence[str]
) -> None:
    """Append predictions to the log idempotently, skipping ``(run_id, request_id)`` pairs that are already logged."""
    log.append_new(
        build_prediction_log_rows(scored, run_id, features), ["run_id", "request_id"]
    )


def score_with_run(
    requests_df: DataFrame, store: ModelStore, run_id: str, log: VersionedTable
) -> DataFrame:
    """Deduplicate requests, score them with a saved regression or binary model, and log the predictions.

    Nothing is refitted. Raises if the run has no usable model or the requests lack one of its feature columns.
    """
    model = store.load(run_id)
    model.encoder.require_inputs(requests_df)
    input_cols = [
        name
        for name in requests_df.columns
        if name in ("request_id", "threshold", *model.encoder.features)
    ]
    deduplicated_df = (
        requests_df.select(*map(quoted, input_cols))
        .distinct()
        .selectExpr("*", f"{literal(run_id)} AS model_name")
    )
    scored_df = checkpoint(
        score_requests(deduplicated_df, {run_id: model}).drop("model_name", "status")
    )
    append_to_log(log, scored_df, literal(run_id), model.encoder.features)
    return scored_df
