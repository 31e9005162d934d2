"""Select the prediction log rows that are valid for evaluation, by task type.

Rows with the same ``prediction_id`` are duplicates, so each function selects only the columns it
needs and then deduplicates. Both batch and streaming DataFrames are supported.
"""

from pyspark.sql import DataFrame

from ogive.functions.sql import is_in
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.metrics import ACTUAL_PROBABILITY_SQL
from ogive.tasks import BINARY, MULTICLASS, NUMERIC_TASKS, ORDINAL


def select_binary_predictions(log_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return binary predictions with a known outcome and a probability in [0, 1]."""
    valid_df = log_df.where(
        f"task_type = '{BINARY}' AND is_positive IS NOT NULL AND probability >= 0 AND probability <= 1"
    )
    return _deduplicate_predictions(
        valid_df, "probability", "is_positive", *extra_exprs
    )


def select_numeric_predictions(log_df: DataFrame) -> DataFrame:
    """Return regression and count predictions that have both a predicted and an actual value."""
    valid_df = filter_complete_cases(
        log_df.where(is_in("task_type", NUMERIC_TASKS)),
        ["actual_value", "predicted_value"],
    )
    return _deduplicate_predictions(
        valid_df, "task_type", "actual_value", "predicted_value"
    )


def select_class_predictions(log_df: DataFrame) -> DataFrame:
    """Return multiclass and ordinal predictions that have both a predicted and an actual class."""
    valid_df = filter_complete_cases(
        log_df.where(is_in("task_type", (MULTICLASS, ORDINAL))),
        ["actual_class", "predicted_class"],
    )
    return _deduplicate_predictions(
        valid_df, "actual_class", "predicted_class", ACTUAL_PROBABILITY_SQL
    )


def _deduplicate_predictions(log_df: DataFrame, *expressions: str) -> DataFrame:
    selected_df = log_df.selectExpr("prediction_id", "run_id", *expressions)
    return (
        selected_df.dropDuplicates(["prediction_id"])
        if selected_df.isStreaming
        else selected_df.distinct()
    )
