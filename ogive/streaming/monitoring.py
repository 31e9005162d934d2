"""Streaming aggregations for monitoring. They use no watermark, so late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import columns, literal
from ogive.operators.describe import unpivot_numeric_columns
from ogive.operators.metrics import compute_binary_metrics
from ogive.operators.prediction_log import select_binary_predictions
from ogive.tasks import DEFAULT_THRESHOLD


def profile_inputs(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute counts, missing percentage, mean, sample stddev, min and max, with one state row per numeric column."""
    return (
        unpivot_numeric_columns(df, column_names)
        .groupBy("variable")
        .agg(
            *columns(
                "count(*) AS row_count",
                "count(*) - count(value) AS missing_count",
                "100D * (count(*) - count(value)) / count(*) AS missing_pct",
                "avg(value) AS mean",
                "stddev_samp(value) AS std",
                "min(value) AS min",
                "max(value) AS max",
            )
        )
    )


def compute_daily_run_metrics(
    log_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy and Brier score per binary run and day, counting each prediction once."""
    prediction_sql = f"probability >= {literal(threshold)} AS predicted_positive"
    predictions_df = select_binary_predictions(
        log_df, "DATE(logged_at) AS day", prediction_sql
    )
    return compute_binary_metrics(predictions_df, ["run_id", "day"]).drop(
        "precision", "recall", "f1"
    )
