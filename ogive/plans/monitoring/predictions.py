"""Jobs that evaluate each run's logged predictions against the available ground truth."""

from pyspark.sql import DataFrame, SparkSession

from ogive.operators import metrics
from ogive.operators.joins import lookup_join
from ogive.operators.prediction_log import (
    select_binary_predictions,
    select_class_predictions,
    select_numeric_predictions,
)
from ogive.session import checkpoint
from ogive.sources.outputs import JobOutputs
from ogive.tables import read_table
from ogive.tasks import BINARY, COUNT_REGRESSION, DEFAULT_THRESHOLD, ORDINAL

RUN_GROUP_KEYS = ["run_id"]


def binary_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each binary run at its saved threshold, defaulting to 0.5."""
    runs = read_table(spark, data_dir, "model_runs")
    thresholds = runs.selectExpr(
        "run_id", "nanvl(preprocessing.threshold, NULL) AS saved"
    ).where("saved IS NOT NULL")
    prediction_log = read_table(spark, data_dir, "predictions").where(
        f"task_type = '{BINARY}'"
    )
    predictions = select_binary_predictions(
        lookup_join(prediction_log, thresholds, RUN_GROUP_KEYS),
        f"coalesce(saved, {DEFAULT_THRESHOLD}D) AS threshold",
    )
    predictions = predictions.selectExpr(
        "*", "probability >= threshold AS predicted_positive"
    )
    return metrics.compute_binary_metrics(predictions, ["run_id", "threshold"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary run's ROC and precision-recall curves at every distinct probability, without binning."""
    curves = metrics.compute_threshold_curves(
        select_binary_predictions(read_table(spark, data_dir, "predictions")),
        RUN_GROUP_KEYS,
    )
    return curves.select("run_id", "threshold", "tp", "fp", "tpr", "fpr", "precision")


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary run's exact ROC and precision-recall AUC, and the threshold that maximizes F1."""
    curves = metrics.compute_threshold_curves(
        select_binary_predictions(read_table(spark, data_dir, "predictions")),
        RUN_GROUP_KEYS,
    )
    return metrics.summarize_curves(curves, RUN_GROUP_KEYS)


def calibration_by_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a ten-bin calibration curve for each binary run.

    Writes ``probability_histogram`` with twenty bins per run and actual class.
    """
    predictions = select_binary_predictions(read_table(spark, data_dir, "predictions"))
    bins = checkpoint(metrics.aggregate_probability_bins(predictions, RUN_GROUP_KEYS))
    JobOutputs(spark, output_dir).write(
        "probability_histogram", metrics.probability_histogram(bins, RUN_GROUP_KEYS)
    )
    return metrics.compute_calibration(bins, RUN_GROUP_KEYS)


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and per-class metrics for each multiclass or ordinal run."""
    confusion_counts = metrics.compute_confusion_matrix(
        select_class_predictions(read_table(spark, data_dir, "predictions")),
        RUN_GROUP_KEYS,
    )
    return metrics.confusion_matrix(checkpoint(confusion_counts), RUN_GROUP_KEYS)


def multiclass_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each multiclass or ordinal run, including mean absolute error in levels for ordinal runs."""
    ordinal_runs = read_table(spark, data_dir, "model_runs").where(
        f"task_type = '{ORDINAL}'"
    )
    confusion_counts = metrics.compute_confusion_matrix(
        select_class_predictions(read_table(spark, data_dir, "predictions")),
        RUN_GROUP_KEYS,
    )
    class_orders = ordinal_runs.select("run_id", "preprocessing.classes")
    counts_with_order = lookup_join(
        checkpoint(confusion_counts), class_orders, RUN_GROUP_KEYS
    )
    return metrics.compute_multiclass_metrics(
        counts_with_order, RUN_GROUP_KEYS, order="classes"
    )


def regression_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each regression or count run, including mean Poisson deviance for count runs."""
    predictions = select_numeric_predictions(read_table(spark, data_dir, "predictions"))
    return metrics.compute_regression_metrics(
        predictions, RUN_GROUP_KEYS, is_count=f"task_type = '{COUNT_REGRESSION}'"
    )
