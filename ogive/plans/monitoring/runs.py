"""Jobs that list, compare and evaluate saved model runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.models.registry import RunRegistry
from ogive.operators import run_reports
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import read_table
from ogive.tasks import MULTICLASS, ORDINAL


def model_run_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append all runs to the ``model_runs`` registry and summarize its machine learning runs."""
    registry = RunRegistry(JobOutputs(spark, output_dir).folder)
    registry.append(read_table(spark, data_dir, "model_runs"))
    return run_reports.summarize_runs(registry.runs(model_family="machine_learning"))


def compare_regression_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare regression runs, normalizing their metric names. Exports ``regression`` as CSV."""
    comparison = run_reports.compare_regression(
        read_table(spark, data_dir, "model_runs")
    )
    JobOutputs(spark, output_dir).export_csv("regression", comparison)
    return comparison


def compare_binary_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare binary classification runs. Exports ``binary_classification`` as CSV."""
    comparison = run_reports.compare_binary(read_table(spark, data_dir, "model_runs"))
    JobOutputs(spark, output_dir).export_csv("binary_classification", comparison)
    return comparison


def compare_multiclass_ordinal_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare multiclass and ordinal runs. Exports one CSV table named after each task type."""
    runs = read_table(spark, data_dir, "model_runs")
    outputs = JobOutputs(spark, output_dir)
    comparisons = {
        task: run_reports.compare_multiclass(runs, task)
        for task in (MULTICLASS, ORDINAL)
    }
    run_concurrently(
        *(
            partial(outputs.export_csv, task, comparison)
            for task, comparison in comparisons.items()
        )
    )
    return comparisons[MULTICLASS].union(comparisons[ORDINAL])


def compare_count_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare count regression runs by error metrics and dispersion. Exports ``count_regression`` as CSV."""
    comparison = run_reports.compare_count_regression(
        read_table(spark, data_dir, "model_runs")
    )
    JobOutputs(spark, output_dir).export_csv("count_regression", comparison)
    return comparison


def overfitting_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess overfitting from the gap between each run's train and test metrics."""
    return run_reports.assess_overfitting(read_table(spark, data_dir, "model_runs"))


def cv_stability_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose mean cross-validation score is unreliable due to high variance across folds."""
    return run_reports.assess_cv_stability(read_table(spark, data_dir, "model_runs"))


def top_effects_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run by its five strongest coefficients, odds ratios and feature importances."""
    return run_reports.get_top_effects(read_table(spark, data_dir, "model_runs"))
