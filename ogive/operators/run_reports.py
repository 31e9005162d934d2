"""Comparisons and diagnostics of saved runs. Each is a projection of the run records, with no shuffle.

A metric may be stored under several aliases. The first entry for the first matching alias is used,
even if its value is null, so that a legacy name never overrides a newer one.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from ogive.functions.sql import constant, case_when, literal, is_in, explode_records
from ogive.tasks import (
    BINARY,
    CLASSIFICATION_TASKS,
    COUNT_REGRESSION,
    NUMERIC_TASKS,
    ORDINAL,
    REGRESSION,
)

NUM_TOP_EFFECTS = 5
UNSTABLE_RELATIVE_STD = 0.25

# Comparison columns and their aliases in the run records.
REGRESSION_METRICS = {"rmse": "RMSE", "mae": "MAE", "r2": "R-squared"}
BINARY_METRICS = {
    "accuracy": "accuracy",
    "precision": "precision",
    "recall": "recall",
    "f1": "F1",
    "roc_auc": "ROC AUC",
    "pr_auc": "PR AUC",
}
MULTICLASS_METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
    "log_loss",
    "ordered_mae",
)
CV_METRICS = ("rmse", "mae", "r2", "accuracy", "precision", "recall", "f1", "roc_auc")
INFORMATION_CRITERIA = {"aic": "AIC", "bic": "BIC"}
DISPERSION_METRICS = {
    "variance_mean_ratio": "variance / mean",
    "pearson_per_df": "Pearson chi-square / df",
    "zero_proportion": "zero proportion",
    "alpha": "alpha",
}

# Train/test checks as (applicable task types, metric aliases, warning thresholds).
OVERFITTING_CHECKS = {
    "rmse_ratio": (NUMERIC_TASKS, ("{}_rmse", "RMSE", "rmse"), (1.25, 1.5)),
    "r2_gap": (NUMERIC_TASKS, ("{}_r2", "R-squared", "r2"), (0.1, 0.2)),
    "accuracy_gap": (CLASSIFICATION_TASKS, ("{}_accuracy", "accuracy"), (0.1,)),
    "f1_gap": (CLASSIFICATION_TASKS, ("{}_f1", "f1", "F1"), (0.05, 0.1)),
    "auc_gap": (
        CLASSIFICATION_TASKS,
        ("{}_roc_auc", "roc_auc", "ROC AUC"),
        (0.05, 0.1),
    ),
}

_SPLIT_NAMES = ("train", "test")
_TUNING_COLUMNS = ("tuning.search_type AS tuning_method", "tuning.best_cv_score")

# Maps each output column to its source metric list and the aliases to look up, in priority order.
MetricSources = dict[str, tuple[str, Sequence[str]]]
_METRIC_LIST_COLUMNS = (*_SPLIT_NAMES, "summary")


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Return one row per run, with its features as a comma-separated string."""
    metadata_cols = (
        "run_id",
        "workspace_id",
        "created_at",
        "task_type",
        "model_family",
        "model_name",
        "target",
    )
    return runs.selectExpr(
        *metadata_cols, "concat_ws(', ', features) AS features", "notes"
    )


def compare_regression(runs: DataFrame) -> DataFrame:
    """Compare regression runs by error metrics, cross-validation, information criteria and tuning."""
    sources = _build_split_and_cv_sources(REGRESSION_METRICS) | build_summary_sources(
        INFORMATION_CRITERIA | {"adjusted_r_squared": "Adjusted R-squared"}
    )
    metrics_df = add_metric_values(
        runs.where(is_in("task_type", [REGRESSION])), sources, prefer_transformed=True
    )
    return metrics_df.selectExpr(
        "run_id", "model_name", "model_family", "target", *sources, *_TUNING_COLUMNS
    )


def compare_binary(runs: DataFrame) -> DataFrame:
    """Compare binary classification runs by metrics, cross-validation, information criteria and tuning."""
    sources = _build_split_and_cv_sources(BINARY_METRICS) | build_summary_sources(
        INFORMATION_CRITERIA | {"pseudo_r_squared": "Pseudo R-squared"}
    )
    return add_metric_values(
        runs.where(is_in("task_type", [BINARY])), sources
    ).selectExpr(
        "run_id",
        "model_name",
        "model_family",
        "target",
        "preprocessing.positive_class",
        *sources,
        *_TUNING_COLUMNS,
    )


def compare_multiclass(runs: DataFrame, task_type: str) -> DataFrame:
    """Compare multiclass or ordinal runs by metrics and information criteria. Ordinal runs prefer unprefixed names."""
    templates = (
        ("{name}", "{part}_{name}")
        if task_type == ORDINAL
        else ("{part}_{name}", "{name}")
    )
    sources = {
        f"{split}_{name}": (
            split,
            [template.format(part=split, name=name) for template in templates],
        )
        for name, split in product(MULTICLASS_METRICS, _SPLIT_NAMES)
    } | build_summary_sources(INFORMATION_CRITERIA)
    return add_metric_values(
        runs.where(is_in("task_type", [task_type])), sources
    ).selectExpr(
        "run_id",
        "task_type",
        "model_name",
        "target",
        "concat_ws(', ', preprocessing.classes) AS classes",
        "preprocessing.reference_class",
        *sources,
    )


def compare_count_regression(runs: DataFrame) -> DataFrame:
    """Compare count regression runs by error metrics, deviance and dispersion."""
    error_metrics = product(("rmse", "mae"), _SPLIT_NAMES)
    sources = {
        f"{split}_{name}": (split, [name, name.upper(), f"{split}_{name}"])
        for name, split in error_metrics
    }
    sources |= {
        f"{split}_mean_deviance": (split, ["mean_deviance"]) for split in _SPLIT_NAMES
    }
    sources |= build_summary_sources(INFORMATION_CRITERIA | DISPERSION_METRICS)
    return add_metric_values(
        runs.where(is_in("task_type", [COUNT_REGRESSION])), sources
    ).select("run_id", "model_name", "target", *sources)


def assess_overfitting(runs: DataFrame) -> DataFrame:
    """Assign risk levels to the gaps between each run's train and test metrics."""
    sources, checks = {}, []
    for metric, (task_types, aliases, thresholds) in OVERFITTING_CHECKS.items():
        sources |= {
            f"{split}_{metric}": (split, [alias.format(split) for alias in aliases])
            for split in _SPLIT_NAMES
        }
        checks.append({"metric": metric, "tasks": task_types, "limits": thresholds})
    checks_sql = constant(
        checks,
        "array<struct<metric:string, tasks:array<string>, limits:array<double>>>",
    )
    train = "_entries[2 * check].value"
    test = "_entries[2 * check + 1].value"
    gap_sql = f"nanvl(IF(endswith(metric, 'ratio'), try_divide({test}, {train}), {train} - {test}), NULL)"
    return (
        _add_metric_entries(runs, sources, prefer_transformed=True)
        .selectExpr("*", f"posexplode({checks_sql}) AS (check, rule)")
        .where("array_contains(rule.tasks, task_type)")
        .selectExpr("*", "rule.metric")
        .selectExpr("*", f"{gap_sql} AS value")
        .selectExpr(
            "run_id",
            "metric",
            "value",
            _risk_level_sql("value", "rule.limits[0]", "get(rule.limits, 1)"),
        )
    )


def assess_cv_stability(runs: DataFrame) -> DataFrame:
    """Assign risk levels based on the relative standard deviation of each run's cross-validation scores."""
    names = [
        f"cv_{metric}_{statistic}"
        for metric, statistic in product(CV_METRICS, ("mean", "std"))
    ]
    metrics_sql = constant([f"cv_{metric}" for metric in CV_METRICS], "array<string>")
    return (
        _add_metric_entries(
            runs, {name: ("test", [name]) for name in names}, prefer_transformed=True
        )
        .selectExpr("*", f"posexplode({metrics_sql}) AS (position, metric)")
        .selectExpr(
            "*", "_entries[2 * position] AS mean", "_entries[2 * position + 1] AS std"
        )
        .where("mean IS NOT NULL OR std IS NOT NULL")
        .selectExpr(
            "run_id",
            "metric",
            "nanvl(abs(try_divide(std.value, mean.value)), NULL) AS relative_std",
        )
        .selectExpr(
            "*", _risk_level_sql("relative_std", literal(UNSTABLE_RELATIVE_STD))
        )
    )


def get_top_effects(runs: DataFrame, top_n: int = NUM_TOP_EFFECTS) -> DataFrame:
    """Return each run's top coefficients, odds ratios and importances by effect size. Ties keep their stored order."""

    def build_top_effects_exprs(
        kind: str, array_col: str, name_field: str, value_field: str, baseline: int
    ) -> dict[str, str]:
        effect_sql = f"struct(-abs(e.{value_field} - {baseline}) AS weakness, i AS position, e.{name_field} AS name, e.{value_field} AS value)"
        is_feature = (
            "e.name IS NOT NULL"
            if kind == "importance"
            else "lower(e.name) NOT IN ('const', 'intercept')"
        )
        valid_effects = f"filter(transform({array_col}, (e, i) -> {effect_sql}), e -> {is_feature} AND nanvl(e.value, NULL) IS NOT NULL)"
        return {
            "kind": literal(kind),
            "effects": f"slice(sort_array({valid_effects}), 1, {top_n})",
        }

    effect_records = [
        build_top_effects_exprs("coefficient", "coefficients", "term", "estimate", 0),
        build_top_effects_exprs("odds_ratio", "coefficients", "term", "odds_ratio", 1),
        build_top_effects_exprs(
            "importance", "importances", "feature", "importance", 0
        ),
    ]
    return (
        runs.selectExpr("run_id", explode_records(effect_records))
        .selectExpr("run_id", "kind", "posexplode(effects) AS (place, effect)")
        .selectExpr(
            "run_id", "kind", "place + 1 AS rank", "effect.name", "effect.value"
        )
    )


def build_summary_sources(entry_names: Mapping[str, str]) -> MetricSources:
    """Build metric sources that read the statistical summary, given a ``{column: entry name}`` mapping."""
    return {column: ("summary", [name]) for column, name in entry_names.items()}


def add_metric_values(
    runs: DataFrame, sources: MetricSources, prefer_transformed: bool = False
) -> DataFrame:
    """Add one column per metric source. Missing and NaN metrics become null."""
    metric_exprs = (
        f"nanvl(get(_entries, {i}).value, NULL) AS {column}"
        for i, column in enumerate(sources)
    )
    return _add_metric_entries(runs, sources, prefer_transformed).selectExpr(
        *runs.columns, *metric_exprs
    )


def _add_metric_entries(
    runs: DataFrame, sources: MetricSources, prefer_transformed: bool
) -> DataFrame:
    """Add an ``_entries`` array with the matching entry for each source.

    Uses transformed-scale metrics if preferred and available, otherwise metrics with a null scale.
    """
    use_transformed = (
        "array_contains(metrics.scale, 'transformed_scale')"
        if prefer_transformed
        else "false"
    )
    unscaled, transformed = (
        f"filter(metrics, m -> m.scale <=> {scale})"
        for scale in ("NULL", "'transformed_scale'")
    )
    selected_metrics = f"transform(IF({use_transformed}, {transformed}, {unscaled}), m -> struct(m.name, m.value))"
    lists_sql = f"concat(transform(array(train_metrics, test_metrics), metrics -> {selected_metrics}), array(statistical_summary))"

    lookups = [
        {"list": _METRIC_LIST_COLUMNS.index(source), "names": aliases}
        for source, aliases in sources.values()
    ]
    positions_sql = (
        "transform(s.names, name -> INT(array_position(_lists[s.list].name, name)))"
    )
    entry_sql = f"get(_lists[s.list], get(array_remove({positions_sql}, 0), 0) - 1)"
    entries_sql = f"transform({constant(lookups, 'array<struct<list:int, names:array<string>>>')}, s -> {entry_sql})"
    return runs.selectExpr("*", f"{lists_sql} AS _lists").selectExpr(
        "*", f"{entries_sql} AS _entries"
    )


def _build_split_and_cv_sources(metrics: Mapping[str, str]) -> MetricSources:
    split_sources = {
        f"{split}_{name}": (split, [f"{split}_{name}", metrics[name]])
        for name, split in product(metrics, _SPLIT_NAMES)
    }
    cv_names = (
        f"cv_{name}_{statistic}"
        for name, statistic in product(metrics, ("mean", "std"))
        if name in CV_METRICS
    )
    return split_sources | {name: ("test", [name]) for name in cv_names}


def _risk_level_sql(value: str, threshold: str, strong_threshold: str = "NULL") -> str:
    levels = [
        (f"{value} IS NULL", "'not_available'"),
        (f"{value} > {strong_threshold}", "'strong_warning'"),
        (f"{value} > {threshold}", "'warning'"),
    ]
    return case_when(levels, "'ok'") + " AS risk_level"
