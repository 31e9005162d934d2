"""Create train/test splits and compute model metrics on arbitrary subsets of a DataFrame."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ogive.functions.sql import array, literal
from ogive.models.model import Model, add_selected_prediction_columns
from ogive.models.target import LabelStats, Target
from ogive.operators import metrics
from ogive.operators.sampling import SplitConfig, with_split
from ogive.session import cached, checkpoint, run_concurrently
from ogive.tasks import BINARY, COUNT_REGRESSION, ORDINAL

Metrics = dict[str, float]

_GROUP_COLUMNS = ("model", "part")


@dataclass(frozen=True)
class Holdout:
    """Cached usable rows with a ``split`` column, plus label statistics across both splits."""

    rows: DataFrame
    split: SplitConfig
    facts: LabelStats

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.where("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.where("split = 'test'")


@contextmanager
def hold_out(rows: DataFrame, target: Target, split: SplitConfig) -> Iterator[Holdout]:
    """Validate and split the usable rows, keeping them cached while models are fitted and scored."""
    stratum, min_class_rows = (target.label, 2) if split.stratified else ("0", 1)
    label_stats, split_df = run_concurrently(
        partial(target.check, rows, min_class_rows),
        partial(with_split, rows, split, stratum),
    )
    with cached(split_df):
        yield Holdout(split_df, split, label_stats)


def score_splits(
    rows: DataFrame, models: Sequence[Model], split_expr: str
) -> DataFrame:
    """Score models that share a target in a single pass, returning predictions alongside actual outcomes.

    The result contains the ``model`` index, the split name as ``part``, and the prediction log columns.
    ``split_expr`` is a SQL expression that gives each row's split name, or null to exclude the row. It may
    reference the model index as ``_model``.
    """
    target = models[0].target
    threshold = models[0].threshold
    prepared_df, estimate_expr = add_selected_prediction_columns(rows, models, "_model")
    scored = (
        prepared_df.selectExpr(
            "*", f"explode(sequence(0, {len(models) - 1})) AS _model"
        )
        .where(f"({split_expr}) IS NOT NULL")
        .selectExpr(
            "_model AS model",
            f"{split_expr} AS part",
            target.outcome,
            f"{estimate_expr} AS estimate",
        )
    )
    prediction_exprs = target.predictions(
        "estimate", None if threshold is None else literal(threshold)
    )
    return scored.selectExpr("* EXCEPT (estimate)", *prediction_exprs)


def measure(
    scored: DataFrame, target: Target, curves: bool = True
) -> dict[tuple[int, str], Metrics]:
    """Compute the task's metrics per ``(model, part)`` from the output of :func:`score_splits`.

    Undefined metrics are NaN. ``curves=False`` skips the AUC metrics of binary models, which require a sort.
    """
    if target.has_many_classes:
        metric_fns = [_class_metrics]
    elif target.task == BINARY:
        metric_fns = (
            [_threshold_metrics, _auc_metrics] if curves else [_threshold_metrics]
        )
    else:
        metric_fns = [_regression_metrics]

    results = {}
    for rows in run_concurrently(
        *(lambda fn=fn: fn(scored, target).collect() for fn in metric_fns)
    ):
        for row in rows:
            values = {
                name: math.nan if value is None else value
                for name, value in row.asDict().items()
            }
            results.setdefault((values.pop("model"), values.pop("part")), {}).update(
                values
            )
    return results


def evaluate(holdout: Holdout, models: Sequence[Model]) -> list[dict[str, Metrics]]:
    """Return the ``train`` and ``test`` metrics for each model."""
    scored = score_splits(holdout.rows, models, "split")
    target = models[0].target
    with ExitStack() as stack:
        # Binary metrics scan the predictions twice, so cache the expensive tree and nearest-neighbour ones.
        if target.task == BINARY and any(
            model.predictor.helpers(model.encoder) for model in models
        ):
            stack.enter_context(cached(scored)).count()
        split_metrics = measure(scored, target)
    return [
        {split: split_metrics.get((i, split), {}) for split in ("train", "test")}
        for i in range(len(models))
    ]


def classification_report(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute confusion matrices and per-class metrics for multiclass or ordinal models."""
    scored = score_by_name(rows, models).selectExpr("*", metrics.ACTUAL_PROBABILITY_SQL)
    return metrics.confusion_matrix(
        checkpoint(metrics.compute_confusion_matrix(scored, ["model_name"])),
        ["model_name"],
    )


def score_by_name(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score all rows with every model, returning predictions and actual outcomes by ``model_name``."""
    names_expr = array(literal(model.name) for model in models)
    return score_splits(rows, models, f"{names_expr}[_model]").withColumnRenamed(
        "part", "model_name"
    )


def _regression_metrics(scored: DataFrame, target: Target) -> DataFrame:
    metrics_df = metrics.compute_regression_metrics(
        scored, _GROUP_COLUMNS, is_count=literal(target.task == COUNT_REGRESSION)
    )
    return (
        metrics_df
        if target.task == COUNT_REGRESSION
        else metrics_df.drop("mean_deviance")
    )


def _threshold_metrics(scored: DataFrame, target: Target) -> DataFrame:
    return metrics.compute_binary_metrics(scored, _GROUP_COLUMNS).selectExpr(
        "*", "tp + fp + tn + fn AS row_count"
    )


def _auc_metrics(scored: DataFrame, target: Target) -> DataFrame:
    auc_df = metrics.summarize_curves(
        metrics.compute_threshold_curves(scored, _GROUP_COLUMNS), _GROUP_COLUMNS
    )
    return auc_df.selectExpr(
        *_GROUP_COLUMNS, "roc_auc", "average_precision AS pr_auc", "pr_auc_trapezoid"
    )


def _class_metrics(scored: DataFrame, target: Target) -> DataFrame:
    confusion_df = checkpoint(
        metrics.compute_confusion_matrix(
            scored.selectExpr("*", metrics.ACTUAL_PROBABILITY_SQL), _GROUP_COLUMNS
        )
    )
    if target.task == ORDINAL:
        return metrics.compute_multiclass_metrics(
            confusion_df, _GROUP_COLUMNS, order=target.class_texts
        )
    return metrics.compute_multiclass_metrics(confusion_df, _GROUP_COLUMNS).drop(
        "ordered_mae"
    )
