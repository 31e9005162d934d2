"""Train and evaluate models on a holdout split, and build their run records."""

import datetime
import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np

from ogive.functions.sql import quoted
from ogive.models.evaluation import Holdout, Metrics, evaluate, measure, score_splits
from ogive.models.linear import LinearPredictor
from ogive.models.model import Model
from ogive.models.statistical import InferenceResult, fit_statistical
from ogive.models.target import Target
from ogive.models.training import FitResult, ModelSpec, Trainer
from ogive.models.trees.forest import Forest
from ogive.operators.encoding import STANDARDIZED_PREPROCESSING, Preprocessing
from ogive.operators.metrics import summarize_curves, compute_threshold_curves
from ogive.operators.sampling import SplitConfig
from ogive.operators.transformations import ValidatedTransformation, inverse
from ogive.session import run_concurrently
from ogive.tasks import BINARY, MULTICLASS

# Metrics whose names start with one of these are recorded as is. All others get a train_ or test_ prefix.
_UNPREFIXED_METRICS = ("mean_deviance", "cv_")


@dataclass
class Run:
    """A fitted model with its training configuration and evaluation metrics.

    ``metrics`` has a ``train`` and a ``test`` entry. For a transformed target they are on the
    transformed scale, and ``original_metrics`` holds the same metrics on the original scale. ``seconds``
    is the time taken to fit and evaluate a machine-learning model.
    """

    model: Model
    split: SplitConfig
    metrics: Mapping[str, Metrics]
    inference: InferenceResult | None = None
    original_metrics: Mapping[str, Metrics] | None = None
    permutation_importances: Mapping[str, float] = field(default_factory=dict)
    folds: int | None = None
    tuning: Mapping[str, object] | None = None
    seconds: float = 0.0
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def flat_metrics(self) -> dict[str, object]:
        """Return the model name, row counts and metrics as a flat dict with keys such as ``test_rmse``."""
        flattened = {
            f"{split_name}_{name}": value
            for split_name, metrics in self.metrics.items()
            for name, value in metrics.items()
        }
        row_counts = {
            f"{split_name}_rows": metrics.get("row_count", 0)
            for split_name, metrics in self.metrics.items()
        }
        return {"model_name": self.model.name, **flattened, **row_counts}

    def record(self, workspace_id: int) -> dict:
        """Convert the run to a run registry record."""
        model, target = self.model, self.model.target
        classes = [str(value) for value in target.classes]
        statistics = self.inference.statistics if self.inference else {}
        return {
            "run_id": self.run_id,
            "workspace_id": workspace_id,
            "created_at": datetime.datetime.now(datetime.UTC).replace(tzinfo=None),
            "task_type": target.task,
            "model_family": "statistical" if self.inference else "machine_learning",
            "model_name": model.name,
            "target": target.name,
            "features": model.encoder.features,
            "split_config": {
                "test_size": self.split.test_share,
                "random_state": self.split.seed,
                "rows_used": sum(
                    metrics.get("row_count", 0) for metrics in self.metrics.values()
                ),
                "cv_folds": self.folds,
            },
            "preprocessing": {
                "positive_class": classes[1] if target.task == BINARY else None,
                "threshold": (
                    0.5
                    if target.task == BINARY and model.threshold is None
                    else model.threshold
                ),
                "classes": classes or None,
                "reference_class": (
                    classes[0] if self.inference and target.task == MULTICLASS else None
                ),
            },
            "tuning": self.tuning,
            "statistical_summary": [
                {"name": name, "value": value} for name, value in statistics.items()
            ],
            "train_metrics": self._metric_entries("train"),
            "test_metrics": self._metric_entries("test"),
            "coefficients": self._coefficient_entries(),
            "importances": [
                {
                    "feature": feature,
                    "importance": importance,
                    "importance_type": importance_type,
                }
                for importance_type, importances in (
                    ("tree", compute_tree_importances(model)),
                    ("permutation", self.permutation_importances),
                )
                for feature, importance in sorted(
                    importances.items(), key=lambda item: (-item[1], item[0])
                )
            ],
            "notes": json.dumps(
                {"settings": model.settings, "preprocessing": model.encoder.describe()}
            ),
        }

    def _metric_entries(self, split_name: str) -> list[dict]:
        metrics_by_scale = {None: self.metrics}
        if self.original_metrics:
            metrics_by_scale = {
                "transformed_scale": self.metrics,
                "original_scale": self.original_metrics,
            }
        return [
            {
                "scale": scale,
                "name": (
                    name
                    if name.startswith(_UNPREFIXED_METRICS)
                    else f"{split_name}_{name}"
                ),
                "value": float(value),
            }
            for scale, metrics in metrics_by_scale.items()
            for name, value in metrics[split_name].items()
        ]

    def _coefficient_entries(self) -> list[dict]:
        if not self.inference:
            return coefficients(self.model)
        return [
            {
                "term": ":".join(filter(None, (row.get("class_label"), row["term"]))),
                "estimate": row["estimate"],
                "odds_ratio": row.get("ratio"),
            }
            for row in self.inference.coefficients
        ]


def coefficients(model: Model) -> list[dict]:
    """Return a linear model's terms and estimates on the preprocessed scale, with odds ratios for classifiers."""
    if not isinstance(model.predictor, LinearPredictor):
        return []
    coefficient_matrix = model.predictor.coefficients
    prefixes = (
        [f"{label}:" for label in model.target.classes]
        if len(coefficient_matrix) > 1
        else [""]
    )
    with np.errstate(over="ignore"):
        return [
            {
                "term": prefix + term,
                "estimate": value,
                "odds_ratio": np.exp(value) if model.target.classes else None,
            }
            for prefix, row in zip(prefixes, coefficient_matrix, strict=True)
            for term, value in zip(
                ["intercept", *model.encoder.terms], row, strict=True
            )
        ]


def compute_tree_importances(model: Model) -> dict[str, float]:
    """Return each term's normalized impurity-based importance, or an empty dict for non-tree models."""
    if not isinstance(model.predictor, Forest):
        return {}
    return dict(
        zip(model.encoder.terms, model.predictor.importances().tolist(), strict=True)
    )


def run_statistical(
    holdout: Holdout, target: Target, features: Sequence[str], family: str
) -> Run:
    """Fit a statistical model on the training split and evaluate it on both splits."""
    inference = fit_statistical(holdout.train, target, features, family)
    return Run(
        inference.model, holdout.split, *evaluate(holdout, [inference.model]), inference
    )


def run_with_best_threshold(
    holdout: Holdout, target: Target, features: Sequence[str]
) -> Run:
    """Fit a logistic model and select the classification threshold that maximizes F1 on the training split."""
    inference = fit_statistical(holdout.train, target, features, "logit")
    curve_df = compute_threshold_curves(
        score_splits(holdout.train, [inference.model], "split"), ["part"]
    )
    model = replace(
        inference.model,
        threshold=summarize_curves(curve_df, ["part"]).first().best_threshold,
    )
    return Run(model, holdout.split, *evaluate(holdout, [model]), inference)


def run_transformed_target(
    holdout: Holdout,
    target: Target,
    features: Sequence[str],
    outcome: ValidatedTransformation,
) -> Run:
    """Fit OLS on a validated transformation of the target, and evaluate it on both scales.

    Predictions are back-transformed without bias correction. Those outside the domain of the inverse
    transformation are excluded from the original-scale metrics and counted in ``uninvertible_rows``.
    """
    transformation = outcome.entry
    transformed_target = Target(*transformation.new_columns)
    holdout = replace(
        holdout,
        rows=holdout.rows.selectExpr(
            "*", f"{outcome.expression} AS {quoted(transformed_target.name)}"
        ),
    )
    inference = fit_statistical(holdout.train, transformed_target, features, "ols")
    inverse_sql = inverse(
        transformation.operation, "predicted_value", transformation.parameters
    )
    back_transformed_df = inference.model.predict(holdout.rows).selectExpr(
        "0 AS model",
        "split AS part",
        target.outcome,
        f"{inverse_sql} AS predicted_value",
    )
    (transformed_metrics,), original_metrics = run_concurrently(
        partial(evaluate, holdout, [inference.model]),
        partial(measure, back_transformed_df.dropna(), target),
    )
    original_by_split = {
        split_name: original_metrics.get((0, split_name), {})
        for split_name in transformed_metrics
    }
    for split_name, metrics in original_by_split.items():
        metrics["uninvertible_rows"] = transformed_metrics[split_name].get(
            "row_count", 0
        ) - metrics.get("row_count", 0)
    return Run(
        inference.model,
        holdout.split,
        transformed_metrics,
        inference,
        original_by_split,
    )


def train_and_evaluate_models(
    holdout: Holdout,
    target: Target,
    features: Sequence[str],
    specs: Sequence[ModelSpec],
    preprocessing: Preprocessing = STANDARDIZED_PREPROCESSING,
) -> list[Run]:
    """Fit machine-learning models and their preprocessing on the training split, and evaluate them on both splits."""

    def evaluate_group(fit_results: list[FitResult]) -> list[tuple[ModelSpec, Run]]:
        model_metrics = evaluate(holdout, [result.model for result in fit_results])
        pairs = zip(fit_results, model_metrics, strict=True)
        seconds = time.monotonic() - fit_results[0].started
        return [
            (result.spec, Run(result.model, holdout.split, metrics, seconds=seconds))
            for result, metrics in pairs
        ]

    split = holdout.split
    trainer = Trainer(
        holdout.train,
        target,
        features,
        specs,
        preprocessing,
        seed=split.seed,
        key=split.key,
    )
    runs_by_spec = dict(trainer.fit(then=evaluate_group))
    return [runs_by_spec[spec] for spec in specs]
