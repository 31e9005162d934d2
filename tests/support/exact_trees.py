"""Reference decision trees and gradient boosting with exhaustive split search."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tests.support.brute_force import sigmoid, softmax

PredictFn = Callable[[np.ndarray], np.ndarray]


@dataclass
class ReferenceModel:
    """A fitted model's prediction function and its gain (squared error reduction) per feature."""

    predict: PredictFn
    gains: np.ndarray

    @property
    def importances(self) -> np.ndarray:
        return self.gains / self.gains.sum()


def tree(
    x: np.ndarray, y: np.ndarray, max_depth: float, hessian: np.ndarray | None = None
) -> ReferenceModel:
    """Fit a least-squares tree. Each leaf predicts ``sum(y) / sum(hessian)``, which is the mean of ``y`` by default."""
    hessian, gains = np.ones(len(y)) if hessian is None else hessian, np.zeros(
        x.shape[1]
    )
    best_split = (1e-12, None, None)
    left_counts = np.arange(1, len(y))
    for feature, values in enumerate(x.T if max_depth and len(y) > 1 else ()):
        order = np.argsort(values)
        left_sums = np.cumsum(y[order] - y.mean())[:-1]
        gain = (
            left_sums**2
            * len(y)
            / (left_counts * left_counts[::-1])
            * (np.diff(values[order]) > 0)
        )
        if gain.max() > best_split[0]:
            best_split = gain.max(), feature, values[order[gain.argmax() :][:2]].mean()
    gain, feature, threshold = best_split
    if feature is None:
        return ReferenceModel(
            lambda x_new: np.full(len(x_new), y.sum() / hessian.sum()), gains
        )
    gains[feature], left_mask = gain, x[:, feature] <= threshold
    left, right = (
        tree(x[mask], y[mask], max_depth - 1, hessian[mask])
        for mask in (left_mask, ~left_mask)
    )
    return ReferenceModel(
        lambda x_new: np.where(
            x_new[:, feature] <= threshold, left.predict(x_new), right.predict(x_new)
        ),
        gains + left.gains + right.gains,
    )


def fit_gradient_boosting(
    x: np.ndarray,
    y: np.ndarray,
    num_rounds: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    num_classes: int = 0,
) -> ReferenceModel:
    """Fit gradient-boosted trees for regression or, if ``num_classes`` is set, for zero-based class labels."""
    targets = np.eye(num_classes)[y] if num_classes > 2 else y[:, None]
    inverse_link = (
        softmax if num_classes > 2 else sigmoid if num_classes else np.asarray
    )
    mean = targets.mean(axis=0)
    step_size = (
        learning_rate * (num_classes - 1) / num_classes
        if num_classes > 2
        else learning_rate
    )
    base_score = (
        np.log(mean)
        if num_classes > 2
        else np.log(mean / (1 - mean)) if num_classes else mean
    )
    stages = []
    scores = np.tile(base_score, (len(y), 1))

    def predict_stage(stage: list[ReferenceModel], x_new: np.ndarray) -> np.ndarray:
        return step_size * np.column_stack([model.predict(x_new) for model in stage])

    for _ in range(num_rounds):
        outputs = zip(targets.T, inverse_link(scores).T, strict=True)
        stages.append(
            [
                tree(
                    x,
                    y_true - y_pred,
                    max_depth,
                    y_pred * (1 - y_pred) if num_classes else None,
                )
                for y_true, y_pred in outputs
            ]
        )
        scores = scores + predict_stage(stages[-1], x)
    gains = sum(model.gains for stage in stages for model in stage)
    return ReferenceModel(
        lambda x_new: inverse_link(
            base_score + sum(predict_stage(stage, x_new) for stage in stages)
        ).squeeze(),
        gains,
    )
