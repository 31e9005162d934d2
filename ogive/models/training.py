"""Fit machine-learning models on one or more samples of a table, sharing passes over the data where possible."""

import time
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.sql import quoted
from ogive.models import least_squares, likelihoods, sparse
from ogive.models.design import Design
from ogive.models.linear import LinearPredictor
from ogive.models.model import Model, Predictor
from ogive.models.nearest import NearestPredictor, build_training_points
from ogive.models.newton import LikelihoodFit, maximize
from ogive.models.target import Target
from ogive.models.trees.blocks import TrainingBlocks
from ogive.models.trees.boosting import fit_boosted
from ogive.models.trees.forest import fit_forests, fit_single_trees
from ogive.operators.encoding import (
    STANDARDIZED_PREPROCESSING,
    Preprocessing,
    learn_encoders,
)
from ogive.operators.sampling import ALL_ROWS, DEFAULT_SEED, Samples
from ogive.session import cached, run_concurrently
from ogive.tables import ROW_ID
from ogive.validation import require, warn_if_not_converged

# Default hyperparameters for each model family. A depth of None means unlimited. ``bins`` is the number of
# quantile bins per numeric feature in tree models, not counting the finer bins added in the tails.
DEFAULT_SETTINGS = {
    "linear": {},
    "ridge": {"penalty": 1.0},
    "lasso": {"penalty": 1.0},
    "logistic": {"inverse_penalty": 1.0},
    "decision_tree": {"depth": 4, "min_leaf": 1, "min_split": 2, "bins": 256},
    "random_forest": {"trees": 100, "depth": None, "min_leaf": 1, "bins": 256},
    "gradient_boosting": {"trees": 100, "rate": 0.1, "depth": 3, "bins": 256},
    "knn": {"neighbours": 5, "weights": "uniform"},
}
REGRESSORS = tuple(name for name in DEFAULT_SETTINGS if name != "logistic")
CLASSIFIERS = tuple(
    name for name in DEFAULT_SETTINGS if name not in ("linear", "ridge", "lasso")
)

_TREE_FAMILIES = ("gradient_boosting", "random_forest", "decision_tree")
_SOLVERS = {
    "linear": lambda moments: least_squares.fit_ols(moments).coefficients,
    "ridge": least_squares.ridge,
    "lasso": least_squares.lasso,
}


class ModelSpec:
    """A model family and its hyperparameters, e.g. ``ModelSpec("ridge", penalty=10)``."""

    def __init__(self, name: str, **settings: Any):
        require(
            name in DEFAULT_SETTINGS,
            f"Unknown model {name}; choose from {', '.join(DEFAULT_SETTINGS)}.",
        )
        unknown_keys = settings.keys() - DEFAULT_SETTINGS[name].keys()
        require(
            not unknown_keys,
            f"{name} has no setting called {', '.join(sorted(unknown_keys))}.",
        )
        numeric_values = [
            value for value in settings.values() if isinstance(value, int | float)
        ]
        require(
            min(numeric_values, default=1) > 0,
            f"The settings of {name} must be positive.",
        )
        require(
            settings.get("weights", "uniform") in ("uniform", "distance"),
            "Weights are uniform or distance.",
        )
        self.name = name
        self.settings: Mapping[str, Any] = DEFAULT_SETTINGS[name] | settings


@dataclass(frozen=True)
class FitResult:
    """The model fitted for one spec and sample, with the fit's start time from the monotonic clock."""

    spec: ModelSpec
    sample: int
    model: Model
    started: float = 0.0


_FitTask = Callable[[], list[FitResult]]


class Trainer:
    """Fits model specs on cached training rows, learning each sample's preprocessing from that sample only."""

    def __init__(
        self,
        rows: DataFrame,
        target: Target,
        features: Sequence[str],
        specs: Sequence[ModelSpec],
        preprocessing: Preprocessing = STANDARDIZED_PREPROCESSING,
        samples: Samples = ALL_ROWS,
        seed: int = DEFAULT_SEED,
        key: str = ROW_ID,
    ):
        self.rows = rows
        self.target = target
        self.specs = specs
        self.samples = samples
        self.seed = seed
        self.key = key

        allowed = CLASSIFIERS if target.classes else REGRESSORS
        require(specs, "Choose at least one model.")
        require(
            len(self._specs_of(allowed)) == len(specs),
            f"For {target.task}, choose from {', '.join(allowed)}.",
        )
        require(
            preprocessing.fill,
            "Machine-learning models need preprocessing that fills missing values.",
        )
        self.encoders = learn_encoders(rows, features, preprocessing, samples)

    def fit(self, then: Callable[[list[FitResult]], list] = list) -> list:
        """Fit every spec on every sample concurrently.

        The ``then`` callback receives the results of each fit task as soon as it finishes, so that large
        models can be scored and released from memory. The lists it returns are concatenated.
        """

        def run_task(task: _FitTask) -> list:
            start_time = time.monotonic()
            return then(
                [replace(fit_result, started=start_time) for fit_result in task()]
            )

        tasks = [*self._tree_tasks(), *self._neighbour_tasks(), *self._linear_tasks()]
        results = run_concurrently(*(partial(run_task, task) for task in tasks))
        return [item for result in results for item in result]

    def _specs_of(self, families: Container[str]) -> list[ModelSpec]:
        return [spec for spec in self.specs if spec.name in families]

    def _tree_tasks(self) -> Iterator[_FitTask]:
        """Yield tree fit tasks, slowest family first. Specs with the same family, bins and leaf size share a fit."""
        groups, blocks = {}, {}
        for spec in sorted(
            self._specs_of(_TREE_FAMILIES),
            key=lambda spec: _TREE_FAMILIES.index(spec.name),
        ):
            groups.setdefault(
                (spec.name, spec.settings["bins"], spec.settings.get("min_leaf")), []
            ).append(spec)
        for (family, bins, _), specs in groups.items():
            if bins not in blocks:
                prepare_blocks = partial(
                    TrainingBlocks.prepare,
                    self.rows,
                    self.target,
                    self.encoders,
                    self.samples,
                )
                blocks[bins] = prepare_blocks(bins, self.seed, self.key)
            if family == "gradient_boosting":
                yield partial(self._boost, specs, blocks[bins])
            else:
                fit_trees = partial(
                    self._grow,
                    fit_forests if family == "random_forest" else fit_single_trees,
                    specs,
                )
                yield from (
                    partial(fit_trees, sample, blocks[bins])
                    for sample in range(self.samples.count)
                )

    def _neighbour_tasks(self) -> Iterator[_FitTask]:
        if specs := self._specs_of(["knn"]):
            yield from (
                partial(self._memorize, specs, sample)
                for sample in range(self.samples.count)
            )

    def _linear_tasks(self) -> Iterator[_FitTask]:
        specs = self._specs_of([*_SOLVERS, "logistic"])
        if (
            specs
            and max(len(encoder.terms) for encoder in self.encoders)
            > sparse.MAX_DENSE_TERMS
        ):
            yield from (
                partial(self._fit_sparse, specs, sample)
                for sample in range(self.samples.count)
            )
        elif specs:
            yield partial(self._maximize if self.target.classes else self._solve, specs)

    def _fit_sparse(self, specs: list[ModelSpec], sample: int) -> list[FitResult]:
        design = sparse.SparseDesignMatrix(
            self.rows, self.target, self.encoders[sample], self.samples.weight(sample)
        )
        return [
            self._fitted(spec, sample, design.fit(spec.name, spec.settings))
            for spec in specs
        ]

    def _solve(self, specs: list[ModelSpec]) -> list[FitResult]:
        design = Design(self.rows, self.target.label, self.encoders, self.samples)
        return [
            self._fitted(
                spec,
                sample,
                LinearPredictor(
                    "identity", [_SOLVERS[spec.name](moments, **spec.settings)]
                ),
            )
            for sample, moments in enumerate(design.moments())
            for spec in specs
        ]

    def _maximize(self, specs: list[ModelSpec]) -> list[FitResult]:
        link = "logit"
        likelihood = likelihoods.logistic
        num_outputs = 1
        if self.target.has_many_classes:
            link = "softmax"
            likelihood = partial(likelihoods.multinomial, fixed=0)
            num_outputs = len(self.target.classes)
        spec_fits = []
        for sample, encoder in enumerate(self.encoders):
            penalty_mask = np.tile(np.arange(len(encoder.terms) + 1) > 0, num_outputs)
            for spec in specs:
                penalty = penalty_mask / spec.settings["inverse_penalty"]
                spec_fits.append(
                    (spec, LikelihoodFit(sample, np.zeros(len(penalty)), penalty))
                )
        design = Design(self.rows, self.target.label, self.encoders, self.samples)
        maximize(design, likelihood, [fit for _, fit in spec_fits])
        warn_if_not_converged(
            all(fit.settled for _, fit in spec_fits), "The logistic model"
        )
        return [
            self._fitted(
                spec,
                fit.sample,
                LinearPredictor(link, fit.parameters.reshape(num_outputs, -1)),
            )
            for spec, fit in spec_fits
        ]

    def _boost(self, specs: list[ModelSpec], blocks: TrainingBlocks) -> list[FitResult]:
        return [
            self._fitted(spec, sample, predictor)
            for sample, predictors in enumerate(
                fit_boosted(blocks, [spec.settings for spec in specs])
            )
            for spec, predictor in zip(specs, predictors, strict=True)
        ]

    def _grow(
        self,
        learner: Callable,
        specs: list[ModelSpec],
        sample: int,
        blocks: TrainingBlocks,
    ) -> list[FitResult]:
        predictors = learner(blocks, sample, [spec.settings for spec in specs])
        return [
            self._fitted(spec, sample, predictor)
            for spec, predictor in zip(specs, predictors, strict=True)
        ]

    def _memorize(self, specs: list[ModelSpec], sample: int) -> list[FitResult]:
        max_neighbours = max(spec.settings["neighbours"] for spec in specs)
        sampled_df = self.rows.selectExpr(
            "*",
            f"posexplode(array_repeat(0, {self.samples.weight(sample)})) AS (_draw, _)",
        )
        outcome_exprs = [f"{self.target.label} AS outcome"]
        unique_key = (
            f"IF(_draw = 0, {quoted(self.key)}, xxhash64({quoted(self.key)}, _draw))"
        )
        points = build_training_points(
            sampled_df, self.encoders[sample], max_neighbours, outcome_exprs, unique_key
        )
        make_predictor = partial(
            NearestPredictor,
            points,
            max_neighbours,
            class_count=len(self.target.classes),
        )
        return [
            self._fitted(spec, sample, make_predictor(**spec.settings))
            for spec in specs
        ]

    def _fitted(self, spec: ModelSpec, sample: int, predictor: Predictor) -> FitResult:
        return FitResult(
            spec,
            sample,
            Model(
                spec.name, self.target, self.encoders[sample], predictor, spec.settings
            ),
        )


def fit_models(
    df: DataFrame,
    target: Target,
    features: Sequence[str],
    specs: Sequence[ModelSpec],
    preprocessing: Preprocessing = STANDARDIZED_PREPROCESSING,
    key: str = ROW_ID,
) -> list[Model]:
    """Fit one model per spec on all rows that have a usable target."""
    with cached(target.usable_rows(df, features, key)) as train_df:
        make_trainer = partial(
            Trainer, train_df, target, features, specs, preprocessing, key=key
        )
        _, trainer = run_concurrently(partial(target.check, train_df), make_trainer)
        models = {result.spec: result.model for result in trainer.fit()}
    return [models[spec] for spec in specs]
