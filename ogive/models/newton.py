"""Newton's method for maximizing many likelihoods at once, with one pass over the data per iteration.

Spark ML has no negative binomial or ordinal model, and does not return the covariance matrix needed
for confidence intervals. Newton's method also reaches the exact optimum in about six passes, which
are shared by all folds and penalties of a hyperparameter search.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from ogive.models.design import Design, iter_sample_matrices
from ogive.models.likelihoods import Derivatives
from ogive.operators.batches import reduce_batches
from ogive.operators.encoding import Encoder
from ogive.validation import require

MAX_PASSES = 60

# Stop when the squared Newton decrement (the squared length of the next step, in standard errors) is below this.
TOLERANCE = 1e-12

# Directions whose eigenvalue is below this fraction of the largest are unidentified and are not updated.
MIN_CURVATURE = 1e-13

Likelihood = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Derivatives]


@dataclass
class LikelihoodFit:
    """Optimizer state for one fit on one sample. The L2 penalty term is ``sum(penalty * parameters**2) / 2``."""

    sample: int
    parameters: np.ndarray
    penalty: np.ndarray | float = 0.0
    value: float = -np.inf
    covariance: np.ndarray | None = None
    step: np.ndarray | float = 0.0
    decrement: float = np.inf
    directions: int = 0
    converged: bool = False

    @property
    def settled(self) -> bool:
        """Whether the Newton decrement is below the stopping tolerance."""
        return self.decrement < TOLERANCE

    def advance(
        self, log_likelihood: float, gradient: np.ndarray, information: np.ndarray
    ) -> None:
        """Given the derivatives at ``parameters + step``, accept the step, or halve it if it overshot."""
        candidate = self.parameters + self.step
        log_likelihood -= np.sum(self.penalty * candidate**2) / 2
        if not (
            log_likelihood >= self.value - 1e-12 * abs(self.value)
            and np.isfinite(information).all()
        ):
            require(
                self.covariance is not None,
                "The model cannot be fitted; check for infinite values.",
            )
            self.step = self.step / 2
            return
        gradient = gradient - self.penalty * candidate
        self.covariance, rank = _invert_information_matrix(
            information + np.diag(self.penalty * np.ones(len(candidate)))
        )
        self.directions = max(self.directions, rank)
        self.parameters = candidate
        self.value = float(log_likelihood)
        self.step = self.covariance @ gradient
        previous_decrement = self.decrement
        self.decrement = float(gradient @ self.step)
        if self.settled:
            # Convergence to a finite optimum is quadratic. If the optimum is at infinity, steps shrink only
            # by a constant factor, until the likelihood is flat in that direction and the rank drops.
            self.parameters = candidate + self.step
            self.converged = (
                self.decrement < 0.1 * previous_decrement and rank == self.directions
            )


def maximize(
    design: Design, likelihood: Likelihood, fits: Sequence[LikelihoodFit]
) -> None:
    """Update the fits in place until all meet the stopping tolerance or ``MAX_PASSES`` is reached."""
    for _ in range(MAX_PASSES):
        active_fits = [fit for fit in fits if not fit.settled]
        if not active_fits:
            return
        trials = [(fit.sample, fit.parameters + fit.step) for fit in active_fits]
        totals = reduce_batches(
            design.inputs,
            partial(_compute_derivatives, design.encoders, likelihood, trials),
        )
        require(totals and all(totals), "A model has no rows to learn from.")
        for fit, derivatives in zip(active_fits, totals, strict=True):
            fit.advance(*derivatives)


def _compute_derivatives(
    encoders: Sequence[Encoder],
    likelihood: Likelihood,
    trials: list[tuple[int, np.ndarray]],
    batch: pa.RecordBatch,
) -> list[Derivatives | None]:
    results = [None] * len(trials)
    with np.errstate(all="ignore"):
        for sample_index, (features, labels, weights) in enumerate(
            iter_sample_matrices(encoders, batch)
        ):
            x = np.column_stack([np.ones(len(features)), features])
            for i, (trial_sample_index, parameters) in enumerate(trials):
                if trial_sample_index == sample_index and len(x):
                    results[i] = likelihood(parameters, x, labels, weights)
    return results


def _invert_information_matrix(information: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the pseudo-inverse and rank, using absolute eigenvalues so that every step is an ascent direction."""
    scale = np.sqrt(abs(np.diag(information)))
    scale[scale == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(information / np.outer(scale, scale))
    mask = abs(eigvals) > MIN_CURVATURE * abs(eigvals).max()
    return (eigvecs[:, mask] / abs(eigvals[mask])) @ eigvecs[:, mask].T / np.outer(
        scale, scale
    ), int(mask.sum())
