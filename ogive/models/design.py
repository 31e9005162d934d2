"""Design matrices for the linear solvers. Raw inputs are read once and encoded per sample within each task."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.operators.batches import (
    Moments,
    to_matrix,
    as_numbers,
    compute_batch_moments,
)
from ogive.operators.encoding import Encoder
from ogive.operators.sampling import ALL_ROWS, Samples
from ogive.validation import require

# The solvers keep a square matrix of all terms in memory. Spark ML's normal-equation solver has the same limit.
MAX_TERMS = 4096


class Design:
    """Training data for one or more samples, each paired with the encoder fitted on it."""

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        encoders: Sequence[Encoder],
        samples: Samples = ALL_ROWS,
    ):
        n_terms = max(len(encoder.terms) for encoder in encoders)
        require(
            n_terms <= MAX_TERMS,
            f"The features make {n_terms} terms; at most {MAX_TERMS} can be fitted.",
        )
        self.encoders = encoders
        label_and_weight_exprs = (
            f"{label} AS _label",
            f"{samples.membership} AS _weights",
        )
        self.inputs = rows.selectExpr(
            *encoders[0].raw_inputs(), *label_and_weight_exprs
        )

    def moments(self) -> list[Moments]:
        """Compute the moments of the terms and the label (last column) for every sample in a single pass."""
        sample_moments = compute_batch_moments(
            self.inputs, partial(_terms_with_label, self.encoders)
        )
        require(
            sample_moments and all(sample_moments), "A model has no rows to learn from."
        )
        require(
            all(np.isfinite(m.scatter).all() for m in sample_moments),
            "The columns hold infinite values.",
        )
        return sample_moments


def iter_sample_matrices(
    encoders: Sequence[Encoder], batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the design matrix, labels and weights of each sample's rows in a batch of ``Design.inputs``."""
    labels = as_numbers(batch["_label"])
    weights = to_matrix(batch["_weights"])
    for encoder, sample_weights in zip(encoders, weights.T, strict=True):
        rows = slice(None) if sample_weights.all() else np.flatnonzero(sample_weights)
        yield encoder.matrix(batch)[rows], labels[rows], sample_weights[rows]


def _terms_with_label(
    encoders: Sequence[Encoder], batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for terms, labels, weights in iter_sample_matrices(encoders, batch):
        yield np.column_stack([terms, labels]), weights
