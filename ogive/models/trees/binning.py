"""Discretize features into the bin indices that trees split on."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ogive.operators.batches import as_numbers
from ogive.operators.encoding import Encoder


def compute_bin_edges(values: np.ndarray, num_bins: int) -> list[float]:
    """Return bin edges at midpoints between adjacent distinct values.

    With at most ``num_bins`` distinct values, every midpoint is an edge. Otherwise the edges form ``num_bins`` quantile
    bins, and the outermost bins are halved repeatedly so that a small group in either tail can still be split off.
    """
    distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > num_bins:
        tail_probs = (
            0.5 ** np.arange(1, int(counts.sum() // num_bins).bit_length() + 1)
            / num_bins
        )
        probs = np.concatenate(
            [tail_probs, np.arange(1, num_bins) / num_bins, 1 - tail_probs]
        )
        quantile_idx = np.searchsorted(counts.cumsum(), probs * counts.sum())
        # A value frequent enough to fill a quantile bin gets a dedicated bin.
        lower_idx = np.intersect1d(
            lower_idx,
            [*quantile_idx, *np.flatnonzero(counts * num_bins >= counts.sum()) - 1],
        )
    low = distinct[lower_idx]
    high = distinct[lower_idx + 1]
    return np.minimum(low / 2 + high / 2, np.nextafter(high, -np.inf)).tolist()


@dataclass(frozen=True)
class Binning:
    """A global bin index: each numeric feature's intervals, then each categorical feature's levels and "other" bin.

    A split is identified by a bin index. A numeric split sends higher bins to the right. A categorical split sends only
    that level to the right, which is equivalent to splitting on the level's one-hot indicator.
    """

    edges: Sequence[Sequence[float]]
    levels: Sequence[int]

    @cached_property
    def starts(self) -> np.ndarray:
        """The offset of each feature's first bin, followed by the total number of bins."""
        return np.cumsum(
            [
                0,
                *(len(edges) + 1 for edges in self.edges),
                *(count + 1 for count in self.levels),
            ]
        )

    @cached_property
    def feature(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @cached_property
    def is_level(self) -> np.ndarray:
        """Whether each bin belongs to a categorical feature."""
        return self.feature >= len(self.edges)

    @cached_property
    def term(self) -> np.ndarray:
        """The encoder term index of each bin, or -1 for "other" bins, which have no indicator."""
        is_other = self.is_level & np.isin(np.arange(self.starts[-1]) + 1, self.starts)
        indicator_idx = len(self.edges) + np.cumsum(self.is_level & ~is_other) - 1
        return np.where(
            is_other, -1, np.where(self.is_level, indicator_idx, self.feature)
        )

    @cached_property
    def coarse_first(self) -> np.ndarray:
        """Feature indices sorted by ascending bin count."""
        return np.argsort(np.diff(self.starts), kind="stable")

    def threshold(self, split_bin: int) -> float:
        """Return the split's threshold. Rows whose term value exceeds it go right."""
        feature = self.feature[split_bin]
        return (
            0.5
            if self.is_level[split_bin]
            else self.edges[feature][split_bin - self.starts[feature]]
        )

    def bins(self, encoder: Encoder, inputs: Sequence[pa.Array]) -> np.ndarray:
        """Map the encoder's raw inputs to a matrix of bin indices with shape (features, rows)."""
        indices = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, filled(encoder, inputs), strict=True)
        ]
        for category, labels in zip(
            encoder.categories, inputs[len(indices) :], strict=False
        ):
            labels = (
                labels if category.fill is None else labels.fill_null(category.fill)
            )
            indices.append(
                pc.index_in(labels, pa.array(category.levels, labels.type)).fill_null(
                    len(category.levels)
                )
            )
        return (np.array(indices) + self.starts[:-1, None]).astype(
            np.min_scalar_type(self.starts[-1])
        )

    def keys(self, bins: np.ndarray) -> np.ndarray:
        """Encode each column of ``bins`` as a byte sort key, ordering by the features with the fewest bins first."""
        return np.ascontiguousarray(
            bins[self.coarse_first].T, bins.dtype.newbyteorder(">")
        ).view(np.uint8)

    def from_keys(self, keys: bytes) -> np.ndarray:
        """Decode the output of :meth:`keys` back into a bin matrix."""
        dtype = np.min_scalar_type(self.starts[-1])
        permuted_bins = (
            np.frombuffer(keys, dtype.newbyteorder(">"))
            .reshape(-1, len(self.coarse_first))
            .T
        )
        return np.ascontiguousarray(permuted_bins[np.argsort(self.coarse_first)], dtype)

    def goes_right(
        self, bins: np.ndarray, rows: np.ndarray | slice, split_bins: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each selected row (a column of ``bins``) goes right, given a shared split or one per row."""
        if isinstance(split_bins, int):
            values = bins[self.feature[split_bins]][rows]
            return (
                values == split_bins
                if self.is_level[split_bins]
                else values > split_bins
            )
        values = bins.take(self.feature.take(split_bins) * bins.shape[1] + rows)
        is_categorical = split_bins >= self.starts[len(self.edges)]
        return (values == split_bins) & is_categorical | (
            values > split_bins
        ) & ~is_categorical


def filled(encoder: Encoder, inputs: Sequence[pa.Array]) -> list[np.ndarray]:
    """Return the encoder's raw numeric inputs, unscaled and with missing values imputed."""
    numeric_inputs = zip(encoder.numbers, map(as_numbers, inputs), strict=False)
    return [
        np.where(np.isnan(values), feature.fill, values)
        for feature, values in numeric_inputs
    ]
