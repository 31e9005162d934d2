"""Aggregate a DataFrame by summarizing each Arrow batch with NumPy and tree-reducing the partial results."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_FAN_IN = 64
# A centred sum of squares below this fraction of the uncentred sum has lost precision to cancellation.
MIN_STABLE_SPREAD_RATIO = 1e-4

_PARTIAL_SCHEMA = "part long, summaries binary"

Summaries = list[tuple | None]


@dataclass(frozen=True)
class Moments:
    """Row count, column means and centred cross-products of a matrix."""

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    def of_columns(self, indices: list[int]) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )


class PairMoments(NamedTuple):
    """Pairwise-complete moments: entry ``[i, j]`` of each matrix covers the rows where both columns are present.

    The fields hold the row count, the mean and centred sum of squares of column ``i``, and the centred cross-product.
    """

    rows: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    product: np.ndarray


def add_parts(left: tuple, right: tuple) -> tuple:
    """Merge two partial summaries by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summaries],
    merge: Callable[[tuple, tuple], tuple] = add_parts,
) -> Summaries:
    """Compute several summaries of a scanned or cached DataFrame in one pass.

    For each summary, ``summarize`` returns a tuple of numbers and arrays, or None if the batch has no
    rows for it. Partial results are tree-reduced on the executors until few remain. The merge order is
    fixed, so results are bitwise reproducible. An empty DataFrame yields an empty list.
    """

    def merge_lists(left: Summaries, right: Summaries) -> Summaries:
        if not (left and right):
            return left or right
        return [
            merge(a, b) if a and b else a or b for a, b in zip(left, right, strict=True)
        ]

    def merge_all(partials: Iterable[Summaries]) -> Summaries:
        return reduce(merge_lists, partials, [])

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = merge_all(summarize(batch) for batch in batches if batch.num_rows)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "summaries": [pickle.dumps(summaries)],
            }
        )

    def reduce_group(group: pa.Table) -> pa.Table:
        summaries = merge_all(
            pickle.loads(pickled.as_py())
            for pickled in group.sort_by("part")["summaries"]
        )
        return pa.table(
            {"part": group["merged"][:1], "summaries": [pickle.dumps(summaries)]}
        )

    partials_df = df.mapInArrow(reduce_partition, _PARTIAL_SCHEMA)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > MERGE_FAN_IN:
        grouped = partials_df.selectExpr(
            "*", f"part DIV {MERGE_FAN_IN} AS merged"
        ).groupBy("merged")
        partials_df = grouped.applyInArrow(reduce_group, _PARTIAL_SCHEMA)
        num_partials = -(-num_partials // MERGE_FAN_IN)
    return merge_all(
        pickle.loads(pickled) for _, pickled in sorted(partials_df.collect())
    )


def compute_batch_moments(
    df: DataFrame,
    to_matrices: Callable[
        [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray | None]]
    ],
) -> list[Moments | None]:
    """Compute the moments of each ``(rows, row weights or None)`` pair that ``to_matrices`` extracts from a batch."""
    summaries = reduce_batches(
        df,
        lambda batch: [_summarize_moments(*matrix) for matrix in to_matrices(batch)],
        _merge_moments,
    )
    return [summary and Moments(*summary) for summary in summaries]


def compute_point_moments(df: DataFrame, point: str) -> Moments:
    """Compute the moments of an array expression over a non-empty DataFrame."""
    return compute_batch_moments(
        df.selectExpr(f"{point} AS point"), lambda batch: [(to_matrix(batch[0]), None)]
    )[0]


def compute_pair_moments(df: DataFrame) -> PairMoments:
    """Compute the moments of all pairs of numeric columns in one pass, treating non-finite values as missing."""
    summaries = reduce_batches(
        df, lambda batch: [_summarize_pair_moments(batch)], _merge_pair_moments
    )
    return PairMoments(
        *(
            summaries[0]
            if summaries
            else np.zeros((4, len(df.columns), len(df.columns)))
        )
    )


def as_numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a float array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False).astype(float, copy=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return as_numbers(list_array.flatten()).reshape(len(list_array), -1)


def map_points(
    func: Callable[[np.ndarray], np.ndarray], return_type: str, point: str
) -> Column:
    """Apply ``func`` to an array expression as an Arrow UDF. It must map a NumPy matrix to one value per row."""

    @F.arrow_udf(return_type)
    def points_udf(points: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(points)))

    return points_udf(F.expr(point))


def _summarize_moments(rows: np.ndarray, weights: np.ndarray | None) -> tuple | None:
    if not len(rows):
        return None
    weights = np.ones(len(rows)) if weights is None else weights
    # Shift by the first row so that a constant column has exactly zero variance.
    shifted = rows - rows[0]
    shifted_mean = weights @ shifted / weights.sum()
    centred = shifted - shifted_mean
    return float(weights.sum()), rows[0] + shifted_mean, (centred.T * weights) @ centred


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1979) to avoid catastrophic cancellation."""
    (left_count, left_mean, left_scatter), (right_count, right_mean, right_scatter) = (
        left,
        right,
    )
    count = left_count + right_count
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (left_count * right_count / count)
    return (
        count,
        left_mean + delta * (right_count / count),
        left_scatter + right_scatter + between_scatter,
    )


def _summarize_pair_moments(batch: pa.RecordBatch) -> tuple:
    """Compute all pairwise moments with four matrix products, then recompute numerically unstable pairs one by one."""
    values = np.column_stack([as_numbers(column) for column in batch.columns])
    is_finite = np.isfinite(values)
    values = np.where(is_finite, values, 0)
    origin = values[is_finite.argmax(axis=0), np.arange(batch.num_columns)]
    shifted = (values - origin) * is_finite
    indicators = is_finite.astype(float)
    counts = indicators.T @ indicators
    sums = shifted.T @ indicators
    sum_squares = (shifted**2).T @ indicators
    shifted_mean = sums / np.maximum(counts, 1)
    mean = np.where(counts > 0, origin[:, None] + shifted_mean, 0)
    spread = sum_squares - shifted_mean * sums
    product = shifted.T @ shifted - shifted_mean * sums.T

    is_unstable = spread < MIN_STABLE_SPREAD_RATIO * sum_squares
    for i, j in np.argwhere(np.triu(is_unstable | is_unstable.T)):
        _, pair_means, scatter = _summarize_moments(
            values[:, [i, j]][is_finite[:, i] & is_finite[:, j]], None
        )
        pair_index = [i, j], [j, i]
        mean[pair_index], spread[pair_index], product[pair_index] = (
            pair_means,
            np.diag(scatter),
            scatter[0, 1],
        )
    return counts, mean, spread, product


def _merge_pair_moments(left: tuple, right: tuple) -> tuple:
    left = PairMoments(*left)
    right = PairMoments(*right)
    counts = left.rows + right.rows
    delta = right.mean - left.mean
    mean_shift = delta * (right.rows / np.maximum(counts, 1))
    spread = left.spread + right.spread + left.rows * mean_shift * delta
    return (
        counts,
        left.mean + mean_shift,
        spread,
        left.product + right.product + left.rows * mean_shift * delta.T,
    )
