"""Exact Hamming-distance self-join of 64-bit fingerprints, with pivot-based pruning.

By the triangle inequality, the distance between two fingerprints is at least the difference between their distances to
any pivot. Each task therefore builds a table of pivot distances, prunes pairs that differ too much for any pivot, and
computes the exact distance only for the remaining candidates. To co-locate pairs in one task, the bits are split into
blocks: near-duplicate fingerprints must match on all but a few blocks, so they share a bucket for some block combination.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.functions.sql import array, columns
from ogive.llm.batches import map_groups, map_batches
from ogive.llm.groups import UnionFind
from ogive.llm.texts import offsets_to_parent_indices
from ogive.session import checkpoint, checkpoint_with_metrics
from ogive.validation import require

NUM_PIVOTS = 32
# More blocks give smaller buckets but replicate each row more often. The block count targets this bucket size.
TARGET_BUCKET_ROWS = 256
MAX_TABLES = 256


def find_hamming_edges(
    fingerprints: DataFrame,
    num_rows: int,
    max_distance: int,
    max_bucket_rows: int = 4096,
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has about ``num_rows`` rows and must be unique on ``fingerprint``. Buckets larger than
    ``max_bucket_rows`` are split recursively on the bits that vary within them, which bounds task size and loses no pairs.
    """
    require(
        0 <= max_distance < max_bucket_rows.bit_length(),
        "A bucket must hold 2 ** max_distance rows or more.",
    )
    masks = array(
        f"{mask}L"
        for mask in np.array(_table_masks(num_rows, max_distance), np.uint64).view(
            np.int64
        )
    )
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"{masks} AS masks"
    )
    finalized = []
    while True:
        pending = _assign_buckets(pending)
        oversized, num_oversized = _find_oversized_buckets(
            pending, max_distance, max_bucket_rows
        )
        if not num_oversized:
            break
        with_masks = checkpoint(pending.join(oversized, "bucket", "left"))
        finalized.append(with_masks.where("masks IS NULL").drop("masks"))
        pending = with_masks.where("masks IS NOT NULL")
    buckets = reduce(DataFrame.unionByName, finalized, pending)
    return map_groups(
        buckets,
        ["bucket"],
        partial(_find_bucket_edges, max_distance),
        "a long, b long",
        ["fingerprint"],
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each fingerprint to each of :data:`NUM_PIVOTS` fixed random pivots."""
    pivots = np.random.PCG64(0).random_raw(NUM_PIVOTS)
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def iter_candidate_pairs(
    buckets: np.ndarray, pivot_distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket index pairs whose distances to every pivot differ by at most ``max_distance``.

    Rows are scanned in order of distance to the first pivot, so the pairs it rules out are never generated.
    """
    sort_keys = buckets * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    left = np.arange(len(order))
    for lag in count(1):
        left = left[left + lag < len(order)]
        left = left[sort_keys[left + lag] - sort_keys[left] <= max_distance]
        if not len(left):
            return
        candidates = left[
            np.abs(pivot_distances[left] - pivot_distances[left + lag]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + lag]


def _find_bucket_edges(
    max_distance: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list[np.ndarray]]:
    signed = batch["fingerprint"].to_numpy()
    fingerprints = signed.view(np.uint64)
    union_find = UnionFind(len(signed))
    for left, right in iter_candidate_pairs(
        offsets_to_parent_indices(offsets),
        compute_pivot_distances(fingerprints),
        max_distance,
    ):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        union_find.link(left[is_match], right[is_match])
    yield [signed[endpoints] for endpoints in union_find.edges()]


def _split_bit_mask(mask: int, num_parts: int) -> list[int]:
    """Distribute the set bits of a 64-bit mask round-robin across ``num_parts`` masks."""
    set_bits = [1 << bit for bit in range(64) if mask >> bit & 1]
    return [sum(set_bits[part::num_parts]) for part in range(num_parts)]


def _table_masks(num_rows: int, max_distance: int) -> list[int]:
    """Return masks such that any two fingerprints within ``max_distance`` bits are equal under at least one."""
    masks = []
    for num_matching_blocks in count(1):
        blocks = _split_bit_mask(-1, max_distance + num_matching_blocks)
        candidate_masks = [
            sum(combination)
            for combination in combinations(blocks, num_matching_blocks)
        ]
        if len(candidate_masks) > MAX_TABLES:
            return masks
        masks = candidate_masks
        if num_rows <= TARGET_BUCKET_ROWS << masks[-1].bit_count():
            return masks


def _assign_buckets(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("fingerprint", "bucket", "explode(masks) AS mask")
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _find_oversized_buckets(
    df: DataFrame, max_distance: int, max_bucket_rows: int
) -> tuple[DataFrame, int]:
    """Return the oversized buckets with the ``masks`` to split them by, and the number of such buckets."""

    def compute_split_masks(batch: pa.RecordBatch) -> Iterator[list]:
        masks = [
            _split_bit_mask(bits, max_distance + 1)
            for bits in batch["varying"].to_pylist()
        ]
        yield [batch["bucket"], np.array(masks, np.uint64).view(np.int64).tolist()]

    varying_expr = "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    oversized = (
        df.groupBy("bucket")
        .agg(*columns("count(*) AS size", varying_expr))
        .where(f"size > {max_bucket_rows}")
    )
    return checkpoint_with_metrics(
        map_batches(oversized, compute_split_masks, "bucket long, masks array<long>"),
        "count(*)",
    )
