"""Histogram-based split finding and level-wise tree growth.

A row's statistics are its weight, its weighted outputs, and any extra sums that a learner needs per node. Splits
minimise the squared error of the outputs, which for class indicators is equivalent to the Gini impurity.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ogive.models.trees.binning import Binning
from ogive.models.trees.tree import Tree

# Differences below this fraction of the outputs' magnitude are rounding error. They never split a node or break a tie.
GAIN_TOLERANCE = 1e-9
# Each subtree level is searched in chunks of whole nodes with about this many rows, so that they fit in the CPU cache.
PIECE_ROWS = 8192

# Sparse histogram: sorted keys ``slot * bins + bin`` of the non-empty (open node, bin) pairs, and a column of sums each.
Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GrowthConfig:
    """Tree growth parameters. Each node samples ``tried`` of the terms that can split it, or uses all if it is None."""

    outputs: int
    depth: float = math.inf
    min_leaf: int = 1
    tried: int | None = None


class NodeSplits(NamedTuple):
    """Best split per non-empty slot: summed statistics, cut (-1 if none), gain, and the right child's sums."""

    slots: np.ndarray
    totals: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    right: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash ``values`` to deterministic pseudorandom integers with the SplitMix64 finaliser."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def build_histogram(
    binning: Binning, bins: np.ndarray, slots: np.ndarray, statistics: np.ndarray
) -> Histogram:
    """Sum row statistics by open node and bin. ``slots`` identifies each row's open node."""
    offsets = slots.astype(np.int64, copy=False) * binning.starts[-1]
    size = (slots.max() + 1) * binning.starts[-1]
    if size > len(slots):
        return _sum_by_key((offsets + bins).ravel(), np.tile(statistics, len(bins)))
    totals = np.zeros((len(statistics), size))
    for keys in (offsets + feature_bins for feature_bins in bins):
        for total, row in zip(totals, statistics, strict=True):
            total += np.bincount(keys, row, size)
    occupied = np.flatnonzero(totals[0] > 0)
    return occupied, totals.take(occupied, axis=1)


def merge_histograms(left: Histogram, right: Histogram) -> Histogram:
    """Merge two histograms by summing their statistics per key."""
    return _sum_by_key(*map(np.hstack, zip(left, right, strict=True)))


def find_best_splits(
    binning: Binning, rule: GrowthConfig, seeds: np.ndarray, histogram: Histogram
) -> NodeSplits:
    """Find the best valid split for every node in a histogram. ``seeds`` holds each slot's random seed."""
    keys, sums = histogram
    slot = keys // binning.starts[-1]
    bin_id = keys - slot * binning.starts[-1]
    term = binning.term[bin_id]
    node_starts, node = _find_runs(slot)
    term_starts, term_run = _find_runs(slot * binning.starts[-1] + term)
    totals = np.add.reduceat(sums, node_starts, axis=1) / (len(binning.starts) - 1)
    cumulative = sums.cumsum(axis=1)
    prefix = cumulative - (cumulative - sums).take(term_starts[term_run], axis=1)
    remainder = totals.take(node, axis=1) - prefix

    valid = np.flatnonzero(
        (np.minimum(prefix[0], remainder[0]) >= rule.min_leaf) & (term >= 0)
    )
    (left_rows, *left), (right_rows, *right) = (
        side[: rule.outputs + 1].take(valid, 1) for side in (prefix, remainder)
    )
    distance = sum(
        (a / left_rows - b / right_rows) ** 2 for a, b in zip(left, right, strict=True)
    )
    above_tolerance = (
        distance
        > (GAIN_TOLERANCE * np.abs(sums[1 : rule.outputs + 1] / sums[0]).max()) ** 2
    )
    gains = np.zeros(len(bin_id))
    gains[valid] = (
        distance * above_tolerance * left_rows * right_rows / (left_rows + right_rows)
    )

    term_gains = _max_per_run(gains, term_run)
    draws = (
        mixed(seeds[slot[term_starts]] + term[term_starts].astype(np.uint64)) / 2.0**64
    )
    scores = (
        term_gains
        * (1 + GAIN_TOLERANCE * draws)
        * _sample_candidate_terms(node[term_starts], term_gains > 0, draws, rule.tried)
    )
    best_term = _first_index_at_least(
        scores, _max_per_run(scores, node[term_starts]), node[term_starts]
    )
    thresholds = np.full(len(term_gains), np.nan)
    thresholds[best_term] = term_gains[best_term] * (1 - GAIN_TOLERANCE)
    best = _first_index_at_least(gains, thresholds, term_run)

    # Numeric features are split midway between the best bin and the node's next non-empty bin.
    is_level = binning.is_level[bin_id[best]]
    next_bin = bin_id[np.minimum(best + 1, len(bin_id) - 1)]
    cuts = np.where(
        gains[best] > 0,
        np.where(is_level, bin_id[best], (bin_id[best] + next_bin - 1) // 2),
        -1,
    )
    right = np.where(is_level, prefix.take(best, axis=1), remainder.take(best, axis=1))
    return NodeSplits(slot[node_starts], totals, cuts, gains[best], right)


class TreeBuilder:
    """Build a tree level by level. ``open`` lists the nodes awaiting a split, and a node's index in it is its slot.

    A node's seed (in ``lots``) is derived from its path, so a subtree is identical regardless of where it is grown.
    """

    def __init__(
        self, rule: GrowthConfig, num_statistics: int, seed: int, depth: int = 0
    ):
        self.rule = rule
        self.open = np.zeros(1, np.int64)
        self.cut, self.child = np.zeros((2, 1), np.int32)
        self.depth = np.array([depth], np.int32)
        self.lots = np.array([seed], np.uint64)
        self.gain = np.zeros(1)
        self.sums = np.zeros((num_statistics, 1))

    def extend(self, splits: NodeSplits) -> None:
        """Split the open nodes that have a cut, and open the children that are within the growth limits."""
        self.sums[:, self.open[splits.slots]] = splits.totals
        has_split = splits.cuts >= 0
        parents = self.open[splits.slots[has_split]]
        right = splits.right.compress(has_split, axis=1)
        children = len(self.child) + np.arange(2 * len(parents))
        self.cut[parents], self.gain[parents] = (
            splits.cuts[has_split],
            splits.gains[has_split],
        )
        self.child[parents] = children[::2]

        padding = np.zeros(len(children), np.int32)
        self.cut, self.child, self.gain = (
            np.append(values, padding) for values in (self.cut, self.child, self.gain)
        )
        self.depth = np.append(self.depth, self.depth[parents].repeat(2) + 1)
        self.lots = np.append(
            self.lots,
            mixed(self.lots[parents, None] * 2 + np.arange(2, dtype=np.uint64)),
        )
        child_sums = np.stack(
            [splits.totals.compress(has_split, axis=1) - right, right], axis=2
        )
        self.sums = np.hstack(
            [self.sums, child_sums.reshape(len(right), len(children))]
        )
        can_split = (self.depth[children] < self.rule.depth) & (
            self.sums[0, children] >= 2 * self.rule.min_leaf
        )
        self.open = children[can_split]

    def slots(self) -> np.ndarray:
        """Return the slot of each node, or -1 if it is not open."""
        slots = np.full(len(self.child), -1)
        slots[self.open] = np.arange(len(self.open))
        return slots

    def tree(self, value: np.ndarray | None = None) -> Tree:
        """Return the tree built so far. ``value`` defaults to each node's mean outputs."""
        means = (self.sums[1 : self.rule.outputs + 1] / np.maximum(self.sums[0], 1)).T
        return Tree(
            self.cut,
            self.child,
            self.depth,
            self.sums[0],
            self.gain,
            means if value is None else value,
        )

    def finish(
        self, binning: Binning, bins: np.ndarray, statistics: np.ndarray
    ) -> Tree:
        """Grow the complete tree from in-memory rows. The builder must not have been extended yet."""
        slots = np.zeros(bins.shape[1], np.int64)
        leaf_ids = []
        leaf_stats = []
        while len(slots):
            nodes = self.open[slots]
            self.extend(self._search(binning, bins, slots, statistics))
            child = self.child[nodes]
            nodes = np.where(
                child > 0,
                child
                + binning.goes_right(bins, np.arange(len(nodes)), self.cut[nodes]),
                nodes,
            )
            if is_large := len(nodes) > PIECE_ROWS:
                self.open = self.open[
                    np.bincount(nodes, minlength=len(self.child))[self.open] > 1
                ]
            slots = self.slots()[nodes]
            active = np.flatnonzero(slots >= 0)
            finished = np.flatnonzero(slots < 0)
            if is_large:
                active = active[
                    np.argsort(
                        slots[active].astype(np.min_scalar_type(len(self.open))),
                        kind="stable",
                    )
                ]
            leaf_ids.append(nodes[finished])
            leaf_stats.append(statistics.take(finished, axis=1))
            slots = slots[active]
            bins = bins.take(active, axis=1)
            statistics = statistics.take(active, axis=1)
        # Recompute leaf sums from their rows, because the rounding error from subtraction compresses poorly.
        leaves, sums = _sum_by_key(np.concatenate(leaf_ids), np.hstack(leaf_stats))
        self.sums[:, leaves] = sums
        return self.tree()

    def _search(
        self,
        binning: Binning,
        bins: np.ndarray,
        slots: np.ndarray,
        statistics: np.ndarray,
    ) -> NodeSplits:
        """Find the best splits of the open nodes. Inputs of more than ``PIECE_ROWS`` rows must be sorted by slot."""
        bounds = {0, *slots.searchsorted(slots[PIECE_ROWS::PIECE_ROWS]), len(slots)}
        chunk_splits = []
        for start, stop in pairwise(sorted(bounds)):
            first = slots[start:stop].min()
            last = slots[start:stop].max()
            histogram = build_histogram(
                binning,
                bins[:, start:stop],
                slots[start:stop] - first,
                statistics[:, start:stop],
            )
            splits = find_best_splits(
                binning, self.rule, self.lots[self.open[first : last + 1]], histogram
            )
            chunk_splits.append(splits._replace(slots=splits.slots + first))
        return NodeSplits(*map(np.hstack, zip(*chunk_splits, strict=True)))


def _sum_by_key(keys: np.ndarray, sums: np.ndarray) -> Histogram:
    if keys.max() < 4 * len(keys):
        totals = [np.bincount(keys, row) for row in sums]
        occupied = np.flatnonzero(totals[0] > 0)
        return occupied, np.array([row[occupied] for row in totals])
    # Packing each key's index into the low bits gives a stable sort that is much faster than argsort.
    bits = len(keys).bit_length()
    packed = np.sort(keys << bits | np.arange(len(keys)))
    (starts, run), order = _find_runs(packed >> bits), packed & (1 << bits) - 1
    return packed[starts] >> bits, np.array(
        [np.bincount(run, row[order]) for row in sums]
    )


def _run_start_mask(keys: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return is_first


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys, and the run ID of each key."""
    is_first = _run_start_mask(keys)
    return np.flatnonzero(is_first), is_first.astype(np.int64).cumsum() - 1


def _max_per_run(values: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Return the maximum of each run. Values must be non-negative."""
    maxima = np.zeros(run[-1] + 1)
    np.maximum.at(maxima, run, values)
    return maxima


def _first_index_at_least(
    values: np.ndarray, thresholds: np.ndarray, run: np.ndarray
) -> np.ndarray:
    """Return the index of the first value in each run that meets the run's threshold, skipping runs with none."""
    matches = np.flatnonzero(values >= thresholds[run])
    return matches.compress(_run_start_mask(run[matches]))


def _sample_candidate_terms(
    node: np.ndarray, can_split: np.ndarray, draws: np.ndarray, max_terms: int | None
) -> np.ndarray:
    """Return a mask selecting, per node, up to ``max_terms`` terms that can split it, lowest random draw first."""
    if max_terms is None:
        return can_split
    order = np.flatnonzero(can_split)[np.argsort((node + draws / 2)[can_split])]
    starts, run = _find_runs(node[order])
    selected = np.zeros(len(node), bool)
    selected[order[np.arange(len(order)) - starts[run] < max_terms]] = True
    return selected
