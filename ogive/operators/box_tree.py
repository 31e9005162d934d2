"""A k-d tree with bounding boxes, used for spatial partitioning and nearest-neighbour search within partitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_LEAF_POINTS = 32
QUERY_CHUNK_SIZE = 1024
PAIR_CHUNK_SIZE = 16384


class KDTree:
    """A k-d tree that stores each node's split plane and the bounding box and label range of its subtree.

    Nodes are numbered breadth first. ``child`` holds the index of the first of two children, or 0 for a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.order = np.arange(len(points))
        spans, splits = [(0, len(points))], []
        for start, stop in spans:
            indices = self.order[start:stop]
            axis, threshold = (
                _choose_split_plane(points[indices])
                if stop - start > leaf_size
                else (0, np.inf)
            )
            is_left = points[indices, axis] <= threshold
            middle = start + int(np.count_nonzero(is_left))
            splits.append((len(spans) if middle < stop else 0, axis, threshold))
            if middle < stop:
                self.order[start:stop] = np.concatenate(
                    [indices[is_left], indices[~is_left]]
                )
                spans += [(start, middle), (middle, stop)]
        self.start, self.stop = np.array(spans).T
        self.child, self.axis, self.cut = map(np.array, zip(*splits, strict=True))

    def enclose(
        self,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        label_ranges: np.ndarray,
    ) -> None:
        """Set the bounding box and label range of each leaf, and propagate them up to the root."""
        self.low = np.full((len(self.child), low.shape[1]), np.inf)
        self.high = -self.low
        self.labels = np.tile(
            [np.iinfo(np.int64).max, np.iinfo(np.int64).min], (len(self.child), 1)
        )
        self.low[leaves] = low
        self.high[leaves] = high
        self.labels[leaves] = label_ranges
        levels = [np.flatnonzero(self.child[:1])]
        while len(levels[-1]):
            children = np.concatenate(
                [self.child[levels[-1]], self.child[levels[-1]] + 1]
            )
            levels.append(children[self.child[children] > 0])
        reductions = (
            (self.low, np.minimum),
            (self.high, np.maximum),
            *zip(self.labels.T, (np.minimum, np.maximum)),
        )
        for nodes in reversed(levels):
            for bounds, ufunc in reductions:
                bounds[nodes] = ufunc(
                    bounds[self.child[nodes]], bounds[self.child[nodes] + 1]
                )

    def locate(
        self, points: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each point's leaf. With ``labels``, avoid subtrees that contain only the point's own label."""
        nodes = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.child[nodes])):
            parents = nodes[active]
            go_right = points[active, self.axis[parents]] > self.cut[parents]
            if labels is not None:
                go_right ^= self._holds_only(
                    self.child[parents] + go_right, labels[active]
                )
            nodes[active] = self.child[parents] + go_right
        return nodes

    def reach(
        self, points: np.ndarray, squared_radii: np.ndarray, labels: np.ndarray | None
    ) -> list[np.ndarray]:
        """Return (point index, leaf, squared distance) arrays for all leaf boxes within each point's radius."""
        query_indices = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        results = []
        while len(query_indices):
            queries = points[query_indices]
            offsets = np.maximum(
                np.maximum(self.low[nodes] - queries, queries - self.high[nodes]), 0
            )
            squared_distances = np.einsum("ij,ij->i", offsets, offsets)
            in_range = squared_distances * (1 - 1e-12) <= squared_radii[query_indices]
            if labels is not None:
                in_range &= ~self._holds_only(nodes, labels[query_indices])
            children = self.child[nodes]
            leaf_mask = in_range & (children == 0)
            internal_mask = in_range & (children > 0)
            results.append(
                (
                    query_indices[leaf_mask],
                    nodes[leaf_mask],
                    squared_distances[leaf_mask],
                )
            )
            query_indices = np.tile(query_indices[internal_mask], 2)
            nodes = np.concatenate(
                [children[internal_mask], children[internal_mask] + 1]
            )
        return [np.concatenate(arrays) for arrays in zip(*results, strict=True)]

    def _holds_only(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return (self.labels[nodes, 0] >= labels) & (self.labels[nodes, 1] <= labels)


@dataclass(frozen=True)
class SearchParams:
    """Parameters of a search for the ``k`` nearest neighbours within ``radius``, with ties broken by smallest id.

    With ``slack``, the search is approximate: a neighbour may be up to ``1 + slack`` times as far as the true one.
    The result then depends on how the points are partitioned into cells, so the cell size is fixed at ``cell_rows``.
    With ``per_label``, only the best matches across all queries with the same label are needed.
    """

    k: int
    radius: float = np.inf
    slack: float = 0.0
    per_label: bool = False
    cell_rows: int = 1 << 16

    def squared_reach(self, radii: np.ndarray) -> np.ndarray:
        """Return the squared pruning radii, adjusted for ``slack``, for queries with matches within ``radii``."""
        return (radii / (1 + self.slack)) ** 2


class Matches(NamedTuple):
    """Parallel arrays of query indices (``askers``), stored point positions, and the distances between them."""

    askers: np.ndarray
    positions: np.ndarray
    distances: np.ndarray

    @classmethod
    def joined(cls, chunks: Sequence["Matches"]) -> "Matches":
        """Concatenate chunks of matches in order."""
        return cls(*map(np.concatenate, zip(*chunks, strict=True)))

    def take(self, indexer: np.ndarray) -> "Matches":
        """Select matches by index array or boolean mask."""
        return Matches(*(values[indexer] for values in self))


class PointIndex:
    """A nearest-neighbour index over the points of one task, stored in leaf order."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        tree = self.tree = KDTree(points, MAX_LEAF_POINTS)
        points = points[tree.order]
        self.ids = ids[tree.order]
        self.labels = labels[tree.order]
        self.coordinates = np.ascontiguousarray(points.T)
        leaves = np.flatnonzero(tree.child == 0)
        leaves = leaves[np.argsort(tree.start[leaves])]
        starts = tree.start[leaves]
        label_ranges = np.column_stack(
            [ufunc.reduceat(self.labels, starts) for ufunc in (np.minimum, np.maximum)]
        )
        tree.enclose(
            leaves,
            np.minimum.reduceat(points, starts),
            np.maximum.reduceat(points, starts),
            label_ranges,
        )

    def nearest(
        self,
        queries: np.ndarray,
        labels: np.ndarray | None,
        radii: np.ndarray,
        params: SearchParams,
    ) -> Matches:
        """Return matches sorted by query and distance, with original point positions. Equal labels never match."""
        results = []
        for start in range(0, len(queries), QUERY_CHUNK_SIZE):
            chunk = slice(start, start + QUERY_CHUNK_SIZE)
            matches = _ChunkSearch(
                self,
                queries[chunk],
                None if labels is None else labels[chunk],
                radii[chunk],
                params,
            ).run()
            results.append(
                Matches(
                    matches.askers + start,
                    self.tree.order[matches.positions],
                    matches.distances,
                )
            )
        return Matches.joined(results)


class _ChunkSearch:
    """Nearest-neighbour search for one chunk of queries. The search radii shrink as matches are found."""

    def __init__(
        self,
        index: PointIndex,
        queries: np.ndarray,
        labels: np.ndarray | None,
        radii: np.ndarray,
        params: SearchParams,
    ):
        self.index = index
        self.queries = queries
        self.labels = labels
        self.radii = radii
        self.search = params
        query_leaves = index.tree.locate(queries, labels)
        self.width = min(len(index.ids), 2 * MAX_LEAF_POINTS + 2 * params.k)
        window_starts = (
            index.tree.start[query_leaves] + index.tree.stop[query_leaves] - self.width
        ) // 2
        self.first = np.clip(window_starts, 0, len(index.ids) - self.width)

    def run(self) -> Matches:
        best = self._keep_best(self._around_home())
        query_indices, leaves, squared_distances = self.index.tree.reach(
            self.queries, self.search.squared_reach(self.radii), self.labels
        )
        # Scan the closest leaves first: they shrink the radius, which prunes most of the remaining leaves.
        for radius_fraction in (0.4, 1 + 1e-12):
            in_range = squared_distances <= self.search.squared_reach(
                radius_fraction * self.radii[query_indices]
            )
            chunks = np.array_split(
                np.flatnonzero(in_range),
                np.count_nonzero(in_range) // PAIR_CHUNK_SIZE + 1,
            )
            candidates = (
                self._in_leaves(query_indices[chunk], leaves[chunk]) for chunk in chunks
            )
            best = self._keep_best(Matches.joined([best, *candidates]))
            query_indices = query_indices[~in_range]
            leaves = leaves[~in_range]
            squared_distances = squared_distances[~in_range]
        return best

    def _around_home(self) -> Matches:
        """Search a window of ``width`` stored points around each query's leaf to get initial matches and radii."""
        query_indices = np.arange(len(self.queries))[:, None]
        kth = self.search.k - 1
        distances = self._distances(
            query_indices, self.first[:, None] + np.arange(self.width)
        )
        if self.width > kth:
            self.radii = np.fmin(self.radii, np.partition(distances, kth)[:, kth])
        query_indices, offsets = np.nonzero(distances <= self.radii[:, None])
        return Matches(
            query_indices,
            self.first[query_indices] + offsets,
            distances[query_indices, offsets],
        )

    def _in_leaves(self, query_indices: np.ndarray, leaves: np.ndarray) -> Matches:
        """Return matches in the given leaves, excluding points in the query's initial window."""
        starts = self.index.tree.start[leaves]
        sizes = self.index.tree.stop[leaves] - starts
        repeated_indices = np.repeat(query_indices, sizes)
        positions = np.arange(sizes.sum()) + np.repeat(
            starts - np.cumsum(sizes) + sizes, sizes
        )
        distances = self._distances(repeated_indices, positions)
        matches = Matches(repeated_indices, positions, distances).take(
            np.flatnonzero(distances <= self.radii[repeated_indices])
        )
        offsets = matches.positions - self.first[matches.askers]
        return matches.take((offsets < 0) | (offsets >= self.width))

    def _distances(
        self, query_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute Euclidean distances. Pairs with equal labels get NaN, so they fail every radius check."""
        axes = zip(self.index.coordinates, self.queries.T, strict=True)
        distances = np.sqrt(
            sum(
                (stored[positions] - query[query_indices]) ** 2
                for stored, query in axes
            )
        )
        if self.labels is not None:
            distances[self.index.labels[positions] == self.labels[query_indices]] = (
                np.nan
            )
        return distances

    def _keep_best(self, matches: Matches) -> Matches:
        """Return each query's top k matches in order, and shrink its radius to the k-th distance."""
        sort_keys = (
            self.index.ids[matches.positions],
            matches.distances,
            matches.askers.astype(np.uint16),
        )
        sorted_matches = matches.take(np.lexsort(sort_keys))
        starts = np.searchsorted(sorted_matches.askers, np.arange(len(self.queries)))
        ranks = np.arange(len(sorted_matches.askers)) - starts[sorted_matches.askers]
        kth_matches = sorted_matches.take(ranks == self.search.k - 1)
        self.radii = self.radii.copy()
        self.radii[kth_matches.askers] = np.minimum(
            self.radii[kth_matches.askers], kth_matches.distances
        )
        if self.search.per_label:
            label_indices = np.unique(self.labels, return_inverse=True)[1]
            min_radii = np.full(len(self.queries), np.inf)
            np.minimum.at(min_radii, label_indices, self.radii)
            self.radii = min_radii[label_indices]
        return sorted_matches.take(ranks < self.search.k)


def _choose_split_plane(points: np.ndarray) -> tuple[int, float]:
    """Return the widest axis and the threshold that splits the points most evenly without separating equal values."""
    axis = int(np.argmax(np.ptp(points, axis=0)))
    values = np.sort(points[:, axis])
    boundaries = np.flatnonzero(values[:-1] < values[1:])
    return axis, (
        values[boundaries[np.argmin(abs(2 * boundaries + 2 - len(values)))]]
        if len(boundaries)
        else np.inf
    )
