"""A binary tree stored as parallel arrays indexed by node."""

import math
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from ogive.models.trees.binning import Binning

# One row per tree, or per subtree rooted at ``node`` of ``tree``.
TREE_SCHEMA = """
    tree int, node int,
    cut array<int>, child array<int>, depth array<int>, rows array<double>, gain array<double>, value array<double>
"""

# Up to this many nodes, evaluating every split on all rows is faster than traversing the tree for each row.
_SMALL_TREE_NODES = 31
# When more than this many rows reach a node, its split is evaluated on them as one batch.
_LARGE_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Tree:
    """A binary tree rooted at node 0. ``child`` is the left child's index (0 at a leaf), and ``child + 1`` the right's.

    ``cut`` identifies the split, ``gain`` is its reduction in squared error, and ``value`` has one column per output.
    """

    cut: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    rows: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.child)

    def leaves(self, binning: Binning, bins: np.ndarray) -> np.ndarray:
        """Return the leaf that each column of ``bins`` reaches."""
        if len(self) <= _SMALL_TREE_NODES:
            nodes = np.zeros(bins.shape[1], np.int8)
            for node in np.flatnonzero(self.child).tolist():
                right = binning.goes_right(bins, slice(None), int(self.cut[node]))
                nodes += (nodes == node) * (right + np.int8(self.child[node] - node))
            return nodes
        nodes = np.zeros(bins.shape[1], np.int64)
        bins = np.ascontiguousarray(bins)
        stack = [(0, np.arange(bins.shape[1]))]
        while stack:
            node, rows = stack.pop()
            if (child := int(self.child[node])) and len(rows) > _LARGE_BATCH_ROWS:
                right = binning.goes_right(bins, rows, int(self.cut[node]))
                stack += [
                    (child, rows.compress(~right)),
                    (child + 1, rows.compress(right)),
                ]
            else:
                nodes[rows] = node
        active = np.flatnonzero(self.child[nodes] > 0)
        while len(active):
            current = nodes[active]
            current = self.child[current].astype(np.int64) + binning.goes_right(
                bins, active, self.cut[current]
            )
            nodes[active] = current
            active = active.compress(self.child[current] > 0)
        return nodes

    def reachable(
        self, binning: Binning, bins: np.ndarray, free_features: Container[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with a mask of the ``bins`` columns reaching it, taking both branches on ``free_features``."""
        stack = [(0, np.ones(bins.shape[1], bool))]
        while stack:
            node, mask = stack.pop()
            child = int(self.child[node])
            cut = int(self.cut[node])
            if not child:
                yield node, mask
            elif binning.feature[cut] in free_features:
                stack += [(child, mask), (child + 1, mask)]
            else:
                right = mask & binning.goes_right(bins, slice(None), cut)
                stack += [(child, mask ^ right), (child + 1, right)]

    def for_scoring(self) -> "Tree":
        """Return a compact tree without the node depths, row counts and gains, which scoring does not need."""
        cut = self.cut.astype(np.min_scalar_type(self.cut.max()))
        return Tree(
            cut, self.child, self.depth[:0], self.rows[:0], self.gain[:0], self.value
        )

    def gains(self, binning: Binning) -> np.ndarray:
        """Return the total reduction in squared error from the splits on each term."""
        is_split = self.child > 0
        return np.bincount(
            binning.term[self.cut[is_split]],
            self.gain[is_split],
            binning.term.max() + 1,
        )

    def cut_back(self, depth: int | None, min_split: int = 2) -> "Tree":
        """Return the tree pruned as if it had been grown with these ``depth`` and ``min_split`` limits."""
        is_split = (
            (self.child > 0)
            & (self.depth < (depth or math.inf))
            & (self.rows >= min_split)
        )
        if 2 * np.count_nonzero(is_split) + 1 == len(self):
            return self
        keep_mask = np.zeros(len(self), bool)
        keep_mask[0] = keep_mask[self.child[is_split]] = keep_mask[
            self.child[is_split] + 1
        ] = True
        reindexed = replace(
            self, child=(keep_mask.cumsum(dtype=np.int32) - 1)[self.child] * is_split
        )
        return Tree(*(values[keep_mask] for values in vars(reindexed).values()))

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a copy of the tree with each leaf in ``subtrees`` replaced by the subtree grown from it."""
        top = {name: values.copy() for name, values in vars(self).items()}
        parts, size = [top], len(self)
        for node, subtree in sorted(subtrees.items()):
            reindexed = vars(
                replace(subtree, child=(subtree.child + size - 1) * (subtree.child > 0))
            )
            for name, values in reindexed.items():
                top[name][node] = values[0]
            parts.append({name: values[1:] for name, values in reindexed.items()})
            size += len(subtree) - 1
        return Tree(*(np.concatenate([part[name] for part in parts]) for name in top))


def trees_to_rows(trees: Mapping[tuple[int, int], Tree]) -> pa.Table:
    """Convert trees keyed by ``(tree, node)`` to an Arrow table with :data:`TREE_SCHEMA`."""

    def to_list_array(parts: Sequence[np.ndarray]) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(np.size, parts)]), np.concatenate(parts, axis=None)
        )

    key_columns = dict(
        zip(("tree", "node"), np.array(list(trees), np.int32).T, strict=True)
    )
    return pa.table(
        key_columns
        | {
            name: to_list_array([vars(tree)[name] for tree in trees.values()])
            for name in Tree.__match_args__
        }
    )


def trees_from_rows(rows: pa.Table | pa.RecordBatch) -> dict[tuple[int, int], Tree]:
    """Rebuild trees keyed by ``(tree, node)`` from the output of :func:`trees_to_rows`."""
    trees = {}
    for tree_id, node, *fields in zip(
        *(rows[name] for name in ("tree", "node", *Tree.__match_args__)), strict=True
    ):
        *node_arrays, value = (field.values.to_numpy() for field in fields)
        trees[tree_id.as_py(), node.as_py()] = Tree(
            *node_arrays, value.reshape(len(node_arrays[0]), -1)
        )
    return trees
