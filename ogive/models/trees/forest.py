"""Decision trees and random forests of any depth (after Panda, Herbach, Basu and Bayardo 2009).

Nodes with many cells are split by distributed passes over all blocks. Once a node's cells fit in one task, they are
shuffled to that task, which grows the whole subtree locally. Subtrees too large to collect remain in a DataFrame.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.models.trees.binning import Binning
from ogive.models.trees.blocks import (
    Block,
    TrainingBlocks,
    grow_level,
    deserialize_block,
)
from ogive.models.trees.growth import GrowthConfig, TreeBuilder, mixed
from ogive.models.trees.packing import (
    SUBTREE_SCHEMA,
    downcast_unsigned,
    pack_arrays,
    pack_tree,
    build_packed_batch,
    unpack,
    unpack_tree,
)
from ogive.models.trees.predictors import (
    PartitionedForest,
    SingleTree,
    TreeEnsemble,
    can_broadcast_trees,
    group_rows_by_leaf,
)
from ogive.models.trees.tree import Tree
from ogive.operators.sampling import hashes_to_poisson
from ogive.session import (
    checkpoint_with_metrics,
    limit_batch_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)

# Distributed passes continue until there can be this many subtrees, so even a single small tree keeps many tasks busy.
MIN_SUBTREES = 16
# Above this many open nodes, trees are spread over several passes to bound the histogram memory per task.
NODES_PER_PASS = 2048

Forest = TreeEnsemble | PartitionedForest


def fit_single_trees(
    blocks: TrainingBlocks, sample: int, settings: Sequence[Mapping]
) -> list[Forest]:
    """Fit decision trees that differ only in ``depth`` and ``min_split`` by growing one tree and pruning it."""
    config = GrowthConfig(
        blocks.outputs, _get_max_depth(settings), settings[0]["min_leaf"]
    )
    forest = _grow(
        blocks,
        _TreeGrowthContext(
            blocks.binnings[sample], config, sample, blocks.seed, resample=False
        ),
        1,
    )
    return [
        forest.model(SingleTree, 1, params["depth"], params["min_split"])
        for params in settings
    ]


def fit_forests(
    blocks: TrainingBlocks, sample: int, settings: Sequence[Mapping]
) -> list[Forest]:
    """Fit random forests that differ only in ``trees`` and ``depth`` by growing the largest and pruning it.

    Each tree trains on a Poisson bootstrap sample. For classifiers, each node considers sqrt(number of terms) terms.
    """
    binning = blocks.binnings[sample]
    max_terms = (
        max(math.isqrt(binning.term.max() + 1), 1) if blocks.target.classes else None
    )
    config = GrowthConfig(
        blocks.outputs, _get_max_depth(settings), settings[0]["min_leaf"], max_terms
    )
    forest = _grow(
        blocks,
        _TreeGrowthContext(binning, config, sample, blocks.seed, resample=True),
        max(s["trees"] for s in settings),
    )
    return [
        forest.model(TreeEnsemble, params["trees"], params["depth"], 2)
        for params in settings
    ]


def _get_max_depth(settings: Sequence[Mapping]) -> float:
    return max(params["depth"] or math.inf for params in settings)


@dataclass(frozen=True)
class _TrainedForest:
    """Complete trees, or only their top levels if the remaining nodes are in the ``subtrees`` DataFrame."""

    binning: Binning
    trees: Sequence[Tree]
    subtrees: DataFrame | None = None

    def model(
        self,
        model_class: type[TreeEnsemble],
        num_trees: int,
        depth: int | None,
        min_split: int,
    ) -> Forest:
        if self.subtrees is not None:
            subtrees_df = self.subtrees.where(f"tree < {num_trees}")
            return PartitionedForest(
                self.binning, self.trees[:num_trees], subtrees_df, depth, min_split
            )
        # The bootstrap sample of a tiny table may be empty. Such trees are excluded from the average.
        trees = [tree.cut_back(depth, min_split) for tree in self.trees[:num_trees]]
        return model_class(
            self.binning,
            trees,
            divisor=max(sum(bool(tree.rows[0]) for tree in trees), 1),
        )


@dataclass(frozen=True)
class _TreeGrowthContext:
    """State that tasks need to grow trees on one training sample."""

    binning: Binning
    rule: GrowthConfig
    sample: int
    seed: int
    resample: bool

    def lot(self, tree_id: int) -> np.uint64:
        """Return the random seed for one tree."""
        return mixed(mixed(np.array([self.seed])) + tree_id)[0]

    def rows(
        self, block: Block, tree_ids: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each tree's ID with the bins and statistics of its training cells. Resampling is per row."""
        cells = block[self.sample]
        for tree_id in tree_ids:
            draws = (
                hashes_to_poisson(mixed(cells.ids.view(np.uint64) ^ self.lot(tree_id)))
                if self.resample
                else 1
            )
            statistics = cells.sums(cells.weights * draws, self.rule.outputs)
            in_bag = np.flatnonzero(statistics[0] > 0)
            yield tree_id, cells.bins.take(in_bag, axis=1), statistics.take(
                in_bag, axis=1
            )

    def counted_rows(
        self, block: Block, tree_ids: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the output of :meth:`rows` with a cell count appended as the last statistic."""
        for tree_id, bins, statistics in self.rows(block, tree_ids):
            yield tree_id, bins, np.vstack([statistics, np.ones(bins.shape[1])])

    def deal(
        self,
        top_trees: Sequence[Tree],
        subtree_roots: Sequence[set[int]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Partition each block's rows by subtree. Each part starts with the block's first ID as a stable sort key."""
        for block in (
            deserialize_block(packed.as_py())
            for batch in batches
            for packed in batch["block"]
        ):
            first_id = block[self.sample].ids[:1]
            for tree_id, bins, statistics in self.rows(block, range(len(top_trees))):
                arrays = bins, downcast_unsigned(statistics[:1]), statistics[1:]
                parts = [
                    (
                        tree_id,
                        node,
                        pack_arrays(
                            first_id,
                            *(values.take(indices, axis=1) for values in arrays),
                        ),
                    )
                    for node, indices in group_rows_by_leaf(
                        top_trees[tree_id].leaves(self.binning, bins)
                    )
                    if node in subtree_roots[tree_id]
                ]
                yield build_packed_batch(parts, "tree", "node")

    def grow_subtree(
        self, builders: Sequence[TreeBuilder], group: pa.Table
    ) -> pa.Table:
        """Grow the subtree rooted at one node from all the parts that :meth:`deal` produced for it."""
        tree_id = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        parts = sorted(
            map(unpack, group["packed"].to_pylist()), key=lambda part: part[0][0]
        )
        _, bins, weights, outputs = map(np.hstack, zip(*parts, strict=True))
        builder = TreeBuilder(
            self.rule,
            1 + len(outputs),
            builders[tree_id].lots[node],
            builders[tree_id].depth[node],
        )
        tree = builder.finish(self.binning, bins, np.vstack([weights, outputs]))
        return pa.table(
            build_packed_batch(
                [(tree_id, node, len(tree), pack_tree(tree, builder.sums))],
                "tree",
                "node",
                "size",
            )
        )


def _grow(
    blocks: TrainingBlocks, context: _TreeGrowthContext, num_trees: int
) -> _TrainedForest:
    spark = blocks.table.sparkSession
    builders, subtree_roots = _grow_top_trees(blocks, context, num_trees)
    top_trees = [builder.tree() for builder in builders]
    if not any(subtree_roots):
        return _TrainedForest(context.binning, top_trees)

    limit_batch_bytes(spark)
    parts_df = blocks.table.mapInArrow(
        partial(context.deal, top_trees, subtree_roots),
        "tree int, node int, packed binary",
    )
    groups = parts_df.repartition(
        get_shuffle_partitions(spark), "tree", "node"
    ).groupBy("tree", "node")
    subtrees_df = groups.applyInArrow(
        lambda group: context.grow_subtree(builders, group), SUBTREE_SCHEMA
    )
    subtrees_df, num_nodes = checkpoint_with_metrics(
        subtrees_df, "coalesce(sum(size), 0)"
    )
    if not can_broadcast_trees(spark, num_nodes):
        return _TrainedForest(context.binning, top_trees, subtrees_df)
    subtrees_by_tree = [{} for _ in top_trees]
    for tree_id, node, _, packed in subtrees_df.collect():
        subtrees_by_tree[tree_id][node] = unpack_tree(packed)
    return _TrainedForest(
        context.binning, list(map(Tree.grafted, top_trees, subtrees_by_tree))
    )


def _grow_top_trees(
    blocks: TrainingBlocks, context: _TreeGrowthContext, num_trees: int
) -> tuple[list[TreeBuilder], list[set[int]]]:
    """Grow the top levels. Return the builders and, per tree, the leaves from which tasks will grow subtrees."""
    builders = [
        TreeBuilder(context.rule, 2 + context.rule.outputs, context.lot(tree_id))
        for tree_id in range(num_trees)
    ]
    subtree_roots = [set() for _ in builders]
    max_task_rows = get_max_task_rows(blocks.table.sparkSession)
    level = 0
    while True:
        for builder, roots in zip(builders, subtree_roots, strict=True):
            cell_counts = (
                builder.sums[-1, builder.open] if level else np.array([blocks.cells])
            )
            grow_locally = (cell_counts <= max_task_rows) & (
                num_trees << level >= MIN_SUBTREES
            )
            roots.update(builder.open[grow_locally].tolist())
            builder.open = builder.open[~grow_locally]
        active = [
            (tree_id, (context.binning, builder))
            for tree_id, builder in enumerate(builders)
            if len(builder.open)
        ]
        if not active:
            return builders, subtree_roots
        num_passes = min(
            math.ceil(sum(len(builder.open) for builder in builders) / NODES_PER_PASS),
            len(active),
        )
        for pass_index in range(num_passes):
            grow_level(
                blocks.rdd(), context.counted_rows, dict(active[pass_index::num_passes])
            )
        level += 1
