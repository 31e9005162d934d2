"""Fitted tree models: scoring, feature importances, saving and loading."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ogive.functions.sql import columns, quoted
from ogive.models.trees.binning import Binning
from ogive.models.trees.packing import (
    SUBTREE_SCHEMA,
    downcast_unsigned,
    pack_arrays,
    pack_tree,
    build_packed_batch,
    unpack,
    unpack_tree,
)
from ogive.models.trees.tree import TREE_SCHEMA, Tree, trees_from_rows, trees_to_rows
from ogive.operators.batches import reduce_batches
from ogive.operators.encoding import Encoder
from ogive.operators.joins import lookup_join
from ogive.session import (
    checkpoint,
    checkpoint_with_metrics,
    limit_batch_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)
from ogive.sources.files import Folder

# A model is broadcast if its node count is at most this multiple of the per-task row limit.
NODES_PER_TASK_ROW = 16

HelperColumns = dict[str, Callable[[DataFrame], DataFrame]]


def can_broadcast_trees(spark: SparkSession, num_nodes: int) -> bool:
    """Return whether trees with ``num_nodes`` nodes in total are small enough to send to every task."""
    return num_nodes <= NODES_PER_TASK_ROW * get_max_task_rows(spark)


def apply_inverse_link(link: str, scores: np.ndarray) -> np.ndarray:
    """Convert scores (one row per output) to probabilities for ``logit`` or ``softmax``, else return them unchanged."""
    if link == "softmax":
        odds = np.exp(scores - scores.max(axis=0))
        return odds / odds.sum(axis=0)
    return 0.5 + 0.5 * np.tanh(scores / 2) if link == "logit" else scores


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees broadcast to every task. A row's score is ``start + sum(leaf values) / divisor``."""

    binning: Binning
    trees: Sequence[Tree]
    start: Sequence[float] = (0.0,)
    divisor: int = 1
    link: str = "identity"

    @property
    def parameters(self) -> list[Sequence]:
        """The fitted parameters that determine the predictions."""
        return [
            self.start,
            *self.binning.edges,
            *(part for tree in self.trees for part in (tree.cut, tree.value)),
        ]

    def helpers(self, encoder: Encoder) -> HelperColumns:
        """Return the helper column for the model's output. It is a plain projection, so it supports streaming."""
        return {
            _helper_column_name(self): partial(
                self.with_output, _helper_column_name(self), encoder
            )
        }

    def with_output(self, name: str, encoder: Encoder, df: DataFrame) -> DataFrame:
        """Add the model's output as column ``name``."""
        output_type = "array<double>" if self.trees[0].value.shape[1] > 1 else "double"
        scoring_model = replace(self, trees=[tree.for_scoring() for tree in self.trees])
        return _add_tree_output_column(
            name, self.binning, encoder, scoring_model._predict, output_type, df
        )

    def estimate(self, encoder: Encoder) -> str:
        """Return SQL for the expected value, the positive class probability, or all class probabilities."""
        return _helper_column_name(self)

    def importances(self) -> np.ndarray:
        """Return each term's share of the total reduction in squared error."""
        return _normalize(sum(tree.gains(self.binning) for tree in self.trees))

    def save(self, folder: Folder) -> dict:
        """Write the trees to Parquet and return the model's metadata."""
        _write_trees(folder / "trees", self.trees)
        return {
            "binning": asdict(self.binning),
            "start": self.start,
            "divisor": self.divisor,
            "link": self.link,
        }

    @classmethod
    def load(cls, folder: Folder, metadata: dict) -> "TreeEnsemble":
        """Load a model written by :meth:`save`."""
        return cls(
            **metadata
            | {
                "binning": Binning(**metadata["binning"]),
                "trees": _read_trees(folder / "trees"),
            }
        )

    def _predict(self, bins: np.ndarray) -> pa.Array:
        total = sum(
            tree.value.take(tree.leaves(self.binning, bins), axis=0)
            for tree in self.trees
        )
        return _to_list_array(
            apply_inverse_link(self.link, (total / self.divisor + self.start).T).T
        )


class SingleTree(TreeEnsemble):
    """A single decision tree with interpretable rules."""

    def with_leaf(self, df: DataFrame, encoder: Encoder, name: str) -> DataFrame:
        """Add each row's leaf node ID as column ``name``."""
        return _add_tree_output_column(
            name, self.binning, encoder, self._leaf, "int", df
        )

    def _leaf(self, bins: np.ndarray) -> pa.Array:
        return pa.array(self.trees[0].leaves(self.binning, bins), pa.int32())


@dataclass(frozen=True)
class PartitionedForest:
    """A forest too large to broadcast. Only the top levels (``tops``) are sent, and rows are shuffled to ``subtrees``.

    ``subtrees`` is a DataFrame with :data:`SUBTREE_SCHEMA`. It is pruned to ``depth`` and ``min_split`` on read.
    """

    binning: Binning
    tops: Sequence[Tree]
    subtrees: DataFrame
    depth: int | None
    min_split: int

    def helpers(self, encoder: Encoder) -> HelperColumns:
        """Return the helper column for the mean prediction. Trees that are small enough once pruned are broadcast."""
        is_small = self.depth and can_broadcast_trees(
            self.subtrees.sparkSession, len(self.tops) * 2 << min(self.depth, 62)
        )
        return {
            _helper_column_name(self): partial(
                self._with_gathered if is_small else self._with_mean, encoder
            )
        }

    def estimate(self, encoder: Encoder) -> str:
        """Return SQL for the expected value, the positive class probability, or all class probabilities."""
        return _helper_column_name(self)

    def importances(self) -> np.ndarray:
        """Return each term's share of the total reduction in squared error."""
        binning = self.binning
        limits = (self.depth, self.min_split)

        def sum_gains(trees: Iterable[Tree]) -> np.ndarray:
            return sum(tree.cut_back(*limits).gains(binning) for tree in trees)

        subtree_gains = reduce_batches(
            self.subtrees,
            lambda batch: [(sum_gains(map(unpack_tree, batch["packed"].to_pylist())),)],
        )
        return _normalize(
            sum((part for (part,) in subtree_gains), sum_gains(self.tops))
        )

    def save(self, folder: Folder) -> dict:
        """Write the top trees and subtrees to Parquet and return the model's metadata."""
        _write_trees(folder / "trees", self.tops)
        self.subtrees.write.parquet((folder / "subtrees").path)
        return {
            "binning": asdict(self.binning),
            "depth": self.depth,
            "min_split": self.min_split,
        }

    @classmethod
    def load(cls, folder: Folder, metadata: dict) -> "PartitionedForest":
        """Load a model written by :meth:`save`."""
        limit_batch_bytes(folder.spark)
        subtrees_df = folder.spark.read.parquet((folder / "subtrees").path)
        if "packed" not in subtrees_df.columns:
            subtrees_df = subtrees_df.mapInArrow(_pack_legacy_subtrees, SUBTREE_SCHEMA)
        return cls(
            Binning(**metadata["binning"]),
            _read_trees(folder / "trees"),
            subtrees_df,
            metadata["depth"],
            metadata["min_split"],
        )

    def _with_gathered(self, encoder: Encoder, df: DataFrame) -> DataFrame:
        limits = (self.depth, self.min_split)
        subtrees_by_tree = [{} for _ in self.tops]
        pruned_df = self.subtrees.mapInArrow(
            partial(_prune_subtrees, self.tops, *limits), TREE_SCHEMA
        )
        for (tree_id, node), subtree in trees_from_rows(pruned_df.toArrow()).items():
            subtrees_by_tree[tree_id][node] = subtree
        trees = [
            top.grafted(subtrees).cut_back(*limits)
            for top, subtrees in zip(self.tops, subtrees_by_tree, strict=True)
        ]
        return TreeEnsemble(self.binning, trees, divisor=len(trees)).with_output(
            _helper_column_name(self), encoder, df
        )

    def _with_mean(self, encoder: Encoder, df: DataFrame) -> DataFrame:
        """Deduplicate rows by their bins, shuffle them in blocks to the subtrees, and join back the mean prediction."""
        spark = df.sparkSession
        binning = self.binning
        outputs = self.tops[0].value.shape[1]
        limit_batch_bytes(spark)
        keyed_df = _add_tree_output_column(
            "_bins", binning, encoder, partial(_encode_bin_keys, binning), "binary", df
        )
        rows_df, num_rows = checkpoint_with_metrics(keyed_df, "count(*)")
        num_partitions = max(
            math.ceil(num_rows / get_max_task_rows(spark)),
            spark.sparkContext.defaultParallelism,
        )
        keys_df = (
            rows_df.select("_bins")
            .distinct()
            .repartitionByRange(num_partitions, "_bins")
            .sortWithinPartitions("_bins")
        )
        blocks_df = checkpoint(
            keys_df.mapInArrow(
                partial(_pack_bins_as_block, binning), "block int, packed binary"
            )
        )

        routed_df = blocks_df.mapInArrow(
            partial(_route_to_subtrees, binning, self.tops),
            "tree int, node int, block int, packed binary",
        )
        # Each subtree sorts just before the rows routed to it, so any number of them can be scored without buffering.
        combined_df = routed_df.unionByName(
            self.subtrees.drop("size"), allowMissingColumns=True
        )
        combined_df = combined_df.repartition(
            get_shuffle_partitions(spark), "tree", "node"
        ).sortWithinPartitions("tree", "node", "block")
        predict = partial(
            _predict_subtrees, binning, self.tops, self.depth, self.min_split
        )
        predictions_df = combined_df.mapInArrow(
            predict, "block int, tree int, packed binary"
        )

        by_block_df = predictions_df.unionByName(
            blocks_df, allowMissingColumns=True
        ).repartitionById(num_partitions, "block")
        average = partial(
            _average_predictions,
            binning,
            len(self.tops),
            outputs,
            _helper_column_name(self),
        )
        schema = f"_bins binary, {_helper_column_name(self)} {'array<double>' if outputs > 1 else 'double'}"
        means_df = by_block_df.sortWithinPartitions("block", "tree").mapInArrow(
            average, schema
        )
        return lookup_join(rows_df, means_df, ["_bins"]).select(
            *map(quoted, df.columns), _helper_column_name(self)
        )


def group_rows_by_leaf(leaves: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty leaf with its row indices in ascending order."""
    order = np.argsort(downcast_unsigned(leaves), kind="stable")
    sizes = np.bincount(leaves)
    nodes = np.flatnonzero(sizes)
    return zip(nodes.tolist(), np.split(order, sizes[nodes].cumsum()), strict=False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )


def _encode_bin_keys(binning: Binning, bins: np.ndarray) -> pa.Array:
    keys = binning.keys(bins)
    return pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _pack_bins_as_block(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if keys := b"".join(b"".join(batch["_bins"].to_pylist()) for batch in batches):
        yield build_packed_batch(
            [(TaskContext.get().partitionId(), pack_arrays(binning.from_keys(keys)))],
            "block",
        )


def _route_to_subtrees(
    binning: Binning, tops: Sequence[Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's rows by subtree. Row indices within the block are delta-encoded."""
    for block, packed in _rows(batches):
        (bins,) = unpack(packed)
        for tree_id, top in enumerate(tops):
            parts = [
                (
                    tree_id,
                    node,
                    block,
                    pack_arrays(
                        downcast_unsigned(np.diff(indices, prepend=0)),
                        bins.take(indices, axis=1),
                    ),
                )
                for node, indices in group_rows_by_leaf(top.leaves(binning, bins))
            ]
            yield build_packed_batch(parts, "tree", "node", "block")


def _predict_subtrees(
    binning: Binning,
    tops: Sequence[Tree],
    depth: int | None,
    min_split: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (tree_id, node), group in groupby(_rows(batches), key=lambda row: row[:2]):
        top = tops[tree_id]
        tree = top.cut_back(depth, min_split)
        for *_, block, packed in group:
            if block is not None:
                index_deltas, bins = unpack(packed)
                values = tree.value.T.take(tree.leaves(binning, bins), axis=1)
                yield build_packed_batch(
                    [(block, tree_id, pack_arrays(index_deltas, values))],
                    "block",
                    "tree",
                )
            elif top.depth[node] < (depth or math.inf) and top.rows[node] >= min_split:
                tree = unpack_tree(packed).cut_back(depth, min_split)


def _average_predictions(
    binning: Binning,
    trees: int,
    outputs: int,
    name: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_rows(batches), key=lambda row: row[0]):
        parts = (unpack(packed) for *_, packed in group)
        (bins,) = next(parts)
        totals = np.zeros((outputs, bins.shape[1]))
        for index_deltas, values in parts:
            indices = index_deltas.cumsum(dtype=np.int64)
            for total, output_values in zip(totals, values, strict=True):
                np.add.at(total, indices, output_values)
        yield pa.record_batch(
            {
                "_bins": _encode_bin_keys(binning, bins),
                name: _to_list_array(totals.T / trees),
            }
        )


def _prune_subtrees(
    tops: Sequence[Tree], depth: int, min_split: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_id, node, _, packed in _rows(batches):
        if tops[tree_id].depth[node] < depth:
            yield from trees_to_rows(
                {(tree_id, node): unpack_tree(packed).cut_back(depth, min_split)}
            ).to_batches()


def _pack_legacy_subtrees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert subtrees that earlier versions saved with :data:`TREE_SCHEMA` to the packed format."""
    for key, tree in (
        item for batch in batches for item in trees_from_rows(batch).items()
    ):
        packed = pack_tree(tree, np.vstack([tree.rows, tree.value.T * tree.rows]))
        yield build_packed_batch([(*key, len(tree), packed)], "tree", "node", "size")


def _add_tree_output_column(
    name: str,
    binning: Binning,
    encoder: Encoder,
    output_fn: Callable[[np.ndarray], pa.Array],
    data_type: str,
    df: DataFrame,
) -> DataFrame:
    @F.arrow_udf(data_type)
    def compute_tree_output(*inputs: pa.Array) -> pa.Array:
        return output_fn(binning.bins(encoder, inputs))

    return df.withColumn(name, compute_tree_output(*columns(*encoder.raw_inputs())))


def _helper_column_name(predictor: object) -> str:
    return f"_trees_{id(predictor)}"


def _to_list_array(values: np.ndarray) -> pa.Array:
    if values.shape[1] == 1:
        return pa.array(values.ravel())
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1.0)


def _write_trees(folder: Folder, trees: Sequence[Tree]) -> None:
    rows = trees_to_rows({(tree_id, 0): tree for tree_id, tree in enumerate(trees)})
    folder.spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.parquet(
        folder.path
    )


def _read_trees(folder: Folder) -> list[Tree]:
    trees = trees_from_rows(
        folder.spark.read.schema(TREE_SCHEMA).parquet(folder.path).toArrow()
    )
    return [trees[key] for key in sorted(trees)]
