"""Distributed blocks of binned training rows, and the pass that splits the open nodes of many trees at once."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ogive.functions.sql import literal, quoted
from ogive.models.target import Target
from ogive.models.trees.binning import Binning, compute_bin_edges, filled
from ogive.models.trees.growth import (
    Histogram,
    TreeBuilder,
    NodeSplits,
    find_best_splits,
    build_histogram,
    merge_histograms,
)
from ogive.operators.batches import to_matrix, as_numbers
from ogive.operators.encoding import Encoder
from ogive.operators.sampling import Samples, uniform
from ogive.session import checkpoint_with_metrics, get_max_task_rows
from ogive.validation import require

# Approximate number of rows sampled to compute bin edges. Histograms are still built from all rows.
EDGE_SAMPLE_ROWS = 200_000
# Task startup costs as much as reading this many rows of one sample, so small tables get fewer tasks than cores.
TASK_START_ROWS = 16_384
# Histograms are sent in chunks of NODES_PER_PART nodes. If partitions times open nodes exceeds MAX_COLLECTED_NODES,
# the chunks are merged and searched on the executors, and only the splits are collected to the driver.
NODES_PER_PART = 512
MAX_COLLECTED_NODES = 4096
# Maximum number of blocks that one task reads sequentially.
MAX_BLOCKS_PER_TASK = 16


class BinnedSample(NamedTuple):
    """One sample's rows in a block.

    No tree can separate rows with identical bins, so ``bins`` is deduplicated to one column (a cell) per distinct
    combination, and ``cell`` maps each row to its column.
    """

    ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    cell: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(
        cls,
        binning: Binning,
        ids: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        bins: np.ndarray,
    ) -> Self:
        """Sort rows by their bins and group them into cells. The input ``bins`` has one column per row."""
        order = np.lexsort(bins[binning.coarse_first[::-1]])
        bins = bins.take(order, axis=1)
        is_first = np.ones(len(order), bool)
        is_first[1:] = (bins[:, 1:] != bins[:, :-1]).any(axis=0)
        cell = is_first.cumsum(dtype=np.int32) - 1
        return cls(
            ids[order],
            labels[order],
            weights[order],
            cell,
            bins.compress(is_first, axis=1),
        )

    def sums(self, weights: np.ndarray, num_outputs: int) -> np.ndarray:
        """Return each cell's total weight and weighted label sums for the given row weights."""
        weights, cell = weights.astype(float), self.cell.astype(np.int64)
        return np.array(
            [
                np.bincount(cell, stat)
                for stat in (
                    weights,
                    *encode_labels(self.labels, num_outputs) * weights,
                )
            ]
        )


Block = list[BinnedSample]


@dataclass(frozen=True)
class TrainingBlocks:
    """A checkpointed table of pickled blocks. ``cells`` is an upper bound on any one sample's total cell count."""

    table: DataFrame
    cells: int
    binnings: Sequence[Binning]
    target: Target
    seed: int

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        target: Target,
        encoders: Sequence[Encoder],
        samples: Samples,
        bins: int,
        seed: int,
        key: str,
    ) -> "TrainingBlocks":
        """Bin the rows with per-sample edges and pack them into blocks. Row IDs hash the key column if it exists."""
        id_expr = (
            quoted(key) if key in rows.columns else "monotonically_increasing_id()"
        )
        weights_expr = f"CAST({samples.membership} AS array<tinyint>) AS weights"
        extra_exprs = (
            f"{target.label} AS label",
            weights_expr,
            f"xxhash64({id_expr}, {seed}) AS id",
        )
        input_df = rows.selectExpr(*encoders[0].raw_inputs(), *extra_exprs)
        input_df, row_count, max_abs_label = checkpoint_with_metrics(
            input_df, "count(*)", "max(abs(label))"
        )
        require(
            row_count and math.isfinite(max_abs_label),
            f"Trees need rows, and finite values of {target.name}.",
        )

        edge_sample = input_df.where(
            f"{uniform('id')} < {literal(EDGE_SAMPLE_ROWS / row_count)}"
        ).toArrow()
        binnings = []
        for encoder, weights in zip(
            encoders, to_matrix(edge_sample["weights"]).T, strict=True
        ):
            edges = [
                compute_bin_edges(values[weights > 0], bins)
                for values in filled(encoder, edge_sample.columns)
            ]
            binnings.append(Binning(edges, encoder.level_counts))

        spark = rows.sparkSession
        total_rows = row_count * samples.count
        cores = spark.sparkContext.defaultParallelism
        min_blocks = total_rows / get_max_task_rows(spark)
        num_tasks = min(
            math.ceil(max(total_rows / TASK_START_ROWS, min_blocks)),
            cores * math.ceil(min_blocks / MAX_BLOCKS_PER_TASK / cores),
        )
        # Range-partition by (bins, id) into equal-sized blocks, which co-locates rows with identical bins unless they
        # overflow a block.
        sort_key_fn = partial(_build_sort_keys, encoders[0], binnings[0])
        num_blocks = num_tasks * math.ceil(min_blocks / num_tasks)
        bounds = np.sort(sort_key_fn(edge_sample))[
            np.arange(1, num_blocks) * len(edge_sample) // num_blocks
        ]
        schema = StructType(
            [*input_df.schema.fields, StructField("_block", IntegerType())]
        )
        partitioned_df = input_df.mapInArrow(
            partial(_add_block_id, sort_key_fn, bounds), schema
        )
        partitioned_df = partitioned_df.repartitionById(
            num_tasks, F.col("_block") % num_tasks
        ).sortWithinPartitions("_block", "id")
        blocks_df = partitioned_df.mapInArrow(
            partial(_pack_blocks, encoders, binnings), "block binary, cells long"
        )
        return cls(
            *checkpoint_with_metrics(blocks_df, "sum(cells)"), binnings, target, seed
        )

    @property
    def outputs(self) -> int:
        """The number of model outputs: one per class for multiclass and ordinal targets, otherwise one."""
        return len(self.target.classes) if self.target.has_many_classes else 1

    def rdd(self) -> RDD:
        """Return an RDD of deserialized blocks, which avoids query planning on training's hundreds of short passes."""
        return self.table.rdd.map(lambda row: deserialize_block(row[0]))


def deserialize_block(pickled: bytes) -> Block:
    """Unpickle a block. Blocks are stored as plain tuples because executors may not have this library installed."""
    return [BinnedSample(*fields) for fields in pickle.loads(pickled)]


def encode_labels(labels: np.ndarray, num_outputs: int) -> np.ndarray:
    """Return the training targets: the labels unchanged for a single output, otherwise one-hot encoded."""
    return (
        labels[None] if num_outputs == 1 else labels == np.arange(num_outputs)[:, None]
    )


# Takes an RDD element and tree builder keys, and yields ``(key, bins, statistics)`` of the element's rows for each key.
RowSource = Callable[
    [object, Iterable[Hashable]], Iterable[tuple[Hashable, np.ndarray, np.ndarray]]
]


def grow_level(
    blocks: RDD,
    source: RowSource,
    builders: Mapping[Hashable, tuple[Binning, TreeBuilder]],
) -> None:
    """Split the open nodes of all tree builders using histograms computed in a single pass."""
    active = {
        key: (binning, builder)
        for key, (binning, builder) in builders.items()
        if len(builder.open)
    }
    routing = {
        key: (binning, builder.tree(), builder.slots())
        for key, (binning, builder) in active.items()
    }

    def compute_histograms(block: object) -> Iterator[tuple[tuple, Histogram]]:
        for key, bins, statistics in source(block, routing):
            binning, tree, node_to_slot = routing[key]
            slots = node_to_slot.take(tree.leaves(binning, bins))
            num_slots = node_to_slot.max() + 1
            if len(slots) and num_slots <= NODES_PER_PART and slots.min() >= 0:
                yield (key, 0), build_histogram(binning, bins, slots, statistics)
                continue
            for offset in range(0, num_slots, NODES_PER_PART):
                if len(
                    idx := np.flatnonzero(
                        (slots >= offset) & (slots < offset + NODES_PER_PART)
                    )
                ):
                    yield (key, offset), build_histogram(
                        binning, bins.take(idx, 1), slots[idx], statistics.take(idx, 1)
                    )

    def find_chunk_splits(chunk: tuple[tuple, Histogram]) -> tuple[tuple, tuple]:
        (key, offset), histogram = chunk
        binning, builder = active[key]
        return (key, offset), tuple(
            find_best_splits(
                binning, builder.rule, builder.lots[builder.open], histogram
            )
        )

    chunks = blocks.flatMap(compute_histograms)
    if (
        blocks.getNumPartitions()
        * sum(len(builder.open) for _, builder in active.values())
        > MAX_COLLECTED_NODES
    ):
        chunk_splits = (
            chunks.reduceByKey(merge_histograms).map(find_chunk_splits).collect()
        )
    else:
        chunk_splits = list(
            map(
                find_chunk_splits,
                _merge_histograms(chunks.mapPartitions(_merge_histograms).collect()),
            )
        )

    splits_by_key = {}
    for (key, _), splits in sorted(chunk_splits, key=lambda item: item[0][1]):
        splits_by_key.setdefault(key, []).append(splits)
    for key, (_, builder) in active.items():
        if key in splits_by_key:
            builder.extend(
                NodeSplits(*map(np.hstack, zip(*splits_by_key[key], strict=True)))
            )
        else:
            builder.open = builder.open[:0]


def _merge_histograms(
    parts: Iterable[tuple[tuple, Histogram]],
) -> Iterable[tuple[tuple, Histogram]]:
    merged = {}
    for key, histogram in parts:
        merged[key] = (
            merge_histograms(merged[key], histogram) if key in merged else histogram
        )
    return merged.items()


def _build_sort_keys(
    encoder: Encoder, binning: Binning, rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """Return byte-string keys that sort rows by their bins, breaking ties by row ID."""
    id_bytes = rows["id"].to_numpy().view(np.uint8).reshape(-1, 8)
    keys = np.hstack([binning.keys(binning.bins(encoder, rows.columns)), id_bytes])
    return keys.ravel().view(f"S{keys.shape[1]}")


def _add_block_id(
    place: Callable, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "_block", pa.array(bounds.searchsorted(place(batch)), pa.int32())
        )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    slices = (
        batch.slice(start, size)
        for batch in batches
        for _, start, size in zip(
            *np.unique(batch["_block"], return_index=True, return_counts=True),
            strict=True,
        )
    )
    return (
        group
        for _, group in groupby(slices, key=lambda rows: rows["_block"][0].as_py())
    )


def _bin_samples(
    encoders: Sequence[Encoder], binnings: Sequence[Binning], rows: pa.RecordBatch
) -> list[tuple]:
    samples = []
    for binning, encoder, weights in zip(
        binnings, encoders, to_matrix(rows["weights"]).T, strict=True
    ):
        idx = np.flatnonzero(weights > 0)
        bins = binning.bins(encoder, rows.columns)
        ids = rows["id"].to_numpy()
        labels = as_numbers(rows["label"])
        samples.append(
            (
                ids[idx],
                labels[idx],
                weights[idx].astype(np.int16),
                bins.take(idx, axis=1),
            )
        )
    return samples


def _pack_blocks(
    encoders: Sequence[Encoder],
    binnings: Sequence[Binning],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin and pickle each block. Batches are binned as they arrive, so a task never holds a full block's raw values."""
    for block_batches in _group_by_block(batches):
        samples = zip(
            binnings,
            *(_bin_samples(encoders, binnings, batch) for batch in block_batches),
            strict=True,
        )
        block = [
            BinnedSample.of(binning, *map(np.hstack, zip(*chunks, strict=True)))
            for binning, *chunks in samples
        ]
        max_cells = max(sample.bins.shape[1] for sample in block)
        yield pa.record_batch(
            {"block": [pickle.dumps(list(map(tuple, block)))], "cells": [max_cells]}
        )
