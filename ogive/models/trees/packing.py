"""Compact serialization of arrays and trees. Size matters because a forest stores and shuffles them once per tree."""

import json
import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from ogive.models.trees.tree import Tree

# One row per subtree, which has ``size`` nodes and is rooted at ``node`` of ``tree``.
SUBTREE_SCHEMA = "tree int, node int, size int, packed binary"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays as a JSON header of dtypes and shapes, followed by their zstd-compressed contents."""
    layout = json.dumps([(array.dtype.str, array.shape) for array in arrays]).encode()
    return (
        layout
        + b"\n"
        + pa.compress(
            b"".join(array.tobytes() for array in arrays), "zstd", asbytes=True
        )
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by :func:`pack_arrays`."""
    header, _, body = packed.partition(b"\n")
    layout = json.loads(header)
    *offsets, size = accumulate(
        (np.dtype(dtype).itemsize * math.prod(shape) for dtype, shape in layout),
        initial=0,
    )
    data = pa.decompress(body, size, "zstd", asbytes=True)
    return [
        np.ndarray(shape, dtype, data, offset).copy()
        for (dtype, shape), offset in zip(layout, offsets, strict=True)
    ]


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def build_packed_batch(rows: list[tuple], *int_columns: str) -> pa.RecordBatch:
    """Build a record batch with the named int columns followed by a binary ``packed`` column."""
    fields = pa.struct(dict.fromkeys(int_columns, pa.int32()) | {"packed": pa.binary()})
    return pa.RecordBatch.from_struct_array(pa.array(rows, fields))


def pack_tree(tree: Tree, sums: np.ndarray) -> bytes:
    """Serialize a tree whose nodes are in level order. ``sums`` holds the nodes' weights and weighted outputs.

    Only the structure, the cuts and the leaf sums are stored, since everything else can be derived from them.
    """
    is_split = tree.child > 0
    header = np.array([len(is_split), tree.depth[0]])
    leaf_sums = sums.compress(~is_split, axis=1)
    return pack_arrays(
        header,
        np.packbits(is_split),
        downcast_unsigned(tree.cut[is_split]),
        downcast_unsigned(leaf_sums[0]),
        leaf_sums[1:],
    )


def unpack_tree(packed: bytes) -> Tree:
    """Deserialize a tree written by :func:`pack_tree`."""
    (size, root_depth), split_bits, cuts, weights, outputs = unpack(packed)
    is_split = np.unpackbits(split_bits, count=size).view(bool)
    parents = np.flatnonzero(is_split)
    leaves = np.flatnonzero(~is_split)
    (cut, child), gain, sums = (
        np.zeros((2, size), np.int32),
        np.zeros(size),
        np.zeros((len(outputs) + 1, size)),
    )
    cut[parents], child[parents] = cuts, np.arange(1, size, 2)

    level_offsets = [0]
    while level_offsets[-1] < len(parents):
        level_offsets.append(parents.searchsorted(2 * level_offsets[-1] + 1))
    for node_sums, leaf_sums in zip(sums, (weights, *outputs), strict=True):
        node_sums[leaves] = leaf_sums
        for stop, start in pairwise(reversed(level_offsets)):
            node_sums[parents[start:stop]] = (
                node_sums[1::2][start:stop] + node_sums[2::2][start:stop]
            )

    rows, value = sums[0], sums[1:] / sums[0]
    gain[parents] = (
        ((value[:, 1::2] - value[:, 2::2]) ** 2).sum(axis=0)
        * rows[1::2]
        * rows[2::2]
        / rows[parents]
    )
    levels = np.arange(root_depth, root_depth + len(level_offsets), dtype=np.int32)
    return Tree(
        cut, child, levels.repeat([1, *2 * np.diff(level_offsets)]), rows, gain, value.T
    )
