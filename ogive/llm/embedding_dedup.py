"""Near-duplicate detection for embeddings within spherical k-means cells (based on Abbas et al. 2023).

Identical vectors are first deduplicated into one weighted point. Each point is assigned a primary cell and also probes
the next nearest cells, to find pairs that cross a cell boundary. Within a cell, a point has one of three roles:

* *core*: primary points so close to the centroid that any two must be linked, so they need no pairwise comparison;
* *rim*: the remaining primary points, compared with every point in the cell;
* *visitor*: points probing from another cell, compared with rim and core points.

The points of each role are split into blocks of bounded size, and each required block pair is one matrix multiplication
in a task. It emits link counts and a spanning forest, never the full list of pairs. A large cluster of near duplicates
tends to get its own centroid, so this kind of skew is cheap to process.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.llm.batches import to_numpy_columns, map_groups
from ogive.llm.groups import UnionFind, assign_component_ids
from ogive.llm.spherical_kmeans import CellIndexConfig, assign_cells, to_unit_vectors
from ogive.operators.joins import lookup_join
from ogive.session import checkpoint
from ogive.validation import require

_RIM, _CORE, _VISITOR = range(3)
_IS_VALID_EMBEDDING = (
    "coalesce(exists(embedding, x -> x <> 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(DOUBLE(x)) < DOUBLE('Infinity')), false)"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    index: CellIndexConfig = CellIndexConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id`` and ``embedding``.

    The component id is the smallest id in the row's connected component. Cosine similarity is computed in double
    precision, and pairs below the threshold are never linked. Vectors that are null, empty or all zero, or contain a
    null or non-finite value, have no links. Only vectors of the same dimension are linked. Duplicate rows link to each
    other. A row with a null id can be linked, but never provides the component id and is not kept.
    """
    require(0 < threshold <= 1, "The threshold must be above 0 and at most 1.")
    # Use two hashes, since a single 64-bit hash would have collisions across many billions of vectors.
    content_hash = "named_struct('high', xxhash64(embedding), 'low', xxhash64(size(embedding), embedding)) AS content"
    hashed_df = vectors.selectExpr(
        "vec_id", "embedding", content_hash, f"{_IS_VALID_EMBEDDING} AS usable"
    )
    agg_exprs = (
        "min(vec_id) AS id",
        "count(*) AS weight",
        "first(embedding) AS embedding",
    )
    distinct_df = hashed_df.where("usable").groupBy("content").agg(*columns(*agg_exprs))
    # Sort before assigning point ids so that they are deterministic across task retries.
    points_df = checkpoint(
        distinct_df.sortWithinPartitions("content").selectExpr(
            "*", "monotonically_increasing_id() AS point"
        )
    )

    links_df = _find_similarity_links(points_df, threshold, index)
    link_counts_df = links_df.groupBy("point").agg(*columns("sum(links) AS links"))
    components_df = assign_component_ids(
        points_df, "point", links_df.selectExpr("point AS a", "partner AS b")
    )
    point_stats_df = points_df.join(components_df, "point").join(
        link_counts_df, "point", "left"
    )
    point_stats_df = point_stats_df.selectExpr(
        "content", "coalesce(links, 0) + weight - 1 AS n_links", "component_id"
    )
    valid_df = lookup_join(
        hashed_df.where("usable").select("vec_id", "content"),
        point_stats_df,
        ["content"],
        "inner",
    ).drop("content")
    result_df = valid_df.union(
        hashed_df.where("NOT usable").selectExpr("vec_id", "0L", "vec_id")
    )
    return result_df.selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")


def _find_similarity_links(
    points_df: DataFrame, threshold: float, index: CellIndexConfig
) -> DataFrame:
    """Return rows with a partial ``links`` count for a ``point`` and an edge to a ``partner`` in its component."""
    assigned_df = assign_cells(
        points_df.selectExpr("point", "content.high AS lot", "weight", "embedding"),
        threshold,
        index,
    )
    core_df = assigned_df.where("in_core").selectExpr(
        "point", "weight", "cells[0] AS cell"
    )
    cliques_df = core_df.groupBy("cell").agg(
        *columns("sum(weight) AS total", "min(point) AS partner")
    )
    core_links_df = lookup_join(core_df, cliques_df, ["cell"]).selectExpr(
        "point", "total - weight AS links", "partner"
    )
    keys = ["cell", "low", "high"]
    kernel = partial(_compare_blocks, threshold)
    block_pairs_df = _expand_block_pairs(assigned_df, index.block_rows)
    block_links_df = map_groups(
        block_pairs_df, keys, kernel, "point long, links long, partner long", ["point"]
    )
    return checkpoint(block_links_df).union(checkpoint(core_links_df))


def _expand_block_pairs(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each point once per block pair ``(low, high)`` it belongs to. A block id modulo 3 gives its role."""
    members_df = assigned_df.selectExpr(
        "*", "posexplode(cells) AS (choice, cell)"
    ).selectExpr(
        "*", f"IF(choice > 0, {_VISITOR}, IF(in_core, {_CORE}, {_RIM})) AS role"
    )
    block_count_exprs = ", ".join(
        f"INT(ceil(count_if(role = {role}) / {block_rows}))" for role in range(3)
    )
    block_counts_df = members_df.groupBy("cell").agg(
        *columns(f"array({block_count_exprs}) AS blocks")
    )
    n_partner_blocks = f"IF(other = role AND role <> {_RIM}, 0, count)"
    role_block_ids = (
        f"transform(array_repeat(0, {n_partner_blocks}), (_, i) -> 3 * i + other)"
    )
    partner_block_ids = (
        f"flatten(transform(blocks, (count, other) -> {role_block_ids}))"
    )
    return (
        lookup_join(members_df, block_counts_df, ["cell"], "inner")
        .selectExpr(
            "*",
            "3 * pmod(hash(point), blocks[role]) + role AS block",
            f"explode({partner_block_ids}) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .select("cell", "low", "high", "block", "point", "weight", "cells", "embedding")
    )


def _compare_blocks(
    threshold: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list]:
    point, weight, block, low, high = to_numpy_columns(
        batch, "point", "weight", "block", "low", "high"
    )
    link_counts = np.zeros(len(batch), np.int64)
    union_find = UnionFind(len(batch))
    for start, end in pairwise(offsets):
        block_indices = [
            np.flatnonzero(block[start:end] == block_ids[start])
            for block_ids in (low, high)
        ]
        left, right = start + _find_similar_pairs(
            batch.slice(start, end - start), *block_indices, threshold
        )
        if low[start] == high[start]:
            left, right = left[left < right], right[left < right]
        np.add.at(link_counts, left, weight[right])
        np.add.at(link_counts, right, weight[left])
        union_find.link(left, right)
    linked_indices = np.flatnonzero(link_counts)
    yield [
        point[linked_indices],
        link_counts[linked_indices],
        point[union_find.roots[linked_indices]],
    ]


def _find_similar_pairs(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index pairs across two blocks of a cell whose cosine similarity meets the threshold.

    A pair that occurs in both points' primary cells is counted only in the cell with the lower id.
    """
    unit_vectors = to_unit_vectors(batch["embedding"])
    matches = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    left, right = left[matches[0]], right[matches[1]]
    cell = batch["cell"][0].as_py()
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), -1)
    primary_indices, other_indices = np.where(
        cells[left, 0] == cell, [left, right], [right, left]
    )
    counted_elsewhere = (cells[other_indices, 0] < cell) & (
        cells[primary_indices] == cells[other_indices, :1]
    ).any(axis=1)
    return np.array([left, right])[:, ~counted_elsewhere]
