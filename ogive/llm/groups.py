"""Group linked items into connected components, each identified by its smallest id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.operators.components import connected_components
from ogive.operators.joins import lookup_join
from ogive.session import checkpoint


class UnionFind:
    """Task-local disjoint sets that reduce any number of edges to a spanning forest (fewer edges than items)."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each ``(left[i], right[i])`` pair."""
        roots = self.roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root items and their roots. A root is the smallest item in its set."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return non_roots, self.roots[non_roots]


def assign_component_ids(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Return each node with its ``group`` number and the smallest ``id`` in that group as ``component_id``.

    ``edges`` holds ``(a, b)`` pairs of bigint ``node_col`` values. A node with no edges forms a singleton group.
    """
    components = connected_components(edges).toDF(node_col, "group")
    joined = checkpoint(nodes.select(node_col, "id").join(components, node_col, "left"))
    singletons = joined.where("group IS NULL").selectExpr(
        node_col, f"{node_col} AS group", "id AS component_id"
    )
    connected = joined.where("group IS NOT NULL")
    component_ids = connected.groupBy("group").agg(F.min("id").alias("component_id"))
    return (
        lookup_join(connected, component_ids, ["group"], "inner")
        .select(*singletons.columns)
        .union(singletons)
    )
