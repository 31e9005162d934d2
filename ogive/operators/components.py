"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.operators.joins import lookup_join, lookup_join_all
from ogive.session import checkpoint, checkpoint_with_metrics, get_max_task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` of the bigint edges ``(a, b)`` with its ``component``, the ID of one member.

    Each iteration merges every node into the lowest-hash node in its neighbourhood, which shrinks the graph
    by a constant factor. Once the remaining edges fit in a single task, they are resolved locally in that task.
    """
    edges, edge_count = _deduplicate_edges(edges, "a", "b")
    contractions = []
    while edge_count > get_max_task_rows(edges.sparkSession):
        neighbours_df = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        leader_sql = f"min_by(other, xxhash64(other, {len(contractions)})) AS leader"
        leaders_df = checkpoint(neighbours_df.groupBy("node").agg(*columns(leader_sql)))
        contractions.append(leaders_df)
        relabelled_df = lookup_join_all(
            edges,
            [
                (leaders_df.toDF(endpoint, f"new_{endpoint}"), [endpoint])
                for endpoint in ("a", "b")
            ],
        )
        edges, edge_count = _deduplicate_edges(relabelled_df, "new_a", "new_b")

    components_df = edges.coalesce(1).mapInPandas(
        _find_components_locally, "node long, component long"
    )
    for leaders_df in reversed(contractions):
        expanded_df = lookup_join(
            leaders_df, components_df.toDF("leader", "component"), ["leader"]
        )
        components_df = expanded_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components_df


def _deduplicate_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    undirected_df = edges.where(f"{src_col} <> {dst_col}").selectExpr(
        f"least({src_col}, {dst_col}) AS a", f"greatest({src_col}, {dst_col}) AS b"
    )
    return checkpoint_with_metrics(undirected_df.distinct(), "count(*)")


def _find_components_locally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(frames)
    if not frames:
        return
    nodes, (src, dst) = np.unique(pd.concat(frames).to_numpy().T, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
