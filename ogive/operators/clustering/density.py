"""Exact DBSCAN and single-linkage clustering, without materializing neighbour lists in dense regions.

Both algorithms connect points through paths of short edges. Points in the same cell of a fine grid
are always connected, as are cells whose representative points are close. The few remaining components
are merged by Borůvka iterations, in which each component finds only its shortest outgoing edge.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    columns,
    constant,
    literal,
    is_in,
    quoted,
    with_expressions,
)
from ogive.operators.box_tree import SearchParams
from ogive.operators.components import connected_components
from ogive.operators.encoding import build_feature_array_sql
from ogive.operators.joins import lookup_join
from ogive.operators.neighbours import limit_duplicate_points, add_nearest_neighbours
from ogive.operators.ordering import add_row_numbers
from ogive.session import checkpoint, checkpoint_with_metrics
from ogive.tables import ROW_ID
from ogive.validation import require, require_new_columns

NOISE_LABEL = -1
# Number of nearest neighbouring cells each grid cell is linked to before the Borůvka iterations.
CELL_LINKS = 12


def dbscan(
    df: DataFrame,
    features: Sequence[str],
    radius: float = 0.5,
    min_rows: int = 5,
    scale: bool = True,
    key: str = ROW_ID,
) -> DataFrame:
    """Run DBSCAN and add the ``cluster`` and ``is_core`` columns.

    A core row has at least ``min_rows`` rows within the radius, itself included. Clusters are numbered by their
    smallest core key. Border rows take the lowest cluster among their core neighbours, and noise rows get -1.
    """
    require(radius > 0, "The radius must be positive.")
    require(min_rows >= 1, "A core row needs at least one neighbour.")
    require_new_columns(df, ["cluster", "is_core"])
    point_sql, _ = build_feature_array_sql(df, features, scale)
    points_df = df.selectExpr(f"BIGINT({quoted(key)}) AS id", f"{point_sql} AS point")
    core_df, non_core_df = _split_core_points(
        points_df, radius, min_rows, len(features)
    )

    components_df, _ = _merge_groups(_link_cells(core_df, radius), radius)
    min_ids_df = checkpoint(
        components_df.groupBy("label").agg(*columns("min(id) AS first"))
    )
    cluster_ids_df = add_row_numbers(min_ids_df, ["first"], "number").selectExpr(
        "label", "number - 1 AS cluster"
    )
    clustered_df = lookup_join(components_df, cluster_ids_df, ["label"])

    neighbours_df = non_core_df.selectExpr("point", "explode(neighbours.id) AS id")
    border_labels_df = (
        neighbours_df.join(clustered_df.select("id", "cluster"), "id")
        .groupBy("point")
        .min("cluster")
    )
    core_labels_df = clustered_df.selectExpr(
        "point AS _point", "cluster", "true AS is_core"
    )
    labels_df = core_labels_df.union(border_labels_df.selectExpr("*", "false"))
    return lookup_join(
        df.selectExpr("*", f"{point_sql} AS _point"), labels_df, ["_point"]
    ).selectExpr(
        *map(quoted, df.columns),
        f"coalesce(cluster, {NOISE_LABEL}) AS cluster",
        "coalesce(is_core, false) AS is_core",
    )


def single_linkage(
    df: DataFrame,
    features: Sequence[str],
    clusters: int,
    scale: bool = True,
    key: str = ROW_ID,
) -> DataFrame:
    """Add a single-linkage ``cluster`` column by cutting the longest edges of the minimum spanning tree.

    Edges of equal length are merged in order of their lower row key, then their higher row key.
    """
    require_new_columns(df, ["cluster"])
    point_sql, row_count = build_feature_array_sql(df, features, scale)
    require(
        1 <= clusters <= row_count,
        f"Cannot make {clusters} clusters of {row_count} rows.",
    )
    if clusters == 1:
        return df.selectExpr("*", "0 AS cluster")
    key = quoted(key)
    points_df = df.selectExpr(f"BIGINT({key}) AS id", f"{point_sql} AS point")
    components_df, component_count = _cut_spanning_tree(
        limit_duplicate_points(points_df, 1), clusters - 1, len(features)
    )
    components_df = components_df.selectExpr(
        "point AS _point", "label AS _part", "id AS _first"
    )
    labelled_df = lookup_join(
        df.selectExpr("*", f"{point_sql} AS _point"), components_df, ["_point"]
    )

    # With fewer distinct points than clusters, the duplicates that would merge last become singleton clusters.
    component_sql = "_part"
    if component_count < clusters:
        duplicates_df = labelled_df.where(f"{key} <> _first").selectExpr(
            "_first", f"{key} AS id"
        )
        singleton_ids = [
            row.id
            for row in duplicates_df.orderBy("_first", "id", ascending=False).take(
                clusters - component_count
            )
        ]
        component_sql = f"IF({is_in(key, singleton_ids)}, {key}, _part)"
        components_df = labelled_df.selectExpr(
            f"{component_sql} AS _part", f"{key} AS _first"
        )

    min_keys = dict(components_df.groupBy("_part").min("_first").collect())
    sorted_labels_sql = constant(sorted(min_keys, key=min_keys.get), "array<bigint>")
    return labelled_df.selectExpr(
        *map(quoted, df.columns),
        f"INT(array_position({sorted_labels_sql}, {component_sql})) - 1 AS cluster",
    )


def _split_core_points(
    points_df: DataFrame, radius: float, min_rows: int, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct core points with their ``cell``, and the non-core points with all their ``neighbours``.

    Every point in a dense cell is a core point, so only points in sparse cells need a neighbour search.
    """
    gridded_df = checkpoint(
        limit_duplicate_points(points_df, min_rows).selectExpr(
            "*", f"{_grid_cell_sql(radius, dimensions)} AS cell"
        )
    )
    dense_cells_df = gridded_df.groupBy("cell").count().where(f"count >= {min_rows}")
    distinct_df = lookup_join(gridded_df.where("copy = 1"), dense_cells_df, ["cell"])
    point_columns = ("id", "point", "cell")
    sparse_df = checkpoint(distinct_df.where("count IS NULL").select(*point_columns))
    neighbours_df = checkpoint(
        add_nearest_neighbours(
            sparse_df, gridded_df.select("id", "point"), SearchParams(min_rows, radius)
        )
    )
    is_core_sql = f"size(neighbours) = {min_rows}"
    core_df = (
        distinct_df.where("count IS NOT NULL")
        .select(*point_columns)
        .union(neighbours_df.where(is_core_sql).select(*point_columns))
    )
    return checkpoint(core_df), neighbours_df.where(f"NOT {is_core_sql}")


def _cut_spanning_tree(
    points_df: DataFrame, num_cuts: int, dimensions: int
) -> tuple[DataFrame, int]:
    """Cut the longest spanning tree edges and return the points with their component ``label``, and the component count."""
    points_df = checkpoint(points_df.selectExpr("id", "point", "id AS label"))
    # The most isolated points are still singletons below the safe radius, so no shorter edge is ever cut.
    distances_df = add_nearest_neighbours(
        points_df, points_df, SearchParams(1)
    ).selectExpr("coalesce(get(neighbours, 0).distance, 1) AS gap")
    safe_radius = math.nextafter(
        distances_df.orderBy("gap", ascending=False).take(num_cuts)[-1].gap, 0
    )
    components_df = _link_cells(
        points_df.selectExpr(
            "id", "point", f"{_grid_cell_sql(safe_radius, dimensions)} AS cell"
        ),
        safe_radius,
    )

    _, tree_edges_df = _merge_groups(components_df, math.inf)
    cut_edges = tree_edges_df.orderBy(
        "distance", "lower", "higher", ascending=False
    ).take(num_cuts)
    is_cut_sql = (
        " OR ".join(
            f"(lower = {edge.lower} AND higher = {edge.higher})" for edge in cut_edges
        )
        or "false"
    )
    return (
        _relabel_groups(components_df, tree_edges_df.where(f"NOT ({is_cut_sql})")),
        len(cut_edges) + 1,
    )


def _grid_cell_sql(radius: float, dimensions: int) -> str:
    """Build SQL for a grid cell key that only points within ``radius`` of each other can share."""
    cell_size_sql = literal(0.999 * radius / math.sqrt(dimensions))
    exceeds_precision_sql = (
        f"greatest(array_max(point), -array_min(point)) >= {cell_size_sql} * 1e12"
    )
    return f"IF({exceeds_precision_sql}, concat(point, point), transform(point, x -> rint(x / {cell_size_sql}) + 0))"


def _link_cells(points_df: DataFrame, radius: float) -> DataFrame:
    """Label points with initial components, each guaranteed to be connected by edges within the radius."""
    representatives_df = checkpoint(
        points_df.groupBy("cell").agg(
            *columns("min(id) AS label", "min_by(point, id) AS point")
        )
    )
    vertices_df = representatives_df.selectExpr("label AS id", "label", "point")
    edges_df = add_nearest_neighbours(
        vertices_df, vertices_df, SearchParams(CELL_LINKS, radius)
    ).selectExpr("id AS a", "explode(neighbours.id) AS b")
    merged_df = representatives_df.join(
        connected_components(edges_df).toDF("label", "joined"), "label", "left"
    )
    cell_labels_df = merged_df.selectExpr("cell", "coalesce(joined, label) AS label")
    return checkpoint(lookup_join(points_df, cell_labels_df, ["cell"]).drop("cell"))


def _merge_groups(
    components_df: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Merge components along their shortest edges within the radius, and return the final components and those edges."""
    edge_dfs = [
        components_df.limit(0).selectExpr(
            "id AS a", "id AS b", "0D AS distance", "id AS lower", "id AS higher"
        )
    ]
    while True:
        component_count, largest_label = (
            components_df.groupBy("label")
            .count()
            .selectExpr("count(*)", "max_by(label, count)")
            .first()
        )
        if component_count < 2:
            break
        # Skip the search for the largest component: its edges are found from their other endpoints.
        min_edges_df = _find_min_outgoing_edges(
            components_df.where(f"label <> {largest_label}"), components_df, radius
        )
        min_edges_df, edge_count = checkpoint_with_metrics(min_edges_df, "count(*)")
        if not edge_count:
            break
        edge_dfs.append(min_edges_df)
        components_df = checkpoint(_relabel_groups(components_df, min_edges_df))
    return components_df, reduce(DataFrame.union, edge_dfs)


def _find_min_outgoing_edges(
    queries_df: DataFrame, components_df: DataFrame, radius: float
) -> DataFrame:
    """Return each queried component's shortest outgoing edge: labels ``a`` and ``b``, distance, and both row keys."""
    neighbours_df = add_nearest_neighbours(
        queries_df,
        components_df.selectExpr("*", "label AS other"),
        SearchParams(1, radius, per_label=True),
    )
    edge_sql = "struct(to.distance, least(id, to.id) AS lower, greatest(id, to.id) AS higher, to.other)"
    min_edges_df = (
        neighbours_df.selectExpr("*", "explode(neighbours) AS to")
        .groupBy("label")
        .agg(*columns(f"min({edge_sql}) AS e"))
    )
    endpoint_exprs = "least(label, e.other) AS a", "greatest(label, e.other) AS b"
    return min_edges_df.selectExpr(
        *endpoint_exprs, "e.distance", "e.lower", "e.higher"
    ).distinct()


def _relabel_groups(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    merged_df = lookup_join(
        components_df, connected_components(edges_df).toDF("label", "joined"), ["label"]
    )
    return with_expressions(merged_df, {"label": "coalesce(joined, label)"}).drop(
        "joined"
    )
