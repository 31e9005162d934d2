"""An exact k-nearest-neighbour join that avoids a cross join.

A k-d tree fitted on a sample partitions the stored points into equally sized cells. Each query first
searches its home cell, which bounds its search radius, and then only the other cells within that
radius. A cell that receives too many queries is sharded across several tasks. If the stored points
fit in a single cell, they are broadcast instead to avoid shuffling the queries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ogive.functions.sql import array, columns, constant, literal, quoted
from ogive.operators.batches import to_matrix, as_numbers, map_points
from ogive.operators.box_tree import QUERY_CHUNK_SIZE, KDTree, PointIndex, SearchParams
from ogive.operators.joins import lookup_join
from ogive.operators.sampling import uniform
from ogive.session import checkpoint, get_shuffle_partitions, spread, get_max_task_rows
from ogive.validation import require

MAX_CELLS = 1 << 16
SAMPLES_PER_PARTITION = 32
# When sizing cells, a point with up to this many dimensions counts as one narrow row.
LOW_DIMENSION_LIMIT = 16
# Each task processes queries in batches of this size, so only the final results accumulate in memory.
QUERY_BATCH = 8 * QUERY_CHUNK_SIZE


def limit_duplicate_points(points_df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest ``id`` for each distinct ``point``, numbered in ``copy``.

    A search for that many neighbours could never return the dropped rows. Spark applies the rank limit
    before the shuffle, so a heavily duplicated point does not overload a task.
    """
    numbered_df = points_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY point ORDER BY id) AS copy"
    )
    return numbered_df.where(f"copy <= {max_copies}")


def add_nearest_neighbours(
    query_df: DataFrame, stored_df: DataFrame, search: SearchParams
) -> DataFrame:
    """Add ``neighbours`` to each query: its nearest stored rows, sorted by ascending Euclidean distance.

    Both inputs need an array column ``point``, and ``stored_df`` needs a unique bigint ``id``. If both have a
    bigint ``label``, rows with equal labels are never neighbours. Each neighbour is a struct of
    ``distance``, ``id`` and the other stored columns. Checkpoint expensive inputs first.
    """
    spark = stored_df.sparkSession
    knn_join = _KnnJoin(
        stored_df, search, "label" in set(query_df.columns) & set(stored_df.columns)
    )
    num_points, dimensions = stored_df.selectExpr(
        "count(*)", "max(size(point))"
    ).first()
    if not num_points:
        return query_df.withColumn("neighbours", F.array().cast(knn_join.result_type))
    max_cell_rows, min_cells = (
        (search.cell_rows, 1)
        if search.slack
        else (get_max_task_rows(spark), spark.sparkContext.defaultParallelism)
    )
    num_cells = math.ceil(
        num_points * max(1.0, dimensions / LOW_DIMENSION_LIMIT) / max_cell_rows
    )
    require(
        num_cells <= MAX_CELLS,
        f"{num_points} points need over {MAX_CELLS} cells of {max_cell_rows} rows; allow larger cells.",
    )
    if num_cells == 1:
        return knn_join.broadcast(query_df)
    num_cells = min(max(num_cells, min_cells), MAX_CELLS)
    return knn_join.partitioned(
        query_df, num_cells * SAMPLES_PER_PARTITION / num_points, dimensions
    )


class _KnnJoin:
    """Broadcast and partitioned strategies for a k-nearest-neighbour join against one stored table."""

    def __init__(self, stored_df: DataFrame, search: SearchParams, has_labels: bool):
        payload_cols = [
            quoted(name)
            for name in stored_df.columns
            if name not in ("point", "label", "id")
        ]
        label_sql = "BIGINT(label)" if has_labels else "0L"
        stored_df = stored_df.selectExpr(
            "point", f"{label_sql} AS label", "BIGINT(id) AS id", *payload_cols
        )
        # Queries may come from the same table, so re-alias the columns to avoid ambiguous references in the cogroup.
        self.stored = stored_df.toDF(*stored_df.columns)
        self.search = search
        self.query_label = F.expr(label_sql if has_labels else "CAST(NULL AS BIGINT)")
        neighbour_fields = (
            StructField(field.name, field.dataType)
            for field in self.stored.schema.fields[2:]
        )
        self.result_type = ArrayType(
            StructType([StructField("distance", DoubleType()), *neighbour_fields])
        )

    def broadcast(self, query_df: DataFrame) -> DataFrame:
        partition = _SpatialPartition(self.stored.toArrow())
        search = self.search

        @F.arrow_udf(self.result_type)
        def find_neighbours(points: pa.Array, labels: pa.Array) -> pa.Array:
            return partition.answer(
                points, labels, np.full(len(points), search.radius, float), search
            )

        # Marked non-deterministic only so that the optimizer does not run the search twice.
        return spread(query_df).withColumn(
            "neighbours",
            find_neighbours.asNondeterministic()("point", self.query_label),
        )

    def partitioned(
        self, query_df: DataFrame, sample_fraction: float, dimensions: int
    ) -> DataFrame:
        """Shuffle each query once to its home cell, then search other cells only for queries near a boundary."""
        tree, cells = self._cut_into_cells(sample_fraction, dimensions)
        search = self.search
        max_radius = F.lit(float(self.search.radius))
        query_cols = list(map(quoted, query_df.columns))

        helper_cols = {
            "_query": F.monotonically_increasing_id(),
            "_label": self.query_label,
            "_radius": max_radius,
        }
        assigned_df = checkpoint(
            query_df.withColumns(helper_cols).withColumn(
                "_cell", _home_partition_column(tree)
            )
        )
        home_df = self._visit(assigned_df, cells, None if search.per_label else tree)
        home_df = home_df.withColumn(
            "_radius",
            F.coalesce(F.get("neighbours", search.k - 1).distance, max_radius),
        )
        if search.per_label:
            home_df = checkpoint(home_df)
            min_radius_df = home_df.groupBy("_label").agg(
                F.min("_radius").alias("_radius")
            )
            home_df = lookup_join(home_df.drop("_radius"), min_radius_df, ["_label"])
            home_df = home_df.withColumn(
                "_others", _overlapping_partitions_column(tree, search)
            )
        home_df = checkpoint(
            home_df.withColumn("_others", F.array_except("_others", F.array("_cell")))
        )

        # A query gets at most one list of k neighbours from each overlapping cell.
        visits = home_df.selectExpr(
            "_query", "point", "_label", "_radius", "explode(_others) AS _cell"
        )
        candidates_df = (
            self._visit(visits, cells)
            .groupBy("_query")
            .agg(*columns("flatten(collect_list(neighbours)) AS _more"))
        )
        top_k_sql = f"slice(sort_array(concat(neighbours, _more)), 1, {search.k})"
        boundary_df = (
            home_df.where("size(_others) > 0")
            .join(candidates_df, "_query")
            .selectExpr(*query_cols, top_k_sql)
        )
        return (
            home_df.where("size(_others) = 0")
            .select(*query_cols, "neighbours")
            .union(boundary_df)
        )

    def _cut_into_cells(
        self, sample_fraction: float, dimensions: int
    ) -> tuple[KDTree, DataFrame]:
        """Return a k-d tree of cells with exact bounding boxes, and the stored rows with their assigned ``_cell``."""
        sample = (
            self.stored.where(f"{uniform('id')} < {literal(sample_fraction)}")
            .select("point")
            .toArrow()
        )
        tree = KDTree(to_matrix(sample["point"]), SAMPLES_PER_PARTITION)
        cells = checkpoint(
            self.stored.withColumn("_cell", map_points(tree.locate, "long", "point"))
        )
        low, high = (
            array(f"{agg_func}(point[{i}])" for i in range(dimensions))
            for agg_func in ("min", "max")
        )
        extents = columns(
            f"{low} AS low",
            f"{high} AS high",
            "min(label) AS first",
            "max(label) AS last",
        )
        boxes = cells.groupBy("_cell").agg(*extents).toArrow()
        label_ranges = np.column_stack(
            [boxes["first"].to_numpy(), boxes["last"].to_numpy()]
        )
        tree.enclose(
            boxes["_cell"].to_numpy(),
            to_matrix(boxes["low"]),
            to_matrix(boxes["high"]),
            label_ranges,
        )
        return tree, cells

    def _visit(
        self, visits: DataFrame, cells: DataFrame, tree: KDTree | None = None
    ) -> DataFrame:
        """Add ``neighbours`` to each query-cell pair in ``visits`` by searching the stored points in its ``_cell``.

        If ``tree`` is given, the same Python worker also adds ``_others``: the cells that may hold closer neighbours.
        """
        spark = visits.sparkSession
        search = self.search
        result_types = {"neighbours": self.result_type} | (
            {"_others": ArrayType(LongType())} if tree else {}
        )
        arrow_types = {
            name: to_arrow_type(data_type) for name, data_type in result_types.items()
        }

        def search_partition(queries: pa.Table, rows: pa.Table) -> pa.Table:
            partition = (
                _SpatialPartition(rows.drop_columns(["_cell", "_shard"]))
                if len(queries) and len(rows)
                else None
            )
            chunks = {name: [] for name in arrow_types}
            for batch in (
                queries.slice(start, QUERY_BATCH)
                for start in range(0, len(queries), QUERY_BATCH)
            ):
                points = batch["point"]
                labels = batch["_label"]
                radii = as_numbers(batch["_radius"])
                empty_lists = [[]] * len(batch)
                neighbours = (
                    partition.answer(points, labels, radii, search)
                    if partition
                    else pa.array(empty_lists, arrow_types["neighbours"])
                )
                chunks["neighbours"].append(neighbours)
                if tree:
                    chunks["_others"].append(
                        _find_overlapping_partitions(
                            tree,
                            search,
                            points,
                            labels,
                            _shrink_radii(radii, neighbours, search.k),
                        )
                    )
            for name, data_type in arrow_types.items():
                queries = queries.append_column(
                    name, pa.chunked_array(chunks[name] or [pa.array([], data_type)])
                )
            pa.default_memory_pool().release_unused()
            return queries.drop_columns("_shard")

        query_counts = dict(visits.groupBy("_cell").count().collect())
        shard_counts = [
            math.ceil(query_counts.get(cell, 0) / get_max_task_rows(spark))
            for cell in range(max(query_counts, default=0) + 1)
        ]
        shard_count_sql = f"get({constant(shard_counts, 'array<bigint>')}, INT(_cell))"
        sharded_dfs = (
            visits.selectExpr(
                "*", f"pmod(xxhash64(_query), {shard_count_sql}) AS _shard"
            ),
            cells.where(f"{shard_count_sql} > 0").selectExpr(
                "*", f"explode(sequence(0L, {shard_count_sql} - 1)) AS _shard"
            ),
        )
        num_partitions = max(get_shuffle_partitions(spark), 2 * sum(shard_counts))
        query_groups, stored_groups = (
            df.repartition(num_partitions, "_cell", "_shard").groupBy("_cell", "_shard")
            for df in sharded_dfs
        )
        schema = StructType(
            [
                *visits.schema.fields,
                *(StructField(*field) for field in result_types.items()),
            ]
        )
        return query_groups.cogroup(stored_groups).applyInArrow(
            search_partition, schema
        )


class _SpatialPartition:
    """An in-memory index over the stored rows that one task searches."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        self.index = PointIndex(
            to_matrix(rows["point"]), rows["id"].to_numpy(), rows["label"].to_numpy()
        )
        self.carried = rows.drop_columns(["point", "label"]).combine_chunks()

    def answer(
        self,
        points: pa.Array,
        labels: pa.Array,
        radii: np.ndarray,
        search: SearchParams,
    ) -> pa.Array:
        query_indices, row_indices, distances = self.index.nearest(
            to_matrix(points), _labels_to_numpy(labels), radii, search
        )
        fields = [
            pa.array(distances),
            *(column.chunk(0).take(row_indices) for column in self.carried.columns),
        ]
        return _group_into_lists(
            query_indices,
            pa.StructArray.from_arrays(
                fields, ["distance", *self.carried.column_names]
            ),
            len(points),
        )


def _home_partition_column(tree: KDTree) -> Column:
    @F.arrow_udf("long")
    def find_home_cell(points: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(points), _labels_to_numpy(labels)))

    return find_home_cell("point", "_label")


def _overlapping_partitions_column(tree: KDTree, search: SearchParams) -> Column:
    @F.arrow_udf("array<long>")
    def find_overlapping_cells(
        points: pa.Array, labels: pa.Array, radii: pa.Array
    ) -> pa.Array:
        return _find_overlapping_partitions(
            tree, search, points, labels, as_numbers(radii)
        )

    return find_overlapping_cells("point", "_label", "_radius")


def _find_overlapping_partitions(
    tree: KDTree,
    search: SearchParams,
    points: pa.Array,
    labels: pa.Array,
    radii: np.ndarray,
) -> pa.Array:
    query_indices, leaves, _ = tree.reach(
        to_matrix(points), search.squared_reach(radii), _labels_to_numpy(labels)
    )
    order = np.argsort(query_indices)
    return _group_into_lists(query_indices[order], pa.array(leaves[order]), len(points))


def _shrink_radii(radii: np.ndarray, neighbours: pa.Array, k: int) -> np.ndarray:
    """Return each query's distance to its k-th neighbour, or its current radius if it has fewer than ``k``."""
    offsets = neighbours.offsets.to_numpy()
    new_radii = radii.copy()
    has_k_neighbours = np.diff(offsets) == k
    new_radii[has_k_neighbours] = as_numbers(neighbours.values.field("distance"))[
        offsets[1:][has_k_neighbours] - 1
    ]
    return new_radii


def _labels_to_numpy(column: pa.Array) -> np.ndarray | None:
    return None if column.null_count else column.to_numpy()


def _group_into_lists(
    parent_indices: np.ndarray, values: pa.Array, length: int
) -> pa.Array:
    """Group ``values`` into one list per parent index from 0 to ``length - 1``. ``parent_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(length + 1)).astype(np.int32), values
    )
