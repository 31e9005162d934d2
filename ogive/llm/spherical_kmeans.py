"""Hierarchical spherical k-means (Dhillon and Modha 2001) that recursively splits oversized cells.

Each fit runs in a single task on a bounded sample of one cell, so the number of cells can grow with the table while
each vector is compared with only a few hundred centroids per level.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.functions.sql import columns, literal
from ogive.llm.batches import map_groups
from ogive.operators.joins import lookup_join
from ogive.session import checkpoint, checkpoint_with_metrics
from ogive.validation import require

# Target number of vectors per assignment task. A cell's centroids are replicated to each of its tasks.
ASSIGNMENT_BATCH_SIZE = 4096

_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class CellIndexConfig:
    """Settings for partitioning vectors into cells.

    A cell is split into at most ``branches`` cells of about ``cell_rows`` vectors, using centroids fitted on a
    hash-based sample of ``sample_rows`` vectors per centroid. Cells with more than ``block_rows`` vectors are split
    again, up to a depth of ``levels``. Each vector is assigned to its ``probes`` nearest cells; a search is exact when
    there are as many probes as cells.
    """

    probes: int = 6
    cell_rows: int = 192
    block_rows: int = 1024
    branches: int = 512
    levels: int = 4
    sample_rows: int = 32
    iterations: int = 8

    def __post_init__(self):
        require(
            min(vars(self).values()) >= 1,
            "Every setting of the index must be 1 or more.",
        )


def assign_cells(
    points: DataFrame, threshold: float, config: CellIndexConfig
) -> DataFrame:
    """Add each point's nearest ``cells``, with its primary (closest) cell first.

    ``points`` must have a unique ``point`` id, a hash column ``lot`` and an ``embedding``. The added ``in_core`` flag
    marks points within half the ``threshold`` angle of their primary centroid, so any two such points in a cell meet
    that cosine similarity. Core points do not count towards the cell size limit. Vectors of different dimensions never
    share a cell.
    """
    in_core = f"choices[0].cosine > {literal(math.sqrt((1 + threshold) / 2) + 1e-9)}"
    assigned = points.selectExpr(
        "*",
        "array(named_struct('cosine', -1D, 'cell', xxhash64(size(embedding)))) AS choices",
    )
    for level in range(config.levels):
        probes_df = assigned.selectExpr(
            "point",
            "lot",
            "embedding",
            f"{in_core} AS in_core",
            "posexplode(choices) AS (rank, choice)",
        )
        probes_df = probes_df.selectExpr("*", "choice.cell")
        count_exprs = (
            "count(*) AS visits",
            "count_if(rank = 0 AND in_core) AS core",
            "count_if(rank = 0 AND NOT in_core) AS rim",
        )
        oversized = (
            probes_df.groupBy("cell")
            .agg(*columns(*count_exprs))
            .where(f"rim > {config.block_rows if level else 0}")
        )
        oversized, num_oversized = checkpoint_with_metrics(oversized, "count(*)")
        if not num_oversized:
            break
        probes_df = lookup_join(probes_df, oversized, ["cell"])
        refined = _assign_centroids(
            probes_df.where("rim IS NOT NULL"), threshold, config
        )
        candidates = refined.union(
            probes_df.where("rim IS NULL").select("point", "choice")
        ).groupBy("point")
        nearest = candidates.agg(
            *columns(
                f"slice(sort_array(collect_list(choice), false), 1, {config.probes}) AS choices"
            )
        )
        assigned = checkpoint(points.join(nearest, "point"))
    return assigned.selectExpr(
        "* EXCEPT (choices)", "choices.cell AS cells", f"{in_core} AS in_core"
    )


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-dimension vectors to a matrix normalized by :func:`normalize_rows`."""
    return normalize_rows(
        vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows without overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centroids(
    unit_vectors: np.ndarray, max_centroids: int, max_cosine: float, iterations: int
) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids with pairwise similarity below ``max_cosine``. Rows must be shuffled.

    Keeping centroids apart stops a large group of near-duplicates from being split across many cells, which would
    cause its pairs to be missed.
    """
    centroids = _select_separated_rows(unit_vectors, max_cosine, max_centroids)
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for block in np.array_split(unit_vectors, 1 + len(unit_vectors) // _BLOCK_SIZE):
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        centroids = _select_separated_rows(
            normalize_rows(np.where(sums.any(axis=1, keepdims=True), sums, centroids)),
            max_cosine,
            max_centroids,
        )
    return centroids


def _select_separated_rows(
    unit_vectors: np.ndarray, max_cosine: float, limit: int
) -> np.ndarray:
    """Return the first ``limit`` rows that are not near-duplicates of an earlier row."""
    selected = unit_vectors[:0]
    for start in range(0, len(unit_vectors), _BLOCK_SIZE):
        block = unit_vectors[start : start + _BLOCK_SIZE]
        is_close = np.tril(block @ block.T >= max_cosine, -1).any(axis=1) | (
            block @ selected.T >= max_cosine
        ).any(axis=1)
        selected = np.vstack([selected, block[~is_close]])
        if len(selected) >= limit:
            break
    return selected[:limit]


def _assign_centroids(
    probes_df: DataFrame, threshold: float, config: CellIndexConfig
) -> DataFrame:
    """Fit centroids in each probed cell and return a (``point``, ``choice``) row for each of a point's nearest ones."""
    num_subcells = f"least(ceil(rim / {config.cell_rows}), {config.branches})"
    sample_size = f"{config.sample_rows} * IF(in_core, 1, {num_subcells})"
    sample = probes_df.where(
        f"rank = 0 AND pmod(xxhash64(lot, cell), IF(in_core, core, rim)) < {sample_size}"
    )
    sample = sample.selectExpr(
        "cell", "lot", "embedding", "visits", f"{num_subcells} AS parts"
    )
    fit = partial(_fit_cell_centroids, threshold, config.iterations)
    centroids = checkpoint(
        map_groups(
            sample,
            ["cell"],
            fit,
            "cell long, visits long, centres array<double>",
            ["lot"],
        )
    )

    num_tasks = f"ceil(visits / {ASSIGNMENT_BATCH_SIZE})"
    queries = probes_df.selectExpr(
        "cell", f"pmod(lot, {num_tasks}) AS task", "point", "embedding"
    )
    replicated_centroids = centroids.selectExpr(
        "cell", f"explode(sequence(0L, {num_tasks} - 1)) AS task", "centres"
    )
    combined = queries.unionByName(replicated_centroids, allowMissingColumns=True)
    schema = "point long, cosine double, cell long, part long"
    nearest = map_groups(
        combined,
        ["cell", "task"],
        partial(_find_nearest_centroids, config.probes),
        schema,
    )
    return nearest.selectExpr(
        "point",
        "named_struct('cosine', cosine, 'cell', xxhash64(cell, part)) AS choice",
    )


def _fit_cell_centroids(
    threshold: float, iterations: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list]:
    for start, end in pairwise(offsets):
        sample = batch.slice(start, end - start)
        centroids = fit_centroids(
            to_unit_vectors(sample["embedding"]),
            sample["parts"][0].as_py(),
            threshold,
            iterations,
        )
        yield [sample["cell"][:1], sample["visits"][:1], [centroids.ravel()]]


def _find_nearest_centroids(
    probes: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list]:
    for start, end in pairwise(offsets):
        group = batch.slice(start, end - start)
        if queries := group.filter(group["point"].is_valid()):
            unit_vectors = to_unit_vectors(queries["embedding"])
            cosines = (
                unit_vectors
                @ group["centres"]
                .flatten()
                .to_numpy()
                .reshape(-1, unit_vectors.shape[1])
                .T
            )
            top_k = np.argpartition(
                -cosines, min(probes, cosines.shape[1]) - 1, axis=1
            )[:, :probes]
            rows = np.arange(len(queries)).repeat(top_k.shape[1])
            yield [
                queries["point"].take(rows),
                cosines[rows, top_k.ravel()],
                queries["cell"].take(rows),
                top_k.ravel(),
            ]
