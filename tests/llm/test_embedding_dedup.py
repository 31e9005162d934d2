import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ogive.llm import queries
from ogive.llm.embedding_dedup import find_near_duplicate_vectors
from ogive.llm.spherical_kmeans import CellIndexConfig, normalize_rows
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, column


def table(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    conflicting_columns = dict.fromkeys(("kept", "cell", "weight"), ids)
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
            | conflicting_columns
        )
    )


def build_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )


def test_probing_all_cells_is_exact_regardless_of_block_size(cramped):
    rng = np.random.default_rng(0)
    base_vectors = np.vstack(
        [rng.normal(size=(200, 4)), 1 + 0.15 * rng.normal(size=(100, 4))]
    )
    vectors = np.vstack([base_vectors, base_vectors[:20], 3 * base_vectors[10:30]])
    index = CellIndexConfig(branches=2, levels=2, cell_rows=20, block_rows=50)
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(table(cramped, vectors.tolist()), index=index)
    )
    adjacency = build_adjacency_matrix(vectors)
    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    component_ids = brute_force.components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    assert [(row["component_id"], row["kept"]) for row in rows] == [
        (component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "index",
    [CellIndexConfig(), CellIndexConfig(branches=12, cell_rows=24, block_rows=128)],
    ids=["flat", "deep"],
)
def test_index_has_high_recall_at_threshold_and_full_recall_in_dense_cluster(
    spark, index
):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(1500, 64)))
    dense_cluster = random_vectors_at_cosine(
        rng, base_vectors[-1:].repeat(1500, axis=0), 0.995
    )
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(rng, base_vectors[:1000], 0.9501),
            random_vectors_at_cosine(rng, base_vectors[1000:1400], 0.9499),
            dense_cluster,
        ]
    )
    actual_degrees = np.array(
        column(
            find_near_duplicate_vectors(table(spark, vectors.tolist()), index=index),
            "n_links",
        )
    )
    expected_degrees = build_adjacency_matrix(vectors).sum(axis=1)
    assert (actual_degrees <= expected_degrees).all() and (
        actual_degrees[-1500:] == expected_degrees[-1500:]
    ).all()
    assert actual_degrees[:1000].sum() >= 0.98 * expected_degrees[:1000].sum()


def test_links_only_valid_vectors_of_same_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [2.0, 2.0, 0.1],
        [1.0, -1.0],
        [1.0, -1.0],
        [2.0, 2.0],
    ]
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(table(spark, vectors, [*range(18), 17, None]))
    )
    expected = [
        *((0, i) for i in range(12)),
        *[(3, 12)] * 3,
        *[(1, 15)] * 2,
        *[(1, 17)] * 2,
        (3, 12),
    ]
    assert [(row["n_links"], row["component_id"]) for row in rows] == expected
    assert [row["kept"] for row in rows] == [
        row["vec_id"] == row["component_id"] for row in rows
    ]


def test_input_without_valid_vectors_has_no_links(spark):
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
    assert column(find_near_duplicate_vectors(table(spark, [None, [0.0]])), "kept") == [
        True,
        True,
    ]


def test_job_link_counts_match_brute_force(spark, small_data_dir):
    vectors = np.array(
        pq.read_table(f"{small_data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        column(queries.embedding_groups(spark, small_data_dir), "n_links")
        == build_adjacency_matrix(vectors).sum(axis=1).tolist()
    )
