import random

import numpy as np
import pyarrow as pa
import pytest

from ogive.llm import queries
from ogive.llm.groups import assign_component_ids
from ogive.llm.hamming import (
    find_hamming_edges,
    compute_pivot_distances,
    iter_candidate_pairs,
)
from ogive.llm.simhash import SimHashConfig, drop_near_duplicates
from ogive.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    prose,
)


def are_near(a, b):
    return (a ^ b).bit_count() <= 3


@pytest.fixture(scope="module")
def fingerprints():
    """Return distinct fingerprints: random values, a long chain of 3- and 4-bit flips, and a dense cluster."""
    rng = random.Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(100)]
    for step in range(100):
        values.append(flip_bits(values[-1], 3 + (step % 25 == 0)))
    return list(
        dict.fromkeys(
            [*values, *(flip_bits(values[0], rng.randint(2, 4)) for _ in range(300))]
        )
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_are_bitwise_majority_of_shingle_hashes(width):
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            "A B c D",
            prose(700, 0),
            "",
            prose(255, 1).upper(),
            "",
        )
    ]
    actual = (
        SimHashConfig(width).fingerprints(TextBatch(pa.array(texts))).view(np.uint64)
    )
    assert actual.tolist() == [brute_force.fingerprint(text, width) for text in texts]
    assert SimHashConfig(width).fingerprints(
        TextBatch(pa.array(["", " "]))
    ).tolist() == [0, 0]


def test_pivot_filter_prunes_distant_pairs_without_false_negatives(fingerprints):
    values = fingerprints[:200]
    pair_batches = iter_candidate_pairs(
        np.zeros(len(values), int),
        compute_pivot_distances(np.array(values, np.uint64)),
        3,
    )
    candidate_pairs = {
        frozenset(pair)
        for left, right in pair_batches
        for pair in zip(left, right, strict=True)
    }
    near_pairs = {
        frozenset((i, j))
        for i in range(len(values))
        for j in range(i)
        if are_near(values[i], values[j])
    }
    assert near_pairs <= candidate_pairs and len(candidate_pairs) < 1.2 * len(
        near_pairs
    )


@pytest.mark.parametrize(
    "expected_rows, bucket_rows", [(500, 4096), (10**10, 4096), (500, 40)]
)
def test_connected_components_match_brute_force(
    spark, fingerprints, expected_rows, bucket_rows
):
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"id": range(len(signed)), "fingerprint": signed})
    )
    components_df = assign_component_ids(
        fingerprints_df,
        "fingerprint",
        find_hamming_edges(fingerprints_df, expected_rows, 3, bucket_rows),
    )
    result_df = components_df.join(fingerprints_df, "fingerprint").select(
        "id", "component_id"
    )
    assert column(result_df, "component_id") == brute_force.components(
        fingerprints, are_near
    )


def test_drop_near_duplicates_keeps_one_document_per_group(cramped):
    long_text = prose(3000, 0)
    texts = [
        long_text + " more",
        long_text.upper(),
        None,
        " ",
        *[prose(50, 1)] * 100,
        *(prose(50, i) for i in range(2, 60)),
        long_text,
    ]
    assert column(drop_near_duplicates(documents(cramped, texts)), "doc_id") == [
        0,
        2,
        4,
        *range(104, 162),
    ]


def test_simhash_groups_query_returns_fingerprints_and_components(
    spark, small_data_dir, corpus
):
    values = [brute_force.fingerprint(row["text"]) for row in corpus]
    rows = collect_sorted_by_id(queries.simhash_groups(spark, small_data_dir))
    assert [row["fingerprint"] for row in rows] == [f"{value:016x}" for value in values]
    assert [row["component_id"] for row in rows] == [
        corpus[i]["doc_id"] for i in brute_force.components(values, are_near)
    ]
