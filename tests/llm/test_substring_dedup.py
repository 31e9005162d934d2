import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ogive.llm import queries
from ogive.llm.minimizers import compute_minimizer_runs
from ogive.llm.substring_dedup import WindowConfig, _pieces, remove_repeats
from ogive.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from ogive.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"baa"]), st.integers(1, 90)
    ),
    max_size=12,
)


@settings(deadline=None, max_examples=200)
@given(
    st.binary(max_size=40)
    | REPETITIVE_BYTES_STRATEGY.map(
        lambda runs: b"".join(part * count for part, count in runs)
    )
)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffixes])
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


def test_minimizer_runs_cover_each_window_once_with_consistent_anchors():
    texts = [prose(12_000, 0), "", "short", "x" + prose(12_000, 0)[5000:], "ab" * 2000]
    anchor_by_window = {}
    covered_offsets = [[] for _ in texts]
    for text_index, start, end, anchor, _ in zip(
        *compute_minimizer_runs(TextBatch(pa.array(texts)), 100, 32), strict=True
    ):
        covered_offsets[text_index] += range(start, end)
        assert all(
            anchor_by_window.setdefault(texts[text_index][i : i + 100], anchor)
            == anchor
            for i in range(start, end)
        )
    assert covered_offsets == [list(range(len(text) - 99)) for text in texts]


@pytest.mark.parametrize(
    "windows",
    [WindowConfig(), WindowConfig(shard_bytes=600), WindowConfig(7, 3)],
    ids=["usual", "crowded", "short"],
)
def test_remove_repeats_matches_brute_force(cramped, windows):
    rng = random.Random(0)
    passage = prose(300, 1)
    phrase = prose(12, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(passage[:length] for length in (99, 100, 101)),
        *[passage] * 20,
        *(passage[:offset] + "é" + passage[offset:] for offset in range(40, 1500, 131)),
        *(prose(20, 10 + i % 30) + phrase + prose(20, 50 + i) for i in range(60)),
        *(
            prose(40, 3)[:150],
            prose(40, 3)[150:],
            prose(40, 3),
            prose(60, 4) * 3,
            "é" * 120,
            "a" * 101,
        ),
    ]
    rng.shuffle(texts)
    ids = sorted(rng.sample(range(-(10**12), 10**12), len(texts)))
    rows = collect_sorted_by_id(
        remove_repeats(documents(cramped, texts[::-1], ids[::-1]), windows)
    )
    actual = [
        (row["kept"], [(run["start"], run["end"]) for run in row["removed"]])
        for row in rows
    ]
    assert actual == brute_force.deduplicate_substrings(texts, windows.window)


def test_long_periodic_text_deduplicates_to_one_period(spark):
    (row,) = collect_sorted_by_id(
        remove_repeats(documents(spark, ["word " * 1_000_000]))
    )
    assert (row["kept"], row["removed"]) == (b"word ", [{"start": 5, "end": 5_000_000}])


def test_repeated_substrings_query_reports_removal_stats_and_digest(
    spark, small_data_dir, corpus
):
    texts = [document["text"] for document in corpus]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for text, (deduplicated, removed_spans) in zip(
            texts, brute_force.deduplicate_substrings(texts, 100), strict=True
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(
            queries.repeated_substrings(spark, small_data_dir)
        )
    ] == expected


def test_texts_with_same_id_are_not_merged_on_hash_collision(spark):
    first, second, third = (
        hashlib.sha512(str(number).encode()).hexdigest()
        for number in (122910, 122911, 141782)
    )
    docs_df = documents(spark, [first + second, third + third], [None, None])
    assert len(set(docs_df.selectExpr("hash(text)").collect())) == 1
    assert {row.kept.decode() for row in remove_repeats(docs_df).collect()} == {
        first + second,
        third,
    }


def test_duplicate_documents_emit_pieces_only_for_lowest_id():
    text = prose(300, 1).encode()
    _, starts, ends, anchors, _ = compute_minimizer_runs(
        TextBatch(pa.array([text])), 100, 32
    )
    runs = pa.StructArray.from_arrays(
        [starts, ends, anchors], ["start", "end", "shard"]
    )
    (runs,) = pa.ListArray.from_arrays([0, len(runs)], runs)

    def collect_pieces(doc_ids):
        rows = [
            {"doc": doc_id, "variant": 0, "start": 0, "bytes": text, "runs": runs}
            for doc_id in doc_ids
        ]
        (columns,) = _pieces(WindowConfig(), pa.RecordBatch.from_pylist(rows))
        return [column.tolist() for column in columns]

    assert collect_pieces(range(100, 0, -1)) == collect_pieces([1])
