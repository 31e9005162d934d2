"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``window`` bytes, identified by its start position. A suffix array over a whole corpus does
not fit on one machine, so windows are partitioned into shards such that identical windows are always co-located:

1. Every window has an anchor (minimizer) that depends only on its content. A window whose anchor occurs once cannot be
   a duplicate. All others are *candidates*.
2. An anchor is routed to the shard of one of its occurrences, its *home*, which keeps a copied passage contiguous and
   co-located with its original. A frequent anchor gets its own shard, which spreads a hot passage over many tasks.
3. Runs of candidates are extracted as fragments, which are deduplicated both map-side and after the shuffle.
4. A suffix array over each shard finds the *first* occurrence of every window. The other candidates are duplicates.

A shard that is still oversized, for example because a common phrase appears in many contexts, goes through the same
steps once more with each window as its own anchor. Hashes are used only for routing: duplicates are confirmed by
comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.llm.batches import (
    CHUNK_BYTES,
    to_numpy_columns,
    group_offsets,
    map_groups,
    map_batches,
    chunk_batches,
)
from ogive.llm.minimizers import MAX_RUN_WINDOWS, compute_minimizer_runs
from ogive.llm.staging import checkpoint_to_parquet
from ogive.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from ogive.llm.texts import TextBatch, to_binary_array, lengths_to_offsets
from ogive.validation import require

# An anchor with more occurrences than this gets its own shard.
FREQUENT_ANCHOR_THRESHOLD = 8
# Other anchors share a shard if their home occurrences fall in the same block of this many bytes in a document.
HOME_BYTES = 1 << 15
# Fragments are split at multiples of this offset in their text, so a long periodic text yields few distinct fragments.
FRAGMENT_WINDOWS = 4 * MAX_RUN_WINDOWS
# Small shards are batched into one suffix sort, up to about this many bytes.
SORT_BATCH_SIZE = 1 << 18

# Documents are ordered by id, nulls last. Different texts with the same id are distinguished and ordered by a hash,
# which has 64 bits because much of a corpus may share a null or placeholder id.
_DOCUMENT_KEYS = ["doc", "variant"]
_TEXT_BYTES_EXPR = "coalesce(CAST(CAST(text AS STRING) AS BINARY), X'')"
_FRAGMENT_EXPRS = (
    f"coalesce(BIGINT(doc_id), {2**63 - 1}L) AS doc",
    f"xxhash64({_TEXT_BYTES_EXPR}) AS variant",
    f"{_TEXT_BYTES_EXPR} AS bytes",
)
_POSITION_SCHEMA = "doc long, variant long, start int"
_RUN_SCHEMA = f"{_POSITION_SCHEMA}, end int"
# Merges adjacent runs, regardless of shard, and emits one row per merged range.
_MERGED_RUNS_EXPR = """inline(arrays_zip(
    filter(runs, (run, i) -> run.start IS DISTINCT FROM get(runs, i - 1).end).start,
    filter(runs, (run, i) -> run.end IS DISTINCT FROM get(runs, i + 1).start).end
))"""


@dataclass(frozen=True)
class WindowConfig:
    """Minimum duplicate length (``window``), anchor length and shard size. The last two affect only performance."""

    window: int = 100
    anchor: int = 32
    shard_bytes: int = 2 << 20

    def __post_init__(self):
        require(
            1 <= self.anchor <= self.window <= 1 << 14,
            "Choose 1 <= anchor <= window <= 16384 bytes.",
        )


def remove_repeats(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove every byte of each window that also occurs in a document with a smaller id or earlier in the same text.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` UTF-8 byte ranges, and the ``kept`` bytes, which
    may be cut mid-character. Windows never cross documents and are compared on the original input. Null and empty texts
    have no bytes. Rows with the same id and text count as one document, and each gets its result. Null ids sort last.
    """
    keyed_docs = docs.selectExpr("doc_id", *_FRAGMENT_EXPRS)
    marks = checkpoint_to_parquet(
        _mark_duplicate_windows(
            keyed_docs.selectExpr(*_DOCUMENT_KEYS, "0 AS start", "bytes"), windows, 0
        )
    )
    doc_marks = marks.groupBy(*_DOCUMENT_KEYS).agg(
        *columns("sort_array(collect_list(struct(layer, start, end))) AS marks")
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        _join_runs(keyed_docs, doc_marks, _DOCUMENT_KEYS, "left"),
        partial(_remove_marked_spans, windows.window),
        schema,
    )


def _mark_duplicate_windows(
    fragments: DataFrame, windows: WindowConfig, layer: int
) -> DataFrame:
    """Return runs of windows by ``layer``. Applied in order, even layers mark duplicates and odd layers unmark them."""
    candidates = checkpoint_to_parquet(_find_candidate_runs(fragments, windows))
    with_runs = _join_runs(fragments, candidates, [*_DOCUMENT_KEYS, "start"], "inner")
    sharded = map_batches(
        with_runs,
        partial(_pieces, windows),
        f"shard long, {_POSITION_SCHEMA}, bytes binary",
    )
    earliest = sharded.groupBy("shard", "bytes").agg(
        *columns("min(struct(doc, variant, start)) AS at")
    )
    deduplicated = checkpoint_to_parquet(earliest.select("shard", "at.*", "bytes"))
    marks = candidates.selectExpr(
        *_DOCUMENT_KEYS, f"{_MERGED_RUNS_EXPR} AS (start, end)", f"{layer} AS layer"
    )

    if windows.anchor < windows.window:
        shard_sizes = deduplicated.groupBy("shard").agg(
            *columns("sum(length(bytes)) AS size")
        )
        oversized = checkpoint_to_parquet(
            shard_sizes.where(f"size > {windows.shard_bytes}")
        )
        if not oversized.isEmpty():
            deferred = checkpoint_to_parquet(
                deduplicated.join(oversized, "shard", "left_semi").drop("shard")
            )
            cleared = deferred.selectExpr(
                *_DOCUMENT_KEYS,
                "start",
                f"start + length(bytes) - {windows.window - 1}",
                f"{layer + 1}",
            )
            marks = marks.union(cleared).union(
                _mark_duplicate_windows(
                    deferred, replace(windows, anchor=windows.window), layer + 2
                )
            )
            deduplicated = deduplicated.join(oversized, "shard", "left_anti")

    first_occurrences = map_groups(
        deduplicated,
        ["shard"],
        partial(_find_first_occurrences, windows.window),
        _RUN_SCHEMA,
    )
    return marks.union(first_occurrences.selectExpr("*", f"{layer + 1}"))


def _join_runs(
    texts: DataFrame, runs: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join texts with their run lists, using a shuffle hash join to avoid sorting the much larger texts."""
    return texts.join(runs.hint("shuffle_hash"), keys, how)


def _find_candidate_runs(fragments: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return each fragment that has candidates, with their sorted ``runs`` of ``(start, end, shard)``."""
    runs = map_batches(
        fragments,
        partial(_extract_anchor_runs, windows),
        f"{_RUN_SCHEMA}, fragment int, anchor long, uses int",
    )
    # Any ordering that gives a passage's anchors the same home shard works, so rank documents by a short hash.
    home_expr = f"min(shiftleft(BIGINT(hash(doc, variant)), 16) + start DIV {HOME_BYTES}) AS home"
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(*columns("sum(uses) AS uses", home_expr))
        .where("uses > 1")
    )
    # Spark splits a skewed anchor across tasks only if the join itself shuffles both sides, so checkpoint the shards
    # first. It estimates the size of the runs from the compressed fragments, so force a merge join to avoid a broadcast.
    shards = checkpoint_to_parquet(
        repeated_anchors.selectExpr(
            "anchor", f"IF(uses > {FREQUENT_ANCHOR_THRESHOLD}, anchor, home) AS shard"
        )
    )
    by_fragment = runs.join(shards.hint("merge"), "anchor").groupBy(
        *_DOCUMENT_KEYS, "fragment"
    )
    fragment_runs = by_fragment.agg(
        *columns("sort_array(collect_set(struct(start, end, shard))) AS runs")
    )
    return fragment_runs.withColumnRenamed("fragment", "start")


def _extract_anchor_runs(
    windows: WindowConfig, batch: pa.RecordBatch
) -> Iterator[list]:
    for chunk in chunk_batches([batch], "bytes", CHUNK_BYTES):
        text_idx, start, end, anchor, recurs = compute_minimizer_runs(
            TextBatch(chunk["bytes"]), windows.window, windows.anchor
        )
        doc, variant, fragment_start = (
            column[text_idx]
            for column in to_numpy_columns(chunk, *_DOCUMENT_KEYS, "start")
        )
        yield [
            doc,
            variant,
            fragment_start + start,
            fragment_start + end,
            fragment_start,
            anchor,
            1 + recurs,
        ]


def _pieces(windows: WindowConfig, batch: pa.RecordBatch) -> Iterator[list]:
    """Yield a fragment for each group of adjacent runs in the same shard. Longer anchors make fragments overlap more.

    Among identical fragments in a shard, only the earliest can contain a first occurrence, so each chunk is
    deduplicated before it is emitted.
    """
    window = windows.window
    for chunk in chunk_batches(
        [batch], "bytes", CHUNK_BYTES * (window - windows.anchor + 1) // window
    ):
        texts, text_idx = (
            TextBatch(chunk["bytes"]),
            chunk["runs"].value_parent_indices().to_numpy(),
        )
        start, end, shard = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        bounds = group_offsets(
            text_idx,
            shard,
            start // FRAGMENT_WINDOWS,
            start - lengths_to_offsets(end - start)[:-1],
        )
        first, last = bounds[:-1], bounds[1:] - 1
        doc, variant, base_offset = (
            column[text_idx[first]]
            for column in to_numpy_columns(chunk, *_DOCUMENT_KEYS, "start")
        )
        data, shift = texts.data.tobytes(), texts.offsets[text_idx[first]] - base_offset
        slices = map(
            slice,
            (shift + start[first]).tolist(),
            (shift + end[last] + window - 1).tolist(),
        )
        fragments, shard, start = (
            pa.array([data[span] for span in slices], pa.binary()),
            shard[first],
            start[first],
        )
        content_ids = pc.dictionary_encode(fragments).indices.to_numpy()
        order = np.lexsort((start, variant, doc, shard, content_ids))
        earliest = order[group_offsets(content_ids[order], shard[order])[:-1]]
        yield [
            *(column[earliest] for column in (shard, doc, variant, start)),
            fragments.take(earliest),
        ]


def _find_first_occurrences(
    window: int, batch: pa.RecordBatch, shards: np.ndarray
) -> Iterator[list]:
    """Yield the runs of windows that are first occurrences. ``shards`` holds the row offsets of complete shards."""
    sort_bounds = shards[
        group_offsets(TextBatch(batch["bytes"]).offsets[shards[:-1]] // SORT_BATCH_SIZE)
    ]
    for start_row, end_row in zip(sort_bounds, sort_bounds[1:], strict=False):
        # Sort into corpus order, so that a window's first occurrence is the one at the smallest position.
        fragments = batch.slice(start_row, end_row - start_row).sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
        )
        texts = TextBatch(fragments["bytes"])
        size = len(texts.data)
        suffixes = build_suffix_array(texts.data)
        group_starts = np.flatnonzero(
            compute_permuted_lcp(texts.data, suffixes)[suffixes] < window
        )
        is_full_window = np.repeat(
            texts.offsets[1:] - window, np.diff(texts.offsets)
        ) >= np.arange(size)
        is_first = np.zeros(size + 1, bool)
        is_first[
            np.minimum.reduceat(
                np.where(is_full_window[suffixes], suffixes, size), group_starts
            )
        ] = True

        start, end = _find_true_runs(is_first[:-1])
        text_idx = np.searchsorted(texts.offsets, start, side="right") - 1
        doc, variant, base_offset = (
            column[text_idx]
            for column in to_numpy_columns(fragments, *_DOCUMENT_KEYS, "start")
        )
        yield [
            doc,
            variant,
            start - texts.offsets[text_idx] + base_offset,
            end - texts.offsets[text_idx] + base_offset,
        ]


def _remove_marked_spans(window: int, batch: pa.RecordBatch) -> Iterator[list]:
    for chunk in chunk_batches([batch], "bytes", CHUNK_BYTES):
        texts = TextBatch(chunk["bytes"])
        text_idx = chunk["marks"].value_parent_indices().to_numpy()
        layers, start, end = (
            field.to_numpy() for field in chunk["marks"].flatten().flatten()
        )
        start = start + texts.offsets[text_idx]
        end = end + texts.offsets[text_idx]
        is_duplicate = np.zeros(len(texts.data), bool)
        for layer in np.unique(layers):
            is_duplicate[
                _coverage_mask(
                    start[layers == layer], end[layers == layer], len(is_duplicate)
                )
            ] = (layer % 2 == 0)
        start, end = _find_true_runs(is_duplicate)
        removed = texts.runs_where(
            _coverage_mask(start, end + window - 1, len(is_duplicate))
        )

        text_starts = texts.offsets[removed.owner]
        ranges = pa.StructArray.from_arrays(
            [removed.starts - text_starts, removed.ends - text_starts], ["start", "end"]
        )
        kept_offsets = (
            texts.offsets
            - lengths_to_offsets(removed.ends - removed.starts)[removed.offsets]
        )
        kept_bytes = to_binary_array(texts.data[~removed.inside], kept_offsets)
        yield [
            chunk["doc_id"],
            np.diff(texts.offsets),
            pa.ListArray.from_arrays(removed.offsets, ranges),
            kept_bytes,
        ]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the starts and exclusive ends of the runs of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the ``size`` positions, true inside any range. Ranges must be sorted by start and may overlap."""
    bounds = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )
