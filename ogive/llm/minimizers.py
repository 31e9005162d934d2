"""Minimizers: content-defined anchors for matching identical byte windows (Roberts et al. 2004)."""

from collections.abc import Iterator

import numpy as np

from ogive.llm.batches import group_offsets
from ogive.llm.texts import TextBatch, lengths_to_offsets, offsets_to_parent_indices

# Runs are split at multiples of this offset within each text, which bounds run length on periodic text.
MAX_RUN_WINDOWS = 1024

_POSITION_BITS = 17
_CHUNK_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_minimizer_runs(
    texts: TextBatch, window_size: int, anchor_size: int
) -> list[np.ndarray]:
    """Split each text's windows into runs that share a minimizer, the ``anchor_size``-byte substring with the lowest hash.

    Returns arrays of each run's text index, first window, exclusive end window, minimizer hash, and whether the minimizer
    repeats within the run. Identical windows have identical minimizers. Runs do not depend on other texts in the batch.
    """
    window_counts = np.maximum(np.diff(texts.offsets) - window_size + 1, 0)
    block_offsets = lengths_to_offsets(-(-window_counts // MAX_RUN_WINDOWS))
    text_idx = offsets_to_parent_indices(block_offsets)
    local_starts = (
        np.arange(len(text_idx)) - block_offsets[text_idx]
    ) * MAX_RUN_WINDOWS
    starts = texts.offsets[text_idx] + local_starts
    ends = texts.offsets[text_idx] + np.minimum(
        local_starts + MAX_RUN_WINDOWS, window_counts[text_idx]
    )

    chunk_offsets = group_offsets(starts // _CHUNK_SIZE)
    chunk_runs = [
        _compute_chunk_runs(
            texts.data, starts[a:b], ends[a:b], window_size, anchor_size
        )
        for a, b in zip(chunk_offsets, chunk_offsets[1:], strict=False)
    ]
    run_starts, run_ends, hashes, is_repeated = np.hstack(
        [np.empty((4, 0), np.int64), *chunk_runs]
    )
    run_text_idx = np.searchsorted(texts.offsets, run_starts, side="right") - 1
    return [
        run_text_idx,
        run_starts - texts.offsets[run_text_idx],
        run_ends - texts.offsets[run_text_idx],
        hashes,
        is_repeated.astype(bool),
    ]


def _compute_chunk_runs(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> np.ndarray:
    """Compute the runs for a chunk of adjacent window blocks that fits in the CPU cache."""
    base = starts[0]
    starts, ends = starts - base, ends - base
    hashes = data[base : base + ends[-1] + window_size - 1].astype(np.uint64)
    for level, step in enumerate(_doubling_steps(anchor_size)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2 << level, 1 << 64))
            + hashes[step:]
        )
    hashes *= np.uint64(_HASH_MULTIPLIER)

    # Pack the position into the low bits so that a window's minimum hash also identifies its first occurrence.
    min_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window_size - anchor_size + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    boundaries = np.union1d(group_offsets(min_hashes), np.concatenate([starts, ends]))
    block_idx = np.searchsorted(starts, boundaries[:-1], side="right") - 1
    in_block = boundaries[:-1] < ends[block_idx]
    segment_starts = boundaries[:-1][in_block]
    segment_ends = boundaries[1:][in_block]
    block_idx = block_idx[in_block]
    anchors = (min_hashes[segment_starts] >> _POSITION_BITS).view(np.int64)
    run_offsets = group_offsets(block_idx, anchors)
    return np.array(
        [
            segment_starts[run_offsets[:-1]] + base,
            segment_ends[run_offsets[1:] - 1] + base,
            anchors[run_offsets[:-1]],
            np.diff(run_offsets) > 1,
        ]
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element covers ``width`` input elements."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
