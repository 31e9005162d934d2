"""Suffix array construction with SA-IS (Nong, Zhang and Chan 2009), and permuted longest common prefix (LCP) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ogive.llm.texts import lengths_to_offsets

# Marks a slot that the current pass will fill. Slots that remain unused hold position 0, which induces nothing.
_EMPTY_SLOT = -1
_LOOKAHEAD = 4096
_SHORT_RUN_LENGTH = 96
_COMPARE_BATCH_SIZE = 1 << 22


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order. Runs in linear time."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in the suffix array.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining, irreducible values require byte comparisons (Karkkainen, Manzini and Puglisi 2009).
    """
    positions = np.arange(len(data), dtype=np.int32)
    previous = np.full(len(data), len(data), np.int32)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (positions > 0)
        & (previous > 0)
        & (previous < len(data))
        & (data[positions - 1] == data[previous - 1])
    )
    irreducible = positions[~is_reducible]
    match_ends = np.zeros(len(data), np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a symbol sequence that ends in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    order = lms_index[
        _induced_sort(
            symbols,
            is_s_type,
            lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
        )
    ]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of one symbol takes the type of its last position."""
    run_ends = np.append(np.flatnonzero(symbols[:-1] != symbols[1:]), len(symbols) - 1)
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes at their bucket tails and induce the order of all other suffixes.

    A left-to-right pass places L-type suffixes at the bucket heads, then a right-to-left pass places S-type suffixes.
    """
    sizes = np.bincount(2 * symbols + is_s_type, minlength=2 * symbols.max() + 2)
    bucket_offsets = lengths_to_offsets(sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    lms_symbols = symbols[lms_positions]
    lms_offsets = (
        bucket_offsets[1:]
        - np.bincount(lms_symbols, minlength=len(bucket_offsets) - 1).cumsum()
    )
    suffix_array = np.where(is_s_slot, 0, _EMPTY_SLOT)
    suffix_array[lms_offsets[lms_symbols] + np.arange(len(lms_positions))] = (
        lms_positions
    )
    _induce_pass(
        suffix_array,
        np.insert(symbols[:-1] * ~is_s_type[:-1], 0, 0),
        bucket_offsets[:-1].copy(),
    )
    suffix_array[1:][is_s_slot[1:]] = _EMPTY_SLOT
    _induce_pass(
        suffix_array[::-1],
        np.insert(symbols[:-1] * is_s_type[:-1], 0, 0),
        len(symbols) - bucket_offsets[1:],
    )
    return suffix_array


def _induce_pass(
    slots: np.ndarray, prev_buckets: np.ndarray, next_free: np.ndarray
) -> None:
    """Scan ``slots``, writing each position's predecessor to the next free slot of its bucket. Bucket 0 is skipped.

    All slots before the first empty one are final, so they are processed as one vectorized batch. For short runs, a
    plain loop is faster.
    """
    cursor, (slot_view, bucket_view, free_view) = 0, map(
        memoryview, (slots, prev_buckets, next_free)
    )
    while cursor < len(slots):
        window = slots[cursor : cursor + _LOOKAHEAD]
        n_ready = (window == _EMPTY_SLOT).argmax() or len(window)
        if n_ready >= _SHORT_RUN_LENGTH:
            buckets = prev_buckets[window[:n_ready]]
            inducing = buckets.nonzero()[0]
            inducing = inducing[buckets[inducing].argsort(kind="stable")]
            buckets = buckets[inducing].astype(np.int64)
            slots[
                next_free[buckets]
                + np.arange(len(buckets))
                - buckets.searchsorted(buckets)
            ] = (window[inducing] - 1)
            np.add.at(next_free, buckets, 1)
        else:
            for position in slot_view[cursor : cursor + _SHORT_RUN_LENGTH]:
                if bucket := bucket_view[position]:
                    slot_view[free_view[bucket]] = position - 1
                    free_view[bucket] += 1
        cursor += max(n_ready, _SHORT_RUN_LENGTH)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive LMS positions. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    offsets = lengths_to_offsets(lengths[same_length]).astype(np.int32)
    indices = np.arange(offsets[-1], dtype=np.int32)
    left, right = (
        symbols[np.repeat(starts[i] - offsets[:-1], lengths[same_length]) + indices]
        for i in (same_length, same_length + 1)
    )
    differs = np.ones(len(order) - 1, bool)
    differs[same_length] = np.logical_or.reduceat(left != right, offsets[:-1])
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing blocks that widen as fewer pairs still match."""
    max_lcp = len(data) - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int32)
    padded = np.pad(data, (0, len(data) + 16))
    pending = np.arange(len(left))
    width = 8
    while len(pending):
        width = max(16, min(2 * width, _COMPARE_BATCH_SIZE // len(pending), len(data)))
        blocks = sliding_window_view(padded, width)
        differs = (
            blocks[left[pending] + lcp[pending]]
            != blocks[right[pending] + lcp[pending]]
        )
        first_mismatch = differs.argmax(axis=1)
        is_full_match = ~differs[np.arange(len(pending)), first_mismatch]
        lcp[pending] += np.where(is_full_match, width, first_mismatch)
        pending = pending[is_full_match & (lcp[pending] < max_lcp[pending])]
    return np.minimum(lcp, max_lcp)
