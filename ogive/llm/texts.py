"""Columnar views of text batches, so that counting and splitting are vectorized in NumPy instead of run per row."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
MAX_CACHED_WORDS = 1 << 18
# In scripts without spaces a "word" is a whole paragraph, which is unlikely to recur and must not fill the cache.
MAX_CACHED_WORD_BYTES = 64


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


IN_WORD = ~byte_class(WHITE_SPACE)
IN_LINE = ~byte_class(b"\n")
STARTS_CHARACTER = ~byte_class(CONTINUATION_BYTES)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets: the start of each item, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_token_id_array(id_lists: list[list[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1])
    )


class TextBatch:
    """The UTF-8 bytes of an Arrow array without nulls. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, array: pa.Array):
        self.array = array
        binary_array = array.cast(pa.large_binary())
        _, offsets_buffer, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def runs(self, class_table: np.ndarray) -> "Runs":
        """Find the maximal runs of bytes of the given byte class within each text."""
        return self.runs_where(class_table.take(self.data))

    def runs_where(self, mask: np.ndarray) -> "Runs":
        """Find the maximal runs of bytes for which ``mask`` is true within each text."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = mask[1:] != mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(mask & is_boundary[:-1])
        ends = np.flatnonzero(mask & is_boundary[1:]) + 1
        return Runs(
            self.data, mask, starts, ends, np.searchsorted(starts, self.offsets)
        )

    @cached_property
    def words(self) -> "Runs":
        """The words, delimited by ASCII whitespace."""
        return self.runs(IN_WORD)

    @cached_property
    def lines(self) -> "Runs":
        """The non-empty lines."""
        return self.runs(IN_LINE)

    @cached_property
    def byte_counts(self) -> np.ndarray:
        """The histogram of byte values for each text."""
        texts = np.split(self.data, self.offsets[1:-1])
        return np.array([np.bincount(text, minlength=256) for text in texts])

    def count(self, class_table: np.ndarray) -> np.ndarray:
        """Count the bytes of the given byte class in each text."""
        return self.byte_counts[:, class_table].sum(axis=1)

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line of that text."""
        lines, word_starts = self.lines, self.words.starts
        has_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(
            word_starts, lines.starts
        )
        is_duplicate = pd.Index(
            lines.owner * len(lines.distinct) + lines.codes
        ).duplicated()
        return lines.total(has_word & is_duplicate)

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that belong to a word trigram occurring more than once in that text."""
        words = self.words
        codes = words.codes
        vocab_size = len(words.distinct)
        starts = np.flatnonzero(words.owner[:-2] == words.owner[2:])
        bigram_codes, _ = pd.factorize(
            (words.owner[starts] * vocab_size + codes[starts]) * vocab_size
            + codes[starts + 1]
        )
        starts = starts[
            pd.Index(bigram_codes * vocab_size + codes[starts + 2]).duplicated(
                keep=False
            )
        ]
        is_repeated = np.zeros(len(codes), bool)
        is_repeated[np.concatenate([starts, starts + 1, starts + 2])] = True
        return words.total(is_repeated)


@dataclass
class Runs:
    """Contiguous spans of ``data``, such as words or lines. Text ``i`` has the runs ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each run."""
        return offsets_to_parent_indices(self.offsets)

    @property
    def per_text(self) -> np.ndarray:
        """The number of runs in each text."""
        return np.diff(self.offsets)

    @property
    def distinct(self) -> pa.Array:
        """The distinct run values."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each run in :attr:`distinct`."""
        return self._encoded.indices.to_numpy()

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the runs in each text for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


class WordCache:
    """Caches the token ids of up to :data:`MAX_CACHED_WORDS` short words, so that a task encodes most words only once.

    ``encode`` is called with the uncached words in sorted order.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._words = pa.array([], pa.large_binary())
        self._ids = to_token_id_array([])

    def tokens(
        self, distinct: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text. Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""
        match_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1, np.int32)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        new_ids = self._encode(new_words.cast(pa.large_string()).to_pylist())
        ids_per_word = pa.concat_arrays([self._ids, new_ids]).take(cache_indices[codes])
        self._remember(new_words, new_ids)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if free_slots := MAX_CACHED_WORDS - len(self._words):
            cacheable = np.flatnonzero(
                pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
            )[:free_slots]
            self._words = pa.concat_arrays([self._words, words.take(cacheable)])
            self._ids = pa.concat_arrays([self._ids, ids.take(cacheable)])
