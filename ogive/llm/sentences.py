"""Sentence splitting and hashed word features for batches of texts."""

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc

from ogive.llm.texts import (
    STARTS_CHARACTER,
    TextBatch,
    byte_class,
    offsets_to_parent_indices,
)

# Prefixes of these byte lengths approximate a word's stem, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)

_IN_WORD = byte_class(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_ENDS_SENTENCE = byte_class(b".!?\n")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Sentences:
    """Lower-cased words, grouped into sentences that end at ``.``, ``!``, ``?``, a line break or the end of a text."""

    def __init__(self, texts: TextBatch):
        self._texts = lowercased = TextBatch(pc.utf8_lower(texts.array))
        self._words = words = lowercased.runs_where(_word_byte_mask(lowercased.data))
        boundaries = np.searchsorted(
            words.starts, np.flatnonzero(_ENDS_SENTENCE.take(lowercased.data))
        )
        self._offsets = np.union1d(boundaries, words.offsets)
        self._sentence = offsets_to_parent_indices(self._offsets)
        self.owner = words.owner[self._offsets[:-1]]

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sentence index and hash of every occurrence, first for whole words, then for each stem length."""
        starts = self._words.starts
        lengths = self._words.ends - self._words.starts
        padded = np.pad(self._texts.data, (0, 8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        prefixes = uint64_view[starts]
        # A word's hash covers only its length and its first and last eight bytes.
        suffixes = uint64_view[starts + np.maximum(lengths - 8, 0)] << (
            8 * np.maximum(8 - lengths, 0)
        ).astype(np.uint64)
        word_hashes = _mix_hash(
            _mix_hash(suffixes) + prefixes * (lengths > 8)
        ) + lengths.astype(np.uint64)
        yield self._sentence, word_hashes.view(np.int64)
        for stem_size in STEM_BYTES:
            long_words = np.flatnonzero(lengths > stem_size)
            yield self._sentence[long_words], _mix_hash(
                prefixes[long_words] << 8 * (8 - stem_size)
            ).view(np.int64)

    def occurrences(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, ``vocabulary`` index) pairs of features as two arrays."""
        pairs = []
        for sentence_ids, hashes in self.features():
            feature_ids = vocabulary.get_indexer(hashes)
            pairs.append(
                sentence_ids[feature_ids >= 0] * len(vocabulary)
                + feature_ids[feature_ids >= 0]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(vocabulary), 1))

    def ranges(self, indices: np.ndarray) -> list[np.ndarray]:
        """Return the starts and ends of the sentences at ``indices``, as code point offsets within their texts."""
        char_starts = np.flatnonzero(STARTS_CHARACTER.take(self._texts.data))
        text_starts = np.searchsorted(
            char_starts, self._texts.offsets[self.owner[indices]]
        )
        byte_bounds = (
            self._words.starts[self._offsets[indices]],
            self._words.ends[self._offsets[indices + 1] - 1],
        )
        return [
            np.searchsorted(char_starts, bound) - text_starts for bound in byte_bounds
        ]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of letter and digit bytes. All non-ASCII characters except U+2000 to U+2FFF count as letters."""
    mask = _IN_WORD.take(data)
    mask[np.flatnonzero(data == 0xE2)[:, None] + np.arange(3)] = False
    return mask


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 29
