"""Tokenizer fertility metrics for public vocabularies: characters per token, byte fallback rate and token entropy."""

from collections.abc import Sequence

import numpy as np

from ogive.llm.batches import group_offsets
from ogive.llm.texts import (
    IN_WORD,
    STARTS_CHARACTER,
    TextBatch,
    WordCache,
    byte_class,
    offsets_to_parent_indices,
)
from ogive.llm.vocabularies import TokenizerFile

FERTILITY_METRICS = (
    "chars_per_token",
    "fallback_share",
    "token_entropy",
    "collision_entropy",
)

# The main Unicode blocks of each script's letters, as inclusive code point ranges.
SCRIPT_BLOCKS = {
    "latin": [(0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "cjk": [(0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF)],
    "symbols": [
        (0x2190, 0x2BFF),
        (0xE000, 0xF8FF),
        (0xFFF0, 0xFFFF),
        (0x1F000, 0x1FAFF),
    ],
    "other": [],
}

_ASCII_LETTERS = byte_class(bytes(range(65, 91)) + bytes(range(97, 123)))


class FertilityMeter:
    """Computes fertility metrics on the words of each text, averaged over several vocabularies.

    Whitespace is excluded, so formatting has no effect. ``token_entropy`` is the Shannon entropy in bits and grows with
    text length. ``collision_entropy`` is the negative log2 of the probability that two tokens in the text are equal,
    and does not grow with length. All metrics are 0 for a text without words.
    """

    def __init__(self, tokenizer_files: Sequence[TokenizerFile]):
        vocabularies = [file.vocabulary() for file in tokenizer_files]
        self._encoders = [
            (WordCache(vocabulary.encode), vocabulary.is_fallback)
            for vocabulary in vocabularies
        ]

    def __call__(self, texts: TextBatch) -> np.ndarray:
        """Return an array with one row per metric in :data:`FERTILITY_METRICS` and one column per text."""
        return np.mean(
            [_compute_fertility_metrics(texts, *encoder) for encoder in self._encoders],
            axis=0,
        )


def detect_dominant_scripts(texts: TextBatch) -> list[str]:
    """Return each text's most frequent script. Ties and texts without letters resolve to the script listed first."""
    script_names = list(SCRIPT_BLOCKS)
    script_by_code_point = np.full(0x110000, script_names.index("other"), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_BLOCKS.values()):
        for first, last in blocks:
            script_by_code_point[first : last + 1] = script_id
    non_ascii_code_points = np.frombuffer(
        texts.data[texts.data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(np.arange(len(texts)), texts.count(np.arange(256) >= 0xC0))
    counts = np.bincount(
        text_indices * len(script_names) + script_by_code_point[non_ascii_code_points],
        minlength=len(texts) * len(script_names),
    )
    counts = counts.reshape(len(texts), len(script_names))
    counts[:, script_names.index("latin")] += texts.count(_ASCII_LETTERS)
    return [script_names[script_id] for script_id in counts.argmax(axis=1)]


def _compute_fertility_metrics(
    texts: TextBatch, cache: WordCache, is_fallback: np.ndarray
) -> list[np.ndarray]:
    words = texts.words
    tokens = cache.tokens(words.distinct, words.codes, words.offsets)
    offsets = tokens.offsets.to_numpy()
    keys = offsets_to_parent_indices(offsets) * len(is_fallback)
    keys += tokens.values.to_numpy()
    keys.sort()
    run_offsets = group_offsets(keys)
    (text_indices, token_ids), counts = np.divmod(
        keys[run_offsets[:-1]], len(is_fallback)
    ), np.diff(run_offsets)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    n_tokens = np.maximum(np.diff(offsets), 1.0)
    return [
        texts.count(IN_WORD & STARTS_CHARACTER) / n_tokens,
        sum_per_text(counts * is_fallback[token_ids]) / n_tokens,
        np.maximum(
            np.log2(n_tokens) - sum_per_text(counts * np.log2(counts)) / n_tokens, 0
        ),
        np.log2(
            (n_tokens * (n_tokens - 1) + 1)
            / (sum_per_text(counts * (counts - 1.0)) + 1)
        ),
    ]
