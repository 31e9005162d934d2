"""Candidate segment generation and segment-level feature extraction for PII detection."""

import re
import zlib
from collections.abc import Iterator

import numpy as np

from ogive.llm.semi_crf import Segments
from ogive.llm.texts import lengths_to_offsets

MAX_SEGMENT_TOKENS = 16
FEATURE_BITS = 17

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Mlle",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
    "Señor",
    "Señora",
)
# Every candidate contains a digit or an at sign, or follows a title. The pattern behaves the same in Python and RE2.
PII_PREFILTER = rf"[0-9@]|[\[(]at[\])]|(?:{'|'.join(TITLES)})\.? "

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[\[(](?:at|dot)[\])]|\n|\S")
_PUNCTUATION_CODES = {symbol: code for code, symbol in enumerate("@.-+()_%/:,", 7)}
_PUNCTUATION_CODES |= {
    template.format(word): _PUNCTUATION_CODES[symbol]
    for word, symbol in (("at", "@"), ("dot", "."))
    for template in ("[{}]", "({})")
}
_BREAK, _DIGITS, _LOWER, _CAPITALISED, _UPPER, _TITLE, _OTHER = range(7)
_START_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


class Tokens:
    """A text tokenized into digit runs, letter runs and single symbols, with prefix sums over the tokens.

    The prefix sums give any segment's counts and Luhn checksum in constant time. Two newline sentinels pad the end
    and, through negative indexing, also provide the left context of the first token.
    """

    def __init__(self, text: str):
        matches = list(_TOKEN.finditer(text))
        tokens = [match[0] for match in matches] + ["\n", "\n"]
        self.starts, self.ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        self._kinds = np.array([_classify_token(token) for token in tokens])
        self._words = np.array(
            [zlib.crc32(token.lower().encode()) for token in tokens]
        ) * (self._kinds != _DIGITS)
        self._digits = np.array([len(token) for token in tokens]) * (
            self._kinds == _DIGITS
        )
        self._spaced = np.append(self.starts != np.roll(self.ends, 1), [True, True])
        self._spaced |= (self._kinds == _BREAK) | np.roll(self._kinds == _BREAK, 1)
        # A token's form encodes its kind and, for numeric tokens, its length.
        self._forms = self._kinds * 32 + np.minimum(self._digits, 24)

        exceeds_octet = [
            length > 3 or length == 3 and token > "255"
            for token, length in zip(tokens, self._digits, strict=True)
        ]
        counts = {
            "digits": self._digits,
            "numbers": self._kinds == _DIGITS,
            "spaces": self._spaced,
            "large": exceeds_octet,
        }
        counts |= {
            "lower": self._kinds == _LOWER,
            "words": (self._kinds >= _LOWER) & (self._kinds <= _TITLE),
        }
        counts |= {
            "ats": self._kinds == _PUNCTUATION_CODES["@"],
            "foreign": (self._kinds == _BREAK) | (self._kinds == _OTHER),
        }
        self._totals = {
            name: lengths_to_offsets(values) for name, values in counts.items()
        }
        digits = np.frombuffer(re.sub("[^0-9]+", "", text).encode(), np.uint8) - ord(
            "0"
        )
        is_odd = np.arange(len(digits)) % 2
        self._luhn = np.array(
            [
                lengths_to_offsets(
                    np.where(is_odd == parity, _LUHN_DOUBLED_DIGITS[digits], digits)
                )
                for parity in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self) -> Iterator[Segments]:
        """Yield batches of single-line candidate segments of at most :data:`MAX_SEGMENT_TOKENS` tokens.

        Each segment must be anchored: it contains a number or an at sign, or follows a title.
        """
        kinds, num_tokens = self._kinds, len(self)
        is_alnum = (kinds >= _DIGITS) & (kinds <= _TITLE)
        follows_title = (np.roll(kinds, 1) == _TITLE) | (
            np.roll(kinds, 2) == _TITLE
        ) & (np.roll(kinds, 1) == _PUNCTUATION_CODES["."])
        anchor_sums = self._totals["numbers"] + self._totals["ats"]
        start_indices = np.flatnonzero(
            is_alnum
            | (kinds == _PUNCTUATION_CODES["+"])
            | (kinds == _PUNCTUATION_CODES["("])
        )
        start_indices = start_indices[
            follows_title[start_indices]
            | (
                anchor_sums[np.minimum(start_indices + MAX_SEGMENT_TOKENS, num_tokens)]
                > anchor_sums[start_indices]
            )
        ]

        for batch in np.array_split(
            start_indices, 1 + len(start_indices) // _START_BATCH_SIZE
        ):
            first = batch[:, None]
            last = np.minimum(first + np.arange(MAX_SEGMENT_TOKENS), num_tokens)
            is_anchored = (anchor_sums[last + 1] > anchor_sums[first]) | follows_title[
                first
            ] & (last - first < 4)
            is_candidate = (
                is_alnum[last]
                & is_anchored
                & (self._within("foreign", first, last + 1) == 0)
            )
            space_before = self._spaced[last] * (last > first)
            uncased_kinds = np.where(
                (kinds >= _LOWER) & (kinds <= _TITLE), _LOWER, kinds
            )
            shapes = [
                _prefix_hashes(2 * codes[last] + space_before)[is_candidate]
                for codes in (self._forms, kinds, uncased_kinds)
            ]
            starts = np.broadcast_to(first, last.shape)[is_candidate]
            ends = last[is_candidate] + 1
            yield Segments(starts, ends, self._features(starts, ends, *shapes))

    def _within(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._totals[name][ends] - self._totals[name][starts]

    def _features(
        self,
        start: np.ndarray,
        end: np.ndarray,
        exact_shape: np.ndarray,
        cased_shape: np.ndarray,
        uncased_shape: np.ndarray,
    ):
        kinds = self._kinds
        forms = self._forms
        word_hashes = self._words
        space_before = self._spaced
        last = end - 1
        num_digits = np.minimum(self._within("digits", start, end), 32)
        num_at_signs = self._within("ats", start, end)
        num_words = np.minimum(self._within("words", start, end), 4)
        has_lower = self._within("lower", start, end) > 0
        num_spaces = np.minimum(self._within("spaces", start + 1, end), 8)
        octets_only = self._within("large", start, end) == 0
        digit_start = self._totals["digits"][start]
        digit_end = self._totals["digits"][end]
        luhn_valid = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10 == 0
        left_context = kinds[start - 1] * ~space_before[start], kinds[start - 2] * ~(
            space_before[start] | space_before[start - 1]
        )
        right_context = kinds[end] * ~space_before[end], kinds[end + 1] * ~(
            space_before[end] | space_before[end + 1]
        )
        templates = [
            (np.zeros_like(start),),
            (exact_shape,),
            (cased_shape,),
            (uncased_shape,),
            (uncased_shape, num_digits),
            (uncased_shape, octets_only),
            (luhn_valid & (num_digits >= 13), num_digits, num_words),
            (num_digits, num_words, has_lower, kinds[start]),
            (num_at_signs, num_spaces, num_words),
            (
                num_at_signs,
                num_spaces > 0,
                kinds[last],
                kinds[last - 1] * ~space_before[last],
            ),
            (word_hashes[start], end - start > 1),
            (word_hashes[last], forms[start], has_lower),
            (forms[start], forms[last], num_words),
            (word_hashes[start - 1], has_lower),
            (word_hashes[start - 2], word_hashes[start - 1], has_lower),
            (kinds[start - 2], kinds[start - 1], kinds[start]),
            (forms[start - 1], space_before[start], forms[start]),
            (forms[last], space_before[end], forms[end]),
            left_context,
            right_context,
        ]
        return np.column_stack(
            [
                _bucket(template_id, components)
                for template_id, components in enumerate(templates)
            ]
        )


def _classify_token(token: str) -> int:
    if "0" <= token[0] <= "9":
        return _DIGITS
    if not token.isalpha():
        return _BREAK if token == "\n" else _PUNCTUATION_CODES.get(token, _OTHER)
    if not token[0].isupper():
        return _LOWER
    return _TITLE if token in TITLES else _UPPER if token.isupper() else _CAPITALISED


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of every prefix of each row."""
    return (
        (codes + 1).astype(np.uint64)
        * np.full(MAX_SEGMENT_TOKENS, _HASH_MULTIPLIER).cumprod()
    ).cumsum(axis=1)


def _bucket(template_id: int, components: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = np.full(len(components[0]), template_id + 1, np.uint64) * _HASH_MULTIPLIER
    for component in components:
        hashes = (
            hashes >> 31 ^ hashes ^ component.astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return (hashes >> 64 - FEATURE_BITS).astype(np.int32)
