"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash

from tests.llm.support import WORD_PATTERN


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and is_luhn_valid(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_spans(text: str | None, patterns: dict) -> dict:
    spans = pattern_spans(text, patterns)
    digest = hashlib.sha256(
        ",".join(":".join(map(str, span)) for span in spans).encode()
    ).hexdigest()
    return {
        f"n_{kind}": sum(span[0] == kind for span in spans) for kind in patterns
    } | {"base_sha256": digest}


def compute_text_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(items: Sequence, is_linked: Callable) -> list[int]:
    """Return the smallest index in each item's connected component."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and is_linked(items[i], items[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def deduplicate_substrings(
    texts: Sequence[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Deduplicate substrings across texts in order, returning each text's retained bytes and removed ranges."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                retained_bytes,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            )
        )
    return results


def allocate_by_water_filling(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[float]:
    capped = {i for i, weight in enumerate(weights) if not weight}
    caps = [
        max_epochs * size * bool(weight)
        for size, weight in zip(sizes, weights, strict=True)
    ]
    while True:
        remaining_budget = budget * sum(sizes) - sum(caps[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            caps[i] if i in capped else remaining_budget * weight / uncapped_weight
            for i, weight in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > caps[i]}
        ):
            return targets
        capped |= over_cap
