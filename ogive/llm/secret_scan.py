"""Secret detection and redaction, including inside nested URL, Unicode, base64 and compression layers."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ogive.llm.batches import map_texts
from ogive.llm.layers import (
    ENCODING_PREFILTERS,
    MAX_DECOMPRESSED_BYTES,
    Layer,
    DecompressionLimitError,
    unwrap,
)
from ogive.llm.spans import (
    REDACTION_PLACEHOLDER,
    find_spans_with_prefilter,
    redact_documents,
)
from ogive.llm.texts import STARTS_CHARACTER

# Regex and minimum capture group length for each secret kind.
_DETECTORS = {
    "assign": (
        re.compile(
            rb"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}
_SECRET_PREFILTER = "|".join(
    [r"(?i:password|passwd|secret|token|api_?key)", *ENCODING_PREFILTERS]
)

SECRET_KINDS = tuple(_DETECTORS)
# Fail closed: data that exceeds the nesting or expansion limits is reported under this kind instead of being skipped.
OPAQUE_KIND = "opaque"
MAX_DECODE_DEPTH = 64
MAX_EXPANSION_RATIO = 64


class SecretFinding(NamedTuple):
    """A detected secret. ``layers`` lists the decoders applied to find it, and is empty for plaintext matches."""

    kind: str
    start: int
    end: int
    layers: str


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` detected by :func:`find_secrets` for each row, without a shuffle.

    Null and empty texts produce an empty list.
    """
    schema = "spans array<struct<kind: string, start: long, end: long, layers: string>>"
    return map_texts(
        docs,
        lambda: lambda texts: [
            find_spans_with_prefilter(texts, _SECRET_PREFILTER, find_secrets)
        ],
        schema,
    )


def redact_secrets(
    docs: DataFrame, replacement: str = REDACTION_PLACEHOLDER
) -> DataFrame:
    """Replace each plaintext or encoded secret in the text with ``replacement``, preserving all rows and columns."""
    return redact_documents(docs, _SECRET_PREFILTER, find_secrets, replacement)


def find_secrets(text: str) -> list[SecretFinding]:
    """Return the secrets in ``text``, sorted by start and kind. Offsets are in code points, and the end is exclusive.

    For a secret found after decoding, the span covers its encoded form in the original text.
    """
    data, paths_by_span = text.encode(), {}
    for kind, layer, start, end in _scan_layers(data):
        paths_by_span.setdefault((kind, *layer.locate(start, end)), layer.path)
    if not paths_by_span:
        return []
    char_offsets = np.flatnonzero(STARTS_CHARACTER[np.frombuffer(data, np.uint8)])
    spans = [
        SecretFinding(kind, *np.searchsorted(char_offsets, byte_range).tolist(), path)
        for (kind, *byte_range), path in paths_by_span.items()
    ]
    return sorted(
        spans,
        key=lambda span: (
            span.start,
            (*SECRET_KINDS, OPAQUE_KIND).index(span.kind),
            span.end,
        ),
    )


def _scan_layers(data: bytes) -> Iterator[tuple[str, Layer, int, int]]:
    """Decode and scan layers breadth-first until no decoder produces a new one.

    Layers are deduplicated by their decoded bytes and source range. This breaks cycles and avoids rescanning a layer
    reached by decoding independent escapes in a different order.
    """
    queue = deque([Layer(data)])
    seen = {(data, (0, len(data)))}
    byte_budget = 2 * MAX_DECOMPRESSED_BYTES + MAX_EXPANSION_RATIO * len(data)
    while queue:
        layer = queue.popleft()
        for kind, (pattern, min_length) in _DETECTORS.items():
            yield from (
                (kind, layer, *match.span())
                for match in pattern.finditer(layer.data)
                if len(match[1]) >= min_length
            )
        try:
            for child in unwrap(layer):
                if (
                    not child.data
                    or (dedup_key := (child.data, child.locate(0, len(child.data))))
                    in seen
                ):
                    continue
                byte_budget -= len(child.data)
                if byte_budget < 0 or len(list(child.lineage())) > MAX_DECODE_DEPTH:
                    yield OPAQUE_KIND, child, 0, len(child.data)
                else:
                    seen.add(dedup_key)
                    queue.append(child)
        except DecompressionLimitError:
            yield OPAQUE_KIND, layer, 0, len(layer.data)
