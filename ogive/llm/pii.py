"""PII detection and redaction using a semi-Markov conditional random field (CRF) and validated regex patterns."""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.llm.batches import map_texts
from ogive.llm.pii_examples import AnnotatedSentence, generate_annotated_sentences
from ogive.llm.pii_features import PII_PREFILTER, FEATURE_BITS, Tokens
from ogive.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from ogive.llm.semi_crf import TrainingExample, Segments, SemiMarkovCRF, fit_crf
from ogive.llm.spans import (
    REDACTION_PLACEHOLDER,
    find_spans_with_prefilter,
    redact_documents,
)

STARTER_SENTENCES = 3000


class PiiMention(NamedTuple):
    """A PII span in a text. ``learned`` is true for CRF predictions and false for validated regex matches."""

    kind: str
    start: int
    end: int
    learned: bool


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and the names of its entity types."""

    kinds: tuple[str, ...]
    field: SemiMarkovCRF

    def find(self, text: str) -> list[PiiMention]:
        """Return all regex matches, plus the CRF entities not contained in any match, sorted by start and kind.

        Offsets are in code points, and the end is exclusive.
        """
        mentions = []
        for offset, line in _iter_candidate_lines(text):
            matches = sorted(find_pattern_spans(line), key=lambda span: span[1])
            starts, max_ends = [start for _, start, _ in matches], [
                0,
                *accumulate((end for *_, end in matches), max),
            ]
            crf_spans = [
                span
                for span in self.entities(line)
                if max_ends[bisect_right(starts, span[1])] < span[2]
            ]
            for spans, learned in ((matches, False), (crf_spans, True)):
                mentions += [
                    PiiMention(kind, offset + start, offset + end, learned)
                    for kind, start, end in spans
                ]
        return sorted(
            mentions,
            key=lambda mention: (
                mention.start,
                self.kinds.index(mention.kind),
                mention.end,
            ),
        )

    def entities(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each entity in the CRF's highest-scoring labelling."""
        tokens = Tokens(text)
        candidates = [
            entity
            for segments in tokens.candidates()
            for entity in self.field.viable(segments)
        ]
        return [
            (
                self.kinds[label - 1],
                int(tokens.starts[start]),
                int(tokens.ends[end - 1]),
            )
            for start, end, label in self.field.best_entities(candidates)
        ]


def scan_personal_data(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` detected by :meth:`PiiModel.find` for each row, without a shuffle.

    The model defaults to :func:`starter_model`. Null and empty texts produce an empty list.
    """
    find_pii = (model or starter_model()).find
    schema = (
        "spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
    )
    return map_texts(
        docs,
        lambda: lambda texts: [
            find_spans_with_prefilter(texts, PII_PREFILTER, find_pii)
        ],
        schema,
    )


def redact_personal_data(
    docs: DataFrame,
    model: PiiModel | None = None,
    replacement: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each PII mention in the text with ``replacement``, preserving all rows and columns."""
    return redact_documents(
        docs, PII_PREFILTER, (model or starter_model()).find, replacement
    )


@cache
def starter_model() -> PiiModel:
    """Return the default model, trained on synthetic sentences, for corpora without annotations.

    In addition to the regex matches, it detects national phone formats, obfuscated emails such as
    ``a [at] b [dot] org``, social security numbers, IBANs, street addresses and names that follow a title. It also
    splits adjacent numbers into separate entities.
    """
    return fit_pii_model(generate_annotated_sentences(STARTER_SENTENCES))


def train_pii_model(annotated_df: DataFrame, max_rows: int = 20_000) -> PiiModel:
    """Train a model on the synthetic sentences plus at most ``max_rows`` rows of ``annotated_df``, sampled by hash.

    Each row needs a ``text`` of about one sentence and ``spans`` with ``kind``, ``start`` and ``end``. Null ``spans``
    are treated as empty.
    """
    ordered_df = (
        annotated_df.where("text IS NOT NULL")
        .select("text", "spans")
        .orderBy(*columns("xxhash64(text, spans)"))
    )
    sampled = [
        (text, [(s["kind"], s["start"], s["end"]) for s in spans or () if s])
        for text, spans in ordered_df.take(max_rows)
    ]
    sentences = generate_annotated_sentences(STARTER_SENTENCES) + sampled
    return fit_pii_model(
        sentences[i] for i in np.random.default_rng(0).permutation(len(sentences))
    )


def fit_pii_model(sentences: Iterable[AnnotatedSentence]) -> PiiModel:
    """Fit the CRF to annotated sentences. Spans that match no candidate segment are treated as non-entities."""
    sentences = list(sentences)
    kinds = (
        *PATTERN_KINDS,
        *sorted(
            {kind for _, spans in sentences for kind, *_ in spans} - set(PATTERN_KINDS)
        ),
    )
    examples = [_build_example(text, spans, kinds) for text, spans in sentences]
    return PiiModel(kinds, fit_crf(examples, 1 << FEATURE_BITS, len(kinds)))


def _build_example(
    text: str, spans: list[tuple[str, int, int]], kinds: tuple[str, ...]
) -> TrainingExample:
    tokens = Tokens(text)
    segments = Segments(*map(np.concatenate, zip(*tokens.candidates(), strict=True)))
    starts = tokens.starts[segments.starts]
    ends = tokens.ends[segments.ends - 1]
    labels = np.zeros(len(starts), int)
    for kind, start, end in spans:
        labels[(starts == start) & (ends == end)] = kinds.index(kind) + 1
    return TrainingExample(len(tokens), segments, labels)


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that matches the PII prefilter. Mentions never cross a line break."""
    offset = 0
    for line in text.split("\n"):
        if re.search(PII_PREFILTER, line):
            yield offset, line
        offset += len(line) + 1
