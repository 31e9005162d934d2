"""Detection, reporting and redaction of typed text spans."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ogive.functions.sql import literal, quoted
from ogive.llm.batches import map_texts
from ogive.llm.texts import TextBatch

REDACTION_PLACEHOLDER = "[REDACTED]"

# Returns the spans of one text as (kind, start, end, ...) tuples. Offsets are in code points.
SpanFinder = Callable[[str], list[tuple]]


def find_spans_with_prefilter(
    texts: TextBatch, prefilter: str, finder: SpanFinder
) -> list[list[tuple]]:
    """Return the spans of each text, skipping texts that do not match the ``prefilter`` regex (evaluated in Arrow)."""
    matches = pc.match_substring_regex(texts.array, prefilter).to_pylist()
    return [
        finder(texts.array[i].as_py()) if is_match else []
        for i, is_match in enumerate(matches)
    ]


def redact_documents(
    docs: DataFrame, prefilter: str, finder: SpanFinder, replacement: str
) -> DataFrame:
    """Replace the spans in each document and update the ``n_chars`` column, if present.

    Documents without spans, including those with null text, are left unchanged.
    """

    def redact_batch(texts: TextBatch) -> list:
        all_spans = find_spans_with_prefilter(texts, prefilter, finder)
        return [
            [
                redact(texts.array[i].as_py(), spans, replacement) if spans else None
                for i, spans in enumerate(all_spans)
            ]
        ]

    packed = docs.selectExpr("struct(*) AS document", "text")
    updates = {"text": "redacted", "n_chars": "char_length(redacted)"}

    def column_expr(name: str, data_type: str) -> str:
        old = f"document.{quoted(name)}"
        new = updates.get(name.lower())
        return (
            f"coalesce(TRY_CAST({new} AS {data_type}), {old})"
            if new and data_type != "void"
            else old
        )

    redacted = map_texts(
        packed, lambda: redact_batch, "redacted string", keep=["document"]
    )
    return redacted.selectExpr(
        *(
            f"{column_expr(name, data_type)} AS {quoted(name)}"
            for name, data_type in docs.dtypes
        )
    )


def redact(
    text: str, spans: Iterable[tuple], replacement: str = REDACTION_PLACEHOLDER
) -> str:
    """Replace each group of overlapping spans with a single ``replacement``. Spans must be sorted by start."""
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], base_predicate: str
) -> DataFrame:
    """Return each document's counts and digest of spans matching ``base_predicate``, plus all spans as a string."""

    def serialize(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "doc_id", "spans", f"filter(spans, span -> {base_predicate}) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(base, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize('base')}, 256) AS base_sha256",
        f"{serialize('spans')} AS spans",
    )
