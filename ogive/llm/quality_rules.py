"""Rule-based quality filtering: length and repetition limits, then tokenizer fertility thresholds per language or script."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    NULL_STRING,
    columns,
    constant,
    case_when,
    literal,
    quoted,
)
from ogive.llm.batches import map_texts
from ogive.llm.fertility import (
    FERTILITY_METRICS,
    FertilityMeter,
    detect_dominant_scripts,
)
from ogive.llm.texts import IN_WORD, STARTS_CHARACTER, TextBatch, byte_class
from ogive.llm.vocabularies import TokenizerFile

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = byte_class(b"#*$%&|<>")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "script string",
        *(f"{name} double" for name in FERTILITY_METRICS),
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive ``(min, max)`` bounds for each fertility metric.

    Prose has an effective vocabulary of at least 32 tokens, or 5 bits of collision entropy. Tables, keyword lists and
    symbol-heavy text fall below that, and encoded data has too few characters per token.
    """

    chars_per_token: tuple[float, float]
    fallback_share: tuple[float, float]
    token_entropy: tuple[float, float] = (4.5, 13.0)
    collision_entropy: tuple[float, float] = (5.0, 10.0)


# Scripts tokenized at the character or byte level have few distinct tokens, so they need lower entropy bounds.
_CHAR_LEVEL_ENTROPY_THRESHOLDS = {
    "token_entropy": (3.0, 13.0),
    "collision_entropy": (2.0, 10.0),
}

# Keyed by script, or by "language/script" for language-specific overrides.
DEFAULT_THRESHOLDS = {
    "latin": QualityThresholds((1.5, 6.0), (0.0, 0.15)),
    "vi/latin": QualityThresholds((1.0, 4.0), (0.0, 0.4)),
    "cyrillic": QualityThresholds((1.0, 5.0), (0.0, 0.2)),
    "greek": QualityThresholds(
        (0.7, 4.0), (0.0, 0.4), **_CHAR_LEVEL_ENTROPY_THRESHOLDS
    ),
    "hebrew": QualityThresholds(
        (0.7, 4.0), (0.0, 0.4), **_CHAR_LEVEL_ENTROPY_THRESHOLDS
    ),
    "arabic": QualityThresholds(
        (0.7, 4.0), (0.0, 0.4), **_CHAR_LEVEL_ENTROPY_THRESHOLDS
    ),
    "indic": QualityThresholds(
        (0.3, 3.0), (0.0, 1.0), **_CHAR_LEVEL_ENTROPY_THRESHOLDS
    ),
    "thai": QualityThresholds((0.4, 3.0), (0.0, 0.8), **_CHAR_LEVEL_ENTROPY_THRESHOLDS),
    "cjk": QualityThresholds((0.45, 3.0), (0.0, 0.7), collision_entropy=(4.0, 11.0)),
    "symbols": QualityThresholds((1.5, 6.0), (0.0, 0.15)),
    "other": QualityThresholds(
        (0.2, 4.0), (0.0, 1.0), **_CHAR_LEVEL_ENTROPY_THRESHOLDS
    ),
}


def measure_quality(
    docs: DataFrame,
    tokenizer_files: Sequence[TokenizerFile],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``keep`` columns, counts, dominant script and fertility metrics, without a shuffle.

    ``word_chars`` counts code points within words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in repeated word trigrams. All metrics are 0 for a text with no words.
    """

    def make_kernel():
        meter = FertilityMeter(tokenizer_files)

        def compute_metrics(texts: TextBatch) -> list:
            counts = [
                texts.words.per_text,
                texts.count(IN_WORD & STARTS_CHARACTER),
                texts.count(_SYMBOLS),
            ]
            return [
                *counts,
                texts.duplicate_lines(),
                texts.repeated_words(),
                detect_dominant_scripts(texts),
                *meter(texts),
            ]

        return compute_metrics

    return map_texts(docs, make_kernel, _SCHEMA, keep)


def apply_rules(
    docs: DataFrame,
    tokenizer_files: Sequence[TokenizerFile],
    thresholds: Mapping[str, QualityThresholds] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, rejection ``reason``, script and fertility metrics.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. Other texts are
    kept if every metric is within the thresholds for their ``lang`` and script. The lookup falls back to the script
    alone if that pair has no entry or ``lang`` is null or missing. ``thresholds`` extends or overrides
    :data:`DEFAULT_THRESHOLDS`. Each row is evaluated independently.
    """
    evaluated_df = _evaluate_rules(
        docs.selectExpr("doc_id AS document", _language_expr(docs), "text"),
        tokenizer_files,
        thresholds,
    )
    return evaluated_df.selectExpr(
        "document AS doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        *FERTILITY_METRICS,
    )


def filter_by_rules(
    docs: DataFrame,
    tokenizer_files: Sequence[TokenizerFile],
    thresholds: Mapping[str, QualityThresholds] | None = None,
) -> DataFrame:
    """Return the documents that pass :func:`apply_rules`, preserving all columns."""
    evaluated_df = _evaluate_rules(
        docs.selectExpr(
            "struct(* EXCEPT (text)) AS document", _language_expr(docs), "text"
        ),
        tokenizer_files,
        thresholds,
        "text",
    )
    return (
        evaluated_df.where("kept")
        .select("document.*", "text")
        .select(*map(quoted, docs.columns))
    )


def fit_thresholds(
    metrics_df: DataFrame,
    margin_factor: float = 3.0,
    min_documents: int = 100,
    max_groups: int = 1000,
) -> dict[str, QualityThresholds]:
    """Fit thresholds for the ``max_groups`` most frequent pairs of ``lang`` and script.

    ``metrics_df`` is the output of :func:`measure_quality` for all documents. The bounds extend below the 10th and
    above the 90th percentile by ``margin_factor`` times the interdecile range. ``fallback_share`` is usually 0, so it
    keeps the script's default bounds.
    """
    fitted_metrics = [name for name in FERTILITY_METRICS if name != "fallback_share"]
    decile_exprs = (
        f"percentile(round({name}, 2), array(0.1, 0.9)) AS {name}"
        for name in fitted_metrics
    )
    stats_df = (
        metrics_df.where(f"lang IS NOT NULL AND n_words >= {MIN_WORDS}")
        .groupBy("lang", "script")
        .agg(*columns("count(*) AS documents", *decile_exprs))
        .where(f"documents >= {min_documents}")
        .orderBy(*columns("-documents", "lang", "script"))
    )

    def widen_bounds(low: float, high: float) -> tuple[float, float]:
        return low - margin_factor * (high - low), high + margin_factor * (high - low)

    return {
        f"{row.lang}/{row.script}": replace(
            DEFAULT_THRESHOLDS[row.script],
            **{name: widen_bounds(*row[name]) for name in fitted_metrics},
        )
        for row in stats_df.take(max_groups)
    }


def _language_expr(docs: DataFrame) -> str:
    return f"CAST({'lang' if 'lang' in docs.columns else 'NULL'} AS STRING) AS lang"


def _evaluate_rules(
    df: DataFrame,
    tokenizer_files: Sequence[TokenizerFile],
    thresholds: Mapping[str, QualityThresholds] | None,
    *keep: str,
) -> DataFrame:
    struct_fields = ", ".join(f"{name}: array<double>" for name in FERTILITY_METRICS)
    thresholds_by_key = {
        key: asdict(value)
        for key, value in {**DEFAULT_THRESHOLDS, **(thresholds or {})}.items()
    }
    threshold_map = constant(thresholds_by_key, f"map<string, struct<{struct_fields}>>")
    too_short = f"n_words < {MIN_WORDS}"
    repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    out_of_range_cases = (
        (f"{name} NOT BETWEEN bands.{name}[0] AND bands.{name}[1]", literal(name))
        for name in FERTILITY_METRICS
    )
    reason_expr = case_when(
        [(too_short, "'too_short'"), (repetitive, "'repetitive'"), *out_of_range_cases],
        NULL_STRING,
    )
    return (
        measure_quality(df, tokenizer_files, ["document", "lang", *keep])
        .selectExpr(
            "*",
            f"coalesce({threshold_map}[concat(lang, '/', script)], {threshold_map}[script]) AS bands",
        )
        .selectExpr(
            "*",
            f"{too_short} OR {repetitive} AS base_failed",
            f"{reason_expr} AS reason",
        )
        .selectExpr("*", "reason IS NULL AS kept")
    )
