"""Quality classifier using an additive model of learned lookup tables over document-level surface features."""

import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.llm.additive_model import AdditiveModel, BoostingConfig, fit_additive_model
from ogive.llm.batches import group_offsets, map_texts
from ogive.llm.labels import sample_training_docs
from ogive.llm.texts import IN_WORD, STARTS_CHARACTER, TextBatch, byte_class

_CHARACTER_CLASSES = {
    "lower_case_share": byte_class(string.ascii_lowercase.encode()),
    "upper_case_share": byte_class(string.ascii_uppercase.encode()),
    "digit_share": byte_class(string.digits.encode()),
    "punctuation_share": byte_class(b".,;:"),
    "exclamation_share": byte_class(b"!?"),
    "symbol_share": byte_class(b"#$%&*+/<=>@\\^_`|~[]{}"),
    "non_ascii_share": np.arange(256) >= 0xC0,
    "white_space_share": ~IN_WORD,
}
_SENTENCE_ENDS = byte_class(b".!?\"')")

FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "word_collision_bits",
    "stutter_share",
    "repeated_word_share",
    "log_words_per_line",
    "duplicate_line_share",
    "finished_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train the additive model on at most ``max_rows`` labelled documents.

    See :func:`sample_training_docs` for how label edge cases are handled. Features are computed on the executors, and
    only one small numeric row per ``doc_id`` is collected to the driver. A term's ``features`` are indices into
    :data:`FEATURES`. If there are no labels, the model scores every text 0.5.
    """
    sample_df = sample_training_docs(docs, labels, label_col, max_rows)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = map_texts(
        sample_df, lambda: text_features, schema, keep=["doc_id", "label"]
    )
    deduplicated_df = features_df.groupBy("doc_id").agg(
        F.min(F.struct("label", *FEATURES)).alias("row")
    )
    table = deduplicated_df.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    return fit_additive_model(
        np.array([table[name].to_numpy() for name in FEATURES]),
        table["label"].to_numpy(),
        config,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row, without a shuffle.

    The score depends only on the text. Null and empty texts are both scored as an all-zero feature vector.
    """
    return map_texts(
        docs,
        lambda: lambda texts: [model.probabilities(text_features(texts))],
        "score double",
    )


def text_features(texts: TextBatch) -> np.ndarray:
    """Return a feature matrix with one row per entry in :data:`FEATURES` and one column per text."""
    features = (
        _extract_character_features(texts)
        | _extract_word_features(texts)
        | _extract_line_features(texts)
    )
    return np.array([features[name] for name in FEATURES])


def _extract_character_features(texts: TextBatch) -> dict[str, np.ndarray]:
    num_chars = np.maximum(texts.count(STARTS_CHARACTER), 1)
    byte_probs = texts.byte_counts / np.maximum(np.diff(texts.offsets), 1)[:, None]
    entropy = -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
        axis=1
    )
    class_ratios = {
        name: texts.count(mask) / num_chars for name, mask in _CHARACTER_CLASSES.items()
    }
    return class_ratios | {"byte_entropy": entropy}


def _extract_word_features(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words
    num_words = np.maximum(words.per_text, 1.0)
    lengths = words.ends - words.starts
    keys = words.owner * len(words.distinct) + words.codes
    offsets = group_offsets(np.sort(keys))
    text_indices = words.owner[offsets[:-1]]
    term_counts = np.diff(offsets)
    collision_counts = np.bincount(
        text_indices, term_counts * (term_counts - 1.0), len(texts)
    )
    return {
        "log_words": np.log1p(words.per_text),
        "mean_word_bytes": texts.count(IN_WORD) / num_words,
        "short_word_share": words.total(lengths <= 3) / num_words,
        "long_word_share": words.total(lengths >= 15) / num_words,
        "distinct_word_share": np.bincount(text_indices, minlength=len(texts))
        / num_words,
        "word_collision_bits": np.log2(
            (num_words * (num_words - 1) + 1) / (collision_counts + 1)
        ),
        "stutter_share": words.total(keys[1:] == keys[:-1]) / num_words,
        "repeated_word_share": texts.repeated_words() / num_words,
    }


def _extract_line_features(texts: TextBatch) -> dict[str, np.ndarray]:
    lines = texts.lines
    num_lines = np.maximum(lines.per_text, 1)
    return {
        "log_words_per_line": np.log1p(texts.words.per_text / num_lines),
        "duplicate_line_share": texts.duplicate_lines() / num_lines,
        "finished_line_share": lines.total(_SENTENCE_ENDS[texts.data[lines.ends - 1]])
        / num_lines,
    }
