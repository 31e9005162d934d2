"""Toxicity scoring with multiple-instance learning: a noisy-OR model learns sentence scores from document labels."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.llm.batches import (
    CHUNK_BYTES,
    TEXT_EXPR,
    group_offsets,
    map_batches,
    map_texts,
    chunk_batches,
)
from ogive.llm.labels import sample_training_docs
from ogive.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from ogive.llm.sentences import Sentences
from ogive.llm.texts import TextBatch, offsets_to_parent_indices
from ogive.session import checkpoint_with_metrics

_SCHEMA = "score double, offending array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization settings for training.

    Training uses at most ``max_rows`` labeled documents. It keeps the top ``max_features`` word features by G
    statistic, among those whose statistic is at least ``min_evidence``.
    """

    max_rows: int = 20_000
    max_features: int = 5_000
    min_evidence: float = 15.0
    l1: float = 0.1
    l2: float = 0.3
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Word features and their weights. A sentence's raw score is the sum of the weights of its distinct features."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document-level labels. See :func:`sample_training_docs`.

    Spark counts and ranks features over the full sampled texts, then reduces each text to its distinct sets of selected
    features. Only those sets are collected to the driver for fitting. Without toxic examples, every text will score 0.
    """
    sample_df = sample_training_docs(docs, labels, label, config.max_rows).selectExpr(
        "doc_id", "label", f"{TEXT_EXPR} AS text"
    )
    sample_df = sample_df.groupBy("doc_id", "label").agg(*columns("min(text) AS text"))
    sample_df, *byte_totals = checkpoint_with_metrics(
        sample_df, "sum(label * octet_length(text))", "sum(octet_length(text))"
    )
    features = _select_top_features(
        sample_df, ((byte_totals[0] or 0) + 1) / ((byte_totals[1] or 0) + 2), config
    )
    weights = fit_noisy_or(
        _build_bags(sample_df, features),
        len(features),
        config.l1,
        config.l2,
        config.steps,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that any sentence is toxic) and ``offending`` for each row.

    ``offending`` lists the code point ranges of sentences scoring at least ``sentence_threshold``. Scores depend only
    on the text. Texts without words, including null and empty ones, have no sentences and score 0. No shuffle is
    required.
    """

    def kernel(feature_index: pd.Index, texts: TextBatch) -> list:
        sentences = Sentences(texts)
        sentence_ids, feature_ids = sentences.occurrences(feature_index)
        hazards = hazard(
            np.bincount(sentence_ids, model.weights[feature_ids], len(sentences.owner))
        )
        scores = probability(hazards)
        flagged = np.flatnonzero(scores >= sentence_threshold)
        offending = pa.StructArray.from_arrays(
            [*sentences.ranges(flagged), scores[flagged]], ["start", "end", "score"]
        )
        offsets = np.searchsorted(sentences.owner[flagged], np.arange(len(texts) + 1))
        doc_hazards = np.bincount(sentences.owner, hazards, len(texts))
        return [probability(doc_hazards), pa.ListArray.from_arrays(offsets, offending)]

    return map_texts(docs, lambda: partial(kernel, pd.Index(model.features)), _SCHEMA)


def _select_top_features(
    sample_df: DataFrame, toxic_fraction: float, config: TrainingConfig
) -> np.ndarray:
    """Select the features most overrepresented in toxic documents, relative to those documents' share of the text."""
    counts = map_batches(
        sample_df, _count_features, "feature long, toxic long, documents long"
    ).groupBy("feature")
    non_toxic_expr = "(documents - toxic)"
    g_statistic_expr = (
        f"2 * (toxic * ln(toxic / documents / {toxic_fraction}D)"
        f" + {non_toxic_expr} * ln(greatest({non_toxic_expr}, 1) / documents / {1 - toxic_fraction}D)) AS evidence"
    )
    ranked_df = (
        counts.agg(*columns("sum(toxic) AS toxic", "sum(documents) AS documents"))
        .where(f"toxic > {toxic_fraction}D * documents")
        .selectExpr("feature", g_statistic_expr)
        .where(f"evidence >= {config.min_evidence}")
        .orderBy(*columns("-evidence", "feature"))
    )
    return np.array(
        [row.feature for row in ranked_df.take(config.max_features)], np.int64
    )


def _count_features(batch: pa.RecordBatch) -> Iterator[list]:
    for chunk in chunk_batches([batch], "text", CHUNK_BYTES):
        sentences = Sentences(TextBatch(chunk["text"]))
        sentence_ids, hashes = map(
            np.concatenate, zip(*sentences.features(), strict=True)
        )
        codes, distinct_hashes = pd.factorize(hashes)
        feature_ids, doc_indices = np.divmod(
            pd.unique(codes * len(chunk) + sentences.owner[sentence_ids]), len(chunk)
        )
        toxic_feature_ids = feature_ids[chunk["label"].to_numpy()[doc_indices] == 1]
        yield [
            distinct_hashes,
            np.bincount(toxic_feature_ids, minlength=len(distinct_hashes)),
            np.bincount(feature_ids),
        ]


def _build_bags(sample_df: DataFrame, features: np.ndarray) -> Bags:
    def kernel(feature_index: pd.Index, texts: TextBatch) -> list:
        sentences = Sentences(texts)
        sentence_ids, feature_ids = sentences.occurrences(feature_index)
        feature_sets = pa.ListArray.from_arrays(
            np.searchsorted(sentence_ids, np.arange(len(sentences.owner) + 1)),
            feature_ids,
        )
        return [
            pa.ListArray.from_arrays(
                np.searchsorted(sentences.owner, np.arange(len(texts) + 1)),
                feature_sets,
            )
        ]

    feature_sets_df = map_texts(
        sample_df,
        lambda: partial(kernel, pd.Index(features)),
        "sets array<array<long>>",
        ["doc_id", "label"],
    )
    instances = feature_sets_df.selectExpr(
        "doc_id", "label", "explode(sets) AS features"
    ).groupBy("doc_id", "label", "features")
    table = instances.count().selectExpr("*", "xxhash64(features) AS lot").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("lot", "ascending")])
    offsets = group_offsets(table["doc_id"].to_numpy())
    feature_sets = table["features"].combine_chunks()
    instance_ids = feature_sets.value_parent_indices().to_numpy()
    feature_ids = feature_sets.flatten().to_numpy()
    return Bags(
        table["label"].to_numpy()[offsets[:-1]],
        offsets_to_parent_indices(offsets),
        table["count"].to_numpy(),
        instance_ids,
        feature_ids,
    )
