"""Preconfigured jobs that take ``(spark, data_dir)`` and run a corpus operator over a full table."""

from pyspark.sql import DataFrame, SparkSession

from ogive.llm import secret_scan
from ogive.llm.embedding_dedup import find_near_duplicate_vectors
from ogive.llm.labels import HeldOutFold
from ogive.llm.mixing import MixtureConfig, plan_mixture
from ogive.llm.pii import scan_personal_data
from ogive.llm.pii_patterns import PATTERN_KINDS
from ogive.llm.quality_classifier import score_quality, train_quality_model
from ogive.llm.quality_rules import apply_rules
from ogive.llm.simhash import near_duplicate_groups
from ogive.llm.spans import build_span_report
from ogive.llm.substring_dedup import remove_repeats
from ogive.llm.tokenization import encode
from ogive.llm.toxicity import score_toxicity, train_toxicity_model
from ogive.llm.vocabularies import (
    PIECE_MODEL_FILE,
    TokenizerFile,
    get_fertility_tokenizer_files,
)
from ogive.tables import read_table

QUALITY_FOLD = HeldOutFold(folds=5, remainder=0)
TOXICITY_FOLD = HeldOutFold(folds=4, remainder=2)
DECISION_THRESHOLD = 0.3
MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with an additive model, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, _load_training_labels(spark, data_dir, QUALITY_FOLD)
    )
    return _build_predictions(score_quality(docs, model), QUALITY_FOLD)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the plaintext findings."""
    spans_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return build_span_report(spans_df, secret_scan.SECRET_KINDS, "span.layers = ''")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with counts and a digest of the validated regex matches."""
    spans_df = scan_personal_data(read_table(spark, data_dir, "documents"))
    return build_span_report(spans_df, PATTERN_KINDS, "NOT span.learned")


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and report whether they round-trip to the original text."""
    return encode(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(PIECE_MODEL_FILE, tokenizer_dir),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture 1.5 times the corpus size, reporting each document's sampled word count and shards."""
    plan_df = plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(shards) AS taken",
        "source",
        "shards",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, reporting per-document removal counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic sentences, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, _load_training_labels(spark, data_dir, TOXICITY_FOLD)
    )
    return _build_predictions(
        score_toxicity(docs, model, DECISION_THRESHOLD), TOXICITY_FOLD
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, keeping the smallest ID in each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document against the length, repetition and fertility rules, using two public tokenizers."""
    return apply_rules(
        read_table(spark, data_dir, "documents"),
        get_fertility_tokenizer_files(tokenizer_dir),
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, fold: HeldOutFold
) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(f"NOT {fold.condition}")


def _build_predictions(scored_df: DataFrame, fold: HeldOutFold) -> DataFrame:
    prediction_expr = f"INT(score >= {DECISION_THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id",
        f"{fold.condition} AS held_out",
        "score",
        prediction_expr,
        "* EXCEPT (doc_id, score)",
    )
