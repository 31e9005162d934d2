"""Build a tokenised training mix from raw documents: filter, deduplicate, redact secrets, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the document schema. Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment
variable.
"""

from pyspark.sql import DataFrame, SparkSession

from ogive.llm.mixing import mix_sources
from ogive.llm.quality_rules import filter_by_rules
from ogive.llm.queries import MIXTURE
from ogive.llm.secret_scan import redact_secrets
from ogive.llm.simhash import SimHashConfig, drop_near_duplicates
from ogive.llm.tokenization import encode
from ogive.llm.vocabularies import (
    PIECE_MODEL_FILE,
    TokenizerFile,
    get_fertility_tokenizer_files,
)
from ogive.sources.outputs import JobOutputs
from ogive.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside the fertility ranges. This includes null texts."""
    return filter_by_rules(docs, get_fertility_tokenizer_files())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source; texts without words are dropped."""
    return mix_sources(docs, MIXTURE)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids (none for a null text) and verify the round trip."""
    return encode(
        docs,
        TokenizerFile.read(PIECE_MODEL_FILE),
        keep=[name for name in docs.columns if name != "text"],
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read back by the next stage.

    Tables are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    outputs = JobOutputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
