"""Helpers for building small test corpora. All texts, credentials and PII in this directory are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "nul\x00l   İß 😀 梦 ▁",
    "a\n\na\n \n \na\r\nb",
    "x" * 3000,
    "ab " * 900,
]
SYLLABLES = "an ber con dis en for ga hol in ju ka lo men no or pre qui ra sta ter un ver wi zo".split()


def prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudowords from the given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Create a documents DataFrame from texts and any extra columns. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in the order of :func:`collect_sorted_by_id`."""
    return [row[name] for row in collect_sorted_by_id(df)]
