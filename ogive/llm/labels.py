"""Size-limited training samples of labelled documents, and held-out fold selection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import columns, quoted
from ogive.session import DEFAULT_TASK_ROWS
from ogive.validation import require


@dataclass(frozen=True)
class HeldOutFold:
    """Selects documents where the CRC-32 of the id, cast to a string, modulo ``folds`` equals ``remainder``."""

    folds: int
    remainder: int

    @property
    def condition(self) -> str:
        """SQL predicate that matches held-out rows. Rows with a null id are never held out."""
        return f"(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % {self.folds} <=> {self.remainder})"


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` (0 or 1) and ``text`` for up to ``max_rows`` labelled ids, sampled in hash order.

    Null ids and labels other than 0 and 1 are dropped, and conflicting labels resolve to 1. Only the sampled ids are
    broadcast, so ``docs`` is scanned once and not shuffled. Duplicate ids in ``docs`` are not deduplicated.
    """
    require(
        0 < max_rows <= DEFAULT_TASK_ROWS,
        f"A training sample holds between 1 and {DEFAULT_TASK_ROWS} rows.",
    )
    sampled_labels = (
        labels.selectExpr("doc_id", f"TRY_CAST({quoted(label_col)} AS INT) AS label")
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(*columns("xxhash64(doc_id)", "doc_id"))
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", "text")
    )
