"""Helpers for joining results computed on narrow tables back to their source documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import quoted
from ogive.session import checkpoint_with_metrics, get_max_task_rows


def row_key(*content_cols: str) -> str:
    """Build the SQL for a non-null join key that hashes both ID and content, since IDs may be null or duplicated."""
    hash_args = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in content_cols
    )
    return f"named_struct('id', xxhash64(doc_id), 'content', xxhash64({hash_args}))"


def select_documents(
    docs: DataFrame,
    content_cols: Sequence[str],
    decisions_df: DataFrame,
    count_col: str,
) -> DataFrame:
    """Join the narrow ``decisions_df`` to ``docs`` on ``row_key``, adding all source columns as a ``document`` struct.

    ``count_col`` holds the number of source rows per key. If any key has several, the documents are deduplicated by
    key before the join. Broadcasting the decisions avoids shuffling the text, but a decision's size may grow with its
    row count, so they are broadcast only when the total source row count is small.
    """
    metric_exprs = (
        f"coalesce({agg_func}({quoted(count_col)}), 0)" for agg_func in ("sum", "max")
    )
    checkpointed_df, total_rows, max_rows_per_key = checkpoint_with_metrics(
        decisions_df, *metric_exprs
    )
    keyed_df = docs.selectExpr(
        f"{row_key(*content_cols)} AS row_key", "struct(*) AS document"
    )
    if max_rows_per_key > 1:
        keyed_df = keyed_df.dropDuplicates(["row_key"])
    return keyed_df.join(
        (
            F.broadcast(checkpointed_df)
            if total_rows <= get_max_task_rows(docs.sparkSession)
            else checkpointed_df.hint("merge")
        ),
        "row_key",
    )
