"""Many-to-one lookup joins that handle skewed join keys."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ogive.functions.sql import is_in, quoted
from ogive.operators.balance import sample_for_partitioning
from ogive.session import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    get_max_task_rows,
)

MAX_BROADCAST_BYTES = 64 << 20
# A key is hot if it appears at least this often in the partitioning sample, which is 1/8 of one task's share.
HOT_KEY_MIN_SAMPLES = 8
MAX_HOT_KEYS = 4096


def lookup_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to the lookup ``table``, which must have at most one row per join key.

    The table is checkpointed and broadcast if it is small enough. Otherwise, only its hot-key rows
    are broadcast, so those keys are never shuffled, and the rest use a sort-merge join.
    In that case ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    return lookup_join_all(df, [(table, join_keys)], how)


def lookup_join_all(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]], how: str = "left"
) -> DataFrame:
    """Apply :func:`lookup_join` for each ``(table, join_keys)``, joining large tables first while rows are narrow."""
    checkpointed = run_concurrently(
        *(partial(_checkpoint_and_check_size, table) for table, _ in lookups)
    )
    small_lookups, large_lookups = [], []
    for (table, fits_broadcast), (_, join_keys) in zip(
        checkpointed, lookups, strict=True
    ):
        (small_lookups if fits_broadcast else large_lookups).append(
            (table, list(join_keys))
        )

    for i, (table, join_keys) in enumerate(large_lookups):
        df = _skew_join(checkpoint(df) if i else df, table, join_keys, how)
    for table, join_keys in small_lookups:
        df = df.join(F.broadcast(table), join_keys, how)
    return df


def _checkpoint_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    row_bytes_sql = " + ".join(map(_field_size_sql, table.schema))
    table, row_count, size_bytes = checkpoint_with_metrics(
        table, "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    )
    return (
        table,
        row_count <= get_max_task_rows(table.sparkSession)
        and size_bytes <= MAX_BROADCAST_BYTES,
    )


def _skew_join(
    df: DataFrame, table: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    cast_keys = (
        f"CAST({quoted(key)} AS {table.schema[key].dataType.simpleString()})"
        for key in join_keys
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    top_key_counts = Counter(sample_for_partitioning(df, [key_hash])).most_common(
        MAX_HOT_KEYS
    )
    is_hot = is_in(
        key_hash,
        [value for (value,), count in top_key_counts if count >= HOT_KEY_MIN_SAMPLES],
    )
    hot_df = df.where(is_hot).join(F.broadcast(table.where(is_hot)), join_keys, how)
    return (
        df.where(f"NOT {is_hot}")
        .join(table.hint("merge"), join_keys, how)
        .union(hot_df)
    )


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * (coalesce(array_size({name}), 0) + 1)"
    if isinstance(data_type, StringType | ArrayType | MapType | StructType):
        return f"8L + coalesce(octet_length(STRING({name})), 0)"
    return "8L"
