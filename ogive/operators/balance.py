"""Sampling for balanced partitioning. The sample only affects how rows are partitioned, never the results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.session import get_shuffle_partitions

MAX_RANGES = 1 << 15
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
# Oversample each partition by this factor, since other partitions may be empty.
OVERSAMPLING = 16


def choose_range_count(df: DataFrame) -> int:
    """Return the number of ranges needed to keep shuffle partitions balanced."""
    return min(RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES)


def sample_for_partitioning(
    df: DataFrame, expressions: Sequence[str], distinct: bool = False
) -> list[tuple]:
    """Sample the expressions' values from up to :data:`SAMPLES_PER_RANGE` random rows per range, in one scan.

    With ``distinct``, frequent values are no more likely to be sampled than rare ones.
    """
    column_names = [f"value{i}" for i in range(len(expressions))]
    values_df = df.selectExpr(*expressions).toDF(*column_names)
    sample_size = choose_range_count(df) * SAMPLES_PER_RANGE
    per_partition = min(
        sample_size,
        math.ceil(
            OVERSAMPLING * sample_size / max(values_df.rdd.getNumPartitions(), 1)
        ),
    )
    hash_key_sql = (
        ", ".join(column_names) if distinct else "monotonically_increasing_id()"
    )
    sample_df = (
        values_df.selectExpr("*", "BIGINT(spark_partition_id()) AS part")
        .selectExpr("*", f"xxhash64({hash_key_sql}, part) AS draw")
        .groupBy(
            *columns(
                f"(part * {per_partition} + pmod(draw, {per_partition})) % {sample_size}"
            )
        )
        .agg(*columns(*(f"min_by({name}, draw)" for name in column_names)))
    )
    return [row[1:] for row in sample_df.collect()]
