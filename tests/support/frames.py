"""Helpers for building small test DataFrames from columns."""

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NAN = float("nan")


def make_df(
    spark: SparkSession, columns: dict | None = None, **extra_columns
) -> DataFrame:
    """Create a DataFrame from lists or arrays, adding a zero-based ``row_id``. None becomes null; NaN is preserved."""
    table = pa.table((columns or {}) | extra_columns)
    return spark.createDataFrame(
        table.add_column(0, "row_id", pa.array(range(len(table)), pa.int64()))
    )


def matrix_to_df(spark: SparkSession, matrix) -> tuple[DataFrame, list[str]]:
    """Convert a matrix to a DataFrame and return it with its feature column names."""
    columns = {f"x{i}": values for i, values in enumerate(matrix.T)}
    return make_df(spark, columns), list(columns)


def to_sorted_pandas(df: DataFrame, *key: str) -> pd.DataFrame:
    """Collect a DataFrame to pandas, indexed and sorted by a unique key (``row_id`` by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(key or ["row_id"]), verify_integrity=True)
        .sort_index()
    )


def null_numeric_array(length: int) -> pa.Array:
    """Return an all-null float64 array."""
    return pa.nulls(length, pa.float64())
