"""Helpers for reading input tables and building small DataFrames from computed statistics."""

import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROW_ID = "row_id"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from its Parquet file or directory under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per model term, from tuples or dicts.

    NaN is converted to null, and keys not in the schema are ignored. The rows are transferred via
    Arrow, so reading the DataFrame does not launch a Python task.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(_nan_to_none(records), to_arrow_schema(struct)), struct
    ).coalesce(1)


def _nan_to_none(value: object) -> object:
    if isinstance(value, np.generic | np.ndarray):
        value = value.tolist()
    if isinstance(value, Mapping):
        return {key: _nan_to_none(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_nan_to_none(item) for item in value]
    return None if isinstance(value, float) and math.isnan(value) else value
