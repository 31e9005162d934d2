"""Input validation that fails fast with actionable error messages."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType


class ConvergenceWarning(RuntimeWarning):
    """An iterative method reached its iteration limit, so the result may be suboptimal."""


def warn_if_not_converged(converged: object, method: str) -> None:
    """Emit a :class:`ConvergenceWarning` if the method did not converge."""
    if not converged:
        warnings.warn(
            f"{method} reached its limit of steps before it converged.",
            ConvergenceWarning,
            stacklevel=3,
        )


def require(condition: object, message: str) -> None:
    """Raise ``ValueError`` unless ``condition`` holds."""
    if not condition:
        raise ValueError(message)


def is_numeric(df: DataFrame, column: str) -> bool:
    """Return whether the column is numeric. Booleans count as numeric (0 and 1)."""
    return isinstance(df.schema[column].dataType, NumericType | BooleanType)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Validate that ``columns`` is a non-empty list of distinct columns in ``df``."""
    require(columns, "Choose at least one column.")
    missing_columns = [column for column in columns if column not in df.columns]
    require(not missing_columns, f"Unknown columns: {', '.join(missing_columns)}.")
    require(
        len(set(columns)) == len(columns),
        f"A column is named twice in: {', '.join(columns)}.",
    )


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Validate that ``columns`` is a non-empty list of distinct numeric columns in ``df``."""
    require_columns(df, columns)
    non_numeric_columns = [column for column in columns if not is_numeric(df, column)]
    require(
        not non_numeric_columns,
        f"Columns are not numeric: {', '.join(non_numeric_columns)}.",
    )


def require_new_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Validate that ``names`` are non-blank and not already in ``df``. Matching is case-insensitive, as in Spark."""
    require(all(name.strip() for name in names), "A new column needs a name.")
    existing_names = {column.lower() for column in df.columns}
    conflicting_names = [name for name in names if name.lower() in existing_names]
    require(
        not conflicting_names, f"Columns exist already: {', '.join(conflicting_names)}."
    )
