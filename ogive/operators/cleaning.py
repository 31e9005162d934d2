"""Missing-value handling. Each step returns the new DataFrame and its log entry. Imputation keeps existing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.parsing import coerce_number
from ogive.functions.sql import (
    columns,
    is_not_missing,
    literal,
    number,
    normalize_missing,
    text,
    with_expressions,
)
from ogive.operators.quantiles import summarize
from ogive.operators.steps import StepResult, LogEntry, missing_cells
from ogive.validation import require_columns, require_numeric


def filter_complete_cases(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the rows in which none of the given columns is null or NaN."""
    require_columns(df, column_names)
    return df.where(" AND ".join(is_not_missing(df, name) for name in column_names))


def drop_missing_rows(df: DataFrame, column: str) -> StepResult:
    """Drop rows with a missing value in ``column``."""
    return _drop_missing_rows(df, [column], "drop_missing_rows_for_column", [column])


def drop_incomplete_rows(df: DataFrame) -> StepResult:
    """Drop rows with a missing value in any column."""
    return _drop_missing_rows(df, df.columns, "drop_all_rows_with_any_missing", [])


def read_as_numbers(df: DataFrame, column: str) -> StepResult:
    """Cast a string column to double for imputation or modelling. Unparseable values become null."""
    require_columns(df, [column])
    value_sql = coerce_number(df, column)
    null_count_exprs = (
        f"count_if({expression} IS NULL)"
        for expression in (normalize_missing(df, column), value_sql)
    )
    row_count, missing_before, missing_after = df.selectExpr(
        "count(*)", *null_count_exprs
    ).first()
    entry = LogEntry(
        "cleaning",
        "read_as_numbers",
        [column],
        [],
        {},
        row_count,
        row_count,
        missing_before,
        missing_after,
    )
    return StepResult(with_expressions(df, {column: value_sql}), [entry])


def fill_mean(df: DataFrame, column: str) -> StepResult:
    """Impute a numeric column with its mean, casting it to double."""
    require_numeric(df, [column])
    value_sql = number(column)
    row_count, missing_count, mean = df.selectExpr(
        "count(*)", f"count_if({value_sql} IS NULL)", f"avg({value_sql})"
    ).first()
    return _fill_missing_values(
        df,
        column,
        value_sql,
        "fill_numeric_mean",
        mean,
        literal(mean),
        row_count,
        missing_count,
    )


def fill_median(df: DataFrame, column: str) -> StepResult:
    """Impute a numeric column with its exact median, casting it to double."""
    require_numeric(df, [column])
    (summary,) = summarize(df, [number(column)])
    median = summary.quantiles[0]
    row_count = summary.count + summary.missing
    return _fill_missing_values(
        df,
        column,
        number(column),
        "fill_numeric_median",
        median,
        literal(median),
        row_count,
        summary.missing,
    )


def fill_mode(df: DataFrame, column: str) -> StepResult:
    """Impute a column with its mode, breaking ties by the smallest value."""
    require_columns(df, [column])
    value_sql = normalize_missing(df, column)
    value_counts_df = df.groupBy(*columns(f"{value_sql} AS value")).count()
    row_count, missing_count, mode = value_counts_df.selectExpr(
        "coalesce(sum(count), 0)",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0)",
        "STRING((min(struct(-count, value)) FILTER (WHERE value IS NOT NULL)).value)",
    ).first()
    mode_sql = f"CAST({literal(mode)} AS {df.schema[column].dataType.simpleString()})"
    return _fill_missing_values(
        df,
        column,
        value_sql,
        "fill_categorical_mode",
        mode,
        mode_sql,
        row_count,
        missing_count,
    )


def fill_label(df: DataFrame, column: str, label: str = "Missing") -> StepResult:
    """Replace missing values with the category ``label``, casting the column to string."""
    require_columns(df, [column])
    value_sql = text(df, column)
    row_count, missing_count = df.selectExpr(
        "count(*)", f"count_if({value_sql} IS NULL)"
    ).first()
    return _fill_missing_values(
        df,
        column,
        value_sql,
        "fill_categorical_missing_label",
        label,
        literal(label),
        row_count,
        missing_count,
    )


def _drop_missing_rows(
    df: DataFrame,
    column_names: Sequence[str],
    operation: str,
    logged_columns: list[str],
) -> StepResult:
    complete_df = filter_complete_cases(df, column_names)
    missing_sql = missing_cells(df, column_names)
    rows_before, rows_after, missing_count = df.selectExpr(
        "count(*)", f"count_if({missing_sql} = 0)", f"coalesce(sum({missing_sql}), 0)"
    ).first()
    return StepResult(
        complete_df,
        [
            LogEntry(
                "cleaning",
                operation,
                logged_columns,
                [],
                {},
                rows_before,
                rows_after,
                missing_count,
                0,
            )
        ],
    )


def _fill_missing_values(
    df: DataFrame,
    column: str,
    value_sql: str,
    operation: str,
    fill_value: object,
    fill_sql: str,
    row_count: int,
    missing_count: int,
) -> StepResult:
    """Fill missing values and log the step. If ``fill_value`` is None, as for an all-null column, nothing is filled."""
    parameters, missing_after = (
        ({}, missing_count)
        if fill_value is None
        else ({"fill_value": str(fill_value)}, 0)
    )
    entry = LogEntry(
        "cleaning",
        operation,
        [column],
        [],
        parameters,
        row_count,
        row_count,
        missing_count,
        missing_after,
    )
    return StepResult(
        with_expressions(df, {column: f"coalesce({value_sql}, {fill_sql})"}), [entry]
    )
