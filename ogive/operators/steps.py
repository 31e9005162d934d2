"""Results of cleaning and transformation steps: the output table and its log entries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ogive.functions.sql import normalize_missing, quoted
from ogive.validation import require_new_columns

LOG_SCHEMA = (
    "kind string, operation string, source_columns array<string>, new_columns array<string>, "
    "parameters map<string,string>, rows_before bigint, rows_after bigint, missing_before bigint, missing_after bigint"
)


@dataclass(frozen=True)
class LogEntry:
    """Log record for one step. ``missing_before`` covers its source columns and ``missing_after`` its result."""

    kind: str
    operation: str
    source_columns: list[str]
    new_columns: list[str]
    parameters: dict[str, str]
    rows_before: int
    rows_after: int
    missing_before: int
    missing_after: int


@dataclass(frozen=True)
class StepResult:
    """The output table of a sequence of steps, with one log entry per step."""

    table: DataFrame
    entries: list[LogEntry]


Step = Callable[[DataFrame], StepResult]


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> StepResult:
    """Apply the steps in sequence without persisting intermediate tables."""
    entries = []
    for step in steps:
        result = step(df)
        df = result.table
        entries += result.entries
    return StepResult(df, entries)


def missing_cells(df: DataFrame, col_names: Sequence[str]) -> str:
    """Return SQL that counts a row's missing values across the given columns."""
    return (
        "("
        + " + ".join(
            f"INT({normalize_missing(df, name)} IS NULL)" for name in col_names
        )
        + ")"
    )


def append_analysis_results(
    source_df: DataFrame,
    analysis_df: DataFrame,
    column_mapping: Mapping[str, str],
    operation: str,
    features: Sequence[str],
    parameters: Mapping[str, object],
) -> StepResult:
    """Add analysis results (flags, labels or scores) to the source table as new columns.

    ``analysis_df`` contains the source rows and columns plus result columns with no missing values.
    ``column_mapping`` maps each result column to keep to its output name.
    """
    require_new_columns(source_df, list(column_mapping.values()))
    row_count, missing_count = source_df.selectExpr(
        "count(*)", f"coalesce(sum({missing_cells(source_df, features)}), 0)"
    ).first()
    new_column_exprs = (
        f"{quoted(result_col)} AS {quoted(name)}"
        for result_col, name in column_mapping.items()
    )
    log_parameters = {name: str(value) for name, value in parameters.items()}
    entry = LogEntry(
        "transformation",
        operation,
        [*features],
        [*column_mapping.values()],
        log_parameters,
        row_count,
        row_count,
        missing_count,
        0,
    )
    return StepResult(
        analysis_df.selectExpr(*map(quoted, source_df.columns), *new_column_exprs),
        [entry],
    )
