"""Clean and profile many tables with different schemas at once.

The tables are stored in one long-format DataFrame with a row per cell. Each row has the table key, ``record_number``,
the column's ``position`` and ``inferred_type``, and the value in ``number`` or ``text``; both are null for a missing
cell. Integers also keep their exact digits in ``text``. No step moves a whole table or column into a single task.
"""

from pyspark.sql import DataFrame

from ogive.functions.sql import columns, literal, quoted
from ogive.operators.describe import describe_groups
from ogive.operators.joins import lookup_join
from ogive.operators.profiling import MODE_SQL

_IS_MISSING = "number IS NULL AND text IS NULL"


def drop_records_missing(cells_df: DataFrame, key: str, position: int) -> DataFrame:
    """Drop all cells of the records that have a missing value at ``position``."""
    incomplete_df = cells_df.where(f"position = {position} AND {_IS_MISSING}").select(
        quoted(key), "record_number"
    )
    return cells_df.join(incomplete_df, [key, "record_number"], "left_anti")


def compute_column_statistics(cells_df: DataFrame, key: str) -> DataFrame:
    """Compute ``mean``, sample ``std`` and exact ``median`` for numeric columns, and ``top_value`` for the rest.

    Columns with no values are omitted.
    """
    group_keys = [quoted(key), "position"]
    numeric_stats_df = describe_groups(cells_df, [key, "position"], "number").select(
        *group_keys, "mean", "std", "median"
    )
    text_groups = cells_df.where("number IS NULL AND text IS NOT NULL").groupBy(
        *group_keys, *columns("text AS value")
    )
    modes_df = (
        text_groups.agg(*columns("count(*) AS row_count"))
        .groupBy(*group_keys)
        .agg(*columns(f"{MODE_SQL} AS top_value"))
    )
    return numeric_stats_df.unionByName(modes_df, allowMissingColumns=True)


def fill_missing(cells_df: DataFrame, key: str) -> DataFrame:
    """Impute missing cells with the column's median (if numeric) or mode, where one exists, and flag them ``filled``."""
    fill_values_df = compute_column_statistics(cells_df, key).select(
        quoted(key), "position", "median", "top_value"
    )
    imputed_df = lookup_join(
        cells_df.where(_IS_MISSING), fill_values_df, [key, "position"]
    ).selectExpr(
        "* EXCEPT (number, text, median, top_value)",
        "median AS number",
        "IF(inferred_type = 'integer' AND median = rint(median), format_string('%.0f', median), top_value) AS text",
        "median IS NOT NULL OR top_value IS NOT NULL AS filled",
    )
    return (
        cells_df.where(f"NOT ({_IS_MISSING})")
        .selectExpr("*", "false AS filled")
        .unionByName(imputed_df)
    )


def build_step_log(
    before_df: DataFrame, after_df: DataFrame, key: str, operation: str
) -> DataFrame:
    """Return the row and missing-cell counts before and after a step, for each table that had records."""

    def count_rows_and_missing(cells_df: DataFrame, suffix: str) -> DataFrame:
        count_exprs = (
            f"count_if(position = 0) AS rows_{suffix}",
            f"count_if({_IS_MISSING}) AS missing_{suffix}",
        )
        return cells_df.groupBy(quoted(key)).agg(*columns(*count_exprs))

    log_df = (
        count_rows_and_missing(before_df, "before")
        .join(count_rows_and_missing(after_df, "after"), key, "left")
        .fillna(0)
    )
    return log_df.selectExpr(f"{literal(operation)} AS operation", "*")


def profile(cells_df: DataFrame, header_df: DataFrame, key: str) -> DataFrame:
    """Return post-imputation counts and statistics for each column in ``header_df``, including those with no cells."""
    group_keys = [quoted(key), "position"]
    value_counts_df = cells_df.groupBy(*group_keys, "number", "text").agg(
        *columns("count(*) AS cells", "count_if(filled) AS filled")
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "filled_count": "sum(filled)",
        "missing_count": f"sum(cells) FILTER (WHERE {_IS_MISSING})",
        "unique_count": f"count_if(NOT ({_IS_MISSING}))",
    }
    counts_df = value_counts_df.groupBy(*group_keys).agg(
        *columns(*(f"{sql} AS {name}" for name, sql in count_exprs.items()))
    )
    profile_df = (
        header_df.select(*group_keys, "inferred_type")
        .join(counts_df, [key, "position"], "left")
        .fillna(0, list(count_exprs))
    )
    return profile_df.join(
        compute_column_statistics(cells_df, key), [key, "position"], "left"
    )
