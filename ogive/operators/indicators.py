"""One-hot indices for categorical columns of any cardinality, fitted as a lookup table and applied with joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import array, columns, literal, quoted, text, with_expressions
from ogive.operators.joins import lookup_join_all
from ogive.operators.ordering import add_row_numbers
from ogive.operators.profiling import MODE_SQL, value_counts
from ogive.session import checkpoint
from ogive.validation import require_columns


def learn_levels(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` with a zero-based ``indicator`` index, ordered by column and then by code point."""
    order = [f"array_position({array(map(literal, column_names))}, variable)", "value"]
    numbered_df = add_row_numbers(
        checkpoint(value_counts(df, column_names)), order, "place"
    )
    return numbered_df.selectExpr(
        "variable", "value", "row_count", "INT(place - 1) AS indicator"
    )


def with_indicators(
    df: DataFrame, levels_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add each one-hot index as ``<column>_index``, plus ``indicator_count``, from stored :func:`learn_levels` output.

    Missing values are imputed with the mode. Unseen levels get a null index.
    """
    require_columns(df, column_names)
    level_stats = (
        levels_df.groupBy("variable")
        .agg(*columns("count(*) AS levels", f"{MODE_SQL} AS mode"))
        .collect()
    )
    modes = {row.variable: row.mode for row in level_stats}
    imputed_exprs, lookups = {}, []
    for i, name in enumerate(column_names):
        imputed_exprs[f"_level{i}"] = (
            f"coalesce({text(df, name)}, {literal(modes.get(name))})"
        )
        lookup_df = levels_df.where(f"variable = {literal(name)}").selectExpr(
            f"value AS _level{i}", f"indicator AS _index{i}"
        )
        lookups.append((lookup_df, [f"_level{i}"]))
    return lookup_join_all(with_expressions(df, imputed_exprs), lookups).selectExpr(
        *map(quoted, df.columns),
        *(
            f"_index{i} AS {quoted(name + '_index')}"
            for i, name in enumerate(column_names)
        ),
        f"{sum(row.levels for row in level_stats)} AS indicator_count",
    )
