"""Association with categorical columns: group summaries, event rates, contingency tables and chi-square tests."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from ogive.functions.distributions import chi_square_survival, clip_p_value
from ogive.functions.sql import (
    columns,
    constant,
    is_not_missing,
    literal,
    number,
    quoted,
    explode_records,
    text,
)
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.describe import describe_columns, describe_groups
from ogive.operators.joins import lookup_join_all
from ogive.session import checkpoint, get_max_task_rows
from ogive.tables import create_small_df
from ogive.validation import require, require_columns, require_numeric


def summarize_by_group(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute count, mean, exact median, sample standard deviation, min and max of a column per level of ``by``."""
    require_numeric(df, [column])
    values_df = filter_complete_cases(df, [by, column]).selectExpr(
        f"{quoted(by)} AS level", f"{number(column)} AS x"
    )
    stats_df = describe_groups(values_df, ["level"], "x")
    return stats_df.selectExpr(
        f"level AS {quoted(by)}", "row_count", "mean", "median", "std", "min", "max"
    )


def summarize_features_by_class(
    df: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and exact median of each numeric feature within each class of each target."""
    require_columns(df, targets)
    classes_sql = explode_records(
        {"_target": literal(target), "_label": text(df, target)} for target in targets
    )
    return describe_columns(
        df.selectExpr("*", classes_sql), features, ["_target", "_label"]
    ).selectExpr(
        "_target AS target",
        "_label AS class_label",
        "variable AS feature",
        "row_count",
        "mean",
        "median",
    )


def compute_event_rates(
    df: DataFrame, target: str, positive_label: object, features: Sequence[str]
) -> DataFrame:
    """Compute the rate at which the target equals ``positive_label`` for each level of each categorical feature."""
    require_columns(df, [target, *features])
    levels_sql = explode_records(
        {"feature": literal(name), "feature_value": text(df, name)} for name in features
    )
    return (
        df.where(is_not_missing(df, target))
        .selectExpr(
            f"{quoted(target)} = {literal(positive_label)} AS is_event", levels_sql
        )
        .where("feature_value IS NOT NULL")
        .groupBy("feature", "feature_value")
        .agg(*columns("count(*) AS row_count", "count_if(is_event) AS event_count"))
        .selectExpr("*", "event_count / row_count AS event_rate")
    )


def time_span(df: DataFrame, time_col: str) -> DataFrame:
    """Return the row count and the earliest and latest values of the time column."""
    return df.selectExpr(
        "count(*) AS complete_rows",
        f"min({quoted(time_col)}) AS first_time",
        f"max({quoted(time_col)}) AS last_time",
    )


def contingency_table(
    df: DataFrame, row_variable: str, column_variable: str
) -> DataFrame:
    """Build a long-format contingency table with row and column percentages, including zero-count cells.

    The row variable may have any cardinality. As in a pivot, the levels of the column variable are
    collected to the driver, and their number must not exceed the per-task row limit.
    """
    cell_counts_df = checkpoint(
        filter_complete_cases(df, [row_variable, column_variable])
        .groupBy(
            *columns(
                f"{text(df, row_variable)} AS side",
                f"{text(df, column_variable)} AS head",
            )
        )
        .count()
    )
    max_levels = get_max_task_rows(df.sparkSession)
    column_totals = (
        cell_counts_df.groupBy("head")
        .agg(*columns("sum(count) AS head_total"))
        .take(max_levels + 1)
    )
    require(
        len(column_totals) <= max_levels,
        f"{column_variable} has over {max_levels} levels; make it the row variable.",
    )
    column_totals_sql = constant(
        [row.asDict() for row in column_totals],
        "array<struct<head:string, head_total:bigint>>",
    )
    all_cells_df = (
        cell_counts_df.groupBy("side")
        .agg(*columns("sum(count) AS side_total"))
        .selectExpr("*", f"inline({column_totals_sql})")
    )
    return all_cells_df.join(cell_counts_df, ["side", "head"], "left").selectExpr(
        f"side AS {quoted(row_variable)}",
        f"head AS {quoted(column_variable)}",
        "coalesce(count, 0) AS row_count",
        "100D * coalesce(count, 0) / side_total AS row_pct",
        "100D * coalesce(count, 0) / head_total AS column_pct",
    )


def run_chi_square_tests(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Test each pair of columns for independence, applying Yates's correction to 2×2 tables.

    Empty cells are never materialized. Each contributes its expected count to the statistic, and
    their total equals the sum of observed minus expected counts over the non-empty cells.
    """
    require_columns(df, column_names)
    pairs = list(combinations(column_names, 2))
    require(pairs, "Choose at least two columns.")
    levels_sql = explode_records(
        {"pair": str(i), "a": text(df, a), "b": text(df, b)}
        for i, (a, b) in enumerate(pairs)
    )
    observed_df = checkpoint(
        df.selectExpr(levels_sql)
        .dropna()
        .groupBy("pair", "a", "b")
        .agg(*columns("count(*) AS seen"))
    )
    totals = dict(observed_df.groupBy("pair").sum("seen").collect())
    totals = [totals.get(i, 0) for i in range(len(pairs))]
    marginals = []
    for variable, other in (("a", "b"), ("b", "a")):
        aggregates = columns(
            f"DOUBLE(sum(seen)) AS {variable}_rows", f"min({other}) AS first_{other}"
        )
        marginals.append(
            (observed_df.groupBy("pair", variable).agg(*aggregates), ["pair", variable])
        )
    with_marginals_df = lookup_join_all(observed_df, marginals)

    yates_numerator_sql = "pow(greatest(abs(seen - expected) - 0.5D, 0), 2) * pow(n, 3)"
    pair_stats_df = (
        with_marginals_df.selectExpr("*", f"{constant(totals)}[pair] AS n")
        .selectExpr("*", "a_rows * b_rows / n AS expected")
        .groupBy("pair")
        .agg(
            *columns(
                "(count_if(b = first_b) - 1) * (count_if(a = first_a) - 1) AS degrees",
                "count_if(b = first_b) * count_if(a = first_a) - count(*) AS empty_cells",
                "sum(pow(seen - expected, 2) / expected) AS occupied",
                "sum(seen - expected) AS unexpected",
                f"max(try_divide({yates_numerator_sql}, a_rows * (n - a_rows) * b_rows * (n - b_rows))) AS corrected",
            )
        )
    )
    results = {}
    for stats in pair_stats_df.where("degrees > 0").collect():
        uncorrected = stats.occupied + (stats.unexpected if stats.empty_cells else 0)
        statistic = stats.corrected if stats.degrees == 1 else uncorrected
        results[stats.pair] = (
            statistic,
            stats.degrees,
            clip_p_value(chi_square_survival(statistic, stats.degrees)),
        )
    return create_small_df(
        df.sparkSession,
        [
            (*pair, totals[i], *results.get(i, (None, None, None)))
            for i, pair in enumerate(pairs)
        ],
        "variable_1 string, variable_2 string, complete_rows bigint, "
        "chi_square double, degrees_of_freedom bigint, p_value double",
    )
