"""Distributions of numeric columns: histograms, box plots and suggested transformations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.moments import sample_skewness
from ogive.functions.sql import (
    array,
    columns,
    constant,
    case_when,
    literal,
    number,
    is_in,
    quoted,
    explode_records,
    text,
)
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.describe import count_values, describe_counts, describe_groups
from ogive.operators.joins import lookup_join
from ogive.operators.profiling import may_have_few_values
from ogive.operators.quantiles import FENCE_TOLERANCE, summarize
from ogive.session import checkpoint, run_concurrently
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require, require_numeric

WHISKER_IQR_MULTIPLIER = 1.5
LOW_CARDINALITY_THRESHOLD = 5

# Distribution issues in evaluation order, as (name, SQL condition, suggested transformations).
SHAPE_ISSUES = (
    ("all_missing", "row_count IS NULL", ()),
    ("too_few_unique_values", "has_few_values", ()),
    (
        "count_like_right_skew",
        "min >= 0 AND max <= 100 AND whole_count / row_count >= 0.95 AND skewness >= 1",
        ("Square root", "Log1p", "Yeo-Johnson"),
    ),
    (
        "skewed_with_negative_values",
        "min < 0 AND abs(skewness) >= 1",
        ("Yeo-Johnson", "Cube root"),
    ),
    (
        "right_skewed_with_zero_values",
        "zero_count > 0 AND skewness >= 1",
        ("Log1p", "Square root", "Yeo-Johnson"),
    ),
    (
        "positive_high_skew",
        "min > 0 AND abs(skewness) >= 1",
        ("Log", "Square root", "Box-Cox", "Yeo-Johnson"),
    ),
    ("many_iqr_outliers", "outlier_count / row_count >= 0.05", ()),
    ("roughly_symmetric", "abs(skewness) <= 0.5", ()),
    ("mild_skew", "true", ("Yeo-Johnson",)),
)


def compute_histogram(
    df: DataFrame, col_names: Sequence[str], bins: int = 20, flag: str | None = None
) -> DataFrame:
    """Count rows in equal-width bins spanning each column's range, including empty bins.

    If ``flag`` names a boolean column, its false and true rows are counted separately in each bin.
    """
    require_numeric(df, col_names)
    require(bins >= 1, "A histogram needs at least one bin.")
    bounds = df.selectExpr(
        *(f"array(min({number(name)}), max({number(name)}))" for name in col_names)
    ).first()
    ranges = {
        name: (low, high - low)
        for name, (low, high) in zip(col_names, bounds, strict=True)
        if low is not None
    }
    flag_values = (False, True) if flag else (False,)
    bins_df = create_small_df(
        df.sparkSession,
        [
            (name, flag_value, i, low + i * width / bins, low + (i + 1) * width / bins)
            for name, (low, width) in ranges.items()
            for flag_value in flag_values
            for i in range(bins)
        ],
        "variable string, state boolean, bin int, lower double, upper double",
    )

    def build_bin_exprs(name: str) -> dict[str, str]:
        low, width = ranges.get(name, (0.0, 0.0))
        bin_index_sql = f"floor({bins} * ({number(name)} - {literal(low)}) / {literal(width or 1.0)})"
        return {"variable": literal(name), "position": bin_index_sql}

    counts_df = (
        df.selectExpr(
            f"{quoted(flag) if flag else 'false'} AS state",
            explode_records(map(build_bin_exprs, col_names)),
        )
        .where("position IS NOT NULL")
        .groupBy(
            "variable", "state", *columns(f"INT(least(position, {bins - 1})) AS bin")
        )
        .count()
    )
    group_exprs = ["variable", f"state AS {quoted(flag)}"] if flag else ["variable"]
    return bins_df.join(
        F.broadcast(counts_df), ["variable", "state", "bin"], "left"
    ).selectExpr(
        *group_exprs, "bin", "lower", "upper", "coalesce(count, 0) AS row_count"
    )


def compute_box_plot(df: DataFrame, col_name: str, by: str | None = None) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts overall (scope ``all``) and per level of ``by``."""
    require_numeric(df, [col_name])
    group_cols = ["scope", "category"]
    scopes = [{"scope": "'all'", "category": "''"}]
    if by:
        scopes.append({"scope": literal(by), "category": text(df, by)})
    counts_df = checkpoint(
        count_values(
            df.selectExpr(f"{number(col_name)} AS value", explode_records(scopes)),
            group_cols,
            "value",
        )
    )
    quartiles_df = describe_counts(counts_df, group_cols).select(
        *group_cols, "row_count", "q1", "median", "q3"
    )
    is_outlier = _outside_whiskers_sql("value", "q1", "q3")
    return (
        lookup_join(counts_df, quartiles_df, group_cols)
        .groupBy(*quartiles_df.columns)
        .agg(
            *columns(
                f"min(IF({is_outlier}, NULL, value)) AS whisker_low",
                f"max(IF({is_outlier}, NULL, value)) AS whisker_high",
                f"sum(IF({is_outlier}, copies, 0)) AS outlier_count",
            )
        )
    )


def get_box_plot_outliers(
    df: DataFrame, col_name: str, by: str, key: str = ROW_ID
) -> DataFrame:
    """Return the rows outside the box plot whiskers for their level of ``by``."""
    require_numeric(df, [col_name])
    quartiles_df = describe_groups(df, [by], number(col_name)).selectExpr(
        quoted(by), "q1 AS _q1", "q3 AS _q3"
    )
    joined_df = lookup_join(
        filter_complete_cases(df, [by, col_name]), quartiles_df, [by], how="inner"
    )
    return joined_df.where(
        _outside_whiskers_sql(number(col_name), "_q1", "_q3")
    ).select(*map(quoted, df.columns))


def suggest_transformations(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Classify each numeric column's distribution and suggest suitable transformations."""
    require_numeric(df, col_names)
    value_exprs = [number(name) for name in col_names]
    low_cardinality_candidates, summaries = run_concurrently(
        partial(may_have_few_values, df, col_names, LOW_CARDINALITY_THRESHOLD),
        partial(summarize, df, value_exprs, (0.25, 0.75)),
    )
    q1, q3 = (
        f"{constant(quartiles)}[item]"
        for quartiles in zip(*(s.quantiles for s in summaries), strict=True)
    )
    is_candidate = is_in("item", map(list(col_names).index, low_cardinality_candidates))
    stats_df = (
        df.selectExpr(f"posexplode({array(value_exprs)}) AS (item, value)")
        .where("value IS NOT NULL")
        .groupBy("item")
        .agg(
            *columns(
                "count(*) AS row_count",
                "min(value) AS min",
                "max(value) AS max",
                f"coalesce({sample_skewness('value')}, 0) AS skewness",
                f"count(DISTINCT IF({is_candidate}, value, NULL)) BETWEEN 1 AND {LOW_CARDINALITY_THRESHOLD} AS has_few_values",
                f"count_if({q3} > {q1} AND {_outside_whiskers_sql('value', q1, q3)}) AS outlier_count",
                "count_if(value = 0) AS zero_count",
                "count_if(value < 0) AS negative_count",
                "count_if(value = rint(value)) AS whole_count",
            )
        )
    )

    variables_df = create_small_df(
        df.sparkSession, enumerate(col_names), "item int, variable string"
    )
    issue_sql = case_when(
        (condition, literal(name)) for name, condition, _ in SHAPE_ISSUES
    )
    methods_sql = case_when(
        (condition, array(map(literal, methods)))
        for _, condition, methods in SHAPE_ISSUES
    )
    return variables_df.join(F.broadcast(stats_df), "item", "left").selectExpr(
        "variable",
        "skewness",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("zero_count", "negative_count", "outlier_count")
        ),
        f"{issue_sql} AS detected_issue",
        f"{methods_sql} AS suggested_methods",
    )


def _outside_whiskers_sql(value: str, q1: str, q3: str) -> str:
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * ({q3} - {q1})"
    return f"greatest({q1} - {fence_offset} - {value}, {value} - ({q3} + {fence_offset})) > {literal(FENCE_TOLERANCE)}"
