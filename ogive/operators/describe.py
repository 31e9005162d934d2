"""Per-group count, mean, sample standard deviation, min, max and exact quartiles of numeric columns.

With few groups, quartiles are found by histogram refinement, which needs almost no shuffle. With many groups, those
that fit in one task use a single aggregation; larger ones use running totals over value counts, split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    array,
    columns,
    constant,
    literal,
    number,
    is_in,
    quoted,
    explode_records,
    text,
)
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.ordering import range_index_sql, add_running_totals
from ogive.operators.quantiles import QUARTILES, summarize_samples
from ogive.operators.sampling import ALL_ROWS, DisjointSamples
from ogive.session import get_max_task_rows
from ogive.tables import create_small_df
from ogive.validation import require_numeric

STATISTICS = ("mean", "std", "min", "q1", "median", "q3", "max")
# Maximum number of (group, column) combinations for which histogram refinement is used.
MAX_NARROWED_SERIES = 256
# If more than this many groups are too large for one task, all groups are treated as large.
MAX_LISTED_GROUPS = 4096


def unpivot_numeric_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``variable`` and ``value``, retaining the ``keep`` columns."""
    require_numeric(df, names)
    return df.selectExpr(
        *map(quoted, keep),
        explode_records({"variable": literal(n), "value": number(n)} for n in names),
    )


def describe_columns(
    df: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and :data:`STATISTICS` per group and ``variable``, omitting combinations with no values."""
    require_numeric(df, names)
    samples, group_keys = ALL_ROWS, [[]]
    if group_cols:
        df = filter_complete_cases(df, group_cols)
        key_sql = array(text(df, name) for name in group_cols)
        max_groups = MAX_NARROWED_SERIES // len(names)
        group_keys = [
            group_key
            for (group_key,) in df.select(*map(quoted, group_cols))
            .distinct()
            .selectExpr(key_sql)
            .take(max_groups + 1)
        ]
        if len(group_keys) > max_groups:
            return describe_groups(
                unpivot_numeric_columns(df, names, group_cols),
                [*group_cols, "variable"],
                "value",
            )
        samples = DisjointSamples(
            len(group_keys),
            f"INT(array_position({constant(group_keys, 'array<array<string>>')}, {key_sql})) - 1",
        )

    summaries = summarize_samples(
        df, [number(name) for name in names], samples, QUARTILES
    )
    rows = [
        (
            group_key,
            name,
            stats.count,
            stats.mean,
            stats.sample_deviation,
            stats.minimum,
            *stats.quantiles,
            stats.maximum,
        )
        for group_key, group_summaries in zip(group_keys, summaries, strict=True)
        for name, stats in zip(names, group_summaries, strict=True)
        if stats.count
    ]
    schema = "texts array<string>, variable string, row_count bigint, " + ", ".join(
        f"{s} double" for s in STATISTICS
    )
    key_casts = (
        f"CAST(texts[{i}] AS {dict(df.dtypes)[name]}) AS {quoted(name)}"
        for i, name in enumerate(group_cols)
    )
    return create_small_df(df.sparkSession, rows, schema).selectExpr(
        *key_casts, "* EXCEPT (texts)"
    )


def describe_groups(
    df: DataFrame, group_cols: Sequence[str], value_sql: str
) -> DataFrame:
    """Return ``row_count`` and :data:`STATISTICS` of a double expression, for any number of groups of any size."""
    keys = list(map(quoted, group_cols))
    values_df = df.selectExpr(*keys, f"{value_sql} AS value")
    values_df = filter_complete_cases(values_df, values_df.columns)
    key_hash = f"xxhash64({', '.join(keys)})"
    sizes_df = values_df.groupBy(*columns(key_hash)).count()
    large_hashes = [
        row[0]
        for row in sizes_df.where(f"count > {get_max_task_rows(df.sparkSession)}").take(
            MAX_LISTED_GROUPS + 1
        )
    ]
    is_large = (
        is_in(key_hash, large_hashes)
        if len(large_hashes) <= MAX_LISTED_GROUPS
        else "true"
    )

    agg_exprs = (
        "count(*) AS row_count",
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
        "min(value) AS min",
    )
    quartiles_sql = f"percentile(value, {array(map(literal, QUARTILES))}) AS _quartiles"
    small_agg_df = (
        values_df.where(f"NOT {is_large}")
        .groupBy(*keys)
        .agg(*columns(*agg_exprs, quartiles_sql, "max(value) AS _max"))
    )
    quartile_exprs = (
        f"_quartiles[{i}] AS {name}" for i, name in enumerate(("q1", "median", "q3"))
    )
    small_stats_df = small_agg_df.selectExpr(
        "* EXCEPT (_quartiles, _max)", *quartile_exprs, "_max AS max"
    )
    if not large_hashes:
        return small_stats_df
    large_df = values_df.where(is_large)
    return small_stats_df.union(
        describe_counts(
            count_values(large_df, group_cols, "value"),
            group_cols,
            range_index_sql(large_df, ["value"]),
        )
    )


def count_values(df: DataFrame, group_cols: Sequence[str], value_sql: str) -> DataFrame:
    """Count the occurrences (``copies``) of each non-null ``value`` of a double expression per non-null group."""
    values_df = df.selectExpr(*map(quoted, group_cols), f"{value_sql} AS value")
    by_value = filter_complete_cases(values_df, values_df.columns).groupBy(
        *map(quoted, group_cols), "value"
    )
    return by_value.agg(*columns("count(*) AS copies"))


def describe_counts(
    counts_df: DataFrame, group_cols: Sequence[str], range_sql: str | None = None
) -> DataFrame:
    """Return ``row_count`` and :data:`STATISTICS` per group from the output of :func:`count_values`."""
    totals_df = add_running_totals(
        counts_df,
        ["value"],
        {"_rows": "copies", "_mass": "copies * value"},
        group_cols,
        range_sql,
    )
    bound_exprs, quartile_exprs = [], []
    for name, p in zip(("q1", "median", "q3"), map(literal, QUARTILES), strict=True):
        for rounding in ("floor", "ceil"):
            bound_exprs.append(
                f"min(IF(_rows > {rounding}({p} * (_rows_total - 1)), value, NULL)) AS _{rounding}_{name}"
            )
        interpolated_sql = (
            f"_floor_{name} + (_ceil_{name} - _floor_{name}) * mod({p} * (_n - 1), 1)"
        )
        quartile_exprs.append(
            f"IF(_floor_{name} = _ceil_{name}, _floor_{name}, {interpolated_sql}) AS {name}"
        )

    return (
        totals_df.groupBy(*map(quoted, group_cols))
        .agg(
            *columns(
                "sum(copies) AS _n",
                "max(_mass_total) AS _sum",
                "min(value) AS _min",
                "max(value) AS _max",
            ),
            *columns(
                "sum(copies * pow(value - _mass_total / _rows_total, 2)) AS _squares",
                *bound_exprs,
            ),
        )
        .selectExpr(
            *map(quoted, group_cols),
            "_n AS row_count",
            "_sum / _n AS mean",
            "sqrt(try_divide(IF(_min = _max, 0, _squares), _n - 1)) AS std",
            "_min AS min",
            *quartile_exprs,
            "_max AS max",
        )
    )
