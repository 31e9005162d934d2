"""Data profiling: size, duplicates, missing values, frequencies and per-column summary statistics."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ogive.functions.moments import sample_kurtosis, sample_skewness
from ogive.functions.parsing import parse_date
from ogive.functions.sql import (
    NULL_STRING,
    columns,
    constant,
    case_when,
    literal,
    number,
    is_in,
    normalize_missing,
    quoted,
    explode_records,
    text,
)
from ogive.operators.describe import describe_columns, unpivot_numeric_columns
from ogive.operators.ordering import add_row_numbers
from ogive.operators.steps import missing_cells
from ogive.session import run_concurrently
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require_columns

PREVIEW_ROWS = 50
# Aggregates value counts into the mode. Ties are broken by code point order.
MODE_SQL = "min(struct(-row_count, value)).value"

_SUMMARY_SCHEMA = """
    variable string, missing_count bigint, missing_pct double, unique_count bigint,
    mean double, std double, min double, q1 double, median double, q3 double, max double,
    skewness double, kurtosis double, top_value string, top_count bigint, top_pct double
"""


def get_data_columns(df: DataFrame, key: str = ROW_ID) -> list[str]:
    """Return all column names except the row key."""
    return [name for name in df.columns if name != key]


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, key: str = ROW_ID
) -> DataFrame:
    """Return the first rows in key order, with missing values normalized to null."""
    head_df = df.orderBy(quoted(key)).limit(num_rows)
    return head_df.selectExpr(
        *(f"{normalize_missing(df, name)} AS {quoted(name)}" for name in df.columns)
    )


def overview(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows, columns, duplicate rows and missing values.

    The first occurrence of a row does not count as a duplicate. Only a 128-bit hash of each row is
    shuffled, regardless of table width. For a trillion distinct rows, the probability of any hash
    collision is about 1e-15.
    """
    require_columns(df, names)
    # xxhash64 skips nulls, including inside nested values, so encode their positions explicitly.
    nested_columns = [
        name
        for name in names
        if isinstance(df.schema[name].dataType, ArrayType | MapType | StructType)
    ]
    value_exprs = (
        (
            f"to_json({quoted(name)})"
            if name in nested_columns
            else normalize_missing(df, name)
        )
        for name in names
    )
    hash_args = ", ".join(f"{expr} IS NULL, {expr}" for expr in value_exprs)
    hashed_df = df.selectExpr(
        *(f"xxhash64({i}, {hash_args}) AS half{i}" for i in (0, 1)),
        f"{missing_cells(df, names)} AS gaps",
    )
    hash_counts_df = hashed_df.groupBy(*hashed_df.columns).agg(
        *columns("count(*) AS copies")
    )
    return hash_counts_df.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        f"{len(names)} AS column_count",
        "coalesce(sum(copies - 1), 0) AS duplicated_rows",
        "coalesce(sum(copies * gaps), 0) AS missing_values",
    )


def missing_by_column(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    require_columns(df, names)
    count_exprs = (
        f"count_if({normalize_missing(df, name)} IS NULL) AS m{i}"
        for i, name in enumerate(names)
    )
    unpivot_sql = explode_records(
        {"variable": literal(name), "missing_count": f"m{i}"}
        for i, name in enumerate(names)
    )
    return (
        df.selectExpr("count(*) AS rows", *count_exprs)
        .selectExpr("rows", unpivot_sql)
        .selectExpr(
            "variable",
            "missing_count",
            "try_divide(100D * missing_count, rows) AS missing_pct",
        )
    )


def missing_by_row(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Return the count and percentage of missing values in each row, with its row number in key order."""
    names = get_data_columns(df, key)
    counts_df = df.selectExpr(
        quoted(key), f"{missing_cells(df, names)} AS missing_count"
    )
    return add_row_numbers(counts_df, [quoted(key)], "row_number").selectExpr(
        quoted(key),
        "row_number",
        "missing_count",
        f"100D * missing_count / {len(names)} AS missing_pct",
    )


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-missing value, cast to string, in each column."""
    require_columns(df, names)
    unpivoted_df = df.selectExpr(
        explode_records(
            {"variable": literal(name), "value": text(df, name)} for name in names
        )
    )
    return (
        unpivoted_df.where("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(*columns("count(*) AS row_count"))
    )


def may_have_few_values(df: DataFrame, names: Sequence[str], few: int) -> list[str]:
    """Return the columns that may have at most ``few`` distinct values, based on approximate counts.

    Only these candidates need an exact distinct count, and their low cardinality keeps that shuffle small.
    """
    estimates = df.selectExpr(
        *(f"approx_count_distinct({normalize_missing(df, name)})" for name in names)
    ).first()
    return [
        name
        for name, estimate in zip(names, estimates or (), strict=True)
        if estimate <= 10 * few
    ]


def count_rows_by_day(df: DataFrame, name: str) -> DataFrame:
    """Count rows per calendar day of a date, timestamp or string column, skipping unparseable strings."""
    require_columns(df, [name])
    day_sql = (
        parse_date(quoted(name))
        if dict(df.dtypes)[name] == "string"
        else f"CAST({quoted(name)} AS DATE)"
    )
    daily_counts_df = df.groupBy(*columns(f"{day_sql} AS day")).agg(
        *columns("count(*) AS row_count")
    )
    return daily_counts_df.where("day IS NOT NULL")


def compute_frequencies(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` of each distinct value per column, reading and shuffling each column once.

    ``value`` holds numbers, and ``label`` holds the string form of anything a double cannot represent
    exactly. ``known`` is false for missing values. Each column also gets a zero-count placeholder row
    with ``known`` false, so that it appears even when the table is empty. Distinct counts, modes and
    types can all be derived from the result.
    """
    require_columns(df, names)
    lossless_columns = [
        name
        for name in names
        if isinstance(df.schema[name].dataType, DoubleType | IntegerType)
    ]
    variable_sql = f"{constant(list(names), 'array<string>')}[position] AS variable"

    def count_values(column_exprs: dict[str, str]) -> DataFrame:
        unpivot_sql = explode_records(
            {"position": str(list(names).index(name)), "cell": expr}
            for name, expr in column_exprs.items()
        )
        return (
            df.selectExpr(unpivot_sql)
            .groupBy("position", "cell")
            .count()
            .selectExpr(variable_sql, "cell", "count")
        )

    schema = "variable string, value double, label string, row_count bigint"
    frequency_dfs = [
        create_small_df(
            df.sparkSession, [(name, None, None, 0) for name in names], schema
        )
    ]
    if numeric_exprs := {name: number(name) for name in lossless_columns}:
        frequency_dfs.append(
            count_values(numeric_exprs).selectExpr(
                "variable", "cell", NULL_STRING, "count"
            )
        )
    if label_exprs := {
        name: text(df, name) for name in names if name not in lossless_columns
    }:
        value_sql = f"IF({has_type_sql(df, NumericType)}, DOUBLE(cell), NULL)"
        frequency_dfs.append(
            count_values(label_exprs).selectExpr("variable", value_sql, "cell", "count")
        )
    return reduce(DataFrame.union, frequency_dfs).selectExpr(
        "*", "value IS NOT NULL OR label IS NOT NULL AS known"
    )


def has_type_sql(df: DataFrame, *types: type) -> str:
    """Build a SQL predicate that checks whether the ``df`` column named by ``variable`` has one of ``types``."""
    return is_in(
        "variable",
        [field.name for field in df.schema if isinstance(field.dataType, types)],
    )


def column_summary(
    df: DataFrame, names: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Return one row per column with its missing count, distinct count and summary statistics.

    The ``numeric`` columns report moments and exact quartiles. Other columns report their mode, with
    ties resolved to the smallest value.
    """
    mode_sql = "min(struct(-row_count AS rarity, value, label))"
    mode_text_sql = case_when(
        [
            (has_type_sql(df, TimestampType, TimestampNTZType), "left(top.label, 19)"),
            (has_type_sql(df, IntegerType), "STRING(INT(top.value))"),
        ],
        "coalesce(top.label, STRING(top.value))",
    )
    counts_df = (
        compute_frequencies(df, names)
        .groupBy("variable")
        .agg(
            *columns(
                "sum(row_count) AS rows",
                "sum(IF(known, 0, row_count)) AS missing_count",
                "count_if(known) AS unique_count",
                f"{mode_sql} FILTER (WHERE known AND NOT {is_in('variable', numeric)}) AS top",
            )
        )
        .selectExpr(
            "* EXCEPT (rows, top)",
            "try_divide(100D * missing_count, rows) AS missing_pct",
            f"{mode_text_sql} AS top_value",
            "-top.rarity AS top_count",
            "try_divide(-100D * top.rarity, rows) AS top_pct",
        )
    )
    actions = [counts_df.collect]
    if numeric:
        moment_aggs = columns(
            f"{sample_skewness('value')} AS skewness",
            f"{sample_kurtosis('value')} AS kurtosis",
        )
        actions.append(
            unpivot_numeric_columns(df, numeric)
            .groupBy("variable")
            .agg(*moment_aggs)
            .collect
        )
        actions.append(lambda: describe_columns(df, numeric).collect())

    stats_by_column = {name: {} for name in names}
    for row in chain.from_iterable(run_concurrently(*actions)):
        stats_by_column[row.variable] |= row.asDict()
    return create_small_df(df.sparkSession, stats_by_column.values(), _SUMMARY_SCHEMA)


def sketch_summary(
    df: DataFrame, names: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute exact counts plus approximate distinct counts and quartiles in one scan, without shuffling values.

    Distinct counts have a standard error of 0.8% and are exact at low cardinality. Each quartile is an
    actual column value with a rank error of at most 0.02% of the row count.
    """
    require_columns(df, names)
    agg_exprs, column_records = [], []
    for i, name in enumerate(names):
        value_sql = normalize_missing(df, name)
        quartiles_sql = (
            f"approx_percentile({number(name)}, array(0.25, 0.5, 0.75), 5000)"
        )
        distinct_count_sql = f"hll_sketch_estimate(hll_sketch_agg(IF({value_sql} IS NULL, NULL, xxhash64({value_sql})), 14))"
        agg_exprs += [f"count({value_sql}) AS n{i}", f"{distinct_count_sql} AS d{i}"]
        agg_exprs.append(
            f"{quartiles_sql if name in numeric else 'CAST(NULL AS array<double>)'} AS q{i}"
        )
        column_records.append(
            {
                "variable": literal(name),
                "value_count": f"n{i}",
                "estimate": f"d{i}",
                "q": f"q{i}",
            }
        )
    return (
        df.selectExpr("count(*) AS rows", *agg_exprs)
        .selectExpr("rows", explode_records(column_records))
        .selectExpr(
            "variable",
            "value_count",
            "rows - value_count AS missing_count",
            "least(estimate, value_count) AS unique_count",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
        )
    )
