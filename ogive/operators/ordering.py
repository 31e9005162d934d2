"""Row numbers, running totals and rolling means without shuffling a whole group to one partition.

Rows are range-partitioned by sort key. A window runs within each range, and the totals of the preceding
ranges are added as offsets. A row's range is a pure function of the row, so task retries are deterministic.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from ogive.functions.sql import (
    MAX_INLINE_TERMS,
    count_bounds_below,
    columns,
    constant,
    count_elements_below,
    literal,
    number,
    quoted,
)
from ogive.operators.balance import sample_for_partitioning, choose_range_count
from ogive.validation import require

ROLLING_BLOCK_ROWS = 4096


def range_index_sql(df: DataFrame, order: Sequence[str]) -> str:
    """Return SQL for a range index that is non-decreasing in the non-null ``order`` expressions.

    The bounds come from a fixed-size sample of distinct values, so frequent values do not
    dominate it. They only affect load balancing, not the results.
    """
    sample = sorted(set(sample_for_partitioning(df, order, distinct=True)))
    bounds = sample[:: math.ceil(len(sample) / choose_range_count(df)) or 1]
    key_types = [data_type for _, data_type in df.selectExpr(*order).dtypes]

    def sort_key_sql(exprs: Iterable[str]) -> str:
        cast_exprs = [
            f"CAST({expr} AS {data_type})"
            for expr, data_type in zip(exprs, key_types, strict=True)
        ]
        fields = ", ".join(f"{expr} AS k{i}" for i, expr in enumerate(cast_exprs))
        return f"struct({fields})" if len(cast_exprs) > 1 else cast_exprs[0]

    if len(bounds) <= MAX_INLINE_TERMS:
        return count_bounds_below(
            [sort_key_sql(map(literal, bound)) for bound in bounds], sort_key_sql(order)
        )
    # There may be thousands of bounds, so serialize them into one string literal that Spark parses once.
    string_bounds = [
        {f"k{i}": str(value) for i, value in enumerate(bound)} for bound in bounds
    ]
    bounds_sql = f"CAST({constant(string_bounds, _struct_array_type(['string'] * len(key_types)))} AS {_struct_array_type(key_types)})"
    return count_elements_below(
        bounds_sql if len(key_types) > 1 else f"{bounds_sql}.k0",
        len(bounds),
        sort_key_sql(order),
    )


def add_running_totals(
    df: DataFrame,
    order: Sequence[str],
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str] = (),
    range_sql: str | None = None,
) -> DataFrame:
    """Add cumulative sums along the ascending ``order`` expressions, grouped by the non-null ``group_cols``.

    Each name in ``value_exprs`` becomes a running total that includes the current row, and ``<name>_total``
    holds the group total. Pass ``range_sql`` to override :func:`range_index_sql` when the distribution
    is known. ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    partition_keys = [*map(quoted, group_cols), "_range"]
    ranged_df = df.selectExpr(
        "*", f"{range_sql or range_index_sql(df, order)} AS _range"
    )
    range_totals_df = ranged_df.groupBy(*partition_keys).agg(
        *columns(*(f"sum({sql}) AS _in_{name}" for name, sql in value_exprs.items()))
    )

    range_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    partial_sums_df = ranged_df.selectExpr(
        "*",
        *(
            f"sum({sql}) OVER ({range_window}) AS _in_{name}"
            for name, sql in value_exprs.items()
        ),
    )
    if group_cols:
        with_offsets_df = _join_range_offsets(
            partial_sums_df, range_totals_df, group_cols, value_exprs
        )
    else:
        with_offsets_df = _add_range_offsets(
            partial_sums_df, range_totals_df, value_exprs
        )
    return with_offsets_df.selectExpr(
        *map(quoted, df.columns),
        *(f"_before_{name} + _in_{name} AS {name}" for name in value_exprs),
        *(f"{name}_total" for name in value_exprs),
    )


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    group_cols: Sequence[str] = (),
    range_sql: str | None = None,
) -> DataFrame:
    """Add one-based row numbers within each group. ``order`` must not have ties."""
    return add_running_totals(df, order, {name: "1"}, group_cols, range_sql).drop(
        f"{name}_total"
    )


def rolling_mean(
    df: DataFrame, column: str, order: Sequence[str], window: int
) -> DataFrame:
    """Add ``rolling_mean``: the mean of ``column`` over the current row and the ``window - 1`` preceding rows."""
    require(window >= 1, "The window must hold at least one row.")
    block_size = max(ROLLING_BLOCK_ROWS, 8 * window)
    block_window = f"PARTITION BY _block ORDER BY _position ROWS {window - 1} PRECEDING"
    # Replicate the last rows of each block into the next block, whose first windows need them.
    blocks_sql = f"explode(sequence(_position DIV {block_size}, (_position + {window - 1}) DIV {block_size})) AS _block"
    return (
        add_row_numbers(df, [quoted(name) for name in order], "_position")
        .selectExpr("*", blocks_sql)
        .selectExpr("*", f"avg({number(column)}) OVER ({block_window}) AS rolling_mean")
        .where(f"_block = _position DIV {block_size}")
        .drop("_position", "_block")
    )


def _struct_array_type(field_types: Sequence[str]) -> str:
    return (
        "array<struct<"
        + ", ".join(f"k{i}:{data_type}" for i, data_type in enumerate(field_types))
        + ">>"
    )


def _join_range_offsets(
    rows: DataFrame,
    range_totals_df: DataFrame,
    group_cols: Sequence[str],
    names: Iterable[str],
) -> DataFrame:
    """Join each row to its offsets (the sums of its group's preceding ranges) and its group totals."""
    group_window = f"PARTITION BY {', '.join(map(quoted, group_cols))}"
    preceding_window = f"{group_window} ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = range_totals_df.selectExpr(
        *map(quoted, group_cols),
        "_range",
        *(
            f"coalesce(sum(_in_{name}) OVER ({preceding_window}), 0) AS _before_{name}"
            for name in names
        ),
        *(f"sum(_in_{name}) OVER ({group_window}) AS {name}_total" for name in names),
    )
    return rows.join(offsets_df, [*group_cols, "_range"])


def _add_range_offsets(
    rows: DataFrame, range_totals_df: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Like :func:`_join_range_offsets` for a single group, but collect and inline the range totals to avoid a join."""
    totals_by_range = {row["_range"]: row for row in range_totals_df.collect()}
    offset_exprs = []
    for name in names:
        column = f"_in_{name}"
        range_totals = (
            totals_by_range[i][column] or 0 if i in totals_by_range else 0
            for i in range(max(totals_by_range, default=0) + 1)
        )
        offsets_sql = constant(
            [0, *accumulate(range_totals)],
            f"array<{dict(range_totals_df.dtypes)[column]}>",
        )
        offset_exprs += [
            f"{offsets_sql}[_range] AS _before_{name}",
            f"element_at({offsets_sql}, -1) AS {name}_total",
        ]
    return rows.selectExpr("*", *offset_exprs)
