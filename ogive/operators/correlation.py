"""Exact Pearson, Spearman and Kendall correlations for all pairs of numeric columns.

Each pair uses the rows in which both values are present (pairwise deletion). Pairs with fewer than two
such rows or with a constant column have no defined correlation and are omitted.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ogive.functions.parsing import coerce_number
from ogive.functions.sql import array, columns, constant, literal, explode_records
from ogive.operators.batches import compute_pair_moments
from ogive.operators.joins import lookup_join_all
from ogive.operators.ordering import range_index_sql, add_running_totals
from ogive.session import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    get_max_task_rows,
)
from ogive.tables import create_small_df
from ogive.validation import require, require_columns

HIGH_CORRELATION_THRESHOLD = 0.8

_PAIR_SCHEMA = (
    "variable_1 string, variable_2 string, complete_rows bigint, correlation double"
)


def compute_pairwise_correlations(
    df: DataFrame, names: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Compute pairwise correlations using the given method."""
    methods = {"pearson": pearson, "spearman": spearman, "kendall": kendall}
    require(
        method in methods,
        f"Unknown correlation method {method}; choose from {', '.join(methods)}.",
    )
    return methods[method](df, names)


def add_correlation_strength(
    pairs_df: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Add each correlation's ``direction`` and an ``is_high`` flag for absolute values at or above the threshold."""
    return pairs_df.selectExpr(
        "*",
        "CASE WHEN correlation > 0 THEN 'positive' WHEN correlation < 0 THEN 'negative' ELSE 'none' END AS direction",
        f"abs(correlation) >= {literal(float(threshold))} AS is_high",
    )


def to_correlation_matrix(pairs_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the pairs into a correlation matrix, with one row per variable that has at least one correlation."""
    pair_cols = ("variable_1", "variable_2")
    cells_sql = explode_records(
        {"variable": a, "other": b, "r": "1D" if a == b else "correlation"}
        for a in pair_cols
        for b in pair_cols
    )
    return (
        pairs_df.selectExpr(cells_sql)
        .groupBy("variable")
        .pivot("other", list(names))
        .max("r")
    )


def pearson(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations and the least-squares fit of the second variable on the first.

    All pairs share one scan, with no per-pair explode and no shuffle. Infinite values are treated as missing.
    """
    values_df = df.selectExpr(
        *(f"{value} AS x{i}" for i, value in enumerate(_values(df, names)))
    )
    counts, means, sum_squares, cross_products = compute_pair_moments(values_df)
    rows = []
    for i, j in np.argwhere(np.triu((sum_squares > 0) & (sum_squares.T > 0), 1)):
        correlation = np.clip(
            cross_products[i, j]
            / math.sqrt(sum_squares[i, j])
            / math.sqrt(sum_squares[j, i]),
            -1,
            1,
        )
        slope = (
            cross_products[i, j] / sum_squares[i, j] if counts[i, j] >= 3 else math.nan
        )
        rows.append(
            (
                names[i],
                names[j],
                int(counts[i, j]),
                correlation,
                slope,
                means[j, i] - slope * means[i, j],
            )
        )
    return create_small_df(
        df.sparkSession, rows, f"{_PAIR_SCHEMA}, slope double, intercept double"
    )


def spearman(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Spearman correlations, using average ranks within each pair's complete rows.

    Each column is ranked once for all its pairs. For every distinct value, count the rows in which each
    other column is present; the running totals of those counts give the ranks.
    """
    indexes = range(len(names))
    values_df = df.selectExpr(
        *(f"{value} AS x{i}" for i, value in enumerate(_values(df, names)))
    )
    long_df = values_df.selectExpr(
        "*", f"posexplode({array(values_df.columns)}) AS (variable, value)"
    ).where("value IS NOT NULL")
    counts_df = long_df.groupBy("variable", "value").agg(
        *columns(*(f"count(x{j}) AS tied{j}" for j in indexes))
    )
    running_total_cols = {f"through{j}": f"tied{j}" for j in indexes}
    totals_df = add_running_totals(
        counts_df,
        ["value"],
        running_total_cols,
        ["variable"],
        range_index_sql(long_df, ["value"]),
    )
    centred_ranks_sql = array(
        f"through{j} - (tied{j} + through{j}_total) / 2" for j in indexes
    )
    ranks_df = checkpoint(
        totals_df.selectExpr("variable", "value", f"{centred_ranks_sql} AS ranks")
    )

    lookups = [
        (
            ranks_df.where(f"variable = {i}").drop("variable").toDF(f"x{i}", f"r{i}"),
            [f"x{i}"],
        )
        for i in indexes
    ]
    ranked_df = lookup_join_all(values_df, lookups).selectExpr(
        f"{array(f'r{i}' for i in indexes)} AS row"
    )
    return (
        _explode_column_pairs(
            ranked_df, len(names), "row[sides.i][sides.j]", "row[sides.j][sides.i]"
        )
        .groupBy("pair")
        .agg(
            *columns(
                "count(*) AS complete_rows",
                "try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y))) AS r",
            )
        )
        .where("r IS NOT NULL")
        .selectExpr(*_pair_names_sql(names), "complete_rows", "r AS correlation")
    )


def kendall(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute Kendall's tau-b from counts of tied and discordant pairs, without materializing row pairs."""
    points = (
        _explode_pair_values(df, names)
        .groupBy("pair", "x", "y")
        .agg(*columns("DOUBLE(count(*)) AS weight"))
    )
    points, size = checkpoint_with_metrics(points, "count(*)")
    ties = (
        points.groupingSets([["pair", "x"], ["pair", "y"], ["pair"]], "pair", "x", "y")
        .agg(
            *columns(
                "sum(weight) AS rows", "sum(weight * (weight - 1) / 2) AS tied_in_both"
            )
        )
        .selectExpr("*", "rows * (rows - 1) / 2 AS row_pairs")
        .groupBy("pair")
        .agg(
            *columns("max(rows)", "max(row_pairs)", "max(tied_in_both)"),
            *columns(*(f"sum(IF({axis} IS NOT NULL, row_pairs, 0))" for axis in "xy")),
        )
    )
    ties, discordant = run_concurrently(
        ties.collect, partial(_count_discordant_pairs, points, size)
    )
    column_pairs = list(combinations(names, 2))
    rows = []
    for pair, row_count, total_pairs, tied_in_both, tied_in_x, tied_in_y in ties:
        if total_pairs > max(tied_in_x, tied_in_y):
            net_concordant = (
                total_pairs
                - tied_in_x
                - tied_in_y
                + tied_in_both
                - 2 * discordant[pair]
            )
            rows.append(
                (
                    *column_pairs[pair],
                    int(row_count),
                    net_concordant
                    / math.sqrt((total_pairs - tied_in_x) * (total_pairs - tied_in_y)),
                )
            )
    return create_small_df(df.sparkSession, rows, _PAIR_SCHEMA)


def _count_discordant_pairs(points: DataFrame, size: int) -> Counter:
    """Return the weighted count of discordant point pairs (ordered oppositely by x and y) for each column pair.

    The points are range-partitioned by x and then by y. Any two points share an x partition, or else a
    y partition, or neither. The first two cases are counted within tasks. The third depends only on the
    partition IDs, so it reduces to the same problem on the much smaller grid of x and y partitions.
    """
    spark = points.sparkSession
    discordant = Counter()
    min_partitions = spark.sparkContext.defaultParallelism
    while size:
        rows_per_partition = max(get_max_task_rows(spark), 4 * math.isqrt(size))
        num_partitions = max(min_partitions, math.ceil(size / rows_per_partition))
        for _ in range(1 if num_partitions == 1 else 2):
            partitioned_df = points.repartitionByRange(num_partitions, "pair", "x", "y")
            counted_df = checkpoint(
                partitioned_df.mapInPandas(
                    _sweep_stripe,
                    "pair int, x double, y double, weight double, found double",
                )
            )
            discordant.update(dict(counted_df.groupBy("pair").sum("found").collect()))
            points = counted_df.drop("found")
        if num_partitions == 1:
            break
        min_partitions = 1
        remaining_pairs_df = points.groupBy("pair").count().where("count > 1")
        points, size = checkpoint_with_metrics(
            points.join(remaining_pairs_df, "pair", "left_semi"), "count(*)"
        )
    return discordant


def _sweep_stripe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count discordant pairs within one range partition, then replace x with the partition ID and swap the axes."""
    frames = list(frames)
    if not frames:
        return
    partition_id = float(TaskContext.get().partitionId())
    for pair, points in pd.concat(frames).sort_values(["x", "y"]).groupby("pair"):
        y_values, ranks = np.unique(points["y"].to_numpy(), return_inverse=True)
        weights = points["weight"].to_numpy()
        discordant_counts = np.zeros(len(y_values))
        discordant_counts[0] = _count_inversions(ranks, weights)
        merged_weights = np.bincount(ranks, weights)
        yield pd.DataFrame(
            {
                "pair": pair,
                "x": y_values,
                "y": partition_id,
                "weight": merged_weights,
                "found": discordant_counts,
            }
        )


def _count_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted count of positions i < j with ranks[i] > ranks[j], processing the ranks bit by bit."""
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = ((ranks >> bit) & 1).astype(bool)
        set_weight_before = np.cumsum(weights * is_set) - weights * is_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        set_weight_in_run = set_weight_before - np.maximum.accumulate(
            set_weight_before * is_run_start
        )
        total += float(np.sum(weights * set_weight_in_run * ~is_set))
        order = np.argsort(is_set, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total


def _values(df: DataFrame, names: Sequence[str]) -> list[str]:
    require_columns(df, names)
    require(len(names) >= 2, "Choose at least two columns.")
    return [coerce_number(df, name) for name in names]


def _explode_pair_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return _explode_column_pairs(
        df.selectExpr(f"{array(_values(df, names))} AS row"),
        len(names),
        "row[sides.i]",
        "row[sides.j]",
    )


def _explode_column_pairs(
    df: DataFrame, column_count: int, x_sql: str, y_sql: str
) -> DataFrame:
    """Explode each row into one row per column ``pair``, keeping those where both expressions are non-null.

    The expressions can refer to the pair's column indexes as ``sides.i`` and ``sides.j``.
    """
    index_pairs = [{"i": i, "j": j} for i, j in combinations(range(column_count), 2)]
    return (
        df.selectExpr(
            "*",
            f"posexplode({constant(index_pairs, 'array<struct<i:int, j:int>>')}) AS (pair, sides)",
        )
        .selectExpr("pair", f"{x_sql} AS x", f"{y_sql} AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
    )


def _pair_names_sql(names: Sequence[str]) -> list[str]:
    sides = zip(*combinations(names, 2), strict=True)
    return [
        f"{constant(side, 'array<string>')}[pair] AS variable_{i}"
        for i, side in enumerate(sides, 1)
    ]
