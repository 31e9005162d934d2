"""Deterministic train/test splits, folds and resamples.

Rows are pseudorandomly ordered by the MD5 of ``"<seed>:<key>"``. Unlike ``rand`` and ``randomSplit``, this
is independent of partitioning and retries, gives exact split sizes, and is reproducible in any tool.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import array, columns, case_when, literal, quoted
from ogive.operators.balance import choose_range_count
from ogive.operators.ordering import add_running_totals
from ogive.tables import ROW_ID
from ogive.validation import require, require_columns, require_new_columns

DEFAULT_SEED = 42
MINORITY_SHARE = 0.1

# Maximum number of times a row can be drawn per resample. The truncated tail probability is about 1e-14.
MAX_DRAWS = 15

# Number of hex digits added to the hash prefix in each pass of the split cutoff search.
PREFIX_DIGITS = 3
_HASH_DIGITS = 32


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split settings. ``rounding`` converts the fractional test size to a row count."""

    test_share: float = 0.2
    seed: int = DEFAULT_SEED
    stratified: bool = False
    rounding: Callable[[Fraction], int] = round
    key: str = ROW_ID

    def __post_init__(self):
        require(0 < self.test_share < 1, "The test share must lie between 0 and 1.")

    def test_rows(self, row_count: int) -> int:
        """Return the test set size for ``row_count`` input rows."""
        return self.rounding(row_count * Fraction(str(self.test_share)))


@dataclass(frozen=True)
class Samples:
    """Overlapping samples of a table that can all be processed in a single pass.

    ``membership`` is a SQL array expression giving the row's frequency in each sample.
    """

    count: int = 1
    membership: str = "array(1)"

    @classmethod
    def where(cls, conditions: Sequence[str]) -> "Samples":
        """Create one sample per filter condition."""
        return cls(
            len(conditions),
            array(f"TINYINT(({condition}) IS TRUE)" for condition in conditions),
        )

    def weight(self, sample_index: int) -> str:
        """Return SQL for the row's frequency in the given sample."""
        return f"INT({self.membership}[{sample_index}])"

    def members(self, membership_col: str) -> str:
        """Return SQL that explodes a membership column into ``sample`` and ``weight`` pairs."""
        return f"posexplode_outer({membership_col}) AS (sample, weight)"


class DisjointSamples(Samples):
    """Non-overlapping samples. ``membership`` is a SQL expression for the row's sample index."""

    def weight(self, sample_index: int) -> str:
        return f"INT({self.membership} = {sample_index})"

    def members(self, membership_col: str) -> str:
        return f"inline(array(struct({membership_col} AS sample, 1 AS weight)))"


ALL_ROWS = Samples()


def shuffle_key_sql(key: str = ROW_ID, seed: int = DEFAULT_SEED) -> str:
    """Return SQL for the seeded hash that defines the pseudorandom row order."""
    return f"md5(concat('{int(seed)}:', CAST({quoted(key)} AS STRING)))"


def uniform(*expressions: str) -> str:
    """Return SQL for a pseudorandom number in [0, 1) that depends only on the expressions."""
    return f"(shiftrightunsigned(xxhash64({', '.join(expressions)}), 11) / {literal(2.0**53)})"


def with_split(df: DataFrame, split: SplitConfig, stratum: str = "0") -> DataFrame:
    """Add a ``split`` column: test for the first rows of each stratum in hash order, otherwise train.

    Avoids shuffling or sorting the input rows by counting hash prefixes to find each stratum's cutoff,
    then comparing each row's hash to it. ``stratum`` is a low-cardinality SQL expression, such as a class index.
    """
    require_columns(df, [split.key])
    require_new_columns(df, ["split"])
    hash_sql = shuffle_key_sql(split.key, split.seed)
    cutoffs = _find_test_cutoff_hashes(
        df.selectExpr(f"{stratum} AS stratum", f"{hash_sql} AS draw"), split
    )
    cutoff_sql = case_when(
        (
            (f"{stratum} = {literal(value)}", f"'{cutoff}'")
            for value, cutoff in cutoffs.items()
        ),
        "''",
    )
    return df.selectExpr(
        "*", f"IF({hash_sql} <= {cutoff_sql}, 'test', 'train') AS split"
    )


def add_shuffled_position(
    df: DataFrame,
    name: str,
    strata: Sequence[str] = (),
    key: str = ROW_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's zero-based position in its stratum's hash order, and the stratum size as ``<name>_total``."""
    require_columns(df, [key])
    hashed_df = df.selectExpr("*", f"{shuffle_key_sql(key, seed)} AS _draw")
    range_id_sql = f"coalesce(BIGINT(conv(left(_draw, 8), 16, 10)) * {choose_range_count(df)} DIV {16**8}, 0)"
    ranked_df = add_running_totals(
        hashed_df, ["_draw"], {name: "1"}, strata, range_id_sql
    )
    return ranked_df.selectExpr(
        *map(quoted, df.columns), f"{name} - 1 AS {name}", f"{name}_total"
    )


def assign_splits(
    df: DataFrame, target: str, folds: int = 5, split: SplitConfig | None = None
) -> DataFrame:
    """Assign random and stratified splits and folds, all based on the same hash order."""
    split = split or SplitConfig()
    require(folds >= 2, "Cross-validation needs at least two folds.")
    test_share_sql = f"{split.test_share!r}BD"
    ranked_df = add_shuffled_position(df, "_overall", (), split.key, split.seed)
    return add_shuffled_position(
        ranked_df, "_in_class", [target], split.key, split.seed
    ).selectExpr(
        *map(quoted, df.columns),
        f"IF(_overall < ceil(_overall_total * {test_share_sql}), 'test', 'train') AS random_split",
        f"INT(_overall % {folds}) AS fold",
        f"IF(_in_class < bround(_in_class_total * {test_share_sql}), 'test', 'train') AS stratified_split",
        f"INT(_in_class % {folds}) AS stratified_fold",
    )


def sample_rows(
    df: DataFrame, size: int, key: str = ROW_ID, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first ``size`` rows in hash order as a deterministic sample."""
    return df.orderBy(*columns(shuffle_key_sql(key, seed))).limit(size)


def hashes_to_poisson(hashes: np.ndarray) -> np.ndarray:
    """Map each unsigned 64-bit hash to a Poisson(1) draw."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS)])
    uniforms = hashes * 2.0**-64
    draws = np.zeros(hashes.shape, np.int8)
    for threshold in cdf[cdf < uniforms.max(initial=0)]:
        draws += (uniforms > threshold).view(np.int8)
    return draws


def bootstrap_weights(
    resamples: int, key: str = ROW_ID, seed: int = DEFAULT_SEED
) -> Column:
    """Return an array column of Poisson(1) bootstrap weights, one per resample, determined by the key and seed."""

    @F.arrow_udf("array<tinyint>")
    def draw_weights(hashes: pa.Array) -> pa.Array:
        weights = hashes_to_poisson(
            pd.util.hash_array(
                np.add.outer(hashes.to_numpy(), np.arange(resamples)).ravel()
            )
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(weights) + 1, resamples, np.int32), weights
        )

    return draw_weights(F.xxhash64(quoted(key), F.lit(seed)))


def class_balance_warnings(
    df: DataFrame, label: str, split_column: str = "split"
) -> list[str]:
    """Return a warning for each split with a single class or a minority class below 10% of its rows."""
    class_counts_df = df.groupBy(split_column, *columns(label)).count()
    balance_df = class_counts_df.groupBy(split_column).agg(
        *columns("count(*)", "min(count) / sum(count)")
    )
    warnings = []
    for name, class_count, minority_share in sorted(balance_df.collect()):
        if class_count == 1:
            warnings.append(f"The {name} rows of {split_column} hold only one class.")
        elif minority_share < MINORITY_SHARE:
            warnings.append(
                f"The smallest class holds only {minority_share:.1%} of the {name} rows of {split_column}."
            )
    return warnings


def _find_test_cutoff_hashes(
    hashed_df: DataFrame, split: SplitConfig
) -> dict[object, str]:
    """Find the inclusive upper bound on test set hashes for each stratum.

    Hashes are uniform, so the cutoff is expected near the test share. Hashes closer to it use longer prefixes.
    """
    expected_cutoff = f"{int(split.test_share * 16**8):08x}"
    common_prefix_length = case_when(
        (
            (f"NOT startswith(draw, '{expected_cutoff[: i + 1]}')", str(i))
            for i in range(8)
        ),
        "8",
    )
    cutoffs = {}
    remaining_rows = {}
    search_filter = "true"
    prefix_length = f"{common_prefix_length} + {PREFIX_DIGITS}"
    while search_filter:
        counts_df = (
            hashed_df.where(search_filter)
            .groupBy("stratum", *columns(f"left(draw, {prefix_length}) AS prefix"))
            .count()
        )
        boundary_filters = []
        for stratum, prefix_counts in (
            counts_df.toArrow().to_pandas().sort_values("prefix").groupby("stratum")
        ):
            cumulative_counts = prefix_counts["count"].cumsum().to_numpy()
            if not remaining_rows.setdefault(
                stratum, split.test_rows(int(cumulative_counts[-1]))
            ):
                continue
            position = cumulative_counts.searchsorted(remaining_rows[stratum])
            prefix = prefix_counts["prefix"].iloc[position]
            row_count = prefix_counts["count"].iloc[position]
            if (
                cumulative_counts[position] == remaining_rows[stratum]
                or len(prefix) == _HASH_DIGITS
            ):
                cutoffs[stratum] = prefix.ljust(_HASH_DIGITS, "f")
            else:
                remaining_rows[stratum] -= cumulative_counts[position] - row_count
                boundary_filters.append(
                    f"(stratum = {literal(stratum)} AND startswith(draw, '{prefix}'))"
                )
        search_filter = " OR ".join(boundary_filters)
        prefix_length = f"{prefix_length} + {PREFIX_DIGITS}"
    return cutoffs
