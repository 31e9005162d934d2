"""Encode raw features as model terms, with imputation, scaling and one-hot encoding fitted on selected rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from ogive.functions.sql import (
    MAX_INLINE_TERMS,
    array,
    columns,
    constant,
    count_elements_below,
    case_when,
    literal,
    number,
    quoted,
)
from ogive.operators.batches import as_numbers
from ogive.operators.profiling import MODE_SQL, value_counts
from ogive.operators.quantiles import (
    SeriesSummary,
    summarize_columns,
    summarize_samples,
)
from ogive.operators.sampling import ALL_ROWS, Samples
from ogive.session import checkpoint, run_concurrently
from ogive.tables import create_small_df
from ogive.validation import is_numeric, require, require_columns

MAX_LEVELS = 100_000
MAX_OPTIONS = 50


@dataclass(frozen=True)
class Preprocessing:
    """Encoder options. Statistical models need ``drop_first`` for their coefficients to be identifiable."""

    fill: bool = True
    scale: bool = True
    drop_first: bool = False


STANDARDIZED_PREPROCESSING = Preprocessing()
UNSCALED_PREPROCESSING = Preprocessing(scale=False)
TREATMENT_CODED_PREPROCESSING = Preprocessing(fill=False, scale=False, drop_first=True)


@dataclass(frozen=True)
class NumberInput:
    """A numeric feature, encoded as one term. If ``fill`` is not set, missing values encode as null."""

    name: str
    fill: float | None = None
    centre: float = 0.0
    scale: float = 1.0

    @classmethod
    def learned(cls, name: str, summary: SeriesSummary, scale: bool) -> "NumberInput":
        """Create an input that imputes the median, then optionally standardizes the imputed column."""
        fill = summary.quantiles[0] if summary.count else 0.0
        return cls(name, fill, *summary.filled(fill)) if scale else cls(name, fill)

    @property
    def value(self) -> str:
        """SQL for the encoded value."""
        imputed_sql = (
            number(self.name)
            if self.fill is None
            else f"coalesce({number(self.name)}, {literal(self.fill)})"
        )
        if (self.centre, self.scale) == (0, 1):
            return imputed_sql
        return f"(({imputed_sql} - {literal(self.centre)}) / {literal(self.scale)})"


@dataclass(frozen=True)
class CategoryInput:
    """A categorical feature, one-hot encoded over its sorted ``levels``. Any other level encodes as all zeros."""

    name: str
    levels: Sequence[str]
    fill: str | None = None

    @property
    def index(self) -> str:
        """SQL for the index of the row's level, or null if it is not in ``levels``."""
        level_sql = (
            f"coalesce(CAST({quoted(self.name)} AS STRING), {literal(self.fill)})"
        )
        if len(self.levels) <= MAX_INLINE_TERMS:
            cases = (
                (f"{level_sql} = {literal(level)}", str(i))
                for i, level in enumerate(self.levels)
            )
            return case_when(cases, "CAST(NULL AS INT)")
        levels_sql = constant(self.levels, "array<string>")
        position_sql = count_elements_below(levels_sql, len(self.levels), level_sql)
        return f"transform(array({position_sql}), _at -> IF(get({levels_sql}, _at) = {level_sql}, _at, NULL))[0]"

    def weight(self, weights: np.ndarray) -> str:
        """Return SQL for the weight of the row's level, or 0 if it is not in ``levels``."""
        return f"coalesce(get({constant(weights)}, {self.index}), 0D)"


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder. Numeric terms come first, followed by the indicators of each categorical feature."""

    numbers: Sequence[NumberInput]
    categories: Sequence[CategoryInput] = ()

    @classmethod
    def from_dict(cls, data: dict) -> "Encoder":
        """Deserialize an encoder from the output of ``dataclasses.asdict``."""
        return cls(
            [NumberInput(**n) for n in data["numbers"]],
            [CategoryInput(**c) for c in data["categories"]],
        )

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [feature.name for feature in (*self.numbers, *self.categories)]

    @property
    def terms(self) -> list[str]:
        """The term names. Indicators are named ``<feature>_<level>``, e.g. ``plan_plus``."""
        indicators = (
            f"{category.name}_{level}"
            for category in self.categories
            for level in category.levels
        )
        return [*(feature.name for feature in self.numbers), *indicators]

    @property
    def level_counts(self) -> list[int]:
        """The number of indicators for each categorical feature."""
        return [len(category.levels) for category in self.categories]

    @property
    def point(self) -> str:
        """SQL for the array of all terms."""
        return self.with_indicators(
            [feature.value for feature in self.numbers],
            [c.index for c in self.categories],
        )

    def unscaled(self) -> "Encoder":
        """Return an encoder with the same imputation and indicators but no centring or scaling."""
        return Encoder(
            [NumberInput(feature.name, feature.fill) for feature in self.numbers],
            self.categories,
        )

    def describe(self) -> dict[str, str]:
        """Return a human-readable description of each feature's preprocessing."""
        descriptions = {}
        for feature in self.numbers:
            steps = [
                "as given" if feature.fill is None else "median fill",
                "standardized" * (feature.scale != 1),
            ]
            descriptions[feature.name] = ", ".join(filter(None, steps))
        for category in self.categories:
            descriptions[category.name] = (
                "mode fill, " * (category.fill is not None)
                + f"{len(category.levels)} indicators"
            )
        return descriptions

    def with_indicators(
        self, value_exprs: Sequence[str], index_exprs: Sequence[str]
    ) -> str:
        """Return SQL for the array of all terms, given SQL for each numeric value and each category index."""
        parts = [f"CAST({array(value_exprs)} AS array<double>)"]
        for category, index in zip(self.categories, index_exprs, strict=True):
            positions = range(len(category.levels))
            if len(positions) > MAX_INLINE_TERMS:
                zeros = f"array_repeat(0D, {len(positions) - 1})"
                parts.append(
                    f"array_insert({zeros}, coalesce({index}, 0) + 1, DOUBLE({index} IS NOT NULL))"
                )
            elif positions:
                parts.append(array(f"DOUBLE({index} <=> {i})" for i in positions))
        return f"concat({', '.join(parts)})" if len(parts) > 1 else parts[0]

    def blocks(self) -> list[tuple[CategoryInput, slice]]:
        """Return each categorical feature with the slice of terms that holds its indicators."""
        blocks, start = [], len(self.numbers)
        for category in self.categories:
            blocks.append((category, slice(start, start + len(category.levels))))
            start += len(category.levels)
        return blocks

    def linear(self, coefficients: np.ndarray) -> str:
        """Return SQL for an intercept plus weighted terms. Expression size is independent of the number of levels."""
        intercept = coefficients[0]
        weights = np.asarray(coefficients[1:], dtype=float)
        numeric_terms = (
            f"{literal(weight)} * {feature.value}"
            for feature, weight in zip(self.numbers, weights)
        )
        category_terms = (
            category.weight(weights[block]) for category, block in self.blocks()
        )
        return (
            "("
            + " + ".join([literal(float(intercept)), *numeric_terms, *category_terms])
            + ")"
        )

    def quadratic(self, matrix: np.ndarray) -> str:
        """Return SQL for the quadratic form ``x' M x``, where ``x`` is 1 followed by the terms and ``M`` is symmetric."""
        num_dense = 1 + len(self.numbers)
        # Double the entries above the diagonal so that the lower triangle can be skipped.
        upper = np.triu(matrix) + np.triu(matrix, 1)
        factors = ["1D", *(feature.value for feature in self.numbers)]
        parts = [
            f"{factor} * {self.linear(row)}"
            for factor, row in zip(factors, upper[:num_dense], strict=True)
        ]
        blocks = self.blocks()
        upper = upper[1:, 1:]
        for i, (row_category, row_slice) in enumerate(blocks):
            parts.append(row_category.weight(np.diag(upper)[row_slice]))
            for col_category, col_slice in blocks[i + 1 :]:
                lookup_sql = constant(
                    upper[row_slice, col_slice], "array<array<double>>"
                )
                parts.append(
                    f"coalesce(get(get({lookup_sql}, {row_category.index}), {col_category.index}), 0D)"
                )
        return "(" + " + ".join(parts) + ")"

    def raw_inputs(self) -> list[str]:
        """Return SQL for the leading batch columns that :meth:`matrix` expects."""
        category_exprs = (
            f"CAST({quoted(category.name)} AS STRING)" for category in self.categories
        )
        inputs = [*(number(feature.name) for feature in self.numbers), *category_exprs]
        return [f"{sql} AS _input{i}" for i, sql in enumerate(inputs)]

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch of :meth:`raw_inputs` as a design matrix, so many encoders can share one Arrow transfer."""
        terms = np.zeros((batch.num_rows, len(self.terms)), order="F")
        for i, feature in enumerate(self.numbers):
            values = as_numbers(batch[i])
            imputed = (
                values
                if feature.fill is None
                else np.where(np.isnan(values), feature.fill, values)
            )
            terms[:, i] = (imputed - feature.centre) / feature.scale
        for i, (category, block) in enumerate(self.blocks(), len(self.numbers)):
            labels = (
                batch[i] if category.fill is None else batch[i].fill_null(category.fill)
            )
            level_indexes = (
                pc.index_in(labels, pa.array(category.levels, labels.type))
                .fill_null(-1)
                .to_numpy()
            )
            matched_rows = np.flatnonzero(level_indexes >= 0)
            terms[matched_rows, block.start + level_indexes[matched_rows]] = 1.0
        return terms

    def require_inputs(self, df: DataFrame) -> None:
        """Validate that ``df`` has every feature column and that the numeric features have numeric types."""
        missing = [name for name in self.features if name not in df.columns]
        require(
            not missing, f"The input lacks the feature columns: {', '.join(missing)}."
        )
        non_numeric = [
            feature.name for feature in self.numbers if not is_numeric(df, feature.name)
        ]
        require(not non_numeric, f"Columns are not numeric: {', '.join(non_numeric)}.")

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add each encoded numeric feature as ``<feature>_scaled``."""
        self.require_inputs(df)
        terms = (
            f"{feature.value} AS {quoted(feature.name + '_scaled')}"
            for feature in self.numbers
        )
        return df.selectExpr("*", *terms)


def learn_encoders(
    df: DataFrame,
    features: Sequence[str],
    preprocessing: Preprocessing = STANDARDIZED_PREPROCESSING,
    samples: Samples = ALL_ROWS,
) -> list[Encoder]:
    """Fit one encoder per sample on that sample's rows, sharing the same few passes across all samples.

    Numeric features are imputed with the exact median and categorical features with the mode, breaking
    ties by code point order. Numeric and boolean columns are treated as numeric; all others as categorical.
    """
    require_columns(df, features)
    numeric = [name for name in features if is_numeric(df, name)]
    categorical = [name for name in features if name not in numeric]
    exprs_to_impute = [number(name) for name in numeric if preprocessing.fill]
    summaries, counts = run_concurrently(
        partial(summarize_samples, df, exprs_to_impute, samples),
        partial(_count_levels, df, categorical, samples),
    )

    def build_number_input(sample: int, i: int, name: str) -> NumberInput:
        if not preprocessing.fill:
            return NumberInput(name)
        return NumberInput.learned(name, summaries[sample][i], preprocessing.scale)

    def build_category_input(sample: int, i: int, name: str) -> CategoryInput:
        frequencies = counts.get((sample, i), {})
        levels = sorted(frequencies)
        mode = (
            max(levels, key=frequencies.get, default=None)
            if preprocessing.fill
            else None
        )
        return CategoryInput(
            name, levels[1:] if preprocessing.drop_first else levels, mode
        )

    return [
        Encoder(
            [build_number_input(sample, i, name) for i, name in enumerate(numeric)],
            [
                build_category_input(sample, i, name)
                for i, name in enumerate(categorical)
            ],
        )
        for sample in range(samples.count)
    ]


def build_feature_array_sql(
    df: DataFrame, features: Sequence[str], scale: bool = True
) -> tuple[str, int]:
    """Return SQL for an array of the median-imputed numeric features, along with the row count."""
    summaries = summarize_columns(df, features)
    inputs = [
        NumberInput.learned(name, summary, scale)
        for name, summary in zip(features, summaries, strict=True)
    ]
    return Encoder(inputs).point, summaries[0].count + summaries[0].missing


def build_input_specs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a form field spec for each feature: its kind, its options (if low-cardinality) and a default value."""
    require_columns(df, features)
    numeric = [name for name in features if is_numeric(df, name)]
    categorical = [name for name in features if name not in numeric]
    (summaries,), category_options = run_concurrently(
        partial(summarize_samples, df, [number(name) for name in numeric], ALL_ROWS),
        partial(_collect_category_options, df, categorical),
    )
    medians = {
        name: summary.quantiles[0]
        for name, summary in zip(numeric, summaries, strict=True)
    }
    rows = []
    for name in features:
        kind = (
            "boolean"
            if isinstance(df.schema[name].dataType, BooleanType)
            else "numeric"
        )
        options, mode = category_options.get(name, ([], None))
        rows.append(
            (
                name,
                kind if name in numeric else "categorical",
                options,
                medians.get(name),
                mode,
            )
        )
    schema = "feature string, kind string, options array<string>, default_number double, default_text string"
    return create_small_df(df.sparkSession, rows, schema)


def _collect_category_options(
    df: DataFrame, names: Sequence[str]
) -> dict[str, tuple[list[str], str]]:
    if not names:
        return {}
    counts_df = checkpoint(value_counts(df, names))
    column_stats = (
        counts_df.groupBy("variable").agg(*columns("count(*)", MODE_SQL)).collect()
    )
    low_cardinality_cols = [
        name for name, cardinality, _ in column_stats if cardinality <= MAX_OPTIONS
    ]
    option_rows = counts_df.where(
        counts_df.variable.isin(low_cardinality_cols)
    ).collect()
    return {
        name: (sorted(row.value for row in option_rows if row.variable == name), mode)
        for name, _, mode in column_stats
    }


def _count_levels(
    df: DataFrame, names: Sequence[str], samples: Samples
) -> dict[tuple[int, int], dict[str, int]]:
    if not names:
        return {}
    levels_sql = array(f"CAST({quoted(name)} AS STRING)" for name in names)
    long_df = df.selectExpr(
        f"{samples.membership} AS membership",
        f"posexplode({levels_sql}) AS (item, level)",
    )
    sample_levels_df = long_df.selectExpr(
        "item", "level", samples.members("membership")
    )
    counts_df = (
        sample_levels_df.where("level IS NOT NULL AND weight > 0")
        .groupBy("sample", "item", "level")
        .sum("weight")
    )
    limit = MAX_LEVELS * samples.count
    rows = counts_df.take(limit + 1)
    require(
        len(rows) <= limit,
        f"{', '.join(names)} have over {MAX_LEVELS} levels, too many for indicators.",
    )
    counts = {}
    for sample, feature_index, level, row_count in rows:
        counts.setdefault((sample, feature_index), {})[level] = row_count
    return counts
