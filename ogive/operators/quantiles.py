"""Exact, linearly interpolated quantiles of a few series, in bounded memory and without sorting.

Spark's ``percentile`` collects all distinct values of a series in one task. Instead, each pass here
builds a histogram, and the next refines only the bins that contain a target rank, until each such bin
holds a single distinct value. This takes two passes for millions of rows and three or four for trillions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ogive.functions.sql import array, columns, constant, literal, number
from ogive.operators.sampling import ALL_ROWS, Samples
from ogive.validation import require, require_numeric

QUARTILES = (0.25, 0.5, 0.75)
# A value must lie this far beyond a fence to count as an outlier; smaller differences are rounding error.
FENCE_TOLERANCE = 1e-9

# Budget for the histogram bins collected to the driver in one refinement pass, across all series.
HISTOGRAM_BINS = 1 << 18
MIN_BINS_PER_SPAN = 64
# A variance below this fraction of the squared mean has lost precision and is recomputed from centred values.
MIN_STABLE_VARIANCE_RATIO = 1e-9

# The initial histogram needs no prior scan: each value is binned by rounding it to six significant
# bits (Veltkamp splitting), which gives 32 bins per power of two.
_SCALED_VALUE_SQL = f"value * {literal(2.0**47 + 1)}"
_COARSE_BIN_SQL = (
    f"nanvl({_SCALED_VALUE_SQL} - ({_SCALED_VALUE_SQL} - value), {_SCALED_VALUE_SQL})"
)
_SPANS_TYPE = "array<array<struct<span:int, low:double, high:double, listed:boolean>>>"


@dataclass(frozen=True)
class SeriesSummary:
    """Summary statistics for one series. All except the counts are None if it has no non-missing values."""

    count: int
    missing: int
    quantiles: tuple[float | None, ...]
    mean: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation, with divisor ``count - 1``."""
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.count > 1
            else None
        )

    def filled(self, fill: float) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputing missing values with ``fill``.

        A standard deviation of zero is replaced with 1.
        """
        if not self.count:
            return fill, 1.0
        missing_ratio = self.missing / (self.count + self.missing)
        delta = fill - self.mean
        return (
            self.mean + missing_ratio * delta,
            math.sqrt(
                (1 - missing_ratio) * (self.variance + missing_ratio * delta * delta)
            )
            or 1.0,
        )


class _Span(NamedTuple):
    """The range ``[low, high]`` of a series, containing ``rows`` values with ``before`` values below it."""

    series: int
    low: float
    high: float
    before: int
    rows: int


# Maps each target (series, rank) to the span that contains it.
_Spans = dict[tuple[int, int], _Span]


def summarize(
    df: DataFrame, expressions: Sequence[str], probabilities: Sequence[float] = (0.5,)
) -> list[SeriesSummary]:
    """Compute the counts, mean, population variance, range and exact quantiles of each double expression."""
    return summarize_samples(df, expressions, ALL_ROWS, probabilities)[0]


def summarize_columns(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float] = (0.5,)
) -> list[SeriesSummary]:
    """Run :func:`summarize` on columns, requiring each to be numeric and have a non-missing value."""
    require_numeric(df, names)
    summaries = summarize(df, [number(name) for name in names], probabilities)
    empty_columns = [
        name
        for name, summary in zip(names, summaries, strict=True)
        if not summary.count
    ]
    require(
        not empty_columns,
        f"Columns have only missing values: {', '.join(empty_columns)}.",
    )
    return summaries


def summarize_samples(
    df: DataFrame,
    expressions: Sequence[str],
    samples: Samples,
    probabilities: Sequence[float] = (0.5,),
) -> list[list[SeriesSummary]]:
    """Compute the :func:`summarize` statistics for each sample, sharing scans across samples."""
    num_exprs = len(expressions)
    if not (num_exprs and samples.count):
        return [[] for _ in range(samples.count)]
    summaries = _SeriesSet(df, expressions, samples).summaries(
        [Fraction(p).limit_denominator() for p in probabilities]
    )
    return [
        summaries[start : start + num_exprs]
        for start in range(0, len(summaries), num_exprs)
    ]


class _SeriesSet:
    """One series per (sample, expression) pair, indexed by sample and then by expression."""

    def __init__(self, df: DataFrame, expressions: Sequence[str], samples: Samples):
        self.width = len(expressions)
        self.count = len(expressions) * samples.count
        self.samples = samples
        arrays_df = df.selectExpr(
            f"{array(expressions)} AS row", f"{samples.membership} AS membership"
        )
        self.cells = arrays_df.selectExpr(
            "membership", "posexplode_outer(row) AS (item, value)"
        )

    def summaries(self, probabilities: Sequence[Fraction]) -> list[SeriesSummary]:
        histogram = self._coarse_histogram()
        missing_counts = (
            histogram[histogram["low"].isna()].set_index("series")["rows"].to_dict()
        )
        bins_by_series = dict(list(histogram.dropna(subset="low").groupby("series")))

        spans: _Spans = {}
        for series, series_bins in bins_by_series.items():
            max_rank = int(series_bins["rows"].sum()) - 1
            ranks = sorted(
                {
                    round_fn(p * max_rank)
                    for p in probabilities
                    for round_fn in (math.floor, math.ceil)
                }
            )
            spans |= _find_spans_for_ranks(series, ranks, series_bins, 0)
        while unresolved_spans := {
            key: span for key, span in spans.items() if span.low < span.high
        }:
            spans |= self._narrow(unresolved_spans)

        summaries = (
            _build_summary(
                i,
                bins_by_series.get(i),
                int(missing_counts.get(i, 0)),
                probabilities,
                spans,
            )
            for i in range(self.count)
        )
        return self._with_precise_variances(list(summaries))

    def _values(self, cells: DataFrame) -> DataFrame:
        sampled_df = cells.selectExpr(
            "* EXCEPT (membership)", self.samples.members("membership")
        ).where("weight > 0")
        return sampled_df.selectExpr("*", f"sample * {self.width} + item AS series")

    def _coarse_histogram(self) -> pd.DataFrame:
        bins_df = (
            self._values(self.cells.selectExpr("*", f"{_COARSE_BIN_SQL} AS centre"))
            .selectExpr("*", "value - centre AS gap")
            .groupBy("series", "centre")
            .agg(
                *columns(
                    "sum(weight) AS rows", "min(value) AS low", "max(value) AS high"
                ),
                *columns(
                    "sum(weight * gap) AS first", "sum(weight * gap * gap) AS second"
                ),
            )
        )
        return bins_df.toArrow().to_pandas().sort_values(["series", "low"])

    def _narrow(self, unresolved_spans: _Spans) -> _Spans:
        ranks_by_span: dict[_Span, list[int]] = {}
        for (_, rank), span in unresolved_spans.items():
            ranks_by_span.setdefault(span, []).append(rank)
        spans = list(ranks_by_span)
        bins_per_span = max(MIN_BINS_PER_SPAN, HISTOGRAM_BINS // len(spans))

        spans_by_series = [[] for _ in range(self.count)]
        lower_bounds = [math.inf] * self.width
        upper_bounds = [-math.inf] * self.width
        for i, (series, low, high, _, row_count) in enumerate(spans):
            spans_by_series[series].append(
                {
                    "span": i,
                    "low": low,
                    "high": high,
                    "listed": row_count <= bins_per_span,
                }
            )
            expr_index = series % self.width
            lower_bounds[expr_index] = min(lower_bounds[expr_index], low)
            upper_bounds[expr_index] = max(upper_bounds[expr_index], high)
        candidates_df = self.cells.where(
            f"value >= {constant(lower_bounds)}[item] AND value <= {constant(upper_bounds)}[item]"
        )
        bins_df = (
            self._values(candidates_df)
            .selectExpr(
                "value",
                "weight",
                f"inline({constant(spans_by_series, _SPANS_TYPE)}[series])",
            )
            .where("value >= low AND value <= high")
            .groupBy(
                "span",
                *columns(
                    f"IF(listed, value, rint((value - low) / (high - low) * {bins_per_span}))"
                ),
            )
            .agg(
                *columns(
                    "sum(weight) AS rows", "min(value) AS low", "max(value) AS high"
                )
            )
        )

        refined_spans: _Spans = {}
        for i, span_bins in (
            bins_df.toArrow().to_pandas().sort_values("low").groupby("span")
        ):
            if span_bins["rows"].sum() == spans[i].rows:
                refined_spans |= _find_spans_for_ranks(
                    spans[i].series, ranks_by_span[spans[i]], span_bins, spans[i].before
                )
        if len(refined_spans) < len(unresolved_spans):
            raise RuntimeError(
                "The table changed between two passes; checkpoint it first."
            )
        return refined_spans

    def _with_precise_variances(
        self, summaries: list[SeriesSummary]
    ) -> list[SeriesSummary]:
        non_constant = (
            summary for summary in summaries if summary.minimum != summary.maximum
        )
        if not any(
            summary.variance < MIN_STABLE_VARIANCE_RATIO * summary.mean * summary.mean
            for summary in non_constant
        ):
            return summaries
        deviation_sql = (
            f"value - {constant([summary.mean for summary in summaries])}[series]"
        )
        by_series = self._values(self.cells.where("value IS NOT NULL")).groupBy(
            "series"
        )
        variances = dict(
            by_series.agg(
                *columns(f"sum(weight * pow({deviation_sql}, 2)) / sum(weight)")
            ).collect()
        )
        return [
            replace(summary, variance=variances.get(i))
            for i, summary in enumerate(summaries)
        ]


def _find_spans_for_ranks(
    series: int, ranks: list[int], bins: pd.DataFrame, rank_offset: int
) -> _Spans:
    bin_counts, low, high = (bins[name].to_numpy() for name in ("rows", "low", "high"))
    cumulative_counts = rank_offset + bin_counts.cumsum()
    return {
        (series, rank): _Span(
            series,
            float(low[i]),
            float(high[i]),
            int(cumulative_counts[i] - bin_counts[i]),
            int(bin_counts[i]),
        )
        for rank, i in zip(
            ranks, np.searchsorted(cumulative_counts, ranks, side="right"), strict=True
        )
    }


def _build_summary(
    series: int,
    bins: pd.DataFrame | None,
    missing_count: int,
    probabilities: Sequence[Fraction],
    spans: Mapping,
) -> SeriesSummary:
    if bins is None:
        return SeriesSummary(0, missing_count, (None,) * len(probabilities))
    bin_counts, centres, deviation_sums, squared_deviation_sums = (
        bins[name].to_numpy() for name in ("rows", "centre", "first", "second")
    )
    count = int(bin_counts.sum())
    minimum = float(bins["low"].iloc[0])
    maximum = float(bins["high"].iloc[-1])

    quantiles = []
    for p in probabilities:
        position = p * (count - 1)
        lower = spans[series, math.floor(position)].low
        upper = spans[series, math.ceil(position)].low
        quantiles.append(
            lower if lower == upper else lower + (upper - lower) * (position % 1)
        )
    if minimum == maximum:
        return SeriesSummary(
            count, missing_count, tuple(quantiles), minimum, 0.0, minimum, maximum
        )

    with np.errstate(all="ignore"):
        mean = float((bin_counts * centres + deviation_sums).sum() / count)
        delta = centres - mean
        variance = float(
            (
                squared_deviation_sums
                + 2 * delta * deviation_sums
                + bin_counts * delta * delta
            ).sum()
            / count
        )
    return SeriesSummary(
        count,
        missing_count,
        tuple(quantiles),
        mean,
        max(variance, 0.0),
        minimum,
        maximum,
    )
