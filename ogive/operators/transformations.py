"""Mathematical, interaction and ratio features, with domain validation over the entire source column."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ogive.functions import power
from ogive.functions.moments import sample_skewness
from ogive.functions.parsing import coerce_number
from ogive.functions.sql import NULL_DOUBLE, array, columns, is_not_missing, quoted
from ogive.operators.power_fit import fit_powers
from ogive.operators.steps import StepResult, LogEntry
from ogive.tables import create_small_df
from ogive.validation import require, require_columns, require_new_columns

POWER_METHODS = ("boxcox", "yeojohnson")
TARGET_METHODS = ("log", "log1p", "sqrt", *POWER_METHODS)


@dataclass(frozen=True)
class _TransformMethod:
    """Definition of a transformation method.

    ``formula`` takes one SQL expression per source column, then the power. ``domain`` constrains the last source.
    """

    column_name: str
    formula: Callable[..., str]
    domain: str | None = None
    inverse: Callable[[str, float], str] | None = None
    sources: int = 1


_METHODS = {
    "log": _TransformMethod(
        "{}_log", lambda x, _: f"ln({x})", "> 0", lambda y, _: f"exp({y})"
    ),
    "log1p": _TransformMethod(
        "{}_log1p", lambda x, _: f"log1p({x})", "> -1", lambda y, _: f"expm1({y})"
    ),
    "sqrt": _TransformMethod(
        "{}_sqrt", lambda x, _: f"sqrt({x})", ">= 0", lambda y, _: f"pow({y}, 2)"
    ),
    "cube_root": _TransformMethod(
        "{}_cuberoot", lambda x, _: f"cbrt({x})", None, lambda y, _: f"pow({y}, 3)"
    ),
    "reciprocal": _TransformMethod("{}_reciprocal", lambda x, _: f"1 / {x}", "!= 0"),
    "square": _TransformMethod("{}_squared", lambda x, _: f"pow({x}, 2)"),
    "polynomial": _TransformMethod(
        "{}_power_{power:g}", lambda x, exponent: f"pow({x}, {exponent})"
    ),
    "boxcox": _TransformMethod(
        "{}_boxcox", power.box_cox, "> 0", power.inverse_box_cox
    ),
    "yeojohnson": _TransformMethod(
        "{}_yeojohnson", power.yeo_johnson, None, power.inverse_yeo_johnson
    ),
    "interaction": _TransformMethod(
        "{}_x_{}_interaction", lambda a, b, _: f"{a} * {b}", sources=2
    ),
    "ratio": _TransformMethod(
        "{}_over_{}_ratio", lambda a, b, _: f"{a} / {b}", "!= 0", sources=2
    ),
}


@dataclass(frozen=True)
class Transformation:
    """Specification of a derived column.

    ``power`` is the polynomial exponent or the power transform's lambda. Lambda is fitted if omitted.
    """

    method: str
    sources: Sequence[str]
    power: float | None = None
    name: str | None = None

    def __post_init__(self):
        require(
            self.method in _METHODS,
            f"Unknown transformation {self.method}; choose from {', '.join(_METHODS)}.",
        )
        num_sources = _METHODS[self.method].sources
        require(
            len(self.sources) == num_sources,
            f"The {self.method} transformation takes {num_sources} source column(s).",
        )
        if self.method == "polynomial":
            require(
                self.power and self.power >= 2 and self.power % 1 == 0,
                "The power must be a whole number from 2.",
            )

    @property
    def new_column(self) -> str:
        """The output column name: ``name`` if set, otherwise derived from the sources and method."""
        return self.name or _METHODS[self.method].column_name.format(
            *self.sources, power=self.power
        )


@dataclass(frozen=True)
class ValidatedTransformation:
    """Validation result holding either a rejection reason (``refusal``) or a SQL expression and log entry."""

    transformation: Transformation
    refusal: str | None = None
    expression: str = NULL_DOUBLE
    entry: LogEntry | None = None


def prepare(
    df: DataFrame, transformations: Sequence[Transformation]
) -> list[ValidatedTransformation]:
    """Validate all transformations in a single pass, then fit any unspecified lambdas for the valid ones."""
    for spec in transformations:
        require_columns(df, sorted(set(spec.sources)))
    all_stats = df.selectExpr(
        "count(*)", *(_validation_stats_sql(df, spec) for spec in transformations)
    ).first()
    row_count, all_stats = all_stats[0], all_stats[1:]
    rejection_reasons = [
        _get_rejection_reason(spec, stats)
        for spec, stats in zip(transformations, all_stats, strict=True)
    ]
    fit_inputs = {
        i: (spec.method, coerce_number(df, spec.sources[0]))
        for i, spec in enumerate(transformations)
        if spec.method in POWER_METHODS
        and spec.power is None
        and not rejection_reasons[i]
    }
    fitted_powers = dict(
        zip(fit_inputs, fit_powers(df, list(fit_inputs.values())), strict=True)
    )

    results = []
    for i, (spec, stats, rejection_reason) in enumerate(
        zip(transformations, all_stats, rejection_reasons, strict=True)
    ):
        if rejection_reason:
            results.append(ValidatedTransformation(spec, rejection_reason))
            continue
        spec = replace(spec, power=fitted_powers.get(i, spec.power))
        expression = _METHODS[spec.method].formula(
            *(coerce_number(df, name) for name in spec.sources), spec.power
        )
        parameter_name = "lambda" if spec.method in POWER_METHODS else "power"
        parameters = {} if spec.power is None else {parameter_name: repr(spec.power)}
        counts = (row_count, row_count, stats.missing_cells, stats.incomplete_rows)
        entry = LogEntry(
            "transformation",
            spec.method,
            [*spec.sources],
            [spec.new_column],
            parameters,
            *counts,
        )
        results.append(ValidatedTransformation(spec, None, expression, entry))
    return results


def apply_accepted_transformations(
    df: DataFrame, results: Sequence[ValidatedTransformation]
) -> StepResult:
    """Add a column for each transformation that passed validation, preserving the source columns."""
    accepted = [result for result in results if not result.refusal]
    col_names = [result.transformation.new_column for result in accepted]
    require_new_columns(df, col_names)
    require(
        len(set(col_names)) == len(col_names),
        "Two transformations would make columns of the same name.",
    )
    new_column_exprs = (
        f"{result.expression} AS {quoted(name)}"
        for result, name in zip(accepted, col_names, strict=True)
    )
    return StepResult(
        df.selectExpr("*", *new_column_exprs), [result.entry for result in accepted]
    )


def transform(df: DataFrame, *transformations: Transformation) -> StepResult:
    """Add the transformations as columns, or raise ``ValueError`` if any fails validation."""
    results = prepare(df, transformations)
    for result in results:
        require(not result.refusal, result.refusal)
    return apply_accepted_transformations(df, results)


def build_rejections_table(
    df: DataFrame, results: Sequence[ValidatedTransformation]
) -> DataFrame:
    """Return one row per rejected transformation, with the rejection reason."""
    rejected = [
        (result.transformation, result.refusal) for result in results if result.refusal
    ]
    rows = [
        (spec.method, spec.sources, spec.new_column, reason)
        for spec, reason in rejected
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "method string, sources array<string>, new_column string, reason string",
    )


def inverse(method: str, value: str, parameters: Mapping[str, str]) -> str:
    """Return SQL to inverse-transform a value or prediction, using a log entry's method and parameters."""
    require(
        method in _METHODS and _METHODS[method].inverse,
        f"The {method} transformation cannot be inverted.",
    )
    require(
        method not in POWER_METHODS or "lambda" in parameters,
        f"Inverting {method} needs its lambda.",
    )
    return _METHODS[method].inverse(value, float(parameters.get("lambda", 1)))


def evaluate_target_transformations(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Report eligibility and before/after skewness for each target and each method in ``TARGET_METHODS``."""
    results = prepare(
        df,
        [
            Transformation(method, [target])
            for target in targets
            for method in TARGET_METHODS
        ],
    )
    value_exprs = [
        *(coerce_number(df, target) for target in targets),
        *(result.expression for result in results),
    ]
    skewness = dict(
        df.selectExpr(f"posexplode({array(value_exprs)}) AS (series, value)")
        .where("value IS NOT NULL")
        .groupBy("series")
        .agg(*columns(sample_skewness("value")))
        .collect()
    )
    rows = []
    for position, result in enumerate(results, len(targets)):
        spec, (target,) = result.transformation, result.transformation.sources
        skew_before = skewness.get(list(targets).index(target))
        skew_after = skewness.get(position)
        rows.append(
            (
                target,
                spec.method,
                not result.refusal,
                spec.power,
                skew_before,
                skew_after,
                result.refusal,
            )
        )
    schema = "target string, method string, eligible boolean, lambda double, skewness_before double, "
    return create_small_df(
        df.sparkSession, rows, schema + "skewness_after double, reason string"
    )


def _validation_stats_sql(df: DataFrame, transformation: Transformation) -> str:
    value_exprs = [coerce_number(df, name) for name in transformation.sources]
    non_numeric_checks = (
        f"({is_not_missing(df, name)} AND {x} IS NULL)"
        for name, x in zip(transformation.sources, value_exprs, strict=True)
    )
    domain = _METHODS[transformation.method].domain
    last_expr = value_exprs[-1]
    agg_exprs = {
        "missing_cells": " + ".join(f"count_if({x} IS NULL)" for x in value_exprs),
        "incomplete_rows": f"count_if({' OR '.join(f'{x} IS NULL' for x in value_exprs)})",
        "unreadable": f"count_if({' OR '.join(non_numeric_checks)})",
        "outside": f"count_if(NOT {last_expr} {domain})" if domain else "0",
        "varies": (
            f"min({last_expr}) < max({last_expr})"
            if transformation.method in POWER_METHODS
            else "true"
        ),
    }
    return (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in agg_exprs.items())
        + ")"
    )


def _get_rejection_reason(transformation: Transformation, stats) -> str | None:
    method = transformation.method
    last_source = transformation.sources[-1]
    if stats.unreadable:
        return f"{stats.unreadable} rows of {' or '.join(transformation.sources)} hold values that are not numbers."
    if stats.outside:
        return f"{method} needs {last_source} {_METHODS[method].domain}, which {stats.outside} values break."
    if not stats.varies:
        return f"{method} needs at least two distinct values of {last_source}."
    return None
