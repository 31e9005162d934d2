"""Helpers for building Spark SQL expressions safely.

Formulas are written as SQL strings: they stay close to the mathematical notation, and a wide
projection takes one JVM call instead of one per operator. Every user-supplied name is escaped
with :func:`quoted` and every value with :func:`literal`.
"""

import datetime
import json
import math
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"
NULL_STRING = "CAST(NULL AS STRING)"

# Sums and searches with more terms loop over a constant array to keep the generated code small.
MAX_INLINE_TERMS = 64

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:/<=>+-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python or numpy scalar to a SQL literal, preserving its exact value."""
    if isinstance(value, np.generic):
        value = value.item()
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{value!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
            )
        case Decimal():
            return f"{value:f}BD"
        case datetime.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case str() if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        case str():
            # Hex literals are unaffected by the parser's escaping and variable substitution settings.
            return f"CAST(X'{value.encode().hex()}' AS STRING)"
    raise TypeError(f"No SQL literal for a {type(value).__name__}.")


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def constant(value: object, data_type: str = "array<double>") -> str:
    """Encode nested lists and dicts as a single expression that the optimizer constant-folds."""
    json_text = json.dumps(value, default=lambda item: item.tolist())
    return f"from_json({literal(json_text)}, {literal(data_type)})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({in_list})" if in_list else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from ``(condition, result)`` pairs. The first match is used."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def greatest_of(expressions: Iterable[str]) -> str:
    """Return SQL for the largest non-null value of one or more expressions."""
    first, *others = expressions
    return f"greatest({', '.join([first, *others])})" if others else f"({first})"


def number(name: str) -> str:
    """Cast a numeric column to double, replacing NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def normalize_missing(df: DataFrame, name: str) -> str:
    """Normalize NaN to null and -0.0 to 0.0. Columns that are not floating point are unchanged."""
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return f"IF(isnan({quoted(name)}), NULL, {quoted(name)} + 0F)"
    return quoted(name)


def is_not_missing(df: DataFrame, name: str) -> str:
    """Check that a column is neither null nor NaN, in a form that supports predicate pushdown."""
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return f"({quoted(name)} IS NOT NULL AND NOT isnan({quoted(name)}))"
    return f"{quoted(name)} IS NOT NULL"


def text(df: DataFrame, name: str) -> str:
    """Cast a column of any type to string, with missing values as null."""
    return f"CAST({normalize_missing(df, name)} AS STRING)"


def ratio(numerator: str, denominator: str, fallback: float = 0.0) -> str:
    """Build a safe division that returns ``fallback`` when the denominator is zero or an operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), {literal(fallback)})"


def dot(vector: str, weights: Sequence[float]) -> str:
    """Return SQL for the dot product of an array expression and constant weights."""
    if len(weights) > MAX_INLINE_TERMS:
        products = f"zip_with({vector}, {constant(weights)}, (_x, _w) -> _x * _w)"
        return f"aggregate({products}, 0D, (_sum, _product) -> _sum + _product)"
    return (
        "("
        + " + ".join(
            f"{vector}[{i}] * {literal(float(w))}" for i, w in enumerate(weights)
        )
        + ")"
    )


def distance(left: str, right: str, dimensions: int) -> str:
    """Return SQL for the Euclidean distance between two array columns."""
    if dimensions > MAX_INLINE_TERMS:
        squared_diffs = f"zip_with({left}, {right}, (_a, _b) -> (_a - _b) * (_a - _b))"
        return (
            f"sqrt(aggregate({squared_diffs}, 0D, (_sum, _square) -> _sum + _square))"
        )
    return (
        "sqrt("
        + " + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(dimensions))
        + ")"
    )


def count_bounds_below(bounds: Sequence[str], key: str) -> str:
    """Count the ascending constant ``bounds`` that are strictly less than ``key``, using binary search."""
    if len(bounds) > MAX_INLINE_TERMS:
        return count_elements_below(array(bounds), len(bounds), key)

    def binary_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF({bounds[middle]} < {key}, {binary_search_sql(middle + 1, high)}, {binary_search_sql(low, middle)})"

    return binary_search_sql(0, len(bounds))


def count_elements_below(sorted_array: str, length: int, key: str) -> str:
    """Count the elements of an ascending array expression that are strictly less than ``key``, using binary search."""
    steps = array(str(1 << bit) for bit in reversed(range(length.bit_length() or 1)))
    next_position = (
        f"IF(get({sorted_array}, _found + _step - 1) < _key, _found + _step, _found)"
    )
    return f"transform(array({key}), _key -> aggregate({steps}, 0, (_found, _step) -> {next_position}))[0]"


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for use in ``groupBy``, ``agg`` and ``orderBy``."""
    return [F.expr(expression) for expression in expressions]


def with_expressions(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add columns, or replace them in place, in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def filter_without_pushdown(df: DataFrame, flag_col: str) -> DataFrame:
    """Filter on an expensive boolean column while preventing predicate pushdown.

    Spark would push a plain filter down to the scan and inline the column's entire expression into it.
    """
    return df.selectExpr(
        "*", f"explode(IF({quoted(flag_col)}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def explode_records(records: Iterable[dict[str, str]]) -> str:
    """Build a SQL generator that expands each input row into one row per ``{column: expression}`` record."""
    structs = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in record.items())
        + ")"
        for record in records
    )
    return f"inline({array(structs)})"
