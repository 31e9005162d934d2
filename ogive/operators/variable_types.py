"""Semantic type inference from column values, and model recommendations by target type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ogive.functions.parsing import parse_number, parse_timestamp
from ogive.functions.sql import (
    array,
    columns,
    constant,
    case_when,
    literal,
    is_in,
    quoted,
    explode_records,
    text,
)
from ogive.operators.profiling import compute_frequencies, preview, has_type_sql
from ogive.tables import ROW_ID

NUMERIC_TYPES = ("continuous_numeric", "discrete_numeric")
CATEGORICAL_TYPES = ("nominal_categorical", "ordinal_categorical_candidate")
EXAMPLE_COUNT = 5

# Column name substrings that suggest an identifier or a count, respectively.
ID_KEYWORDS = ("id", "code", "key")
COUNT_KEYWORDS = (
    "count",
    "num",
    "visits",
    "events",
    "frequency",
    "qty",
    "quantity",
    "orders",
    "claims",
    "clicks",
    "cases",
)

# Ordinal response scales, in ascending order.
RATING_SCALE = (1.0, 2.0, 3.0, 4.0, 5.0)
ORDINAL_TEXT_SCALES = (
    ("low", "medium", "high"),
    ("poor", "fair", "good", "excellent"),
    ("strongly disagree", "disagree", "neutral", "agree", "strongly agree"),
    ("very dissatisfied", "dissatisfied", "neutral", "satisfied", "very satisfied"),
)

# Recommended model families by target type. Unlisted types need manual review.
RECOMMENDED_MODELS = {
    "binary": ("logistic", "ml_binary"),
    "ordinal_categorical_candidate": ("ordinal",),
    "count_like_numeric": ("count_models", "ml_regression"),
    "discrete_numeric": ("linear", "ml_regression"),
    "continuous_numeric": ("linear", "ml_regression"),
    "nominal_categorical": ("multinomial", "ml_multiclass"),
}


def detect_types(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return one row per column with its stored, detected and target types and summary counts.

    Strings are parsed once per distinct value, not once per row. ``role`` groups the detected types
    into datetime, numeric, categorical and other, which determines how two columns are compared.
    """

    def name_matches_sql(keywords: Sequence[str]) -> str:
        return f"lower(variable) RLIKE {literal('|'.join(keywords))}"

    is_string = has_type_sql(df, StringType)
    is_datetime = has_type_sql(df, DateType, TimestampType, TimestampNTZType)
    frequencies_df = compute_frequencies(df, col_names).selectExpr(
        "*",
        f"IF({is_string}, {parse_number('label')}, value) AS number",
        f"IF({is_string}, translate(lower(trim(label)), '_-', '  '), NULL) AS word",
    )
    # Build a bitmask per scale: bit i is set if level i (1-based) occurs, and bit 0 if any value is not in the scale.
    scales = [
        (RATING_SCALE, "number"),
        *((scale, "word") for scale in ORDINAL_TEXT_SCALES),
    ]
    level_exprs = (
        f"INT(coalesce(array_position({array(map(literal, scale))}, {value_col}), 0))"
        for scale, value_col in scales
    )
    stats_df = frequencies_df.groupBy("variable").agg(
        *columns(
            "sum(row_count) AS row_count",
            "sum(IF(known, row_count, 0)) AS filled",
            "count_if(known) AS unique_count",
            f"sum(IF({is_string} AND {parse_timestamp('label')} IS NOT NULL, row_count, 0)) AS dates",
            "sum(DOUBLE(row_count) * length(label)) AS characters",
            "sum(IF(number IS NOT NULL, row_count, 0)) AS numbers",
            "sum(IF(number = rint(number), row_count, 0)) AS whole",
            "min(number) AS smallest",
            array(
                f"bit_or(IF(known, shiftleft(1, {level}), 0))" for level in level_exprs
            )
            + " AS scale_levels",
        )
    )
    distinct_ratio = "unique_count / filled"
    is_mostly_numeric = "numbers / filled >= 0.95"
    is_mostly_integer = "whole / numbers >= 0.95"
    detected_type_sql = case_when(
        [
            ("unique_count <= 1", "'constant'"),
            ("unique_count = 2", "'binary'"),
            (f"{is_datetime} OR dates / filled >= 0.8", "'datetime'"),
            (
                f"{name_matches_sql(ID_KEYWORDS)} AND {distinct_ratio} >= 0.9",
                "'id_like'",
            ),
            (
                f"{is_string} AND characters / filled >= 30 AND {distinct_ratio} >= 0.5 AND unique_count >= 10",
                "'text'",
            ),
            (
                "exists(scale_levels, s -> s % 2 = 0 AND bit_count(s) >= 3)",
                "'ordinal_categorical_candidate'",
            ),
            (f"NOT {is_mostly_numeric}", "'nominal_categorical'"),
            (
                f"{is_mostly_integer} AND (unique_count <= 20 OR {distinct_ratio} <= 0.1)",
                "'discrete_numeric'",
            ),
        ],
        "'continuous_numeric'",
    )
    is_numeric = is_in("detected_type", NUMERIC_TYPES)
    is_count_like = f"{is_numeric} AND {name_matches_sql(COUNT_KEYWORDS)} AND smallest >= 0 AND try_divide(whole, numbers) >= 0.95"
    role_cases = [
        ("detected_type = 'datetime'", "'datetime'"),
        (is_numeric, "'numeric'"),
        (is_in("detected_type", ("binary", *CATEGORICAL_TYPES)), "'categorical'"),
    ]
    stored_type_cases = (
        (f"variable = {literal(name)}", literal(dtype))
        for name, dtype in df.dtypes
        if name in col_names
    )
    return stats_df.selectExpr("*", f"{detected_type_sql} AS detected_type").selectExpr(
        "variable",
        f"{case_when(stored_type_cases)} AS stored_type",
        "detected_type",
        f"IF({is_count_like}, 'count_like_numeric', detected_type) AS target_type",
        f"{case_when(role_cases, literal('other'))} AS role",
        "row_count",
        "row_count - filled AS missing_count",
        "try_divide(100D * (row_count - filled), row_count) AS missing_pct",
        "unique_count",
    )


def example_values(
    df: DataFrame, col_names: Sequence[str], key: str = ROW_ID
) -> dict[str, list[str]]:
    """Return the first five non-missing values of each column in key order, as strings.

    The table preview is enough for most columns. Only sparse columns require a full scan.
    """
    examples = _collect_example_values(preview(df, key=key), col_names, key)
    sparse_cols = [name for name in col_names if len(examples[name]) < EXAMPLE_COUNT]
    return examples | (
        _collect_example_values(df, sparse_cols, key) if sparse_cols else {}
    )


def summarize_schema(df: DataFrame, key: str = ROW_ID) -> DataFrame:
    """Return the types, counts and example values for every column."""
    examples_sql = constant(
        example_values(df, df.columns, key), "map<string, array<string>>"
    )
    return detect_types(df, df.columns).selectExpr(
        "*", f"{examples_sql}[variable] AS example_values"
    )


def recommend_models(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Profile candidate targets and recommend model families for each."""
    model_cases = (
        (f"target_type = '{target_type}'", array(map(literal, models)))
        for target_type, models in RECOMMENDED_MODELS.items()
    )
    recommended_sql = case_when(model_cases, "array('review')")
    return detect_types(df, targets).selectExpr(
        "variable AS target",
        "target_type",
        "missing_count",
        "unique_count",
        f"{recommended_sql} AS recommended",
    )


def _collect_example_values(
    df: DataFrame, col_names: Sequence[str], key: str
) -> dict[str, list[str]]:
    """Collect the first five non-missing values of each column in key order.

    Spark applies the rank limit before the shuffle, so each partition sends at most five values per column.
    """
    unpivot_sql = explode_records(
        {"variable": literal(name), "value": text(df, name)} for name in col_names
    )
    example_rows = (
        df.selectExpr(f"{quoted(key)} AS position", unpivot_sql)
        .where("value IS NOT NULL")
        .selectExpr(
            "row_number() OVER (PARTITION BY variable ORDER BY position) AS place",
            "variable",
            "value",
        )
        .where(f"place <= {EXAMPLE_COUNT}")
        .collect()
    )
    return {
        name: [row.value for row in sorted(example_rows) if row.variable == name]
        for name in col_names
    }
