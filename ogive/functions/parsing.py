"""SQL expressions that strictly parse numbers and dates from strings. Invalid input becomes null."""

from pyspark.sql import DataFrame

from ogive.functions.sql import case_when, literal, number, quoted
from ogive.validation import is_numeric

# Accepted number and date formats. Spark's own casts are more lenient and accept values such as "12d".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
YEAR_FIRST_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
MONTH_FIRST_DATE_PATTERN = r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"


def matches_pattern(text: str, pattern: str) -> str:
    """Return a predicate that checks whether the trimmed text fully matches the pattern."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"(trim({text}) RLIKE {literal(anchored_pattern)})"


def parse_number(text: str) -> str:
    """Parse a decimal number with an optional sign and exponent."""
    return f"IF({matches_pattern(text, DECIMAL_PATTERN)}, try_cast(trim({text}) AS DOUBLE), NULL)"


def coerce_number(df: DataFrame, col_name: str) -> str:
    """Convert a column to double, casting it if it is numeric and parsing it as a string otherwise."""
    return (
        number(col_name)
        if is_numeric(df, col_name)
        else parse_number(f"CAST({quoted(col_name)} AS STRING)")
    )


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer with an optional sign."""
    return f"IF({matches_pattern(text, INTEGER_PATTERN)}, try_cast(trim({text}) AS BIGINT), NULL)"


def parse_boolean(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring case."""
    return f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy`` as a timestamp without a time zone."""
    trimmed = f"trim({text})"
    reordered = f"concat_ws('-', substr({trimmed}, 7, 4), substr({trimmed}, 1, 2), substr({trimmed}, 4, 2))"
    normalized = case_when(
        [
            (matches_pattern(text, YEAR_FIRST_DATE_PATTERN), trimmed),
            (matches_pattern(text, MONTH_FIRST_DATE_PATTERN), reordered),
        ]
    )
    return f"try_cast({normalized} AS TIMESTAMP_NTZ)"


def parse_date(text: str) -> str:
    """Parse a date in any format accepted by :func:`parse_timestamp`."""
    return f"CAST({parse_timestamp(text)} AS DATE)"
