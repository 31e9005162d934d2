"""CSV ingestion: Spark's reader for large files, and whole-text parsing for many uploads with unknown schemas.

Uploads are validated per file and keep their record numbers, neither of which the built-in
reader supports. They are parsed with regular expressions, so processing stays in the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ogive.functions import parsing
from ogive.functions.sql import array, columns, case_when, literal, is_in, quoted
from ogive.operators.joins import lookup_join
from ogive.session import get_shuffle_partitions
from ogive.validation import require

# Cell values that are read as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# A quote opens a quoted cell only as the cell's first character. Possessive quantifiers keep
# matching linear and non-recursive, regardless of cell or file length.
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_VALID_CSV_PATTERN = rf"\A{_CELL_PATTERN}(?:(?:,|\r?\n){_CELL_PATTERN})*+\z"

_PARSERS = {
    "string": str,
    "bigint": parsing.parse_integer,
    "double": parsing.parse_number,
    "boolean": parsing.parse_boolean,
    "date": parsing.parse_date,
    "timestamp_ntz": parsing.parse_timestamp,
}
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
_INFERRED_TO_SPARK_TYPES = {
    "integer": "bigint",
    "double": "double",
    "boolean": "boolean",
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read a ``.csv`` file, directory or glob whose files share one schema.

    Empty and duplicate header names are made unique. Columns missing from ``types`` are inferred as
    the first type that fits all their values. Pass ``multiLine="false"`` for files without line breaks
    in cells, which lets Spark split one large file across many tasks.
    """
    require(
        path.rstrip("/").lower().endswith(".csv"),
        f"Unsupported file type, expected .csv: {path}",
    )
    reader = spark.read.options(**{"escape": '"', "multiLine": "true", **options})
    raw_df = reader.csv(path, header=False)
    header_sql = array(f"coalesce({name}, '')" for name in raw_df.columns)
    names = raw_df.selectExpr(column_names(header_sql)).first()[0]
    df = reader.csv(path, raw_df.schema, header=True)
    df = df.selectExpr(
        *(f"{_null_if_missing_sql(name)} AS {name}" for name in df.columns)
    )
    types = dict(types or {})
    if not set(names) <= set(types):
        by_position = df.selectExpr(
            f"posexplode({array(df.columns)}) AS (position, cell)"
        ).groupBy("position")
        fits_bigint_sql = f"count({parsing.parse_integer('cell')}) = count(cell)"
        for position, inferred_type, fits_bigint in by_position.agg(
            *columns(_infer_type_sql("cell"), fits_bigint_sql)
        ).collect():
            inferred_type = (
                "double"
                if inferred_type == "integer" and not fits_bigint
                else inferred_type
            )
            types.setdefault(
                names[position], _INFERRED_TO_SPARK_TYPES.get(inferred_type, "string")
            )
    return df.selectExpr(
        *(
            _cast_cell_sql(cell, types[name], name)
            for cell, name in zip(df.columns, names, strict=True)
        )
    )


def is_csv_name(file_name: str) -> str:
    """Build a SQL predicate that checks for a case-insensitive ``.csv`` extension."""
    return f"endswith(lower({file_name}), '.csv')"


def has_header(content: str, header: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether the first record of ``content`` exactly matches ``header``."""
    header_pattern = (
        rf"\A\x{{FEFF}}?+(?:\r?\n)*+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)"
    )
    return f"{_split_cells_sql(f'regexp_extract({content}, {literal(header_pattern)}, 1)')} = {array(map(literal, header))}"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Validate and parse CSV files given as ``file_name`` and ``content`` columns.

    Adds ``status`` (loaded, unsupported, empty or malformed), the ``reason`` for a rejection, and
    for loaded files the unique ``column_names`` and the ``records``, with missing cells as null.
    """
    body_sql = rf"regexp_replace(content, {literal(r'\A\x{FEFF}')}, '')"
    lines_sql = f"filter(regexp_extract_all(_body, {literal(_RECORD_PATTERN)}, 1), line -> line <> '')"
    rejection_rules = [
        (
            f"NOT {is_csv_name('file_name')}",
            "unsupported",
            "The file name does not end in .csv.",
        ),
        (
            f"NOT _body RLIKE {literal(_VALID_CSV_PATTERN)}",
            "malformed",
            "A quoted cell is never closed.",
        ),
        ("_body IS NULL OR size(_rows) = 0", "empty", "The file has no records."),
        (
            "exists(_rows, r -> size(r) > size(_rows[0]))",
            "malformed",
            "A record has more cells than the header.",
        ),
    ]
    rejection_sql = case_when(
        (condition, array([literal(status), literal(reason)]))
        for condition, status, reason in rejection_rules
    )
    records_sql = f"transform(slice(_rows, 2, size(_rows)), r -> transform(r, cell -> {_null_if_missing_sql('cell')}))"
    return (
        files_df.selectExpr(
            "*", f"IF({is_csv_name('file_name')}, {body_sql}, NULL) AS _body"
        )
        .selectExpr(
            "*", f"transform({lines_sql}, line -> {_split_cells_sql('line')}) AS _rows"
        )
        .selectExpr("*", f"{rejection_sql} AS _verdict")
        .selectExpr(
            *map(quoted, files_df.columns),
            "coalesce(_verdict[0], 'loaded') AS status",
            "_verdict[1] AS reason",
            f"IF(_verdict IS NULL, {column_names('_rows[0]')}, NULL) AS column_names",
            f"IF(_verdict IS NULL, {records_sql}, NULL) AS records",
        )
    )


def explode_records(files_df: DataFrame, key: str) -> DataFrame:
    """Explode parsed files into one row per data record, with a 1-based ``record_number`` and its ``cells``."""
    records_df = files_df.selectExpr(
        quoted(key), "posexplode(records) AS (position, cells)"
    )
    return records_df.selectExpr(quoted(key), "position + 1L AS record_number", "cells")


def cast_records(files_df: DataFrame, key: str, schema: str) -> DataFrame:
    """Cast the records of parsed files to ``schema``. Values that cannot be cast become null."""
    fields = StructType.fromDDL(schema).fields
    cast_exprs = (
        _cast_cell_sql(f"get(cells, {i})", field.dataType.simpleString(), field.name)
        for i, field in enumerate(fields)
    )
    return explode_records(files_df, key).selectExpr(
        quoted(key), "record_number", *cast_exprs
    )


def infer_columns(files_df: DataFrame, records_df: DataFrame, key: str) -> DataFrame:
    """Return one row per column of each loaded file, with its name, inferred type, row count and missing count."""
    column_stats_df = (
        records_df.selectExpr(quoted(key), "posexplode(cells) AS (position, cell)")
        .groupBy(quoted(key), "position")
        .agg(
            *columns(
                "count(cell) AS value_count",
                f"{_infer_type_sql('cell')} AS inferred_type",
            )
        )
    )
    header_df = files_df.selectExpr(
        quoted(key),
        "CAST(size(records) AS BIGINT) AS row_count",
        "posexplode(column_names) AS (position, column_name)",
    )
    return header_df.join(column_stats_df, [key, "position"], "left").selectExpr(
        quoted(key),
        "position",
        "column_name",
        "coalesce(inferred_type, 'empty') AS inferred_type",
        "row_count",
        "row_count - coalesce(value_count, 0) AS missing_count",
    )


def cast_cells(records_df: DataFrame, header_df: DataFrame, key: str) -> DataFrame:
    """Cast each cell from :func:`explode_records` to its column's type from :func:`infer_columns`.

    The output uses the :mod:`ogive.operators.cell_tables` schema. Short records are padded with nulls.
    """
    column_types_sql = (
        "sort_array(collect_list(struct(position, inferred_type))) AS layout"
    )
    joined_df = lookup_join(
        records_df,
        header_df.groupBy(quoted(key)).agg(*columns(column_types_sql)),
        [key],
        "inner",
    )
    cell = "get(cells, position)"
    prefix_pattern = literal(r"\A(?:\+|-(?=0+\z))?(-?)0*(?=[0-9])")
    text_exprs = {
        "integer": f"regexp_replace(trim({cell}), {prefix_pattern}, '$1')",
        "boolean": f"STRING({parsing.parse_boolean(cell)})",
        "string": cell,
    }
    return joined_df.selectExpr(
        quoted(key), "record_number", "cells", "inline(layout)"
    ).selectExpr(
        "* EXCEPT (cells)",
        f"IF(inferred_type IN ('integer', 'double'), {parsing.parse_number(cell)} + 0D, NULL) AS number",
        case_when(
            (f"inferred_type = {literal(data_type)}", sql)
            for data_type, sql in text_exprs.items()
        )
        + " AS text",
    )


def write_files(files_df: DataFrame, key: str, folder: str) -> None:
    """Write each distinct ``content`` as a file in one subdirectory, plus an index from key to content digest."""
    files_df.selectExpr(
        quoted(key), f"{_digest_sql('content')} AS digest"
    ).write.parquet(f"{folder}/index")
    contents_df = (
        files_df.select("content")
        .distinct()
        .repartition(get_shuffle_partitions(files_df.sparkSession))
    )
    contents_df.write.options(maxRecordsPerFile=1, **_COMMITTER_V2_OPTIONS).text(
        contents_path(folder)
    )


def contents_path(folder: str) -> str:
    """Return the subdirectory where :func:`write_files` writes file contents."""
    return f"{folder}/contents.csv"


def read_files(spark: SparkSession, key: str, folder: str) -> DataFrame:
    """Read the files written by :func:`write_files`, one row per key."""
    # The text writer appends a trailing newline to every file.
    raw_df = spark.read.text(contents_path(folder), wholetext=True)
    contents_df = raw_df.selectExpr("left(value, length(value) - 1) AS content")
    files_df = contents_df.selectExpr("*", f"{_digest_sql('content')} AS digest").where(
        "content <> ''"
    )
    indexed_df = spark.read.parquet(f"{folder}/index").join(files_df, "digest", "left")
    return indexed_df.selectExpr(
        quoted(key), f"concat({quoted(key)}, '.csv') AS file_name", "content"
    )


def column_names(header: str) -> str:
    """Build SQL that makes an array of header names unique: ``Unnamed: 3`` if empty, ``value.1`` for a duplicate."""
    names_sql = (
        f"transform({header}, (name, i) -> IF(name = '', concat('Unnamed: ', i), name))"
    )
    suffixed_sql = f"transform(sequence(1, size({header})), i -> concat(name, '.', i))"
    unique_sql = f"IF(array_contains(taken, name), array_except({suffixed_sql}, concat(taken, {header}))[0], name)"
    return f"aggregate({names_sql}, CAST(array() AS array<string>), (taken, name) -> concat(taken, array({unique_sql})))"


def _digest_sql(content: str) -> str:
    return f"unhex(sha2({content}, 256))"


def _split_cells_sql(record: str) -> str:
    unescaped_sql = (
        f"replace(regexp_extract(cell, {literal(_QUOTED_PATTERN)}, 1), '\"\"', '\"')"
    )
    suffix_sql = f"regexp_replace(cell, {literal('^' + _QUOTED_PATTERN)}, '')"
    raw_cells_sql = f"regexp_extract_all(concat({record}, ','), {literal(rf'\G({_CELL_PATTERN}),')}, 1)"
    unquoted_sql = f"transform({raw_cells_sql}, cell -> IF(startswith(cell, '\"'), concat({unescaped_sql}, {suffix_sql}), cell))"
    return f"IF(contains({record}, '\"'), {unquoted_sql}, split({record}, ','))"


def _null_if_missing_sql(cell: str) -> str:
    return f"IF({is_in(cell, MISSING_MARKERS)}, NULL, {cell})"


def _cast_cell_sql(cell: str, data_type: str, name: str) -> str:
    require(
        data_type in _PARSERS,
        f"CSV cells can be read as {', '.join(_PARSERS)}, not as {data_type}.",
    )
    return f"{_PARSERS[data_type](cell)} AS {quoted(name)}"


def _infer_type_sql(cell: str) -> str:
    return case_when(
        [
            (f"count({cell}) = 0", "'empty'"),
            (
                f"bool_and({parsing.matches_pattern(cell, parsing.INTEGER_PATTERN)})",
                "'integer'",
            ),
            (
                f"bool_and({parsing.matches_pattern(cell, parsing.DECIMAL_PATTERN)})",
                "'double'",
            ),
            (f"count({parsing.parse_boolean(cell)}) = count({cell})", "'boolean'"),
        ],
        "'string'",
    )
