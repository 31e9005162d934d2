import datetime

import pytest

from ogive.sources import csv
from tests.support.frames import to_sorted_pandas, make_df

# All file contents in this module, including the malformed ones, are synthetic test data.


def split(spark, *contents, name="data.csv"):
    return csv.parse_files(
        make_df(spark, file_name=[name] * len(contents), content=list(contents))
    )


def test_parses_cells_with_quotes_commas_and_newlines(spark):
    parsed = split(
        spark,
        '\ufeff\r\na,"b,c",,a,a.1\r\n"say ""hi""","two\r\nlines", NA ,NA,5" nail\r\n\r\nshort',
    ).first()
    assert parsed.column_names == ["a", "b,c", "Unnamed: 2", "a.2", "a.1"]
    assert parsed.records == [
        ['say "hi"', "two\r\nlines", " NA ", None, '5" nail'],
        ["short"],
    ]


def test_invalid_files_are_rejected_with_a_reason(spark):
    files = to_sorted_pandas(
        split(spark, "a,b", None, "\n\r\n", 'a,b\n1,"open', "a,b\n1,2,3")
    )
    assert files.status.tolist() == [
        "loaded",
        "empty",
        "empty",
        "malformed",
        "malformed",
    ]
    assert files.reason[1:].nunique() == 3
    assert split(spark, "a,b", name="data.csv.xlsx").first().status == "unsupported"


def test_large_cells_and_files_are_not_truncated(spark):
    cell = 'x""\n' * 200_000
    records = split(spark, f'a,b\n"{cell}",1\n' + '"q",2\n' * 50_000).first().records
    assert (len(records), records[0][0]) == (50_001, cell.replace('""', '"'))


def test_written_files_are_read_back_and_cast_to_schema(spark, tmp_path):
    uploads_df = make_df(
        spark, content=["n,day\n 1 ,02/29/2024\n12d,soon", "n,day\r\n3,\r\n"]
    )
    csv.write_files(uploads_df, "row_id", str(tmp_path / "files"))
    files_df = csv.parse_files(csv.read_files(spark, "row_id", str(tmp_path / "files")))
    records = sorted(
        map(tuple, csv.cast_records(files_df, "row_id", "n double, day date").collect())
    )
    assert records == [
        (0, 1, 1.0, datetime.date(2024, 2, 29)),
        (0, 2, None, None),
        (1, 1, 3.0, None),
    ]


def test_deduplicated_files_round_trip_for_every_key(spark, tmp_path):
    contents = ["a\n1\n", "\ufeffa\r\n2", "a\n1\n", "a\n1", None]
    csv.write_files(make_df(spark, content=contents), "row_id", str(tmp_path))
    assert (
        to_sorted_pandas(
            csv.read_files(spark, "row_id", str(tmp_path))
        ).content.tolist()
        == contents
    )


def test_integers_are_normalized_without_precision_loss(spark):
    files_df = split(
        spark, "n\n+07\n 7\n-0\n0\n-03\n90071992547409931\n90071992547409932\nNA"
    )
    records_df = csv.explode_records(files_df, "row_id")
    cells = to_sorted_pandas(
        csv.cast_cells(
            records_df, csv.infer_columns(files_df, records_df, "row_id"), "row_id"
        ),
        "record_number",
    )
    assert cells.text.tolist() == [
        "7",
        "7",
        "0",
        "0",
        "-3",
        "90071992547409931",
        "90071992547409932",
        None,
    ]


def test_writing_no_files_reads_back_an_empty_table(spark, tmp_path):
    csv.write_files(
        make_df(spark, content=["a"]).limit(0), "row_id", str(tmp_path / "files")
    )
    assert csv.parse_files(
        csv.read_files(spark, "row_id", str(tmp_path / "files"))
    ).isEmpty()


def test_reader_infers_types_and_deduplicates_column_names(spark, tmp_path):
    path = tmp_path / "sales.CSV"
    path.write_text('value,value,,paid,note\n1,1.5,yes,TRUE,"a\nb"\nNA,2,no,false,\n')
    df = csv.read_csv(spark, str(path))
    assert df.columns == ["value", "value.1", "Unnamed: 2", "paid", "note"]
    assert list(map(tuple, df.collect())) == [
        (1, 1.5, "yes", True, "a\nb"),
        (None, 2.0, "no", False, None),
    ]
    assert csv.read_csv(spark, str(path), {"value": "string"}).first().value == "1"


def test_reader_rejects_unsupported_file_types(spark):
    with pytest.raises(ValueError, match="Unsupported file type"):
        csv.read_csv(spark, "sales.xlsx")
