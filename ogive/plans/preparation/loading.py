"""Jobs that ingest uploaded files into tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import filter_without_pushdown
from ogive.operators import cell_tables, cleaning
from ogive.operators.profiling import PREVIEW_ROWS, column_summary
from ogive.operators.steps import apply_steps
from ogive.session import cached, checkpoint, run_concurrently, spread
from ogive.sources import csv
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from ogive.tables import read_table

VISIT_HEADER = (
    "Visit ID",
    "门店",
    "amount.net",
    "value",
    "value",
    "visit date",
    "free text",
)
VISIT_AMOUNT_COLUMNS = ("amount.net", "value", "value.1")
VISIT_SCHEMA = """
    visit_code string, shop string, amount double, value double, value_1 double, visit_date date, free_text string
"""


def csv_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each valid CSV upload and return its columns with their inferred types.

    Each rejected file yields one row with position -1. Appends to ``originals`` (raw file contents),
    ``working`` (parsed records), ``previews`` and ``rejected``, skipping files already present,
    and overwrites ``columns``.
    """
    outputs = JobOutputs(spark, output_dir)
    key = "upload_id"
    with cached(
        csv.parse_files(spread(read_table(spark, data_dir, "uploads")))
    ) as files:
        loaded = files.where("status = 'loaded'")
        rejected = files.where("status <> 'loaded'")
        records = csv.explode_records(loaded, key)
        inferred_columns = csv.infer_columns(loaded, records, key)
        inferred_columns = inferred_columns.selectExpr(
            key, "position", "'loaded' AS status", f"* EXCEPT ({key}, position)"
        )
        columns = inferred_columns.unionByName(
            rejected.selectExpr(key, "-1 AS position", "status"),
            allowMissingColumns=True,
        )
        rows_by_table = {
            "working": records,
            "previews": records.where(f"record_number <= {PREVIEW_ROWS}"),
        }
        append_tasks = (
            partial(outputs.table(name).append_new, df, [key])
            for name, df in rows_by_table.items()
        )
        write_tasks = (
            partial(outputs.write, "columns", columns),
            partial(_archive_files, outputs, files),
            *append_tasks,
        )
        return run_concurrently(*write_tasks)[0]


def upload_clean_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast, clean and profile each uploaded CSV file, regardless of its schema.

    Drops records with a missing value in the first column. Imputes other missing values with the column median, or the
    mode for non-numeric columns. Appends to ``originals`` and ``rejected``, writes the typed ``working_cells`` before
    and after each step, and overwrites ``cleaning_log`` and ``summary``.
    """
    outputs = JobOutputs(spark, output_dir)
    key = "upload_id"
    with cached(
        csv.parse_files(spread(read_table(spark, data_dir, "uploads")))
    ) as files:
        loaded = files.where("status = 'loaded'")
        records = csv.explode_records(loaded, key)
        inferred_columns, _ = run_concurrently(
            partial(checkpoint, csv.infer_columns(loaded, records, key)),
            partial(_archive_files, outputs, files),
        )
        typed_cells = outputs.write(
            "working_cells", csv.cast_cells(records, inferred_columns, key)
        )
    filtered_cells = outputs.write(
        "working_cells", cell_tables.drop_records_missing(typed_cells, key, position=0)
    )
    imputed_cells = outputs.write(
        "working_cells", cell_tables.fill_missing(filtered_cells, key)
    )
    drop_log = cell_tables.build_step_log(
        typed_cells, filtered_cells, key, "drop_missing_rows_for_column"
    ).selectExpr("1 AS step", "*")
    imputation_log = cell_tables.build_step_log(
        filtered_cells, imputed_cells, key, "fill_median_or_mode"
    ).selectExpr("2 AS step", "*")
    return outputs.write_all(
        summary=cell_tables.profile(imputed_cells, inferred_columns, key),
        cleaning_log=drop_log.union(imputation_log),
    )[0]


def csv_dataset_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all uploaded visit files into one typed table.

    Uploads matching the visit header are staged in a folder and read from there. Overwrites ``visits``
    and ``malformed``, which lists the files that failed to parse and the reason.
    """
    outputs = JobOutputs(spark, output_dir)
    key = "upload_id"
    staging_dir = (outputs.folder / "files" / uuid.uuid4().hex).path
    csv.write_files(_read_visit_files(spark, data_dir), key, staging_dir)
    with cached(
        csv.parse_files(csv.read_files(spark, key, staging_dir)).drop("content")
    ) as files:
        visits, _ = outputs.write_all(
            visits=csv.cast_records(files, key, VISIT_SCHEMA),
            malformed=files.where("status = 'malformed'").select(key, "reason"),
        )
    return visits


def uploaded_visits_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a workspace from the distinct valid visit files, cast the amount columns to numeric and profile them.

    The files are read as one table with an inferred schema and saved as the original in ``workspace``. Non-numeric
    amounts become null, and missing amounts are imputed with the column median. Later jobs can resume the workspace.
    """
    outputs = JobOutputs(spark, output_dir)
    staging_dir = (outputs.folder / "files" / uuid.uuid4().hex).path
    parsed_files = csv.parse_files(_read_visit_files(spark, data_dir)).selectExpr(
        "*", "status = 'loaded' AS is_sound"
    )
    csv.write_files(
        filter_without_pushdown(parsed_files, "is_sound"), "upload_id", staging_dir
    )
    workspace = Workspace.upload(
        outputs.folder / "workspace",
        csv.read_csv(spark, csv.contents_path(staging_dir)),
    )
    steps = [
        partial(step, column=name)
        for name in VISIT_AMOUNT_COLUMNS
        for step in (cleaning.read_as_numbers, cleaning.fill_median)
    ]
    return column_summary(
        workspace.save(apply_steps(workspace.working, steps)),
        VISIT_AMOUNT_COLUMNS,
        VISIT_AMOUNT_COLUMNS,
    )


def _read_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "uploads")
    return uploads.where(csv.is_csv_name("file_name")).where(
        csv.has_header("content", VISIT_HEADER)
    )


def _archive_files(outputs: JobOutputs, files: DataFrame) -> None:
    """Append loaded files to ``originals`` and the rest to ``rejected``, skipping files already present."""
    rows_by_table = {
        "originals": files.where("status = 'loaded'").select(
            "upload_id", "file_name", "uploaded_at", "column_names", "content"
        ),
        "rejected": files.where("status <> 'loaded'").select(
            "upload_id", "file_name", "status", "reason"
        ),
    }
    run_concurrently(
        *(
            partial(outputs.table(name).append_new, df, ["upload_id"])
            for name, df in rows_by_table.items()
        )
    )
