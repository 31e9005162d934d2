import csv
import datetime
import io
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ogive.plans.preparation import chain, editing, loading
from tests.support import brute_force
from tests.support.comparison import (
    assert_close,
    assert_columns_close,
    assert_same_rows,
)
from tests.support.results import parametrize_jobs

MISSING_MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
CELL_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "boolean": r"(?i)true|false",
    "string": r"(?s).*",
}


def parse_upload(upload) -> tuple[str, list[str], list[list]]:
    """Parse an upload with the stdlib CSV reader and return its status, header and null-padded records."""
    if not upload.file_name.lower().endswith(".csv"):
        return "unsupported", [], []
    try:
        lines = io.StringIO((upload.content or "").removeprefix("\ufeff"), newline="")
        header, *records = [
            record for record in csv.reader(lines, strict=True) if record
        ] or [[]]
    except csv.Error:
        return "malformed", [], []
    if any(len(record) > len(header) for record in records):
        return "malformed", [], []
    padded = (record + [""] * (len(header) - len(record)) for record in records)
    cells = [
        [None if cell in MISSING_MARKERS else cell for cell in record]
        for record in padded
    ]
    return "loaded" if header else "empty", header, cells


def as_number(cell):
    return (
        float(cell)
        if cell and re.fullmatch(CELL_TYPE_PATTERNS["double"], cell.strip(" "))
        else None
    )


def parse_date(cell):
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
        try:
            parsed = datetime.datetime.strptime((cell or "").strip(" "), date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == cell.strip(" "):
            return parsed.date()
    return None


def apply_power_transform(values: pd.Series, method: str, power: float) -> pd.Series:
    if method == "boxcox":
        return (values**power - 1) / power
    exponent = np.where(values >= 0, power, 2 - power)
    return np.sign(values) * ((abs(values) + 1) ** exponent - 1) / exponent


def assert_power_maximizes_likelihood(
    values: pd.Series, method: str, power: float
) -> None:
    jacobian = (
        np.log(values)
        if method == "boxcox"
        else np.sign(values) * np.log1p(abs(values))
    )
    candidates = power + np.array([0, -1e-5, 1e-5, -0.5, 0.5])
    log_likelihoods = [
        p * jacobian.mean() - np.log(apply_power_transform(values, method, p).var()) / 2
        for p in candidates
    ]
    assert np.argmax(log_likelihoods) == 0


@parametrize_jobs(loading.csv_upload_ingest)
def test_upload_parsing_matches_stdlib_csv_reader(result, table):
    expected = []
    for upload in table("uploads").itertuples():
        status, header, records = parse_upload(upload)
        if not header:
            expected.append((upload.upload_id, -1, status, None, None, None, None))
        name_counts = Counter()
        for position, name in enumerate(header):
            name = name or f"Unnamed: {position}"
            cells = [
                record[position].strip(" ")
                for record in records
                if record[position] is not None
            ]
            matching_types = (
                dtype
                for dtype, pattern in CELL_TYPE_PATTERNS.items()
                if all(re.fullmatch(pattern, cell) for cell in cells)
            )
            name_and_type = (
                f"{name}.{name_counts[name]}" if name_counts[name] else name
            ), (next(matching_types) if cells else "empty")
            expected.append(
                (
                    upload.upload_id,
                    position,
                    status,
                    *name_and_type,
                    len(records),
                    len(records) - len(cells),
                )
            )
            name_counts[name] += 1
    assert_same_rows(
        result.returned, pa.table(list(zip(*expected)), result.returned.column_names)
    )


@parametrize_jobs(loading.csv_upload_ingest)
def test_uploads_are_stored_unchanged_or_rejected_with_reason(result, table):
    contents = table("uploads").set_index("upload_id").content
    originals, rejected = (
        result.stored(name).set_index("upload_id") for name in ("originals", "rejected")
    )
    assert sorted([*originals.index, *rejected.index]) == contents.index.tolist()
    assert originals.content.to_dict() == contents[originals.index].to_dict()
    assert rejected.reason.notna().all()
    record_counts, preview_counts = (
        result.stored(name).groupby("upload_id").size()
        for name in ("working", "previews")
    )
    assert preview_counts.equals(record_counts.clip(upper=50))


@parametrize_jobs(loading.csv_dataset_load)
def test_visit_files_load_into_one_typed_table(result, table):
    expected = []
    for upload in table("uploads").itertuples():
        _, header, records = parse_upload(upload)
        for row_number, cells in enumerate(
            records if tuple(header) == loading.VISIT_HEADER else [], 1
        ):
            typed_values = (
                *cells[:2],
                *map(as_number, cells[2:5]),
                parse_date(cells[5]),
                cells[6],
            )
            expected.append((upload.upload_id, row_number, *typed_values))
    assert_same_rows(
        result.returned, pa.table(list(zip(*expected)), result.returned.column_names)
    )
    assert not set(result.stored("malformed").upload_id) & set(
        result.stored("visits").upload_id
    )
    assert sum(path.is_dir() for path in (result.output_dir / "files").rglob("*")) == 3


@parametrize_jobs(loading.uploaded_visits_profile)
def test_uploaded_visits_are_cleaned_and_saved_to_workspace(result, table):
    parsed = {
        upload.content: parse_upload(upload)
        for upload in table("uploads").itertuples()
        if parse_upload(upload)[1]
    }
    records = [
        record
        for _, header, records in parsed.values()
        if tuple(header) == loading.VISIT_HEADER
        for record in records
    ]
    amounts = pd.DataFrame(
        [map(as_number, record[2:5]) for record in records],
        columns=loading.VISIT_AMOUNT_COLUMNS,
    )
    imputed, (working, log) = amounts.fillna(amounts.median()), result.workspace()
    assert_columns_close(
        result.by("variable"),
        imputed.agg(["mean", "std", "median", "max"]).T.assign(missing_count=0),
    )
    assert (len(working), len(log)) == (len(records), 6)


def expected_cleaned_profile(cells: list, keep_mask: list[bool]) -> tuple:
    non_null_cells = [cell.strip(" ") for cell in cells if cell is not None]
    matching_types = (
        dtype
        for dtype, pattern in CELL_TYPE_PATTERNS.items()
        if all(re.fullmatch(pattern, cell) for cell in non_null_cells)
    )
    dtype = next(matching_types) if non_null_cells else "empty"
    cast = {
        "integer": int,
        "double": float,
        "boolean": lambda cell: cell.strip(" ").lower(),
    }.get(dtype, str)
    values = [
        cast(cell)
        for cell, keep in zip(cells, keep_mask, strict=True)
        if keep and cell is not None
    ]
    null_count = sum(keep_mask) - len(values)
    if not values:
        return dtype, null_count, 0, null_count, 0, None, None, None, None
    if cast not in (int, float):
        mode = max(sorted(set(values)), key=Counter(values).get)
        return (
            dtype,
            sum(keep_mask),
            null_count,
            0,
            len(set(values)),
            None,
            None,
            None,
            mode,
        )
    imputed = pd.Series(values + [np.median(values)] * null_count, dtype=float)
    std = imputed.std() if sum(keep_mask) > 1 else None
    return (
        dtype,
        sum(keep_mask),
        null_count,
        0,
        imputed.nunique(),
        imputed.mean(),
        std,
        imputed.median(),
        None,
    )


@parametrize_jobs(loading.upload_clean_profile)
def test_uploads_are_typed_cleaned_and_profiled_independently(result, table):
    expected = []
    for upload in table("uploads").itertuples():
        _, header, records = parse_upload(upload)
        keep_mask = [record[0] is not None for record in records]
        expected += [
            (
                upload.upload_id,
                i,
                *expected_cleaned_profile([record[i] for record in records], keep_mask),
            )
            for i in range(len(header))
        ]
    assert_same_rows(
        result.returned, pa.table(list(zip(*expected)), result.returned.column_names)
    )
    imputation_log = result.stored("cleaning_log").query("step == 2")
    assert (
        (imputation_log.missing_before - imputation_log.missing_after).sum()
        == result.stored("summary").filled_count.sum()
        > 0
    )


@parametrize_jobs(chain.workspace_job_chain)
def test_chained_jobs_resume_from_stored_workspace(result, table):
    original = table("subscribers")
    filtered = original.dropna(subset="monthly_spend")
    q1, q3 = filtered.income.quantile([0.25, 0.75])
    flagged = filtered.assign(
        income_outlier=(
            abs(filtered.income - (q1 + q3) / 2) > 2 * (q3 - q1) + 1e-9
        ).astype(int)
    )
    imputed = flagged.fillna({"income": flagged.income.median()})

    def compute_test_rmse(df):
        train, test = brute_force.split(df.dropna(subset=list(chain.FEATURES)))
        x, test_x = (
            np.c_[np.ones(len(split_df)), split_df[list(chain.FEATURES)]]
            for split_df in (train, test)
        )
        predicted = test_x @ brute_force.least_squares(x, train.monthly_spend)
        return brute_force.regression_metrics(test.monthly_spend, predicted)["rmse"]

    tables = (original, filtered, flagged, flagged, imputed, imputed, original)
    workspace_states = zip(
        tables,
        (0, 1, 2, 2, 3, 3, 0),
        (0, 0, 0, 1, 1, 2, 2),
        (0, 0, 0, 1, 0, 1, 0),
        strict=True,
    )
    expected = [
        (
            len(df),
            df.shape[1] - 1,
            df.isna().sum().sum(),
            n_edits,
            n_runs,
            n_fits,
            compute_test_rmse(df) if n_fits else np.nan,
        )
        for df, n_edits, n_runs, n_fits in workspace_states
    ]
    assert_close(result.by("job"), expected)


@parametrize_jobs(editing.missing_value_cleaning)
def test_cleaning_keeps_all_columns_and_logs_each_step(result, table):
    (working, log), filtered = result.workspace(), table("subscribers").dropna(
        subset="monthly_spend"
    )
    assert working.shape == filtered.shape
    assert [entry["source_columns"] for entry in log] == [
        ["monthly_spend"],
        ["income"],
        ["age"],
        ["plan"],
        ["city"],
    ]
    assert [entry["missing_before"] for entry in log[1:3]] == [
        filtered.income.isna().sum(),
        filtered.age.isna().sum(),
    ]
    assert float(log[1]["parameters"]["fill_value"]) == pytest.approx(
        filtered.income.mean()
    )


@parametrize_jobs(editing.feature_transformations)
def test_reports_rejected_features_and_summarizes_accepted_features(result):
    (working, log), rejected_columns = result.workspace(), set(
        result.stored("refusals").new_column
    )
    assert "balance_log" in rejected_columns and not rejected_columns & set(working)
    assert len(log) + len(rejected_columns) == len(editing.FEATURE_TRANSFORMATIONS)
    for row in result.stored("before_and_after").itertuples():
        actual = [
            row.row_count,
            row.mean,
            row.std,
            row.min,
            row.q1,
            row.median,
            row.q3,
            row.max,
        ]
        assert_close(actual, working[row.variable].describe())


@parametrize_jobs(editing.power_transformations)
def test_power_transforms_maximize_likelihood_and_are_invertible(result, table):
    actual = result.by("row_id")
    subscribers = table("subscribers")
    for prefix, source, method in (
        ("spend", "monthly_spend", "boxcox"),
        ("balance", "balance", "yeojohnson"),
    ):
        (power,) = set(actual[f"{method}_lambda"])
        assert_power_maximizes_likelihood(subscribers[source].dropna(), method, power)
        assert_close(
            actual[f"{prefix}_{method}"],
            apply_power_transform(subscribers[source], method, power),
        )
        assert_close(actual[f"{prefix}_restored"], subscribers[source], 1e-10)


@parametrize_jobs(editing.target_transform_candidates)
def test_candidates_report_skewness_after_each_eligible_transform(result, table):
    fixed_transforms = {
        "log": (np.log, "x > 0"),
        "log1p": (np.log1p, "x > -1"),
        "sqrt": (np.sqrt, "x >= 0"),
    }
    methods = fixed_transforms | {
        "boxcox": (None, "x > 0"),
        "yeojohnson": (None, "x == x"),
    }
    candidates = result.by("target", "method")
    assert len(candidates) == 15
    for (target, method), row in candidates.iterrows():
        values, (transform, domain) = (
            table("subscribers")[target].dropna(),
            methods[method],
        )
        assert row.eligible == values.to_frame("x").eval(domain).all()
        skewness_after = (
            transform(values).skew() if row.eligible and transform else np.nan
        )
        if row.eligible and not transform:
            assert_power_maximizes_likelihood(values, method, row["lambda"])
            skewness_after = apply_power_transform(values, method, row["lambda"]).skew()
        assert_close(
            [row.skewness_before, row.skewness_after], [values.skew(), skewness_after]
        )
