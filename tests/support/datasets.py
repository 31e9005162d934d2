"""Generate a dirty copy of the application's tables. All injected data quality issues are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

DATASETS = ("subscribers", "accounts", "policies", "survey_responses", "measurements")
RECORD_TABLES = (
    "uploads",
    "score_requests",
    "model_runs",
    "predictions",
    "workspace_events",
)
FILES_PER_TABLE = 3

# Columns that are never null, in addition to each table's first column.
NON_NULL_COLUMNS = {
    "uploads": ("file_name", "uploaded_at"),
    "score_requests": ("requested_at",),
    "model_runs": (
        "created_at",
        "features",
        "model_family",
        "model_name",
        "target",
        "task_type",
        "workspace_id",
    ),
    "predictions": ("logged_at", "run_id", "task_type"),
    "workspace_events": ("action", "occurred_at", "workspace_id"),
}

# Columns in which a third of the rows are set to the same value to simulate data skew.
SKEWED_COLUMNS = {
    "subscribers": ("account_id", "city", "balance"),
    "measurements": ("x1", "x2", "x3", "x4", "x5", "x6", "x7", "x8"),
    "model_runs": ("workspace_id",),
    "predictions": ("run_id",),
    "workspace_events": ("workspace_id",),
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    """Copy the tables with extra nulls, NaNs, hot keys and duplicate rows, shuffled across several files."""
    rng = np.random.default_rng(7)
    for name in (*DATASETS, *RECORD_TABLES):
        table = _inject_dirty_data(
            pq.read_table(source_dir / f"{name}.parquet"), name, rng
        )
        (target_dir / f"{name}.parquet").mkdir()
        for i, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), FILES_PER_TABLE)
        ):
            pq.write_table(
                table.take(row_indices),
                target_dir / f"{name}.parquet" / f"part-{i}.parquet",
            )
    return target_dir


def _inject_dirty_data(
    table: pa.Table, table_name: str, rng: np.random.Generator
) -> pa.Table:
    """Inject skew, nulls and NaNs. Rows are sampled by ID so that existing duplicates stay identical."""
    _, id_indices = np.unique(table[0].to_numpy(), return_inverse=True)
    row_indices = np.arange(len(table))

    def sample_mask(fraction: float) -> np.ndarray:
        return (rng.random(len(table)) < fraction)[id_indices]

    skew_mask = sample_mask(1 / 3)
    columns = {table.column_names[0]: table[0]}
    for column in table.column_names[1:]:
        values = table[column]
        if column in SKEWED_COLUMNS.get(table_name, ()):
            values = values.take(
                np.where(skew_mask, values.is_valid().to_numpy().argmax(), row_indices)
            )
        if column not in NON_NULL_COLUMNS.get(table_name, ()):
            values = values.take(pa.array(row_indices, mask=sample_mask(0.02)))
        if pa.types.is_floating(values.type):
            values = pc.if_else(sample_mask(0.01), np.nan, values)
        columns[column] = values
    return pa.table(columns)
