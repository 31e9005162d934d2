"""Read a job's returned result and persisted outputs as pandas DataFrames."""

import json
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ogive.plans import Job


def parametrize_jobs(*jobs: Job) -> pytest.MarkDecorator:
    """Parametrize a test's ``result`` fixture over the given jobs."""
    return pytest.mark.parametrize(
        "result", jobs, indirect=True, ids=[job.__name__ for job in jobs]
    )


@dataclass(frozen=True)
class JobResult:
    job: Job
    returned: pa.Table
    output_dir: Path

    def by(self, *key: str) -> pd.DataFrame:
        """Return the job's result indexed and sorted by ``key``, which must be unique."""
        return (
            self.returned.to_pandas()
            .set_index(list(key), verify_integrity=True)
            .sort_index()
        )

    def stored(self, name: str) -> pd.DataFrame:
        """Read and concatenate all versions of an output table."""
        versions = sorted((self.output_dir / name).iterdir())
        return pa.concat_tables(
            map(pq.read_table, versions), promote_options="default"
        ).to_pandas()

    def exported(self, name: str) -> pd.DataFrame:
        """Read all part files of a CSV export."""
        return pd.concat(map(pd.read_csv, (self.output_dir / name).glob("*/*.csv")))

    def workspace(self) -> tuple[pd.DataFrame, list[dict]]:
        """Return the latest saved working table, sorted by ``row_id``, and its log."""
        state = json.loads(
            max(
                (self.output_dir / "workspace" / "state").glob("[0-9]*.json")
            ).read_text()
        )
        return (
            pq.read_table(state["working"]["path"]).sort_by("row_id").to_pandas(),
            state["log"],
        )

    def runs(self) -> dict[str, dict]:
        """Return run records by model name, with statistics and metrics flattened. Each must have a saved model."""
        runs_by_model = {}
        for record in self.stored("model_runs").to_dict("records"):
            assert any(self.output_dir.glob(f"**/{record['run_id']}/model.json"))
            entries = (
                *record["statistical_summary"],
                *record["train_metrics"],
                *record["test_metrics"],
            )
            runs_by_model[record["model_name"]] = record | {
                entry["name"]: entry["value"] for entry in entries
            }
        return runs_by_model
