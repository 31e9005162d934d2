"""Registry of run records and storage for their fitted models."""

import json
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.models.model import METADATA_FILE, Model
from ogive.models.runs import Run
from ogive.session import run_concurrently
from ogive.sources.files import Folder
from ogive.sources.outputs import VersionedTable
from ogive.tables import create_small_df
from ogive.validation import require

NO_FILTER = "All"

_METRICS = "array<struct<scale:string, name:string, value:double>>"
RUN_SCHEMA = f"""
    run_id string, workspace_id bigint, created_at timestamp_ntz, task_type string, model_family string,
    model_name string, target string, features array<string>,
    split_config struct<test_size:double, random_state:int, rows_used:bigint, cv_folds:int>,
    preprocessing struct<positive_class:string, threshold:double, classes:array<string>, reference_class:string>,
    tuning struct<search_type:string, scoring:string, best_cv_score:double, runtime_seconds:double>,
    statistical_summary array<struct<name:string, value:double>>, train_metrics {_METRICS}, test_metrics {_METRICS},
    coefficients array<struct<term:string, estimate:double, odds_ratio:double>>,
    importances array<struct<feature:string, importance:double, importance_type:string>>, notes string
"""

_REMOVED = "_REMOVED"


class ModelStore:
    """Stores fitted models by run id. Removal is a soft delete that leaves the model's files in place."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def save(self, model: Model, run_id: str | None = None) -> str:
        """Save a model and return its run id. The id defaults to ``model.identity()``, for which saving is idempotent."""
        run_id = model.identity() if run_id is None else run_id
        if not (self._home(run_id).has(METADATA_FILE) and run_id == model.identity()):
            model.save(self._home(run_id), run_id)
        return run_id

    def load(self, run_id: str) -> Model:
        """Load the model saved for a run."""
        if self._home(run_id).has(_REMOVED):
            raise FileNotFoundError(f"The model of run {run_id} was removed.")
        return Model.load(self._home(run_id), run_id)

    def run_ids(self) -> list[str]:
        """Return the ids of runs whose model is saved and has not been removed."""
        run_folders = {run_id: self._home(run_id) for run_id in self.folder.names()}
        return [
            run_id
            for run_id, folder in run_folders.items()
            if folder.has(METADATA_FILE) and not folder.has(_REMOVED)
        ]

    def remove(self, *run_ids: str) -> None:
        """Soft-delete the models of the given runs, if any. Pass all :meth:`run_ids` to clear the store."""
        for run_id in set(run_ids) & set(self.run_ids()):
            self._home(run_id).write_text(_REMOVED, "")

    def _home(self, run_id: str) -> Folder:
        require(
            re.fullmatch(r"[A-Za-z0-9][\w.-]*", run_id),
            f"Not a usable run id: {run_id!r}.",
        )
        return self.folder / run_id


class RunRegistry:
    """Stores run records for all model types in a common schema, as the source for the comparison tables."""

    def __init__(self, folder: Folder, model_folder: Folder | None = None):
        self._table = VersionedTable(folder / "model_runs")
        self.models = ModelStore(model_folder or folder / "models")

    def record(self, runs: Sequence[Run], workspace_id: int = 0) -> None:
        """Save the runs' models and then append their records, so that no record refers to a missing model."""
        run_concurrently(
            *(partial(self.models.save, run.model, run.run_id) for run in runs)
        )
        self.append(
            create_small_df(
                self._table.folder.spark,
                [run.record(workspace_id) for run in runs],
                RUN_SCHEMA,
            )
        )

    def append(self, records_df: DataFrame) -> None:
        """Append the records whose ``run_id`` is not already registered."""
        self._table.append_new(records_df, ["run_id"])

    def clear(self) -> None:
        """Replace the run table with an empty version and soft-delete all models."""
        self._table.write(
            create_small_df(self._table.folder.spark, [], RUN_SCHEMA), whole=True
        )
        self.models.remove(*self.models.run_ids())

    def facts(self, run_id: str) -> dict[str, object]:
        """Return a run's metrics, keyed by names such as ``test_rmse``, merged with its model settings."""
        record = self.runs().where(F.col("run_id") == run_id).first()
        require(record, f"No run {run_id} is recorded.")
        metrics = {
            entry.name: entry.value
            for entry in (*record.train_metrics, *record.test_metrics)
        }
        return metrics | json.loads(record.notes)["settings"]

    def runs(
        self,
        task_type: str = NO_FILTER,
        target: str = NO_FILTER,
        model_family: str = NO_FILTER,
    ) -> DataFrame:
        """Return the run records that exactly match all given filters."""
        records_df = self._table.all_parts()
        for column, value in {
            "task_type": task_type,
            "target": target,
            "model_family": model_family,
        }.items():
            records_df = (
                records_df
                if value == NO_FILTER
                else records_df.where(F.col(column) == value)
            )
        return records_df
