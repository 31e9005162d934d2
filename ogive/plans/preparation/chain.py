"""A chain of separate jobs over one persisted workspace. The jobs share state only through the workspace folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.models.evaluation import hold_out
from ogive.models.registry import RunRegistry
from ogive.models.runs import run_statistical
from ogive.models.statistical import complete_rows
from ogive.operators import cleaning
from ogive.operators.outliers.distance import iqr_outliers
from ogive.operators.profiling import get_data_columns
from ogive.operators.steps import StepResult, Step, missing_cells
from ogive.plans.studies import HOLDOUT_SPLIT, SPEND_TARGET
from ogive.sources.files import Folder
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from ogive.tables import create_small_df, table_path

FEATURES = ("income", "usage_hours", "income_outlier")
STATE_SCHEMA = """
    job int, working_rows bigint, working_columns int, missing_cells bigint, logged_edits int,
    saved_runs int, saved_models int, test_rmse double
"""


def workspace_job_chain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upload, clean, flag outliers, fit, impute, refit and reset, reporting the ``workspace`` state after each job.

    An edit or a reset discards the saved models and keeps the run records. An upload clears both.
    """
    folder = JobOutputs(spark, output_dir).folder / "workspace"
    jobs = (
        partial(_upload, table_path(data_dir, "subscribers")),
        partial(
            _apply_edit, partial(cleaning.drop_missing_rows, column=SPEND_TARGET.name)
        ),
        partial(_apply_edit, _flag_extreme_incomes),
        _fit_and_record,
        partial(_apply_edit, partial(cleaning.fill_median, column="income")),
        _fit_and_record,
        lambda folder: Workspace.open(folder).reset(),
    )
    states = []
    for job_number, job in enumerate(jobs, 1):
        job(folder)
        states.append((job_number, *_summarize_stored_state(folder)))
    return create_small_df(spark, states, STATE_SCHEMA)


def _open_registry(workspace: Workspace) -> RunRegistry:
    return RunRegistry(workspace.folder, workspace.model_folder)


def _upload(source: str, folder: Folder) -> None:
    _open_registry(Workspace.create(folder, source)).clear()


def _apply_edit(step: Step, folder: Folder) -> None:
    workspace = Workspace.open(folder)
    workspace.save(step(workspace.working))


def _flag_extreme_incomes(table: DataFrame) -> StepResult:
    flagged = iqr_outliers(table, ["income"]).as_column("income_outlier")
    return StepResult(
        flagged.table.withColumn(
            "income_outlier", flagged.table.income_outlier.cast("int")
        ),
        flagged.entries,
    )


def _fit_and_record(folder: Folder) -> None:
    workspace = Workspace.open(folder)
    with hold_out(
        complete_rows(workspace.working, SPEND_TARGET, FEATURES),
        SPEND_TARGET,
        HOLDOUT_SPLIT,
    ) as holdout:
        _open_registry(workspace).record(
            [run_statistical(holdout, SPEND_TARGET, FEATURES, "ols")]
        )


def _summarize_stored_state(folder: Folder) -> tuple:
    workspace = Workspace.open(folder)
    working_df = workspace.working
    registry = _open_registry(workspace)
    columns = get_data_columns(working_df)
    run_ids = registry.models.run_ids()
    row_count, missing_count = working_df.selectExpr(
        "count(*)", f"coalesce(sum({missing_cells(working_df, columns)}), 0)"
    ).first()
    test_rmse = registry.facts(run_ids[0]).get("test_rmse") if run_ids else None
    return (
        row_count,
        len(columns),
        missing_count,
        len(workspace.log),
        registry.runs().count(),
        len(run_ids),
        test_rmse,
    )
