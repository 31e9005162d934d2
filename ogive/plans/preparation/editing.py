"""Jobs that clean and transform subscriber data in a workspace, leaving the source data unchanged.

Each job resumes any existing workspace in its output folder and refuses to add a column that already exists.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import NULL_DOUBLE, literal
from ogive.operators import cleaning, transformations
from ogive.operators.describe import describe_columns
from ogive.operators.steps import apply_steps
from ogive.operators.transformations import Transformation
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from ogive.tables import ROW_ID, read_table, table_path

CLEANING_STEPS = (
    partial(cleaning.drop_missing_rows, column="monthly_spend"),
    partial(cleaning.fill_mean, column="income"),
    partial(cleaning.fill_median, column="age"),
    partial(cleaning.fill_mode, column="plan"),
    partial(cleaning.fill_label, column="city"),
)
FEATURE_TRANSFORMATIONS = (
    Transformation("log", ["income"]),
    Transformation("log1p", ["usage_hours"]),
    Transformation("sqrt", ["tenure_months"]),
    Transformation("cube_root", ["balance"]),
    Transformation("reciprocal", ["income"]),
    Transformation("square", ["age"]),
    Transformation("polynomial", ["tenure_months"], power=3),
    Transformation("interaction", ["age", "income"]),
    Transformation("ratio", ["monthly_spend", "income"]),
    Transformation("log", ["balance"]),
)
FIRST_SESSION_STEPS = (
    partial(cleaning.fill_median, column="income"),
    partial(cleaning.fill_label, column="city"),
    lambda df: transformations.transform(df, Transformation("cube_root", ["balance"])),
)
SECOND_SESSION_STEPS = (
    partial(cleaning.drop_missing_rows, column="churn"),
    cleaning.drop_incomplete_rows,
)


def missing_value_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop subscribers with missing spend, then impute income, age, plan and city so models can use every row.

    Saves the full cleaned table and one log entry per step to ``workspace``, which discards any models
    fitted on the previous revision.
    """
    workspace = Workspace.resume(
        JobOutputs(spark, output_dir).folder / "workspace",
        table_path(data_dir, "subscribers"),
    )
    cleaned = workspace.save(apply_steps(workspace.working, CLEANING_STEPS))
    return cleaned.select(ROW_ID, "monthly_spend", "income", "age", "plan", "city")


def feature_transformations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive ten features. A transformation that is undefined for any value is rejected and yields a null column.

    Saves the table and its log to ``workspace``. Writes rejections to ``refusals``, and summary statistics
    for the source and derived columns to ``before_and_after``.
    """
    outputs = JobOutputs(spark, output_dir)
    workspace = Workspace.resume(
        outputs.folder / "workspace", table_path(data_dir, "subscribers")
    )
    outcomes = transformations.prepare(workspace.working, FEATURE_TRANSFORMATIONS)
    step_result = transformations.apply_accepted_transformations(
        workspace.working, outcomes
    )
    summary_columns = dict.fromkeys(
        name
        for entry in step_result.entries
        for name in (*entry.source_columns, *entry.new_columns)
    )
    transformed, *_ = run_concurrently(
        partial(workspace.save, step_result),
        partial(
            outputs.write,
            "refusals",
            transformations.build_rejections_table(step_result.table, outcomes),
        ),
        lambda: outputs.write(
            "before_and_after",
            describe_columns(step_result.table, list(summary_columns)),
        ),
    )
    new_columns = (spec.new_column for spec in FEATURE_TRANSFORMATIONS)
    return transformed.selectExpr(
        ROW_ID,
        *(
            name if name in transformed.columns else f"{NULL_DOUBLE} AS {name}"
            for name in new_columns
        ),
    )


def power_transformations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply Box-Cox to spend and Yeo-Johnson to balance, then invert both using only the logged lambda.

    Saves the table and its log to ``workspace`` and writes rejections to ``refusals``.
    """
    specs = {
        "spend": Transformation("boxcox", ["monthly_spend"], name="spend_boxcox"),
        "balance": Transformation("yeojohnson", ["balance"], name="balance_yeojohnson"),
    }
    outputs = JobOutputs(spark, output_dir)
    workspace = Workspace.resume(
        outputs.folder / "workspace", table_path(data_dir, "subscribers")
    )
    outcomes = transformations.prepare(workspace.working, list(specs.values()))
    transformed, _ = run_concurrently(
        partial(
            workspace.save,
            transformations.apply_accepted_transformations(workspace.working, outcomes),
        ),
        partial(
            outputs.write,
            "refusals",
            transformations.build_rejections_table(workspace.working, outcomes),
        ),
    )
    logged_parameters = {
        entry.operation: entry.parameters
        for entry in Workspace.open(workspace.folder).log
    }
    select_exprs = []
    for prefix, spec in specs.items():
        exprs = [NULL_DOUBLE] * 3
        if parameters := logged_parameters.get(spec.method):
            inverse_expr = transformations.inverse(spec.method, spec.name, parameters)
            exprs = [literal(float(parameters["lambda"])), spec.name, inverse_expr]
        aliases = f"{spec.method}_lambda", spec.name, f"{prefix}_restored"
        select_exprs += [
            f"{expr} AS {alias}" for expr, alias in zip(exprs, aliases, strict=True)
        ]
    return transformed.selectExpr(ROW_ID, *select_exprs)


def target_transform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which invertible transformations are valid for three candidate targets, and the resulting skewness."""
    targets = ("monthly_spend", "usage_hours", "balance")
    return transformations.evaluate_target_transformations(
        read_table(spark, data_dir, "subscribers"), targets
    ).drop("reason")


def workspace_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run two editing sessions, saving after each step, and return the log.

    The first session applies a trial step and reverts it with a reset. The second relies only on the
    state persisted in ``workspace``. An interrupted job resumes after its last saved step.
    """
    folder = JobOutputs(spark, output_dir).folder / "workspace"
    if not Workspace.exists(folder):
        subscribers = read_table(spark, data_dir, "subscribers").drop(
            "legacy_ref", "notes"
        )
        Workspace.create(
            folder, table_path(data_dir, "subscribers"), subscribers.schema
        )
    first_session = Workspace.open(folder)
    if first_session.revision == 1:
        first_session.save(cleaning.drop_missing_rows(first_session.working, "age"))
    if first_session.revision == 2:
        first_session.reset()
    first_session.catch_up(FIRST_SESSION_STEPS)

    second_session = Workspace.open(folder)
    second_session.catch_up((*FIRST_SESSION_STEPS, *SECOND_SESSION_STEPS))
    return second_session.log_table().selectExpr(
        "step",
        "operation",
        "get(source_columns, 0) AS column_name",
        "rows_before",
        "rows_after",
        "missing_before",
        "missing_after",
    )
