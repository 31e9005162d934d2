"""Jobs that run regression diagnostics and check model assumptions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import columns, quoted
from ogive.models import diagnostics
from ogive.models.diagnostics import InfluenceThreshold
from ogive.models.evaluation import hold_out
from ogive.models.runs import run_statistical
from ogive.models.sensitivity import run_sensitivity_analysis
from ogive.models.statistical import complete_rows, fit_statistical
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.profiling import get_data_columns
from ogive.operators.sampling import with_split
from ogive.plans.studies import (
    CLAIMS_TARGET,
    HOLDOUT_SPLIT,
    HOLDOUT_SPLIT_CEIL,
    POLICY_FEATURES,
    SPEND_TARGET,
    SPEND_FEATURES,
)
from ogive.session import (
    WIDE_PROJECTION_SETTINGS,
    cached,
    checkpoint,
    run_concurrently,
    temporary_default_settings,
)
from ogive.sources.outputs import JobOutputs
from ogive.tables import ROW_ID, read_table

INFLUENCE_MEASURES = (
    "fitted_value",
    "residual",
    "leverage",
    "standardized_residual",
    "studentized_residual",
    "cooks_distance",
    "dffits",
    "max_abs_dfbetas",
    "influential",
)
SENSITIVITY_RULES = {
    "studentized": InfluenceThreshold("studentized_residual", 2),
    "leverage": InfluenceThreshold("leverage", "3p/n"),
    "cooks_relative": InfluenceThreshold("cooks_distance", "4/n"),
    "cooks_fixed": InfluenceThreshold("cooks_distance", 1),
}


def ols_influence_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each training row's influence on the OLS spend model and flag influential rows.

    Writes ``influence``, which adds per-term DFBETAS and the individual flags, ``influential_rows`` with
    their source values, and the ten ``largest_cooks_distances``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    outputs = JobOutputs(spark, output_dir)
    train_df = with_split(
        filter_complete_cases(subscribers, [SPEND_TARGET.name, *SPEND_FEATURES]),
        HOLDOUT_SPLIT,
    ).where("split = 'train'")
    with cached(train_df.select(SPEND_TARGET.name, *SPEND_FEATURES)) as model_input_df:
        model = fit_statistical(
            model_input_df, SPEND_TARGET, SPEND_FEATURES, "ols"
        ).model
        row_count = model_input_df.count()
    influence_df = diagnostics.compute_influence(train_df, model, count=row_count).drop(
        "split"
    )
    # Checkpoint so the measures are computed once for all three tables. Keep source values only for influential rows.
    source_columns_sql = ", ".join(map(quoted, get_data_columns(subscribers)))
    nested_df = influence_df.selectExpr(
        f"* EXCEPT ({source_columns_sql})",
        f"IF(influential, struct({source_columns_sql}), NULL) AS source",
    )
    with temporary_default_settings(spark, WIDE_PROJECTION_SETTINGS):
        nested_df = checkpoint(nested_df)
    measures_df = nested_df.select(ROW_ID, *INFLUENCE_MEASURES)
    ranked_df = measures_df.where("cooks_distance IS NOT NULL").orderBy(
        *columns("-cooks_distance", ROW_ID)
    )
    written_df, *_ = outputs.write_all(
        influence=nested_df.drop("source"),
        influential_rows=nested_df.where("influential").select(
            ROW_ID, "source.*", *INFLUENCE_MEASURES
        ),
        largest_cooks_distances=ranked_df.limit(10),
    )
    return written_df.select(*measures_df.columns)


def influence_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Mapping[str, InfluenceThreshold] = SENSITIVITY_RULES,
) -> DataFrame:
    """Measure how the linear spend model changes when the training rows flagged by each rule are excluded.

    Writes ``flagged_rows``, with the rule and the source values. The subscribers table is not modified.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    features = ("income", "tenure_months", "usage_hours")
    df = with_split(
        filter_complete_cases(subscribers, [SPEND_TARGET.name, *features]),
        HOLDOUT_SPLIT,
    )
    sensitivity = run_sensitivity_analysis(df, SPEND_TARGET, features, rules)
    JobOutputs(spark, output_dir).write("flagged_rows", sensitivity.flagged_rows)
    return sensitivity.estimates


def residual_qq_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute Q-Q plot points for the spend model's residuals, to check them for normality.

    Writes ``residuals`` with the values for residuals-vs-fitted and scale-location plots.
    """
    df = complete_rows(
        read_table(spark, data_dir, "subscribers"), SPEND_TARGET, SPEND_FEATURES
    )
    with hold_out(df, SPEND_TARGET, HOLDOUT_SPLIT) as holdout:
        model = fit_statistical(
            holdout.train, SPEND_TARGET, SPEND_FEATURES, "ols"
        ).model
        plot_df = diagnostics.residuals(holdout.train, model).drop(
            "split", SPEND_TARGET.name, *SPEND_FEATURES
        )
        residuals = JobOutputs(spark, output_dir).write("residuals", plot_df)
    return diagnostics.normal_qq(residuals)


def multicollinearity_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect collinear subscriber predictors, whose coefficient estimates would be unstable.

    Writes the ``correlations`` of all design matrix columns, and ``warnings`` about the condition number.
    """
    numeric_features = (
        "age",
        "income",
        "tenure_months",
        "usage_hours",
        "monthly_spend",
        "prior_monthly_spend",
    )
    collinearity = diagnostics.compute_collinearity(
        read_table(spark, data_dir, "subscribers"),
        (*numeric_features, "plan", "channel"),
    )
    outputs = JobOutputs(spark, output_dir)
    run_concurrently(
        partial(outputs.write, "correlations", collinearity.correlations),
        partial(outputs.warn, collinearity.warnings),
    )
    return collinearity.inflation


def count_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Poisson and negative binomial models of claim counts, to check whether Poisson is adequate."""
    df = complete_rows(
        read_table(spark, data_dir, "policies"), CLAIMS_TARGET, POLICY_FEATURES
    )
    with hold_out(df, CLAIMS_TARGET, HOLDOUT_SPLIT_CEIL) as holdout:
        fit = partial(run_statistical, holdout, CLAIMS_TARGET, POLICY_FEATURES)
        runs = run_concurrently(
            partial(fit, "poisson"), partial(fit, "negative_binomial")
        )
        return diagnostics.compare_count_fits(holdout, runs)
