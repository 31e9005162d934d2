"""Jobs that fit statistical models on an 80% training split of the complete cases and test their coefficients.

A job that records its run appends to ``model_runs`` and saves the model in ``models`` under the run's id.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.models.components import evaluate_component_regressions
from ogive.models.evaluation import (
    classification_report,
    evaluate,
    hold_out,
    score_splits,
)
from ogive.models.registry import RunRegistry
from ogive.models.runs import (
    Run,
    run_statistical,
    run_transformed_target,
    run_with_best_threshold,
)
from ogive.models.statistical import complete_rows, fit_statistical
from ogive.models.target import Target
from ogive.operators import cleaning, metrics, transformations
from ogive.operators.outliers.distance import iqr_outliers
from ogive.operators.sampling import SplitConfig
from ogive.operators.steps import LOG_SCHEMA, apply_steps
from ogive.operators.transformations import Transformation
from ogive.plans import studies
from ogive.plans.studies import (
    CHURN_TARGET,
    CHURN_FEATURES,
    HOLDOUT_SPLIT,
    STRATIFIED_HOLDOUT_SPLIT,
    HOLDOUT_SPLIT_CEIL,
    SPEND_TARGET,
    SPEND_FEATURES,
)
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from ogive.tables import read_table, create_small_df, table_path

FIT_STATISTICS = ("R-squared", "Adjusted R-squared", "F-statistic", "AIC", "BIC")
Z_TEST_COLUMNS = ("term", "estimate", "std_error", "statistic AS z_value", "p_value")
RATE_RATIO_COLUMNS = (
    "ratio AS incidence_rate_ratio",
    "ratio_ci_lower AS irr_ci_lower",
    "ratio_ci_upper AS irr_ci_upper",
)

PREPARATION_STEPS = (
    partial(cleaning.drop_missing_rows, column="monthly_spend"),
    *(
        partial(cleaning.fill_median, column=name)
        for name in ("income", "tenure_months", "usage_hours")
    ),
    partial(cleaning.fill_label, column="plan"),
    lambda df: transformations.transform(df, Transformation("cube_root", ["income"])),
    lambda df: iqr_outliers(df, ["income"]).as_column("income_outlier"),
)

# Model variants for the end-to-end analysis: name -> (features, training row filter).
MODEL_VARIANTS = {
    "baseline": (SPEND_FEATURES, "true"),
    "transformed": (
        ("income_cuberoot", "tenure_months", "usage_hours", "plan"),
        "true",
    ),
    "unflagged": (SPEND_FEATURES, "NOT income_outlier"),
}


def ols_regression_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an OLS regression of monthly spend, with a t-test and confidence interval per term. Records the run."""
    subscribers = read_table(spark, data_dir, "subscribers")
    features = ("age", "income", "tenure_months", "usage_hours", "plan", "channel")
    coefficients = _fit_and_record(
        JobOutputs(spark, output_dir),
        subscribers,
        SPEND_TARGET,
        features,
        "ols",
        HOLDOUT_SPLIT,
    )
    return coefficients.selectExpr(
        "term",
        "estimate",
        "std_error",
        "statistic AS t_value",
        "p_value",
        "ci_lower",
        "ci_upper",
    )


def logistic_regression_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of churn, with an odds ratio per term. Records the run."""
    subscribers = read_table(spark, data_dir, "subscribers")
    coefficients = _fit_and_record(
        JobOutputs(spark, output_dir),
        subscribers,
        CHURN_TARGET,
        CHURN_FEATURES,
        "logit",
        HOLDOUT_SPLIT,
    )
    return coefficients.selectExpr(
        *Z_TEST_COLUMNS,
        *(
            f"ratio{suffix} AS odds_ratio{suffix}"
            for suffix in ("", "_ci_lower", "_ci_upper")
        ),
    )


def multinomial_logit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multinomial logit model of account plan type, with the starter plan as the reference class.

    Records the run and writes the test ``confusion_matrix`` with per-class metrics.
    """
    accounts = read_table(spark, data_dir, "accounts")
    outputs = JobOutputs(spark, output_dir)
    target = replace(
        studies.PLAN_TYPE_TARGET, classes=("starter", "corporate", "growth")
    )
    coefficients = _fit_and_record(
        outputs,
        accounts,
        target,
        studies.ACCOUNT_FEATURES,
        "multinomial_logit",
        STRATIFIED_HOLDOUT_SPLIT,
    )
    return coefficients.selectExpr(
        "class_label", *Z_TEST_COLUMNS, "ci_lower", "ci_upper", "ratio AS odds_ratio"
    )


def ordinal_logit_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a proportional-odds model of the ordinal satisfaction level and return its slopes and cutpoints.

    Records the run. Writes the test ``confusion_matrix``, and ``unlisted_labels`` for responses outside the defined levels.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    outputs = JobOutputs(spark, output_dir)
    target = studies.SATISFACTION_TARGET
    features = studies.RESPONSE_FEATURES
    coefficients, _ = run_concurrently(
        partial(
            _fit_and_record,
            outputs,
            responses,
            target,
            features,
            "ordinal_logit",
            STRATIFIED_HOLDOUT_SPLIT,
        ),
        partial(outputs.write, "unlisted_labels", target.unlisted_labels(responses)),
    )
    return coefficients.selectExpr(*Z_TEST_COLUMNS, "ratio AS odds_ratio", "cutpoint")


def poisson_regression_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Poisson regression of claim counts, with an incidence rate ratio per term. Records the run."""
    policies = read_table(spark, data_dir, "policies")
    outputs = JobOutputs(spark, output_dir)
    coefficients = _fit_and_record(
        outputs,
        policies,
        studies.CLAIMS_TARGET,
        studies.POLICY_FEATURES,
        "poisson",
        HOLDOUT_SPLIT_CEIL,
    )
    return coefficients.selectExpr(*Z_TEST_COLUMNS, *RATE_RATIO_COLUMNS)


def negative_binomial_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a negative binomial regression of overdispersed claim counts, estimating the dispersion. Records the run."""
    policies = read_table(spark, data_dir, "policies")
    outputs = JobOutputs(spark, output_dir)
    coefficients = _fit_and_record(
        outputs,
        policies,
        studies.CLAIMS_TARGET,
        studies.POLICY_FEATURES,
        "negative_binomial",
        HOLDOUT_SPLIT_CEIL,
    )
    return coefficients.selectExpr(*Z_TEST_COLUMNS, *RATE_RATIO_COLUMNS)


def logistic_threshold_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the churn classification threshold that maximizes training F1 and evaluate it on the test set.

    Records the run with its threshold, and writes ``confusion_matrices`` and ``test_curves``.
    """
    outputs = JobOutputs(spark, output_dir)
    df = complete_rows(
        read_table(spark, data_dir, "subscribers"), CHURN_TARGET, CHURN_FEATURES
    )
    with hold_out(df, CHURN_TARGET, HOLDOUT_SPLIT) as holdout:
        run = run_with_best_threshold(holdout, CHURN_TARGET, CHURN_FEATURES)
        metric_rows = [
            {"split": split, "threshold": run.model.threshold, **split_metrics}
            for split, split_metrics in run.metrics.items()
        ]
        confusion_counts = create_small_df(
            spark,
            metric_rows,
            "split string, tp bigint, fp bigint, tn bigint, fn bigint",
        )
        scored_df = score_splits(holdout.test, [run.model], "split")
        curve_columns = ("threshold", "tp", "fp", "tpr", "fpr", "precision")
        run_concurrently(
            lambda: outputs.write(
                "test_curves",
                metrics.compute_threshold_curves(scored_df, ["part"]).select(
                    *curve_columns
                ),
            ),
            partial(outputs.write, "confusion_matrices", confusion_counts),
            partial(RunRegistry(outputs.folder).record, [run]),
            partial(outputs.warn, run.inference.warnings),
        )
    metrics_schema = (
        "accuracy double, precision double, recall double, f1 double, roc_auc double"
    )
    return create_small_df(
        spark,
        metric_rows,
        f"split string, row_count bigint, threshold double, {metrics_schema}",
    )


def transformed_target_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit models of raw, log and square-root spend, and compare them on the original scale.

    A transformation is skipped if any spend value is outside its domain. Records the runs, and writes
    ``transformation_log``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return _compare_target_transformations(
        JobOutputs(spark, output_dir), subscribers, ("log", "sqrt")
    ).drop("uninvertible_rows")


def power_target_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit models of raw, Box-Cox and Yeo-Johnson transformed spend, and compare them on the original scale.

    Each lambda is estimated by maximum likelihood on the training set. ``uninvertible_rows`` counts the test
    predictions that cannot be inverse-transformed, which are excluded from the original-scale metrics.
    Records the runs, and writes ``transformation_log`` with each lambda.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    return _compare_target_transformations(
        JobOutputs(spark, output_dir), subscribers, transformations.POWER_METHODS
    )


def clean_transform_fit_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an end-to-end spend analysis to test whether handling income outliers improves a linear model.

    Saves the prepared table and its log in ``workspace``, records three runs and exports ``comparison`` as CSV.
    """
    outputs = JobOutputs(spark, output_dir)
    workspace = Workspace.resume(
        outputs.folder / "workspace", table_path(data_dir, "subscribers")
    )
    prepared_df = workspace.save(apply_steps(workspace.working, PREPARATION_STEPS))
    df = SPEND_TARGET.usable_rows(
        prepared_df, (*SPEND_FEATURES, "income_cuberoot", "income_outlier")
    )
    with hold_out(df, SPEND_TARGET, HOLDOUT_SPLIT) as holdout:

        def run_variant(name: str, features: Sequence[str], train_filter: str) -> Run:
            inference = fit_statistical(
                holdout.train.where(train_filter), SPEND_TARGET, features, "ols"
            )
            model = replace(inference.model, name=name)
            eval_holdout = replace(
                holdout, rows=holdout.rows.where(f"split = 'test' OR {train_filter}")
            )
            return Run(
                model, holdout.split, *evaluate(eval_holdout, [model]), inference
            )

        runs = run_concurrently(
            *(
                partial(run_variant, name, *variant)
                for name, variant in MODEL_VARIANTS.items()
            )
        )
    ranked_metrics = sorted(
        (run.flat_metrics() for run in runs), key=lambda row: row.get("test_rmse", 0)
    )
    comparison = create_small_df(
        spark,
        [row | {"rank": rank} for rank, row in enumerate(ranked_metrics, 1)],
        "model_name string, train_rows bigint, train_rmse double, test_rmse double, test_r2 double, rank int",
    )
    run_concurrently(
        partial(RunRegistry(outputs.folder, workspace.model_folder).record, runs),
        partial(outputs.export_csv, "comparison", comparison),
    )
    return comparison


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate principal component regressions on the correlated readings, to choose the number of components."""
    measurements = read_table(spark, data_dir, "measurements")
    return evaluate_component_regressions(
        measurements, Target("target_value"), studies.MEASUREMENT_COLUMNS, HOLDOUT_SPLIT
    )


def _fit_and_record(
    outputs: JobOutputs,
    table: DataFrame,
    target: Target,
    features: Sequence[str],
    family: str,
    split: SplitConfig,
) -> DataFrame:
    with hold_out(complete_rows(table, target, features), target, split) as holdout:
        run = run_statistical(holdout, target, features, family)
        coefficients = run.inference.coefficient_table(outputs.spark)
        write_tasks = [
            partial(RunRegistry(outputs.folder).record, [run]),
            partial(outputs.write, "coefficients", coefficients),
            partial(outputs.warn, run.inference.warnings),
        ]
        if target.has_many_classes:
            write_tasks.append(
                lambda: outputs.write(
                    "confusion_matrix", classification_report(holdout.test, [run.model])
                )
            )
        run_concurrently(*write_tasks)
    return coefficients


def _compare_target_transformations(
    outputs: JobOutputs, subscribers: DataFrame, methods: Sequence[str]
) -> DataFrame:
    domain_checks = transformations.prepare(
        subscribers, [Transformation(method, [SPEND_TARGET.name]) for method in methods]
    )
    valid_transformations = [
        Transformation(check.transformation.method, [SPEND_TARGET.name])
        for check in domain_checks
        if not check.refusal
    ]
    with hold_out(
        complete_rows(subscribers, SPEND_TARGET, SPEND_FEATURES),
        SPEND_TARGET,
        HOLDOUT_SPLIT,
    ) as holdout:
        # Every row must be in a transformation's domain, but lambda is fitted on training rows only to avoid leakage.
        fit_results = (
            transformations.prepare(holdout.train, valid_transformations)
            if valid_transformations
            else []
        )
        valid_results = [result for result in fit_results if not result.refusal]
        runs = run_concurrently(
            partial(run_statistical, holdout, SPEND_TARGET, SPEND_FEATURES, "ols"),
            *(
                partial(
                    run_transformed_target,
                    holdout,
                    SPEND_TARGET,
                    SPEND_FEATURES,
                    result,
                )
                for result in valid_results
            ),
        )
    log_df = create_small_df(
        outputs.spark, [asdict(result.entry) for result in valid_results], LOG_SCHEMA
    )
    run_concurrently(
        partial(RunRegistry(outputs.folder).record, runs),
        partial(outputs.write, "transformation_log", log_df),
    )

    rows = []
    for method, run in zip(
        ["none", *(result.entry.operation for result in valid_results)],
        runs,
        strict=True,
    ):
        fit_stats = [run.inference.statistics[name] for name in FIT_STATISTICS]
        metrics_by_scale = run.metrics, run.original_metrics or run.metrics
        test_metrics = (
            scale_metrics["test"].get(name)
            for scale_metrics in metrics_by_scale
            for name in ("rmse", "mae", "r2")
        )
        rows.append(
            (
                method,
                *fit_stats,
                *test_metrics,
                metrics_by_scale[1]["test"].get("uninvertible_rows", 0),
            )
        )
    return create_small_df(
        outputs.spark,
        rows,
        "method string, r_squared double, adj_r_squared double, f_statistic double, aic double, bic double, "
        "test_rmse double, test_mae double, test_r2 double, "
        "original_rmse double, original_mae double, original_r2 double, uninvertible_rows bigint",
    )
