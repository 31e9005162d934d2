"""Jobs that load a saved run by ID. Each trains and saves its runs first, then uses only the persisted models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import literal
from ogive.models import explain, scoring, selection
from ogive.models.evaluation import hold_out
from ogive.models.registry import RunRegistry
from ogive.models.runs import train_and_evaluate_models
from ogive.models.training import ModelSpec, fit_models
from ogive.operators.encoding import UNSCALED_PREPROCESSING
from ogive.plans.studies import (
    CHURN_TARGET,
    CHURN_FEATURES,
    STRATIFIED_HOLDOUT_SPLIT,
    HOLDOUT_SPLIT_CEIL,
    SPEND_TARGET,
    SPEND_FEATURES,
)
from ogive.session import cached, run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import read_table

TREE_DEPTH_GRID = {"decision_tree": {"depth": (2, 4, 6, None)}}


def saved_run_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score each request with a churn decision tree whose depth was tuned by cross-validated F1.

    Pass the ``run_id`` of a tree already recorded in the output folder to skip training. Predictions are
    appended to ``prediction_log`` once per run and request.
    """
    outputs = JobOutputs(spark, output_dir)
    registry = RunRegistry(outputs.folder)
    run_id = run_id or _record_tuned_tree(
        read_table(spark, data_dir, "subscribers"), registry
    )
    requests = read_table(spark, data_dir, "score_requests")
    scored = scoring.score_with_run(
        requests, registry.models, run_id, outputs.table("prediction_log")
    )
    run_metadata = registry.facts(run_id)
    return scored.selectExpr(
        "request_id",
        f"BIGINT({literal(run_metadata['train_row_count'])}) AS train_rows",
        f"INT({literal(run_metadata.get('depth'))}) AS max_depth",
        "probability",
        "threshold",
        "predicted_class",
    )


def saved_run_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute impurity-based and test-set permutation importances for a saved gradient boosting model of spend.

    Both are stored in the run's record in ``model_runs``.
    """
    features = ("age", "income", "tenure_months", "usage_hours", "plan")
    registry = RunRegistry(JobOutputs(spark, output_dir).folder)
    with hold_out(
        SPEND_TARGET.usable_rows(read_table(spark, data_dir, "subscribers"), features),
        SPEND_TARGET,
        HOLDOUT_SPLIT_CEIL,
    ) as holdout:
        (run,) = train_and_evaluate_models(
            holdout,
            SPEND_TARGET,
            features,
            [ModelSpec("gradient_boosting")],
            UNSCALED_PREPROCESSING,
        )
        run.run_id = registry.models.save(run.model)
        importances = explain.compare_importances(
            holdout.test, registry.models.load(run.run_id)
        )
    permutation_importances = importances.where(
        "importance_type = 'permutation'"
    ).select("feature", "importance")
    run.permutation_importances = dict(permutation_importances.collect())
    registry.record([run])
    metrics = run.flat_metrics()
    return importances.selectExpr(
        "*",
        f"BIGINT({metrics['train_rows']}) AS train_rows",
        f"{literal(metrics['test_rmse'])} AS test_rmse",
    )


def saved_run_dependence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the partial dependence of spend on each feature for saved linear and gradient boosting models."""
    subscribers = read_table(spark, data_dir, "subscribers")
    store = RunRegistry(JobOutputs(spark, output_dir).folder).models
    models = fit_models(
        subscribers,
        SPEND_TARGET,
        SPEND_FEATURES,
        [ModelSpec("linear"), ModelSpec("gradient_boosting")],
        UNSCALED_PREPROCESSING,
    )
    with cached(subscribers.select(*SPEND_FEATURES)) as features_df:

        def compute_dependence(run_id: str) -> DataFrame:
            model = store.load(run_id)
            curves = explain.partial_dependence(
                features_df, model, model.encoder.features
            )
            return curves.selectExpr(f"{literal(model.name)} AS model_name", "*")

        return reduce(
            DataFrame.union,
            run_concurrently(
                *(partial(compute_dependence, store.save(model)) for model in models)
            ),
        )


def _record_tuned_tree(subscribers: DataFrame, registry: RunRegistry) -> str:
    """Tune and record a churn tree. Return its identity as the run ID, so retraining on the same rows is idempotent."""
    with hold_out(
        CHURN_TARGET.usable_rows(subscribers, CHURN_FEATURES),
        CHURN_TARGET,
        STRATIFIED_HOLDOUT_SPLIT,
    ) as holdout:
        (tuning_result,) = selection.tune(
            holdout,
            CHURN_TARGET,
            CHURN_FEATURES,
            list(TREE_DEPTH_GRID),
            "f1",
            grids=TREE_DEPTH_GRID,
        )
    tuning_result.run.run_id = tuning_result.run.model.identity()
    registry.record([tuning_result.run])
    return tuning_result.run.run_id
