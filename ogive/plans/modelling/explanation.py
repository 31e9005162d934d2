"""Model explainability jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.models import explain
from ogive.models.evaluation import hold_out
from ogive.models.model import Model
from ogive.models.registry import RunRegistry
from ogive.models.runs import coefficients, train_and_evaluate_models
from ogive.models.target import Target
from ogive.models.training import ModelSpec, Trainer, fit_models
from ogive.operators.encoding import UNSCALED_PREPROCESSING, Preprocessing
from ogive.operators.sampling import sample_rows
from ogive.plans.studies import (
    CHURN_TARGET,
    CHURN_FEATURES,
    STRATIFIED_HOLDOUT_SPLIT,
    HOLDOUT_SPLIT_CEIL,
    MEASUREMENT_COLUMNS,
    REQUEST_FEATURES,
    SPEND_TARGET,
    SPEND_FEATURES,
)
from ogive.session import cached, checkpoint, run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import read_table, create_small_df

TREE_FEATURES = ("tenure_months", "usage_hours", "support_tickets")
TOP_FEATURES = 20
ICE_ROWS = 50


def penalized_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of ridge and lasso spend models and a logistic churn model, on a common scale."""
    subscribers = read_table(spark, data_dir, "subscribers")
    regressors, classifiers = run_concurrently(
        partial(
            fit_models,
            subscribers,
            SPEND_TARGET,
            REQUEST_FEATURES,
            [ModelSpec("ridge"), ModelSpec("lasso")],
        ),
        partial(
            fit_models,
            subscribers,
            CHURN_TARGET,
            REQUEST_FEATURES,
            [ModelSpec("logistic")],
        ),
    )
    rows = [
        (model.name, row["term"], row["estimate"], row["odds_ratio"])
        for model in (*regressors, *classifiers)
        for row in coefficients(model)
    ]
    return create_small_df(
        spark,
        rows,
        "model_name string, term string, coefficient double, odds_ratio double",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the increase in a linear spend model's test error when each feature is permuted.

    Appends the run, with its importances, to ``model_runs``.
    """
    features = ("age", "income", "tenure_months", "usage_hours", "plan")
    with hold_out(
        SPEND_TARGET.usable_rows(read_table(spark, data_dir, "subscribers"), features),
        SPEND_TARGET,
        HOLDOUT_SPLIT_CEIL,
    ) as holdout:
        (run,) = train_and_evaluate_models(
            holdout,
            SPEND_TARGET,
            features,
            [ModelSpec("linear")],
            Preprocessing(scale=False, drop_first=True),
        )
        importances = explain.permutation_importance(holdout.test, run.model)
    run.permutation_importances = {
        row.feature: row.importance for row in importances.collect()
    }
    RunRegistry(JobOutputs(spark, output_dir).folder).record([run])
    return importances


def classifier_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in a logistic churn model's test accuracy when each feature is permuted."""
    df = CHURN_TARGET.usable_rows(
        read_table(spark, data_dir, "subscribers"), CHURN_FEATURES
    )
    with hold_out(df, CHURN_TARGET, STRATIFIED_HOLDOUT_SPLIT) as holdout:
        (fit_result,) = Trainer(
            holdout.train, CHURN_TARGET, CHURN_FEATURES, [ModelSpec("logistic")]
        ).fit()
        return explain.permutation_importance(
            holdout.test, fit_result.model, scoring="accuracy"
        )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by impurity-based importance in random forest and gradient boosting spend models.

    Writes each model's ``top_features``.
    """
    features = ("age", "income", "tenure_months", "usage_hours", "usage_change", "plan")
    specs = [ModelSpec("random_forest"), ModelSpec("gradient_boosting")]
    models = fit_models(
        read_table(spark, data_dir, "subscribers"),
        SPEND_TARGET,
        features,
        specs,
        UNSCALED_PREPROCESSING,
    )
    ranking = explain.rank_impurity_importances(spark, models)
    JobOutputs(spark, output_dir).write(
        "top_features", ranking.where(f"rank <= {TOP_FEATURES}")
    )
    return ranking


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of churn probability on each feature, averaged over all subscribers."""
    with _fit_churn_model(spark, data_dir) as (df, model):
        return explain.partial_dependence(df, model, CHURN_FEATURES)


def partial_dependence_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-way partial dependence of churn probability on tenure and usage, over all subscribers."""
    with _fit_churn_model(spark, data_dir) as (df, model):
        surface = explain.partial_dependence_2d(
            df, model, "tenure_months", "usage_hours"
        )
    return surface.withColumnsRenamed(
        {"first_index": "tenure_index", "second_index": "usage_index"}
    )


def ice_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves of churn over usage for 50 sampled subscribers."""
    with _fit_churn_model(spark, data_dir) as (df, model):
        return explain.ice_curves(
            checkpoint(sample_rows(df, ICE_ROWS)), model, "usage_hours"
        )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readable rules from a shallow churn decision tree, with each node's row count and churn rate."""
    return explain.extract_tree_rules(
        spark, _fit_churn_tree(spark, data_dir)
    ).selectExpr(
        "* EXCEPT (rule, estimate)",
        "rint(estimate * row_count) / row_count AS positive_rate",
        "INT(2 * rint(estimate * row_count) > row_count) AS predicted_class",
    )


def regression_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rules from a shallow regression tree that segments subscribers by monthly spend."""
    subscribers = read_table(spark, data_dir, "subscribers")
    (model,) = fit_models(
        subscribers,
        SPEND_TARGET,
        SPEND_FEATURES,
        [ModelSpec("decision_tree", depth=4)],
        UNSCALED_PREPROCESSING,
    )
    return explain.extract_tree_rules(spark, model).withColumnRenamed(
        "estimate", "mean_spend"
    )


def multiclass_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rules from a shallow decision tree that predicts a measurement's site from its readings.

    The site classes are inferred from the data. ``shares`` holds each node's class proportions.
    """
    measurements = read_table(spark, data_dir, "measurements")
    site_target = Target.of_classes(measurements, "site")
    (model,) = fit_models(
        measurements,
        site_target,
        MEASUREMENT_COLUMNS,
        [ModelSpec("decision_tree", depth=3)],
        UNSCALED_PREPROCESSING,
    )
    shares_expr = f"map_from_arrays({site_target.class_texts}, estimate) AS shares"
    return explain.extract_tree_rules(spark, model).selectExpr(
        "* EXCEPT (estimate)", shares_expr
    )


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's churn probability and its root-to-leaf decision path."""
    requests = (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", *TREE_FEATURES)
        .distinct()
    )
    paths_df = explain.decision_paths(requests, _fit_churn_tree(spark, data_dir))
    return paths_df.selectExpr(
        "request_id", "path", "leaf_id", "leaf_rows", "estimate AS probability"
    )


@contextmanager
def _fit_churn_model(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, Model]]:
    with cached(
        CHURN_TARGET.usable_rows(
            read_table(spark, data_dir, "subscribers"), CHURN_FEATURES
        )
    ) as df:
        yield df, *fit_models(df, CHURN_TARGET, CHURN_FEATURES, [ModelSpec("logistic")])


def _fit_churn_tree(spark: SparkSession, data_dir: str) -> Model:
    subscribers = read_table(spark, data_dir, "subscribers")
    return fit_models(
        subscribers,
        CHURN_TARGET,
        TREE_FEATURES,
        [ModelSpec("decision_tree", depth=4)],
        UNSCALED_PREPROCESSING,
    )[0]
