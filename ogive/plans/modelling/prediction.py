"""Batch scoring jobs. Jobs that save a model to ``models`` score with the reloaded copy.

A model's identity is its run ID, so rerunning on the same data reuses that ID and appends nothing to the log.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import case_when, literal
from ogive.models import scoring
from ogive.models.evaluation import hold_out
from ogive.models.intervals import bootstrap_intervals, with_intervals
from ogive.models.model import Model
from ogive.models.nearest import predict_value_and_class
from ogive.models.registry import ModelStore
from ogive.models.statistical import complete_rows, fit_statistical
from ogive.models.target import Target
from ogive.models.training import ModelSpec, fit_models
from ogive.operators.encoding import learn_encoders
from ogive.plans import studies
from ogive.plans.studies import (
    CHURN_TARGET,
    CHURN_FEATURES,
    MAIN_MEASUREMENT_COLUMNS,
    REQUEST_FEATURES,
    SPEND_TARGET,
    SPEND_FEATURES,
)
from ogive.session import cached, checkpoint, run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import ROW_ID, read_table

REQUEST_ID = "request_id"


def batch_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with the spend or churn model specified by its ``model_name``.

    Idempotently appends scored requests to ``prediction_log`` and the rest to ``unscored``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    outputs = JobOutputs(spark, output_dir)
    (spend_model,), (churn_model,) = run_concurrently(
        partial(
            fit_models,
            subscribers,
            SPEND_TARGET,
            REQUEST_FEATURES,
            [ModelSpec("ridge")],
        ),
        partial(
            fit_models,
            subscribers,
            CHURN_TARGET,
            REQUEST_FEATURES,
            [ModelSpec("logistic")],
        ),
    )
    saved_models = {
        "spend": _save_and_reload(outputs, spend_model),
        "churn": _save_and_reload(outputs, churn_model),
    }
    requests = _read_score_requests(
        spark, data_dir, "model_name", "threshold", *REQUEST_FEATURES
    )
    scored = checkpoint(
        scoring.score_requests(
            requests, {name: model for name, (_, model) in saved_models.items()}
        )
    )
    run_id_expr = case_when(
        (f"model_name = '{name}'", literal(run_id))
        for name, (run_id, _) in saved_models.items()
    )
    predictions = scored.where("status = 'scored'")
    unscored = scored.where("status = 'no_model'")
    run_concurrently(
        partial(
            scoring.append_to_log,
            outputs.table("prediction_log"),
            predictions,
            run_id_expr,
            REQUEST_FEATURES,
        ),
        partial(
            outputs.table("unscored").append_new,
            unscored.select(REQUEST_ID, "model_name"),
            [REQUEST_ID],
        ),
    )
    return scored.select(
        REQUEST_ID,
        "status",
        "predicted_value",
        "probability",
        "threshold",
        "predicted_class",
    )


def ols_prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict spend for each request, with 95% confidence and prediction intervals.

    Appends the results to ``prediction_log``.
    """
    outputs = JobOutputs(spark, output_dir)
    run_id, model = _fit_and_save(
        outputs,
        read_table(spark, data_dir, "subscribers"),
        SPEND_TARGET,
        SPEND_FEATURES,
        "ols",
    )
    scored = with_intervals(
        _read_score_requests(spark, data_dir, *SPEND_FEATURES), model
    )
    predictions = _log_predictions(
        outputs,
        scored.withColumnRenamed("estimate", "predicted_value"),
        run_id,
        SPEND_FEATURES,
    )
    return predictions.withColumnRenamed("predicted_value", "predicted_mean")


def logit_probability_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict churn probability with a 95% confidence interval, and classify each request at its threshold.

    Appends the results to ``prediction_log``.
    """
    outputs = JobOutputs(spark, output_dir)
    requests = _read_score_requests(spark, data_dir, "threshold", *CHURN_FEATURES)
    run_id, model = _fit_and_save(
        outputs,
        read_table(spark, data_dir, "subscribers"),
        CHURN_TARGET,
        CHURN_FEATURES,
        "logit",
    )
    threshold_expr = scoring.request_threshold_sql(requests, model)
    scored = with_intervals(requests, model).selectExpr(
        REQUEST_ID,
        *CHURN_FEATURES,
        f"{threshold_expr} AS threshold",
        "estimate AS probability",
        "mean_ci_lower",
        "mean_ci_upper",
        f"{scoring.predicted_class_sql(model, 'estimate', threshold_expr)} AS predicted_class",
    )
    predictions = _log_predictions(outputs, scored, run_id, CHURN_FEATURES).drop(
        "threshold"
    )
    return predictions.withColumnsRenamed(
        {"mean_ci_lower": "ci_lower", "mean_ci_upper": "ci_upper"}
    )


def count_prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each policy's observed and expected claim counts, with a 95% confidence interval for the mean."""
    return _predict_claim_counts(
        JobOutputs(spark, output_dir),
        read_table(spark, data_dir, "policies"),
        "poisson",
    )


def negative_binomial_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each policy's expected claim count, with a 95% confidence interval that accounts for overdispersion."""
    return _predict_claim_counts(
        JobOutputs(spark, output_dir),
        read_table(spark, data_dir, "policies"),
        "negative_binomial",
    )


def ordinal_class_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict satisfaction level probabilities and the most likely level for each respondent."""
    responses = read_table(spark, data_dir, "survey_responses")
    target = studies.SATISFACTION_TARGET
    _, model = _fit_and_save(
        JobOutputs(spark, output_dir),
        responses,
        target,
        studies.RESPONSE_FEATURES,
        "ordinal_logit",
    )
    return model.predict(responses).selectExpr(
        ROW_ID, *_class_probability_exprs(target), "predicted_class AS predicted_level"
    )


def multiclass_probability_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict plan type probabilities and the most likely type for each account, including unlabelled ones."""
    accounts = read_table(spark, data_dir, "accounts")
    target = studies.PLAN_TYPE_TARGET
    (fitted_model,) = fit_models(
        accounts, target, studies.ACCOUNT_FEATURES, [ModelSpec("logistic")]
    )
    _, model = _save_and_reload(JobOutputs(spark, output_dir), fitted_model)
    return model.predict(accounts).selectExpr(
        ROW_ID, *_class_probability_exprs(target), "predicted_class"
    )


def bootstrap_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling variability of each request's predicted spend from 100 bootstrap resamples."""
    features = ("income", "tenure_months", "usage_hours")
    subscribers = read_table(spark, data_dir, "subscribers")
    requests = _read_score_requests(spark, data_dir, *features)
    return bootstrap_intervals(
        subscribers,
        requests,
        SPEND_TARGET,
        features,
        ModelSpec("linear"),
        resamples=100,
    ).drop(*features)


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out measurement's target value and site from its five nearest training rows."""
    target = Target("target_value")
    measurements = read_table(spark, data_dir, "measurements").where("site IS NOT NULL")
    with hold_out(
        target.usable_rows(measurements, (*MAIN_MEASUREMENT_COLUMNS, "site")),
        target,
        studies.HOLDOUT_SPLIT_CEIL,
    ) as holdout:
        (encoder,) = learn_encoders(holdout.train, MAIN_MEASUREMENT_COLUMNS)
        predictions = predict_value_and_class(
            holdout.train, holdout.test, encoder, target.name, "site", neighbours=5
        )
    return predictions.withColumnRenamed("predicted_class", "predicted_site")


def _read_score_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the request ID and given columns, dropping exact duplicates caused by redelivery."""
    return (
        read_table(spark, data_dir, "score_requests")
        .select(REQUEST_ID, *columns)
        .distinct()
    )


def _save_and_reload(outputs: JobOutputs, model: Model) -> tuple[str, Model]:
    store = ModelStore(outputs.folder / "models")
    run_id = store.save(model)
    return run_id, store.load(run_id)


def _fit_and_save(
    outputs: JobOutputs,
    df: DataFrame,
    target: Target,
    features: Sequence[str],
    family: str,
) -> tuple[str, Model]:
    with cached(complete_rows(df, target, features)) as train_df:
        return _save_and_reload(
            outputs, fit_statistical(train_df, target, features, family).model
        )


def _predict_claim_counts(
    outputs: JobOutputs, policies: DataFrame, family: str
) -> DataFrame:
    _, model = _fit_and_save(
        outputs, policies, studies.CLAIMS_TARGET, studies.POLICY_FEATURES, family
    )
    return with_intervals(policies, model).selectExpr(
        ROW_ID,
        "claims_count AS observed_count",
        "estimate AS expected_count",
        "mean_ci_lower",
        "mean_ci_upper",
    )


def _log_predictions(
    outputs: JobOutputs, scored: DataFrame, run_id: str, features: Sequence[str]
) -> DataFrame:
    scored = checkpoint(scored)
    scoring.append_to_log(
        outputs.table("prediction_log"), scored, literal(run_id), features
    )
    return scored.drop(*features)


def _class_probability_exprs(target: Target) -> list[str]:
    return [
        f"class_probabilities[{i}].probability AS p_{label}"
        for i, label in enumerate(target.classes)
    ]
