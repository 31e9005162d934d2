"""Streaming jobs.

Each job backfills its inbox in batches with the source rows it is missing. As in a scheduled job, the query restarts
for each batch and stops once all available data is processed, so it always resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import literal
from ogive.models import scoring
from ogive.models.registry import ModelStore
from ogive.models.training import ModelSpec, fit_models
from ogive.plans.studies import CHURN_TARGET, CHURN_FEATURES, SUBSCRIBER_NUMERIC_COLUMNS
from ogive.sources.outputs import JobOutputs
from ogive.streaming import monitoring
from ogive.streaming.inbox import Inbox
from ogive.streaming.sinks import AppendSink, UpsertSink
from ogive.tables import read_table

REQUEST_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, model_name string, threshold double,
    tenure_months int, usage_hours double, support_tickets int, plan string
"""
SUBSCRIBER_SCHEMA = """
    row_id bigint, age int, income double, tenure_months int, usage_hours double, usage_change double,
    support_tickets int, balance double, monthly_spend double, prior_monthly_spend double, feedback_score int
"""
PREDICTION_SCHEMA = """
    prediction_id bigint, run_id string, logged_at timestamp_ntz, task_type string,
    probability double, is_positive boolean
"""


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score churn requests as they arrive and append each to ``prediction_log`` exactly once.

    The first run fits the model and saves it to ``models``. Later runs load the saved model.
    """
    folder = JobOutputs(spark, output_dir).folder
    store = ModelStore(folder / "models")
    inbox = Inbox(folder / "inbox", REQUEST_SCHEMA)
    log_sink = AppendSink(folder / "prediction_log")
    if not store.run_ids():
        store.save(
            *fit_models(
                read_table(spark, data_dir, "subscribers"),
                CHURN_TARGET,
                CHURN_FEATURES,
                [ModelSpec("logistic")],
            )
        )
    run_id = store.run_ids()[0]
    for _ in inbox.backfill(read_table(spark, data_dir, "score_requests")):
        requests = (
            inbox.stream().where("model_name = 'churn'").dropDuplicates(["request_id"])
        )
        scored = scoring.score_requests(requests, {"churn": store.load(run_id)})
        log_sink.drain(
            scoring.build_prediction_log_rows(scored, literal(run_id), CHURN_FEATURES)
        )
    return log_sink.read().selectExpr(
        "request_id", "requested_at", "probability", "threshold", "INT(predicted_class)"
    )


def stream_input_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert statistics for the numeric subscriber columns into ``profile`` as rows arrive."""
    folder = JobOutputs(spark, output_dir).folder
    inbox = Inbox(folder / "inbox", SUBSCRIBER_SCHEMA)
    profile_sink = UpsertSink(folder / "profile", ["variable"])
    for _ in inbox.backfill(read_table(spark, data_dir, "subscribers")):
        profile_sink.drain(
            monitoring.profile_inputs(inbox.stream(), SUBSCRIBER_NUMERIC_COLUMNS),
            state_partitions=1,
        )
    return profile_sink.read()


def stream_daily_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each binary run's ``daily_metrics`` as predictions arrive, handling late and duplicate records."""
    folder = JobOutputs(spark, output_dir).folder
    inbox = Inbox(folder / "inbox", PREDICTION_SCHEMA)
    metrics_sink = UpsertSink(folder / "daily_metrics", ["run_id", "day"])
    for _ in inbox.backfill(read_table(spark, data_dir, "predictions")):
        metrics_sink.drain(monitoring.compute_daily_run_metrics(inbox.stream()))
    return metrics_sink.read()
