"""Jobs that prepare subscriber data for training and scoring."""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.operators import encoding, sampling
from ogive.operators.indicators import learn_levels, with_indicators
from ogive.plans.studies import HOLDOUT_SPLIT_CEIL
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import ROW_ID, read_table, create_small_df


def split_and_fold_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each labelled subscriber a reproducible split and fold, both random and stratified by churn.

    Writes ``assignment``, and ``warnings`` for splits with a single class or a small minority class.
    """
    outputs = JobOutputs(spark, output_dir)
    labelled = (
        read_table(spark, data_dir, "subscribers")
        .where("churn IS NOT NULL")
        .select(ROW_ID, "churn")
    )
    assignments = outputs.write("assignment", sampling.assign_splits(labelled, "churn"))
    split_columns = ("random_split", "stratified_split")
    checks = (
        partial(sampling.class_balance_warnings, assignments, "churn", column)
        for column in split_columns
    )
    outputs.warn(
        [
            warning
            for split_warnings in run_concurrently(*checks)
            for warning in split_warnings
        ]
    )
    return assignments


def train_only_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, scale and one-hot encode all subscribers using parameters fitted on the training split only.

    Writes the artifacts needed for scoring: ``levels`` (category levels and their indicators) and ``encoder``
    (numeric imputation and scaling parameters as JSON, loadable with ``Encoder.from_dict``).
    """
    numeric_columns = ("age", "income", "usage_hours")
    categorical_columns = ("plan", "city")
    outputs = JobOutputs(spark, output_dir)
    subscribers = read_table(spark, data_dir, "subscribers").select(
        ROW_ID, *numeric_columns, *categorical_columns
    )
    split_df = sampling.with_split(subscribers, HOLDOUT_SPLIT_CEIL)
    train_df = split_df.where("split = 'train'")

    def fit_and_save_encoder() -> encoding.Encoder:
        (encoder,) = encoding.learn_encoders(train_df, numeric_columns)
        outputs.write(
            "encoder",
            create_small_df(spark, [(json.dumps(asdict(encoder)),)], "json string"),
        )
        return encoder

    encoder, levels = run_concurrently(
        fit_and_save_encoder,
        lambda: outputs.write("levels", learn_levels(train_df, categorical_columns)),
    )
    return with_indicators(
        encoder.with_numbers(split_df), levels, categorical_columns
    ).drop(*numeric_columns, *categorical_columns)


def feature_input_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build input specs for a scoring form: each feature's type, options and a representative default."""
    features = (
        "age",
        "income",
        "tenure_months",
        "autopay",
        "plan",
        "channel",
        "priority",
        "city",
    )
    return encoding.build_input_specs(
        read_table(spark, data_dir, "subscribers"), features
    )
