"""Bivariate analysis jobs for subscriber columns."""

from pyspark.sql import DataFrame, SparkSession

from ogive.operators import association, correlation
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.ordering import rolling_mean
from ogive.plans.studies import SUBSCRIBER_NUMERIC_COLUMNS
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import ROW_ID, read_table


def grouped_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly spend per paying account, with exact medians even for the largest account."""
    return association.summarize_by_group(
        read_table(spark, data_dir, "subscribers"), "monthly_spend", by="account_id"
    )


def target_class_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric column across churn classes and across plans, to identify useful predictors."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return association.summarize_features_by_class(
        subscribers, ("churn", "plan"), SUBSCRIBER_NUMERIC_COLUMNS
    )


def event_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for every level of each categorical column."""
    features = ("plan", "channel", "city", "priority", "autopay")
    return association.compute_event_rates(
        read_table(spark, data_dir, "subscribers"), "churn", 1, features
    )


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate cities and plans, with row and column percentages."""
    return association.contingency_table(
        read_table(spark, data_dir, "subscribers"), "city", "plan"
    )


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise chi-square tests of independence on five categorical columns."""
    column_names = ("plan", "channel", "city", "autopay", "churn")
    return association.run_chi_square_tests(
        read_table(spark, data_dir, "subscribers"), column_names
    )


def rolling_mean_over_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 30-row rolling mean of monthly spend over the whole table, ordered by sign-up time.

    Writes ``time_span`` with the length of the series and its first and last timestamps.
    """
    column_names = ("signed_up_at", "monthly_spend")
    series = filter_complete_cases(
        read_table(spark, data_dir, "subscribers"), column_names
    ).select(ROW_ID, *column_names)
    smoothed, _ = run_concurrently(
        lambda: rolling_mean(
            series, "monthly_spend", order=("signed_up_at", ROW_ID), window=30
        ),
        lambda: JobOutputs(spark, output_dir).write(
            "time_span", association.time_span(series, "signed_up_at")
        ),
    )
    return smoothed


def pearson_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and trend line for each pair of numeric columns, flagging strong pairs."""
    pairs = correlation.pearson(
        read_table(spark, data_dir, "subscribers"), SUBSCRIBER_NUMERIC_COLUMNS
    )
    return correlation.add_correlation_strength(pairs).selectExpr(
        "* EXCEPT (slope, intercept)", "slope", "intercept"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monetary columns' correlation matrix for a heatmap, parsing the credit limit from strings."""
    column_names = (
        "income",
        "balance",
        "credit_limit",
        "monthly_spend",
        "prior_monthly_spend",
    )
    return correlation.to_correlation_matrix(
        correlation.pearson(read_table(spark, data_dir, "subscribers"), column_names),
        column_names,
    )


def spearman_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations for six columns, suitable for long-tailed and ordinal data."""
    column_names = (
        "age",
        "income",
        "usage_hours",
        "support_tickets",
        "monthly_spend",
        "feedback_score",
    )
    return correlation.spearman(
        read_table(spark, data_dir, "subscribers"), column_names
    )


def kendall_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pairwise Kendall's tau-b, which corrects for ties, for four columns."""
    column_names = ("income", "usage_hours", "support_tickets", "monthly_spend")
    return correlation.kendall(read_table(spark, data_dir, "subscribers"), column_names)
