"""Column profiling and univariate analysis jobs."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import literal
from ogive.operators import profiling, readiness, shapes, variable_types
from ogive.plans.studies import SUBSCRIBER_NUMERIC_COLUMNS
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.tables import ROW_ID, read_table
from ogive.tasks import BINARY, COUNT_REGRESSION

DATASETS = ("subscribers", "accounts", "policies", "survey_responses", "measurements")

# Variable types declared by the analyst for subscriber columns.
DECLARED_TYPES = {
    **dict.fromkeys(
        ("plan", "channel", "city", "priority", "feedback_score"), "nominal_categorical"
    ),
    **dict.fromkeys(("autopay", "churn"), "binary"),
    "notes": "text",
}
CANDIDATE_TARGETS = {
    "subscribers": ("monthly_spend", "churn", "tenure_months"),
    "accounts": ("plan_type",),
    "policies": ("claims_count",),
    "survey_responses": ("satisfaction_level",),
}


def data_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 subscribers in upload order, as a quick check that the data loaded correctly."""
    return profiling.preview(read_table(spark, data_dir, "subscribers"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, duplicate rows and missing values of each dataset, as a basic data quality check."""
    return _profile_datasets(spark, data_dir, profiling.overview)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of each dataset, to decide where cleaning is needed."""
    return _profile_datasets(spark, data_dir, profiling.missing_by_column)


def eda_column_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact subscriber column statistics: moments and quartiles for numeric columns, the mode for others.

    Writes ``column_summary``, ``missing_values`` and ``overview``.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    outputs = JobOutputs(spark, output_dir)
    column_names = profiling.get_data_columns(subscribers)

    def write_summary() -> DataFrame:
        summary = profiling.column_summary(
            subscribers, column_names, SUBSCRIBER_NUMERIC_COLUMNS
        )
        missing_stats = summary.select("variable", "missing_count", "missing_pct")
        outputs.write_all(column_summary=summary, missing_values=missing_stats)
        return summary

    return run_concurrently(
        write_summary,
        lambda: outputs.write(
            "overview", profiling.overview(subscribers, column_names)
        ),
    )[0]


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every subscriber column in one scan with sketches, for tables too large for exact statistics."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return profiling.sketch_summary(
        subscribers, profiling.get_data_columns(subscribers), SUBSCRIBER_NUMERIC_COLUMNS
    )


def variable_type_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each subscriber column's variable type, such as date, id or rating, from its values.

    Writes ``schema``, which adds data types, missing counts and example values.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    schema_summary = JobOutputs(spark, output_dir).write(
        "schema", variable_types.summarize_schema(subscribers)
    )
    return schema_summary.select("variable", "detected_type", "unique_count")


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each subscriber row, to find rows that are mostly empty."""
    return profiling.missing_by_row(read_table(spark, data_dir, "subscribers"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical and discrete subscriber columns, including rare values."""
    column_names = (
        "account_id",
        "plan",
        "channel",
        "city",
        "priority",
        "feedback_score",
        "autopay",
    )
    return profiling.value_counts(
        read_table(spark, data_dir, "subscribers"), column_names
    )


def daily_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers by last login date, parsed from mixed-format strings."""
    return profiling.count_rows_by_day(
        read_table(spark, data_dir, "subscribers"), "last_login"
    )


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for each numeric subscriber column."""
    return shapes.compute_histogram(
        read_table(spark, data_dir, "subscribers"), SUBSCRIBER_NUMERIC_COLUMNS, bins=20
    )


def boxplot_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly spend, overall and per city."""
    return shapes.compute_box_plot(
        read_table(spark, data_dir, "subscribers"), "monthly_spend", by="city"
    )


def boxplot_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribers whose monthly spend falls outside the whiskers of their city's box plot."""
    spend = read_table(spark, data_dir, "subscribers").select(
        ROW_ID, "city", "monthly_spend"
    )
    return shapes.get_box_plot_outliers(spend, "monthly_spend", by="city")


def transformation_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distribution issues in each numeric subscriber column and suggest transformations."""
    return shapes.suggest_transformations(
        read_table(spark, data_dir, "subscribers"), SUBSCRIBER_NUMERIC_COLUMNS
    )


def target_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the candidate targets of four datasets and recommend model types for each."""
    recommendations = (
        variable_types.recommend_models(read_table(spark, data_dir, name), targets)
        for name, targets in CANDIDATE_TARGETS.items()
    )
    return reduce(DataFrame.union, recommendations)


def data_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag mostly missing, constant, id, date and high-cardinality subscriber columns before modelling.

    Writes ``readiness``, and ``overview`` with the row, column and duplicate row counts.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    column_names = profiling.get_data_columns(subscribers)
    flags, _ = JobOutputs(spark, output_dir).write_all(
        readiness=readiness.data_readiness(subscribers, column_names, DECLARED_TYPES),
        overview=profiling.overview(subscribers, column_names),
    )
    return flags


def model_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check three planned subscriber models for sample size, rare classes, excess zeros and leakage.

    Writes ``model_readiness``, which adds each model's warning messages.
    """
    features = ("age", "income", "prior_monthly_spend", "plan", "city")
    planned_models = [
        readiness.PlannedModel("monthly_spend", features),
        readiness.PlannedModel("churn", features, BINARY),
        readiness.PlannedModel("support_tickets", features, COUNT_REGRESSION),
    ]
    checks = readiness.model_readiness(
        read_table(spark, data_dir, "subscribers"), planned_models, DECLARED_TYPES
    )
    return (
        JobOutputs(spark, output_dir).write("model_readiness", checks).drop("warnings")
    )


def _profile_datasets(
    spark: SparkSession, data_dir: str, profile_fn: Callable[..., DataFrame]
) -> DataFrame:
    def profile_dataset(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return profile_fn(df, profiling.get_data_columns(df)).selectExpr(
            f"{literal(name)} AS dataset", "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(*(partial(profile_dataset, name) for name in DATASETS)),
    )
