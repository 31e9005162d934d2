"""Outlier detection jobs. Outliers are flagged for review, never removed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import number
from ogive.operators import shapes
from ogive.operators.describe import unpivot_numeric_columns
from ogive.operators.outliers import distance, isolation, local
from ogive.operators.outliers.detection import summarize_flags, get_top_outliers
from ogive.operators.pca import PrincipalComponents
from ogive.plans.studies import MAIN_MEASUREMENT_COLUMNS, MEASUREMENT_COLUMNS
from ogive.session import run_concurrently
from ogive.sources.outputs import JobOutputs
from ogive.sources.workspace import Workspace
from ogive.tables import ROW_ID, read_table, table_path

OUTLIER_COLUMNS = ("income", "usage_hours", "balance", "monthly_spend")
NEIGHBOUR_TOLERANCE = 0.5


def iqr_outlier_flagging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag subscribers with a value outside the IQR fences, scored by distance from the fence.

    Adds the flag column to the ``workspace`` table and writes ``fences``, ``flagged_rows`` and ``summary``.
    """
    outputs = JobOutputs(spark, output_dir)
    workspace = Workspace.resume(
        outputs.folder / "workspace", table_path(data_dir, "subscribers")
    )
    detection = distance.iqr_outliers(workspace.working, OUTLIER_COLUMNS)
    scored_df = detection.scored()
    run_concurrently(
        lambda: workspace.save(detection.as_column("is_outlier")),
        lambda: outputs.write_all(
            fences=detection.limits_table(),
            flagged_rows=scored_df.where("is_outlier"),
            summary=summarize_flags(scored_df),
        ),
    )
    return scored_df.select(ROW_ID, "is_outlier", "outlier_score")


def zscore_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score subscribers with standard z-scores and with modified z-scores, which are robust to outliers.

    Writes ``limits`` with each column's bounds under both methods.
    """
    subscribers_df = read_table(spark, data_dir, "subscribers")
    standard, modified = distance.standard_and_modified_z_scores(
        subscribers_df, OUTLIER_COLUMNS
    )
    JobOutputs(spark, output_dir).write(
        "limits", standard.limits_table().union(modified.limits_table())
    )
    return subscribers_df.selectExpr(
        ROW_ID,
        f"{standard.score} AS z_score",
        f"{standard.flag} AS z_outlier",
        f"{modified.score} AS modified_z_score",
        f"{modified.flag} AS modified_z_outlier",
    )


def mahalanobis_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag multivariate outliers in the measurements by Mahalanobis distance.

    Writes the chi-square ``cutoff``.
    """
    detection = distance.mahalanobis(
        read_table(spark, data_dir, "measurements"), MEASUREMENT_COLUMNS
    )
    JobOutputs(spark, output_dir).write("cutoff", detection.limits_table())
    return detection.scored().select(ROW_ID, "outlier_score", "is_outlier")


def outlier_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project measurements onto two principal components and flag rows with an absolute z-score above 3."""
    measurements_df = read_table(spark, data_dir, "measurements")
    pca, detection = run_concurrently(
        partial(
            PrincipalComponents.fit, measurements_df, MEASUREMENT_COLUMNS, components=2
        ),
        partial(distance.z_scores, measurements_df, MEASUREMENT_COLUMNS),
    )
    return pca.transform(detection.scored()).select(
        ROW_ID, "pc1", "pc2", "outlier_score", "is_outlier"
    )


def top_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 20 measurements farthest outside the IQR fences, with their feature values.

    Writes ``summary`` with the count and proportion of all flagged rows.
    """
    scored_df = distance.iqr_anomalies(
        read_table(spark, data_dir, "measurements"), MEASUREMENT_COLUMNS
    ).scored()
    JobOutputs(spark, output_dir).write("summary", summarize_flags(scored_df))
    feature_exprs = (f"{number(name)} AS {name}" for name in MEASUREMENT_COLUMNS)
    return get_top_outliers(scored_df, 20).selectExpr(
        ROW_ID, "rank", "outlier_score AS anomaly_score", "site", *feature_exprs
    )


def isolation_forest_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the top 10% of measurements by isolation forest anomaly score.

    Adds the flag column to the ``workspace`` table and writes ``top_anomalies``, ``values_by_status`` and
    ``score_histogram``.
    """
    outputs = JobOutputs(spark, output_dir)
    workspace = Workspace.resume(
        outputs.folder / "workspace", table_path(data_dir, "measurements")
    )
    detection = isolation.isolation_forest(workspace.working, MEASUREMENT_COLUMNS)
    scored_df = detection.scored()
    run_concurrently(
        lambda: workspace.save(detection.as_column("is_anomaly")),
        lambda: outputs.write("top_anomalies", get_top_outliers(scored_df, 20)),
        lambda: outputs.write(
            "values_by_status",
            unpivot_numeric_columns(
                scored_df, MEASUREMENT_COLUMNS, keep=(ROW_ID, "is_outlier")
            ),
        ),
        lambda: outputs.write(
            "score_histogram",
            shapes.compute_histogram(scored_df, ["outlier_score"], flag="is_outlier"),
        ),
    )
    return scored_df.selectExpr(
        ROW_ID, "outlier_score AS anomaly_score", "is_outlier AS is_anomaly"
    )


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 10% of measurements by local outlier factor, using the 20 exact nearest neighbours."""
    features_df = read_table(spark, data_dir, "measurements").select(
        ROW_ID, *MAIN_MEASUREMENT_COLUMNS
    )
    detection = local.local_outlier_factor(features_df, MAIN_MEASUREMENT_COLUMNS)
    return detection.scored().select(ROW_ID, "outlier_score", "is_outlier")


def approx_local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor over all eight features, using approximate nearest neighbour search."""
    features_df = read_table(spark, data_dir, "measurements").select(
        ROW_ID, *MEASUREMENT_COLUMNS
    )
    detection = local.local_outlier_factor(
        features_df, MEASUREMENT_COLUMNS, slack=NEIGHBOUR_TOLERANCE
    )
    return detection.scored().select(ROW_ID, "outlier_score", "is_outlier")
