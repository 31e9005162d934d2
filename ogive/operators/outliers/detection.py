"""The result type shared by all outlier detection methods, and the tables derived from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ogive.functions.sql import columns, quoted
from ogive.operators.steps import StepResult, append_analysis_results
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require, require_new_columns


@dataclass(frozen=True)
class OutlierDetection:
    """SQL expressions for an outlier ``score`` and ``flag`` over ``rows`` (the source plus any helper columns).

    ``limits`` lists the ``(variable, lower, upper)`` bounds outside which a row is flagged.
    """

    method: str
    source: DataFrame
    features: Sequence[str]
    parameters: Mapping[str, object]
    rows: DataFrame
    score: str
    flag: str
    limits: Sequence[tuple[str, float | None, float]]

    def scored(self) -> DataFrame:
        """Return the source with ``outlier_score`` and ``is_outlier`` columns added."""
        require_new_columns(self.source, ["outlier_score", "is_outlier"])
        source_cols = map(quoted, self.source.columns)
        return self.rows.selectExpr(
            *source_cols, f"{self.score} AS outlier_score", f"{self.flag} AS is_outlier"
        )

    def as_column(self, output_col: str) -> StepResult:
        """Return a step result that appends the outlier flag to the source as the new column ``output_col``."""
        flagged_df = self.rows.selectExpr("*", f"{self.flag} AS _flag")
        return append_analysis_results(
            self.source,
            flagged_df,
            {"_flag": output_col},
            self.method,
            self.features,
            self.parameters,
        )

    def limits_table(self) -> DataFrame:
        """Return the limits as a DataFrame that includes the method name."""
        rows = [(self.method, *limit) for limit in self.limits]
        return create_small_df(
            self.source.sparkSession,
            rows,
            "method string, variable string, lower double, upper double",
        )


def validate_contamination(contamination: float) -> None:
    """Check that the fraction of rows to flag is strictly between 0 and 0.5."""
    require(
        0 < contamination < 0.5, "The share of rows to flag must lie between 0 and 0.5."
    )


def summarize_flags(scored_df: DataFrame) -> DataFrame:
    """Return the total row count, and the count and fraction of flagged rows."""
    return scored_df.selectExpr(
        "count(*) AS row_count",
        "count_if(is_outlier) AS flagged_count",
        "avg(INT(is_outlier)) AS flagged_share",
    )


def get_top_outliers(
    scored_df: DataFrame, top_n: int = 20, key: str = ROW_ID
) -> DataFrame:
    """Return the highest-scoring flagged rows with their ``rank``, breaking ties by ascending ``key``."""
    order = ["-outlier_score", quoted(key)]
    top_df = scored_df.where("is_outlier").orderBy(*columns(*order)).limit(top_n)
    return top_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY is_outlier ORDER BY {', '.join(order)}) AS rank",
    )
