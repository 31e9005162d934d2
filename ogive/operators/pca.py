"""Principal component analysis (PCA) from a feature covariance matrix computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import dot, literal, quoted
from ogive.operators.batches import compute_point_moments
from ogive.operators.encoding import build_feature_array_sql
from ogive.tables import create_small_df
from ogive.validation import require, require_new_columns

NUM_DOMINANT_FEATURES = 3

# Loadings that are equal to this many decimals are tied. Ties are broken by feature order.
TIE_DECIMALS = 12


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    ``loadings`` has one unit-length row per component, signed so that its largest-magnitude entry is positive.
    """

    features: Sequence[str]
    point: str
    mean: np.ndarray
    loadings: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], components: int, scale: bool = True
    ) -> "PrincipalComponents":
        """Fit the leading components on the median-imputed and, by default, standardized features."""
        features_sql, row_count = build_feature_array_sql(df, features, scale)
        require(
            1 <= components <= len(features),
            f"Cannot take {components} components of {len(features)} features.",
        )
        require(row_count >= 2, "Principal components need at least two rows.")
        moments = compute_point_moments(df, features_sql)
        eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter)
        eigenvalues = np.maximum(eigenvalues[::-1], 0)
        eigenvectors = eigenvectors.T[::-1]
        dominant_loadings = eigenvectors[
            np.arange(len(eigenvectors)),
            abs(eigenvectors).round(TIE_DECIMALS).argmax(axis=1),
        ]
        ratios = eigenvalues / (eigenvalues.sum() or np.nan)
        return cls(
            features,
            features_sql,
            moments.mean,
            (eigenvectors * np.sign(dominant_loadings)[:, None])[:components],
            ratios[:components],
        )

    @property
    def score_columns(self) -> list[str]:
        """The names of the score columns: pc1, pc2 and so on."""
        return [f"pc{i}" for i in range(1, len(self.loadings) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's centred, unwhitened component scores."""
        require_new_columns(df, self.score_columns)
        score_exprs = (
            f"{dot('_point', component)} - {literal(component @ self.mean)} AS {name}"
            for name, component in zip(self.score_columns, self.loadings, strict=True)
        )
        return df.selectExpr("*", f"{self.point} AS _point").selectExpr(
            *map(quoted, df.columns), *score_exprs
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio and the features with its highest and lowest loadings."""

        def get_top_loadings(loadings: np.ndarray, sign: int) -> list[dict]:
            top_indices = np.argsort(-sign * loadings, kind="stable")[
                :NUM_DOMINANT_FEATURES
            ]
            return [
                {"feature": self.features[i], "loading": loadings[i]}
                for i in top_indices
            ]

        cumulative_ratios = np.cumsum(self.variance_ratios)
        rows = []
        for i, component in enumerate(self.loadings):
            rows.append(
                (
                    i + 1,
                    self.variance_ratios[i],
                    cumulative_ratios[i],
                    get_top_loadings(component, 1),
                    get_top_loadings(component, -1),
                )
            )
        variance_schema = (
            "component int, explained_variance_ratio double, cumulative_ratio double"
        )
        loadings_type = "array<struct<feature:string, loading:double>>"
        return create_small_df(
            spark,
            rows,
            f"{variance_schema}, highest {loadings_type}, lowest {loadings_type}",
        )

    def loadings_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, ranked by absolute loading."""
        rows = []
        cumulative_ratios = np.cumsum(self.variance_ratios)
        for i, component in enumerate(self.loadings):
            for rank, j in enumerate(
                np.argsort(-abs(component).round(TIE_DECIMALS), kind="stable"), 1
            ):
                ratios = self.variance_ratios[i], cumulative_ratios[i]
                rows.append(
                    (
                        i + 1,
                        self.features[j],
                        component[j],
                        rank,
                        rank <= NUM_DOMINANT_FEATURES,
                        *ratios,
                    )
                )
        return create_small_df(
            spark,
            rows,
            "component int, feature string, loading double, loading_rank int, is_dominant boolean, "
            "explained_variance_ratio double, cumulative_ratio double",
        )
