"""Linear and logistic models with many one-hot encoded terms, fitted by Spark ML on sparse vectors.

The per-row cost of the exact solvers is quadratic in the number of terms. Spark ML's quasi-Newton
solvers need many more passes, but each pass only processes a row's few non-zero terms.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ogive.functions.sql import literal
from ogive.models.linear import LinearPredictor
from ogive.models.target import Target
from ogive.operators.encoding import Encoder
from ogive.session import checkpoint_with_metrics
from ogive.validation import warn_if_not_converged

# Design matrices with more terms than this use the sparse solvers.
MAX_DENSE_TERMS = 512
MAX_STEPS = 500

_SOLVER_SETTINGS = {"weightCol": "weight", "standardization": False, "tol": 1e-10}


class SparseDesignMatrix:
    """The sparse feature vectors of one sample. Penalties are on the same scale as in the exact solvers."""

    def __init__(self, rows: DataFrame, target: Target, encoder: Encoder, weight: str):
        self.target = target
        vectors_df = _build_feature_vectors(
            rows.where(f"{weight} > 0"),
            encoder,
            f"{target.label} AS label",
            f"{weight} AS weight",
        )
        self.table, self.rows, self.mean = checkpoint_with_metrics(
            vectors_df, "sum(weight)", "sum(weight * label) / sum(weight)"
        )

    def fit(self, family: str, settings: Mapping[str, float]) -> LinearPredictor:
        """Fit a linear, ridge, lasso or logistic model."""
        if family == "logistic":
            return self._fit_classifier(1 / (settings["inverse_penalty"] * self.rows))
        reg_param = settings.get("penalty", 0.0)
        if family == "ridge":
            # Spark ML divides its ridge penalty by the label's standard deviation, and its loss by the row count.
            sum_of_squares = self.table.selectExpr(
                f"sum(weight * pow(label - {literal(self.mean)}, 2))"
            ).first()[0]
            reg_param *= math.sqrt(sum_of_squares / (self.rows - 1)) / self.rows
        penalty_params = {
            "regParam": reg_param,
            "elasticNetParam": float(family == "lasso"),
        }
        model = self._solve(
            LinearRegression(solver="l-bfgs", **penalty_params, **_SOLVER_SETTINGS)
        )
        return LinearPredictor(
            "identity", [np.append(model.intercept, model.coefficients.toArray())]
        )

    def _fit_classifier(self, reg_param: float) -> LinearPredictor:
        family, link = (
            ("multinomial", "softmax")
            if self.target.has_many_classes
            else ("binomial", "logit")
        )
        model = self._solve(
            LogisticRegression(family=family, regParam=reg_param, **_SOLVER_SETTINGS)
        )
        return LinearPredictor(
            link,
            np.c_[model.interceptVector.toArray(), model.coefficientMatrix.toArray()],
        )

    def _solve(self, estimator: LinearRegression | LogisticRegression):
        model = estimator.setMaxIter(MAX_STEPS).fit(self.table)
        warn_if_not_converged(
            model.summary.totalIterations < MAX_STEPS, "The sparse solver"
        )
        return model


def _build_feature_vectors(
    rows: DataFrame, encoder: Encoder, *outcome_exprs: str
) -> DataFrame:
    """Return the outcome columns and an assembled ``features`` vector.

    Levels without an indicator map to the last category index, which ``OneHotEncoder`` drops.
    """
    numeric_exprs = {
        f"number{i}": feature.value for i, feature in enumerate(encoder.numbers)
    }
    categories = {
        f"index{i}": category
        for i, category in enumerate(encoder.categories)
        if category.levels
    }
    index_exprs = {
        name: f"coalesce({category.index}, {len(category.levels)})"
        for name, category in categories.items()
    }
    df = rows.selectExpr(
        *outcome_exprs,
        *(f"{sql} AS {name}" for name, sql in (numeric_exprs | index_exprs).items()),
    )
    for name, category in categories.items():
        df = df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": len(category.levels) + 1}}
        )

    one_hot_cols = [f"{name}_block" for name in categories]
    if one_hot_cols:
        df = (
            OneHotEncoder(inputCols=list(categories), outputCols=one_hot_cols)
            .fit(df)
            .transform(df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_exprs, *one_hot_cols], outputCol="features"
    ).transform(df)
    return assembled_df.drop(*numeric_exprs, *categories, *one_hot_cols)
