"""Regression diagnostics: influence, residual normality, collinearity and dispersion."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.distributions import with_normal_quantile
from ogive.functions.sql import array, constant, case_when, literal, quoted
from ogive.models.design import Design
from ogive.models.evaluation import Holdout
from ogive.models.least_squares import COLLINEARITY_TOLERANCE, invert_gram
from ogive.models.model import Model
from ogive.models.runs import Run
from ogive.models.statistical import INTERCEPT
from ogive.operators.encoding import Preprocessing, learn_encoders
from ogive.operators.ordering import add_running_totals
from ogive.operators.readiness import HIGH_ZERO_SHARE
from ogive.session import checkpoint_with_metrics
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import require

# Thresholds above which a diagnostic is flagged.
VIF_WARNING, VIF_STRONG_WARNING = 5, 10
CONDITION_NUMBER_THRESHOLD = 30
OVERDISPERSION_RATIO = 1.5

FULL_LEVERAGE_THRESHOLD = 1 - 1e-9

# Conventional cutoffs for each influence measure, as functions of the number of terms p and the number of rows n.
_RULES_OF_THUMB = {
    "studentized_residual": {},
    "leverage": {"2p/n": lambda p, n: 2 * p / n, "3p/n": lambda p, n: 3 * p / n},
    "cooks_distance": {"4/n": lambda p, n: 4 / n},
    "dffits": {"2sqrt(p/n)": lambda p, n: 2 * math.sqrt(p / n)},
}


@dataclass(frozen=True)
class InfluenceThreshold:
    """Flags rows where the absolute value of ``measure`` exceeds ``limit``, a number or the name of a rule of thumb."""

    measure: str
    limit: float | str

    def __post_init__(self):
        require(
            self.measure in _RULES_OF_THUMB,
            f"Choose a measure from {', '.join(_RULES_OF_THUMB)}.",
        )
        rules = _RULES_OF_THUMB[self.measure]
        is_valid = (
            self.limit >= 0
            if isinstance(self.limit, int | float)
            else self.limit in rules
        )
        require(
            is_valid,
            f"The limit of {self.measure} must be {' or '.join([*rules, 'a number of 0 or more'])}.",
        )

    def cutoff(self, n_terms: int, n_rows: int) -> float:
        """Return the numeric cutoff for a model with the given number of terms and rows."""
        rule = _RULES_OF_THUMB[self.measure].get(self.limit)
        return float(rule(n_terms, n_rows) if rule else self.limit)


DEFAULT_INFLUENCE_THRESHOLDS = {
    "large_residual": InfluenceThreshold("studentized_residual", 3),
    "high_leverage": InfluenceThreshold("leverage", "2p/n"),
    "very_high_leverage": InfluenceThreshold("leverage", "3p/n"),
    "large_cooks_distance": InfluenceThreshold("cooks_distance", "4/n"),
    "cooks_distance_above_1": InfluenceThreshold("cooks_distance", 1),
    "large_dffits": InfluenceThreshold("dffits", "2sqrt(p/n)"),
}


@dataclass(frozen=True)
class CollinearityReport:
    """Variance inflation factors and pairwise correlations of the design matrix columns, plus any warnings."""

    inflation: DataFrame
    correlations: DataFrame
    warnings: list[str]


def residuals(df: DataFrame, model: Model) -> DataFrame:
    """Add columns for the fitted value, residual, leverage, internally studentized residual and ``scale_location``.

    ``scale_location`` is the square root of the absolute studentized residual.
    """
    require(
        getattr(model.predictor, "degrees", None) is not None,
        "Residual diagnostics need an ols model.",
    )
    predictor = model.predictor
    encoder = model.encoder
    fitted_df = df.selectExpr(
        "*",
        f"{predictor.estimate(encoder)} AS fitted_value",
        f"{encoder.quadratic(np.asarray(predictor.covariance))} AS leverage",
    )
    std_error_expr = f"sqrt({literal(predictor.error_variance)} * (1 - leverage))"
    standardized_expr = f"IF(leverage < {literal(FULL_LEVERAGE_THRESHOLD)}, nanvl(try_divide(residual, {std_error_expr}), NULL), NULL)"
    return (
        fitted_df.selectExpr("*", f"{model.target.label} - fitted_value AS residual")
        .selectExpr("*", f"{standardized_expr} AS standardized_residual")
        .selectExpr("*", "sqrt(abs(standardized_residual)) AS scale_location")
    )


def compute_influence(
    df: DataFrame,
    model: Model,
    thresholds: Mapping[str, InfluenceThreshold] = DEFAULT_INFLUENCE_THRESHOLDS,
    count: int | None = None,
) -> DataFrame:
    """Compute leave-one-out influence measures for each training row.

    Adds one flag column per threshold, plus ``influential``, which is true if any flag is set. All measures have closed
    forms in the row's residual and leverage, so no refitting is needed. ``dfbetas`` maps each term to the standardized
    change in its coefficient. Pass the row ``count`` to avoid an extra scan.
    """
    predictor = model.predictor
    encoder = model.encoder
    count = count or df.count()
    residuals_df = residuals(df, model)
    gram_inverse = np.asarray(predictor.covariance)
    n_terms = len(gram_inverse)
    dof = literal(float(predictor.degrees))
    rescale_expr = f"nanvl(sqrt(try_divide({dof} - 1, {dof} - pow(standardized_residual, 2))), NULL)"
    leverage_ratio_expr = "try_divide(leverage, 1 - leverage)"
    directions = (
        row / (math.sqrt(max(row[j], 0)) or math.inf)
        for j, row in enumerate(gram_inverse)
    )
    dfbetas_expr = array(
        f"{encoder.linear(direction)} * _pull" for direction in directions
    )
    flags = {
        name: f"abs({threshold.measure}) > {literal(threshold.cutoff(n_terms, count))}"
        for name, threshold in thresholds.items()
    }
    flags["influential"] = " OR ".join(flags.values()) or "false"
    return (
        residuals_df.selectExpr(
            "*", f"standardized_residual * {rescale_expr} AS studentized_residual"
        )
        .selectExpr(
            "*",
            f"pow(standardized_residual, 2) * {leverage_ratio_expr} / {n_terms} AS cooks_distance",
            f"studentized_residual * sqrt({leverage_ratio_expr}) AS dffits",
            "try_divide(studentized_residual, sqrt(1 - leverage)) AS _pull",
        )
        .selectExpr("*", f"{dfbetas_expr} AS _shifts")
        .selectExpr(
            "* EXCEPT (_pull, _shifts, scale_location)",
            f"map_from_arrays({constant([INTERCEPT, *encoder.terms], 'array<string>')}, _shifts) AS dfbetas",
            "greatest(array_max(_shifts), -array_min(_shifts)) AS max_abs_dfbetas",
            *(
                f"coalesce({condition}, false) AS {name}"
                for name, condition in flags.items()
            ),
        )
    )


def normal_qq(df: DataFrame, column: str = "residual", key: str = ROW_ID) -> DataFrame:
    """Return normal Q-Q plot data: each value's ``rank``, theoretical quantile (Filliben) and fitted line value."""
    value_col = quoted(column)
    ranked_df = add_running_totals(
        df.select(quoted(key), value_col), [value_col, quoted(key)], {"rank": "1"}
    )
    last_position = "pow(0.5D, 1 / rank_total)"
    endpoint_cases = [
        ("rank = rank_total", last_position),
        ("rank = 1", f"1 - {last_position}"),
    ]
    positions_df = ranked_df.selectExpr(
        "rank",
        value_col,
        case_when(endpoint_cases, "(rank - 0.3175D) / (rank_total + 0.365D)")
        + " AS _p",
    )
    points_df = with_normal_quantile(positions_df, "_p", "theoretical_quantile").drop(
        "_p"
    )
    regression_exprs = (
        f"regr_{param}({value_col}, theoretical_quantile)"
        for param in ("intercept", "slope")
    )
    points_df, intercept, slope = checkpoint_with_metrics(points_df, *regression_exprs)
    line_expr = (
        f"DOUBLE({literal(intercept)} + {literal(slope)} * theoretical_quantile)"
    )
    return points_df.selectExpr("*", f"{line_expr} AS line_value")


def compute_collinearity(df: DataFrame, features: Sequence[str]) -> CollinearityReport:
    """Compute variance inflation factors (VIFs) and the condition number of the imputed design matrix in one pass.

    Each VIF comes from regressing a column on the others without an intercept. Constant columns
    are dropped.
    """
    (encoder,) = learn_encoders(
        df, features, Preprocessing(scale=False, drop_first=True)
    )
    (moments,) = Design(df, "0D", [encoder]).moments()
    non_constant_indices = np.flatnonzero(np.diag(moments.scatter)).tolist()
    require(non_constant_indices, "All predictors are constant.")
    terms = [encoder.terms[i] for i in non_constant_indices]
    moments = moments.of_columns(non_constant_indices)

    gram = moments.scatter + moments.count * np.outer(moments.mean, moments.mean)
    gram_inverse, null_space = invert_gram(gram)
    is_collinear = np.linalg.norm(null_space, axis=1) * np.sqrt(
        np.diag(gram)
    ) > math.sqrt(COLLINEARITY_TOLERANCE)
    vifs = np.where(is_collinear, np.inf, np.diag(gram) * np.diag(gram_inverse))
    correlation = moments.scatter / np.sqrt(
        np.outer(np.diag(moments.scatter), np.diag(moments.scatter))
    )
    eigenvalues = np.linalg.eigvalsh(correlation)
    condition_number = (
        math.sqrt(eigenvalues[-1] / eigenvalues[0])
        if eigenvalues[0] > COLLINEARITY_TOLERANCE * eigenvalues[-1]
        else math.inf
    )

    risk_levels = np.select(
        [vifs > VIF_STRONG_WARNING, vifs > VIF_WARNING],
        ["strong_warning", "warning"],
        "ok",
    )
    vif_rows = [
        (*row, condition_number) for row in zip(terms, vifs, risk_levels, strict=True)
    ]
    correlation_rows = [
        (terms[i], terms[j], correlation[i, j])
        for i, j in combinations(range(len(terms)), 2)
    ]
    warning = f"The condition number is {condition_number:.1f}, above {CONDITION_NUMBER_THRESHOLD}: predictors are nearly collinear."
    schema = "feature string, vif double, risk_level string, condition_number double"
    return CollinearityReport(
        create_small_df(df.sparkSession, vif_rows, schema),
        create_small_df(
            df.sparkSession,
            correlation_rows,
            "feature_1 string, feature_2 string, correlation double",
        ),
        [warning] if condition_number > CONDITION_NUMBER_THRESHOLD else [],
    )


def compare_count_fits(holdout: Holdout, runs: Sequence[Run]) -> DataFrame:
    """Compare count models by dispersion, proportion of zeros, information criteria and test error."""
    (zero_proportion,) = holdout.rows.selectExpr(
        f"avg(INT({runs[0].model.target.label} = 0))"
    ).first()
    dispersion = holdout.facts.variance / holdout.facts.mean
    rows = []
    for run in runs:
        statistics = run.inference.statistics
        pearson = statistics["Pearson chi-square / df"]
        flags = (
            dispersion > OVERDISPERSION_RATIO or pearson > OVERDISPERSION_RATIO,
            zero_proportion >= HIGH_ZERO_SHARE,
        )
        test_errors = (
            run.metrics["test"].get(name) for name in ("rmse", "mae", "mean_deviance")
        )
        rows.append(
            (
                run.model.name,
                statistics["AIC"],
                statistics["BIC"],
                pearson,
                dispersion,
                zero_proportion,
                *flags,
                *test_errors,
            )
        )
    return create_small_df(
        holdout.rows.sparkSession,
        rows,
        "model_name string, aic double, bic double, pearson_per_df double, variance_mean_ratio double, "
        "zero_proportion double, overdispersed boolean, many_zeros boolean, "
        "test_rmse double, test_mae double, test_mean_deviance double",
    )
