"""Regression with classical inference: linear, logistic, multinomial, ordinal, Poisson and negative binomial.

The models use complete cases only, and treatment coding with the first level in code point order as the
reference. Scoring reuses the fitted levels, so a prediction never depends on the other rows in its batch.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ogive.functions.distributions import (
    critical_value,
    f_survival,
    clip_p_value,
    two_sided_p_value,
)
from ogive.functions.sql import literal
from ogive.models import likelihoods
from ogive.models.design import Design
from ogive.models.least_squares import information_criteria, fit_ols
from ogive.models.linear import LinearPredictor
from ogive.models.model import Model
from ogive.models.newton import LikelihoodFit, Likelihood, maximize
from ogive.models.target import LabelStats, Target
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.encoding import (
    TREATMENT_CODED_PREPROCESSING,
    Encoder,
    learn_encoders,
)
from ogive.session import run_concurrently
from ogive.tables import ROW_ID, create_small_df
from ogive.tasks import BINARY, COUNT_REGRESSION, MULTICLASS, ORDINAL, REGRESSION
from ogive.validation import require

CONFIDENCE_LEVEL = 0.95
INTERCEPT = "const"
ORIGIN_ROWS = 25

_PERFECT_SEPARATION_MESSAGE = "the features may separate the classes perfectly"
_COEFFICIENT_SCHEMA = (
    "class_label string, term string, estimate double, std_error double, statistic double, p_value double, "
    "ci_lower double, ci_upper double, ratio double, ratio_ci_lower double, ratio_ci_upper double, cutpoint double"
)


@dataclass(frozen=True)
class InferenceResult:
    """A fitted model with its coefficient tests, fit statistics and warnings."""

    model: Model
    coefficients: list[dict]
    statistics: dict[str, float]
    warnings: list[str]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term. ``statistic`` is t or z, and ``ratio`` is an odds or incidence rate ratio."""
        return create_small_df(spark, self.coefficients, _COEFFICIENT_SCHEMA)


def complete_rows(
    df: DataFrame, target: Target, features: Sequence[str], key: str = ROW_ID
) -> DataFrame:
    """Return the target's usable rows that have no missing feature values."""
    return filter_complete_cases(target.usable_rows(df, features, key), features)


def fit_statistical(
    df: DataFrame, target: Target, features: Sequence[str], family: str
) -> InferenceResult:
    """Fit one of :data:`FAMILIES` on the output of :func:`complete_rows`. All but ``ols`` benefit from caching ``df``."""
    require(
        family in FAMILIES,
        f"Unknown statistical model {family}; choose from {', '.join(FAMILIES)}.",
    )
    task, fit_fn = FAMILIES[family]
    require(target.task == task, f"The {family} model needs a {task} target.")
    fit_encoders = partial(learn_encoders, df, features, TREATMENT_CODED_PREPROCESSING)
    label_stats, (encoder,) = run_concurrently(partial(target.check, df), fit_encoders)
    return fit_fn(_FitContext(family, df, target, encoder, label_stats))


@dataclass
class _FitContext:
    family: str
    rows: DataFrame
    target: Target
    encoder: Encoder
    facts: LabelStats
    statistics: dict[str, float] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.encoder.terms]

    @cached_property
    def origin(self) -> np.ndarray:
        """The centring offset of each term. Centring preserves numerical precision without changing the optimum."""
        origin = np.zeros(len(self.encoder.terms))
        numeric_exprs = [feature.value for feature in self.encoder.numbers]
        if numeric_exprs:
            origin[: len(numeric_exprs)] = np.median(
                self.rows.selectExpr(*numeric_exprs).take(ORIGIN_ROWS), axis=0
            )
        return origin

    def uncentring(self, num_outputs: int = 1, extra: int = 0) -> np.ndarray:
        """Return the matrix that maps centred parameters to uncentred ones. Each intercept is followed by its slopes."""
        matrix = np.eye(num_outputs * len(self.terms) + extra)
        for intercept_index in range(0, len(matrix) - extra, len(self.terms)):
            matrix[
                intercept_index, intercept_index + 1 : intercept_index + len(self.terms)
            ] = -self.origin
        return matrix

    def without_slopes(self, intercept: float) -> np.ndarray:
        return np.append(intercept, np.zeros(len(self.encoder.terms)))

    def maximize(
        self,
        likelihood: Likelihood,
        initial_params: np.ndarray,
        uncentring: np.ndarray,
        convergence_hint: str,
    ) -> LikelihoodFit:
        centred_features = [
            replace(feature, centre=centre)
            for feature, centre in zip(self.encoder.numbers, self.origin)
        ]
        fit = LikelihoodFit(0, initial_params)
        maximize(
            Design(
                self.rows,
                self.target.label,
                [replace(self.encoder, numbers=centred_features)],
            ),
            likelihood,
            [fit],
        )
        self.statistics |= information_criteria(
            fit.value, len(initial_params), self.facts.rows
        )
        if not fit.converged:
            self.warnings.append(
                f"The {self.family} fit did not converge; {convergence_hint}."
            )
        if fit.directions < len(initial_params):
            self.warnings.append(
                "Some terms are collinear, so their estimates are not unique."
            )
        covariance = uncentring @ fit.covariance @ uncentring.T
        return replace(
            fit, parameters=uncentring @ fit.parameters, covariance=covariance
        )

    def result(
        self, predictor: LinearPredictor, coefficients: list[dict]
    ) -> InferenceResult:
        model = Model(self.family, self.target, self.encoder, predictor)
        return InferenceResult(model, coefficients, self.statistics, self.warnings)


def _compute_wald_tests(
    terms: Sequence[str],
    estimates: np.ndarray,
    variances: np.ndarray,
    num_ratios: int = 0,
    dof: float | None = None,
) -> list[dict]:
    """Compute Wald tests and confidence intervals. The first ``num_ratios`` terms are also reported exponentiated."""
    critical = critical_value(CONFIDENCE_LEVEL, dof)
    rows = []
    with np.errstate(all="ignore"):
        for i, (term, estimate, std_error) in enumerate(
            zip(terms, estimates, np.sqrt(variances), strict=True)
        ):
            lower = estimate - critical * std_error
            upper = estimate + critical * std_error
            statistic = estimate / std_error
            row = {
                "term": term,
                "estimate": estimate,
                "std_error": std_error,
                "ci_lower": lower,
                "ci_upper": upper,
            }
            row |= {
                "statistic": statistic,
                "p_value": clip_p_value(two_sided_p_value(float(statistic), dof)),
            }
            if i < num_ratios:
                row |= {
                    "ratio": np.exp(estimate),
                    "ratio_ci_lower": np.exp(lower),
                    "ratio_ci_upper": np.exp(upper),
                }
            rows.append(row)
    return rows


def _fit_ols(problem: _FitContext) -> InferenceResult:
    fit = fit_ols(
        *Design(problem.rows, problem.target.label, [problem.encoder]).moments()
    )
    problem.statistics |= fit.statistics()
    problem.statistics["F p-value"] = clip_p_value(
        f_survival(problem.statistics["F-statistic"], fit.rank - 1, fit.degrees)
    )
    if fit.rank < len(problem.terms):
        problem.warnings.append(
            "Some terms are collinear; the estimates are the smallest that fit."
        )
    wald_tests = _compute_wald_tests(
        problem.terms,
        fit.coefficients,
        fit.residual_variance * np.diag(fit.gram_inverse),
        0,
        fit.degrees,
    )
    interval_params = {
        "covariance": fit.gram_inverse,
        "error_variance": fit.residual_variance,
        "degrees": fit.degrees,
    }
    predictor = LinearPredictor("identity", [fit.coefficients], **interval_params)
    return problem.result(predictor, wald_tests)


def _fit_logit(problem: _FitContext) -> InferenceResult:
    class_counts = np.array(problem.facts.class_rows)
    initial_params = problem.without_slopes(math.log(class_counts[1] / class_counts[0]))
    fit = problem.maximize(
        likelihoods.logistic,
        initial_params,
        problem.uncentring(),
        _PERFECT_SEPARATION_MESSAGE,
    )
    problem.statistics["Pseudo R-squared"] = 1 - fit.value / float(
        class_counts @ np.log(class_counts / class_counts.sum())
    )
    wald_tests = _compute_wald_tests(
        problem.terms, fit.parameters, np.diag(fit.covariance), len(problem.terms)
    )
    return problem.result(
        LinearPredictor("logit", [fit.parameters], covariance=fit.covariance),
        wald_tests,
    )


def _fit_multinomial_logit(problem: _FitContext) -> InferenceResult:
    (reference_count, *other_counts), terms = problem.facts.class_rows, problem.terms
    initial_params = np.concatenate(
        [
            problem.without_slopes(math.log(count / reference_count))
            for count in other_counts
        ]
    )
    likelihood = partial(likelihoods.multinomial, fixed=1)
    fit = problem.maximize(
        likelihood,
        initial_params,
        problem.uncentring(len(other_counts)),
        _PERFECT_SEPARATION_MESSAGE,
    )
    estimates = fit.parameters.reshape(len(other_counts), -1)
    variances = np.diag(fit.covariance).reshape(len(other_counts), -1)
    wald_tests = [
        row | {"class_label": str(label)}
        for label, class_estimates, class_variances in zip(
            problem.target.classes[1:], estimates, variances, strict=True
        )
        for row in _compute_wald_tests(
            terms, class_estimates, class_variances, len(terms)
        )
    ]
    return problem.result(
        LinearPredictor("softmax", np.vstack([np.zeros(len(terms)), estimates])),
        wald_tests,
    )


def _fit_ordinal_logit(problem: _FitContext) -> InferenceResult:
    classes = problem.target.classes
    num_slopes = len(problem.encoder.terms)
    cumulative_probs = np.cumsum(problem.facts.class_rows)[:-1] / problem.facts.rows
    initial_params = np.append(
        np.zeros(num_slopes), np.log(cumulative_probs / (1 - cumulative_probs))
    )
    uncentring = np.eye(len(initial_params))
    uncentring[num_slopes:, :num_slopes] = problem.origin
    fit = problem.maximize(
        likelihoods.proportional_odds,
        initial_params,
        uncentring,
        _PERFECT_SEPARATION_MESSAGE,
    )
    slopes = fit.parameters[:num_slopes]
    cutpoints = fit.parameters[num_slopes:]

    # Cutpoints after the first are reported as log increments, which are unconstrained.
    jacobian = np.eye(len(initial_params))
    jacobian[num_slopes + 1 :] = (
        np.diff(jacobian[num_slopes:], axis=0) / np.diff(cutpoints)[:, None]
    )
    terms = [
        *problem.encoder.terms,
        *(f"{lower}/{upper}" for lower, upper in zip(classes, classes[1:])),
    ]
    estimates = np.concatenate([slopes, cutpoints[:1], np.log(np.diff(cutpoints))])
    wald_tests = _compute_wald_tests(
        terms, estimates, np.diag(jacobian @ fit.covariance @ jacobian.T), num_slopes
    )
    for row, cutpoint in zip(wald_tests[num_slopes:], cutpoints, strict=True):
        row["cutpoint"] = cutpoint
    return problem.result(
        LinearPredictor("cumulative", [np.append(0.0, slopes)], cutpoints), wald_tests
    )


def _fit_poisson(problem: _FitContext) -> InferenceResult:
    convergence_hint = "a group of rows may have only zero counts"
    fit = problem.maximize(
        likelihoods.poisson,
        _initial_count_parameters(problem),
        problem.uncentring(),
        convergence_hint,
    )
    predictor = LinearPredictor("log", [fit.parameters], covariance=fit.covariance)
    _add_goodness_of_fit(problem, predictor, 0.0)
    return problem.result(
        predictor,
        _compute_wald_tests(
            problem.terms, fit.parameters, np.diag(fit.covariance), len(problem.terms)
        ),
    )


def _fit_negative_binomial(problem: _FitContext) -> InferenceResult:
    label_stats = problem.facts
    initial_coefs = _initial_count_parameters(problem)
    initial_alpha = max(
        (label_stats.variance - label_stats.mean) / label_stats.mean**2, 0.05
    )
    initial_params = np.append(initial_coefs, math.log(initial_alpha))
    convergence_hint = "the counts may not be overdispersed"
    fit = problem.maximize(
        likelihoods.negative_binomial,
        initial_params,
        problem.uncentring(extra=1),
        convergence_hint,
    )
    coefficients = fit.parameters[:-1]
    alpha = math.exp(fit.parameters[-1])
    predictor = LinearPredictor(
        "log", [coefficients], covariance=fit.covariance[:-1, :-1]
    )
    problem.statistics["alpha"] = alpha
    _add_goodness_of_fit(problem, predictor, alpha)
    variances = np.diag(fit.covariance) * np.append(
        np.ones(len(initial_coefs)), alpha**2
    )
    wald_tests = _compute_wald_tests(
        [*problem.terms, "alpha"],
        np.append(coefficients, alpha),
        variances,
        len(initial_coefs),
    )
    return problem.result(predictor, wald_tests)


def _initial_count_parameters(problem: _FitContext) -> np.ndarray:
    require(problem.facts.mean > 0, f"All counts of {problem.target.name} are zero.")
    return problem.without_slopes(math.log(problem.facts.mean))


def _add_goodness_of_fit(
    problem: _FitContext, predictor: LinearPredictor, alpha: float
) -> None:
    alpha_sql = literal(alpha)
    label_stats = problem.facts
    deviance_term_sql = (
        f"(y + 1 / {alpha_sql}) * (log1p({alpha_sql} * y) - log1p({alpha_sql} * mean))"
        if alpha
        else "(y - mean)"
    )
    predictions_df = problem.rows.selectExpr(
        f"{problem.target.label} AS y", f"{predictor.estimate(problem.encoder)} AS mean"
    )
    deviance, pearson_chi2, zero_proportion = predictions_df.selectExpr(
        f"2 * sum(IF(y > 0, y * (ln(y) - ln(mean)), 0) - {deviance_term_sql})",
        f"sum(try_divide(pow(y - mean, 2), mean + {alpha_sql} * mean * mean))",
        "avg(INT(y = 0))",
    ).first()
    problem.statistics |= {
        "Deviance": deviance,
        "Pearson chi-square": pearson_chi2,
        "Pearson chi-square / df": pearson_chi2
        / (max(label_stats.rows - len(problem.terms), 0) or math.nan),
        "variance / mean": label_stats.variance / label_stats.mean,
        "zero proportion": zero_proportion,
    }


# Maps each model family to its task type and fit function.
FAMILIES: dict[str, tuple[str, Callable[[_FitContext], InferenceResult]]] = {
    "ols": (REGRESSION, _fit_ols),
    "logit": (BINARY, _fit_logit),
    "multinomial_logit": (MULTICLASS, _fit_multinomial_logit),
    "ordinal_logit": (ORDINAL, _fit_ordinal_logit),
    "poisson": (COUNT_REGRESSION, _fit_poisson),
    "negative_binomial": (COUNT_REGRESSION, _fit_negative_binomial),
}
