import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from ogive.plans import studies
from ogive.plans.modelling import assumptions, inference
from tests.support import brute_force
from tests.support.brute_force import Z_95, build_treatment_design
from tests.support.comparison import assert_close, assert_columns_close
from tests.support.results import parametrize_jobs

# Looser tolerance because finite-difference standard errors have limited accuracy.
NUMERIC_TOLERANCE = 2e-4


def build_design_matrices(df, target, features, **split_kwargs):
    """Return (design matrix, labels) pairs for the train and test splits."""
    train, test = brute_force.split(
        df.dropna(subset=[target, *features]).set_index("row_id", drop=False),
        **split_kwargs,
    )
    return [
        (build_treatment_design(split_df, train, features), split_df[target])
        for split_df in (train, test)
    ]


def compute_fit_statistics(x, y) -> list[float]:
    """Return the R-squared, adjusted R-squared, F-statistic, AIC and BIC of an OLS fit."""
    (n_rows, n_terms), metrics = x.shape, brute_force.regression_metrics(
        y, x @ brute_force.least_squares(x, y)
    )
    deviance = n_rows * (math.log(2 * math.pi * metrics["rmse"] ** 2) + 1)
    unexplained_per_dof = (1 - metrics["r2"]) / (n_rows - n_terms)
    information_criteria = deviance + 2 * n_terms, deviance + n_terms * math.log(n_rows)
    return [
        metrics["r2"],
        1 - unexplained_per_dof * (n_rows - 1),
        metrics["r2"] / (n_terms - 1) / unexplained_per_dof,
        *information_criteria,
    ]


def add_ratio_columns(coefficients, ratio_column, ci_prefix):
    z_by_column = {
        ratio_column: 0,
        f"{ci_prefix}_ci_lower": -Z_95,
        f"{ci_prefix}_ci_upper": Z_95,
    }
    return coefficients.assign(
        **{
            name: np.exp(coefficients.estimate + z * coefficients.std_error)
            for name, z in z_by_column.items()
        }
    )


@pytest.fixture
def spend(table):
    return build_design_matrices(
        table("subscribers"), "monthly_spend", studies.SPEND_FEATURES
    )


@pytest.fixture
def churn(table):
    return build_design_matrices(
        table("subscribers").query("churn in (0, 1)"), "churn", studies.CHURN_FEATURES
    )


@pytest.fixture
def claims(table):
    return build_design_matrices(
        table("policies"), "claims_count", studies.POLICY_FEATURES, rounding=math.ceil
    )


@parametrize_jobs(inference.ols_regression_run)
def test_ols_reports_t_tests_and_logs_fit_statistics(result, table):
    features = ("age", "income", "tenure_months", "usage_hours", "plan", "channel")
    (x, y), (test_x, test_y) = build_design_matrices(
        table("subscribers"), "monthly_spend", features
    )
    beta = brute_force.least_squares(x, y)
    dof = len(x) - x.shape[1]
    std_error = (
        np.linalg.norm(np.linalg.pinv(x), axis=1)
        * np.linalg.norm(y - x @ beta)
        / math.sqrt(dof)
    )
    expected = pd.DataFrame(
        {"estimate": beta, "std_error": std_error, "t_value": beta / std_error},
        x.columns,
    )
    expected["p_value"] = [
        brute_force.t_two_sided_p_value(t, dof) for t in expected.t_value
    ]
    margin = brute_force.t_critical_95(dof) * std_error
    assert_columns_close(
        result.by("term"),
        expected.assign(ci_lower=beta - margin, ci_upper=beta + margin),
    )
    run = result.runs()["ols"]
    logged_metrics = [
        run[name]
        for name in (
            "R-squared",
            "Adjusted R-squared",
            "F-statistic",
            "AIC",
            "BIC",
            "test_rmse",
        )
    ]
    assert_close(
        logged_metrics,
        [
            *compute_fit_statistics(x, y),
            brute_force.regression_metrics(test_y, test_x @ beta)["rmse"],
        ],
    )


@parametrize_jobs(inference.transformed_target_regression)
def test_transformed_targets_are_evaluated_on_both_scales(result, spend):
    ((x, y), (test_x, test_y)), actual = spend, result.by("method")
    methods = {
        "none": (np.positive, np.positive),
        "log": (np.log, np.exp),
        "sqrt": (np.sqrt, np.square),
    }
    for method, (transform, inverse) in methods.items():
        predicted = test_x @ brute_force.least_squares(x, transform(y))
        metrics_by_scale = brute_force.regression_metrics(
            transform(test_y), predicted
        ), brute_force.regression_metrics(test_y, inverse(predicted))
        assert_close(
            actual.loc[method],
            [
                *compute_fit_statistics(x, transform(y)),
                *metrics_by_scale[0].values(),
                *metrics_by_scale[1].values(),
            ],
        )
    assert len(result.stored("model_runs")) == 3
    assert sorted(result.stored("transformation_log").operation) == ["log", "sqrt"]


@parametrize_jobs(inference.power_target_regression)
def test_power_transforms_are_inverted_with_logged_lambda(result, spend):
    (x, y), (test_x, test_y) = spend
    log = result.stored("transformation_log").set_index("operation")
    for method, shift in (("boxcox", 0), ("yeojohnson", 1)):
        power = float(dict(log.parameters[method])["lambda"])
        predicted = test_x @ brute_force.least_squares(
            x, ((y + shift) ** power - 1) / power
        )
        expected = brute_force.regression_metrics(
            test_y, (predicted * power + 1) ** (1 / power) - shift
        )
        assert_close(
            result.by("method").loc[method, "original_rmse":], [*expected.values(), 0]
        )

        def log_likelihood(power, shifted=y + shift):
            return (power - 1) * np.log(shifted).sum() - len(shifted) / 2 * np.log(
                np.var(shifted**power / power)
            )

        assert log_likelihood(power) > max(
            log_likelihood(power - 1e-3), log_likelihood(power + 1e-3)
        )


@parametrize_jobs(assumptions.influence_sensitivity)
def test_sensitivity_refits_exclude_rows_flagged_by_each_rule(result, table):
    features = ["income", "tenure_months", "usage_hours"]
    train, test = brute_force.split(
        table("subscribers").dropna(subset=["monthly_spend", *features])
    )
    x, test_x = (
        np.c_[np.ones(len(split_df)), split_df[features]] for split_df in (train, test)
    )
    y = train.monthly_spend.to_numpy()
    flagged = result.stored("flagged_rows")
    (n, p), baseline_beta = x.shape, brute_force.least_squares(x, y)
    residual = y - x @ baseline_beta
    leverage = (np.linalg.qr(x).Q ** 2).sum(axis=1)
    loo_variance = (residual @ residual - residual**2 / (1 - leverage)) / (n - p - 1)
    cooks = (
        residual**2
        * leverage
        / (1 - leverage) ** 2
        / p
        / (residual @ residual / (n - p))
    )
    rules = {
        "studentized": (abs(residual) / np.sqrt(loo_variance * (1 - leverage)), 2),
        "leverage": (leverage, 3 * p / n),
        "cooks_relative": (cooks, 4 / n),
        "cooks_fixed": (cooks, 1),
    }
    for rule, (measure, cutoff) in rules.items():
        refit_beta = brute_force.least_squares(
            x[measure <= cutoff], y[measure <= cutoff]
        )
        test_rmses = [
            brute_force.regression_metrics(test.monthly_spend, test_x @ beta)["rmse"]
            for beta in (baseline_beta, refit_beta)
        ]
        expected = [
            (cutoff, (measure > cutoff).sum(), *pair, *test_rmses)
            for pair in zip(baseline_beta, refit_beta, strict=True)
        ]
        assert_close(
            result.by("rule", "term").loc[rule].loc[["const", *features]], expected
        )
        assert sorted(flagged.row_id[flagged.rule == rule]) == sorted(
            train.row_id[measure > cutoff]
        )


@parametrize_jobs(inference.logistic_regression_run)
def test_logistic_regression_reports_odds_ratios(result, churn):
    (x, y), _ = churn
    beta, covariance = brute_force.logistic(x, y)
    expected = add_ratio_columns(
        brute_force.z_tests(x, beta, covariance), "odds_ratio", "odds_ratio"
    )
    assert_columns_close(result.by("term"), expected)
    model_loglik, null_loglik = (
        np.log(np.where(y, p, 1 - p)).sum()
        for p in (brute_force.sigmoid(x @ beta), y.mean())
    )
    run = result.runs()["logit"]
    assert_close(
        [run["AIC"], run["Pseudo R-squared"]],
        [2 * len(beta) - 2 * model_loglik, 1 - model_loglik / null_loglik],
    )
    assert result.stored("warnings").empty


@parametrize_jobs(inference.logistic_threshold_run)
def test_threshold_maximizes_train_f1(result, churn):
    (x, y), _ = churn
    beta, _ = brute_force.logistic(x, y)
    probabilities = brute_force.sigmoid((x * beta).sum(axis=1)).to_numpy()
    labels = y.to_numpy()
    candidates = np.unique([0, 1, *probabilities])
    threshold = max(
        candidates,
        key=lambda t: 2
        * labels[probabilities >= t].sum()
        / (np.sum(probabilities >= t) + labels.sum()),
    )
    for split_name, (x, y) in zip(("train", "test"), churn, strict=True):
        p = brute_force.sigmoid((x * beta).sum(axis=1))
        metrics = brute_force.binary_metrics(y, p, p >= threshold)
        assert_close(
            result.by("split").loc[split_name], [len(y), threshold, *metrics.values()]
        )
    assert result.runs()["logit"]["preprocessing"]["threshold"] == pytest.approx(
        threshold
    )
    assert result.stored("test_curves").tp.max() == y.sum()


@parametrize_jobs(inference.multinomial_logit_run)
def test_multinomial_logit_uses_first_class_as_reference(result, table):
    classes = ["starter", "corporate", "growth"]
    accounts = table("accounts").query("plan_type in @classes")
    (x, y), (_, test_y) = build_design_matrices(
        accounts, "plan_type", studies.ACCOUNT_FEATURES, by="plan_type"
    )
    design = x.to_numpy()
    class_mask = y.to_numpy()[:, None] == classes

    def log_likelihood(parameters):
        weights = np.vstack([np.zeros(x.shape[1]), parameters.reshape(2, -1)])
        return np.log(brute_force.softmax(design @ weights.T)[class_mask]).sum()

    fit = brute_force.maximize(
        log_likelihood, np.zeros(2 * x.shape[1]), np.tile(brute_force.column_rms(x), 2)
    )
    expected = brute_force.z_tests(
        [(label, term) for label in classes[1:] for term in x], *fit
    )
    assert_columns_close(
        result.by("class_label", "term"),
        expected.assign(odds_ratio=np.exp(expected.estimate)),
        NUMERIC_TOLERANCE,
    )
    assert result.runs()["multinomial_logit"]["Log-likelihood"] == pytest.approx(
        log_likelihood(fit[0])
    )
    assert result.stored("confusion_matrix").row_count.sum() == len(test_y)


@parametrize_jobs(inference.ordinal_logit_run)
def test_ordinal_logit_reports_coefficients_and_cutpoints(result, table):
    levels = list(studies.SATISFACTION_TARGET.classes)
    responses = table("survey_responses").query("satisfaction_level in @levels")
    (x, y), _ = build_design_matrices(
        responses,
        "satisfaction_level",
        studies.RESPONSE_FEATURES,
        by="satisfaction_level",
    )
    x = x.drop(columns="const")
    cutpoint_terms = ["poor/fair", "fair/good", "good/excellent"]
    actual = result.by("term")
    estimates, covariance = brute_force.fit_proportional_odds(
        x, y.map(levels.index).to_numpy()
    )
    assert_columns_close(
        actual,
        brute_force.z_tests([*x, *cutpoint_terms], estimates, covariance),
        NUMERIC_TOLERANCE,
    )
    assert_close(
        actual.cutpoint[cutpoint_terms],
        np.cumsum([estimates[-3], *np.exp(estimates[-2:])]),
        NUMERIC_TOLERANCE,
    )
    assert actual.odds_ratio.isna().equals(actual.cutpoint.notna())


@parametrize_jobs(inference.poisson_regression_run)
def test_poisson_regression_reports_incidence_rate_ratios(result, claims):
    (x, y), _ = claims
    beta, covariance = brute_force.poisson(x, y)
    expected = add_ratio_columns(
        brute_force.z_tests(x, beta, covariance), "incidence_rate_ratio", "irr"
    )
    assert_columns_close(result.by("term"), expected, NUMERIC_TOLERANCE)
    mean = np.exp(x @ beta)
    run = result.runs()["poisson"]
    assert run["Pearson chi-square"] == pytest.approx(((y - mean) ** 2 / mean).sum())
    assert run["Deviance"] == pytest.approx(
        2 * (y * np.log(y.clip(lower=1) / mean) - y + mean).sum()
    )


@parametrize_jobs(inference.negative_binomial_run)
def test_negative_binomial_estimates_dispersion_jointly(result, claims):
    (x, y), _ = claims
    coefficients = brute_force.z_tests(
        [*x, "alpha"], *brute_force.negative_binomial(x, y)
    )
    expected = pd.concat(
        [
            add_ratio_columns(coefficients[:-1], "incidence_rate_ratio", "irr"),
            coefficients[-1:],
        ]
    )
    assert_columns_close(result.by("term"), expected, NUMERIC_TOLERANCE)


@parametrize_jobs(assumptions.count_model_diagnostics)
def test_count_diagnostics_report_dispersion_and_test_error(result, claims):
    (x, y), (test_x, test_y) = claims
    counts = pd.concat([y, test_y])
    actual = result.by("model_name")
    for name in ("poisson", "negative_binomial"):
        parameters, _ = getattr(brute_force, name)(x, y)
        beta = parameters[: x.shape[1]]
        alpha = sum(parameters[x.shape[1] :])
        deviance = -2 * brute_force.count_log_likelihood(x, y, beta, alpha)
        mean = np.exp(x @ beta)
        information_criteria = deviance + 2 * len(parameters), deviance + len(
            parameters
        ) * math.log(len(y))
        dispersion_ratios = ((y - mean) ** 2 / (mean + alpha * mean**2)).sum() / (
            len(y) - len(beta)
        ), counts.var() / counts.mean()
        zero_fraction = (counts == 0).mean()
        mean = np.exp(test_x @ beta)
        test_metrics = brute_force.regression_metrics(test_y, mean)
        mean_poisson_deviance = (
            2 * (test_y * np.log(test_y.clip(lower=1) / mean) - test_y + mean).mean()
        )
        flags = max(dispersion_ratios) > 1.5, zero_fraction >= 0.3
        expected = [
            *information_criteria,
            *dispersion_ratios,
            zero_fraction,
            *flags,
            test_metrics["rmse"],
            test_metrics["mae"],
            mean_poisson_deviance,
        ]
        assert_close(actual.loc[name], expected, 1e-6)


@parametrize_jobs(assumptions.ols_influence_diagnostics)
def test_influence_diagnostics_match_leave_one_out_refits(result, spend):
    ((x, y), _), actual = spend, result.by("row_id")
    assert actual.index.equals(x.index)
    (n_rows, n_terms), beta, gram_inverse = (
        x.shape,
        brute_force.least_squares(x, y),
        np.linalg.inv(x.T @ x),
    )
    variance = ((y - x @ beta) ** 2).sum() / (n_rows - n_terms)
    for row_id in [*actual.cooks_distance.nlargest(10).index, *actual.index[:20]]:
        row_x = x.loc[row_id]
        loo_x = x.drop(row_id)
        loo_y = y.drop(row_id)
        delta_beta = beta - brute_force.least_squares(loo_x, loo_y)
        loo_sigma = np.linalg.norm(loo_y - loo_x @ (beta - delta_beta)) / math.sqrt(
            n_rows - n_terms - 1
        )
        residual, leverage = y[row_id] - row_x @ beta, row_x @ gram_inverse @ row_x
        standardized, studentized = (
            residual / s / math.sqrt(1 - leverage)
            for s in (math.sqrt(variance), loo_sigma)
        )
        cooks = ((x @ delta_beta) ** 2).sum() / n_terms / variance
        dffits = row_x @ delta_beta / loo_sigma / math.sqrt(leverage)
        dfbetas = abs(delta_beta / loo_sigma / np.sqrt(np.diag(gram_inverse))).max()
        cutoffs = 3, 2 * n_terms / n_rows, 4 / n_rows, 2 * math.sqrt(n_terms / n_rows)
        is_influential = any(np.abs([studentized, leverage, cooks, dffits]) > cutoffs)
        expected = [
            row_x @ beta,
            residual,
            leverage,
            standardized,
            studentized,
            cooks,
            dffits,
            dfbetas,
            is_influential,
        ]
        assert_close(actual.loc[row_id], expected, 1e-6)
    assert set(result.stored("influential_rows").row_id) == set(
        actual.index[actual.influential]
    )
    assert_close(
        sorted(result.stored("largest_cooks_distances").cooks_distance),
        sorted(actual.cooks_distance)[-10:],
    )


@parametrize_jobs(assumptions.residual_qq_points)
def test_qq_points_pair_sorted_residuals_with_normal_quantiles(result, spend):
    (x, y), _ = spend
    residuals = np.sort(y - x @ brute_force.least_squares(x, y))
    ranks = np.arange(1, len(y) + 1)
    positions = [
        1 - 0.5 ** (1 / len(y)),
        *((ranks[1:-1] - 0.3175) / (len(y) + 0.365)),
        0.5 ** (1 / len(y)),
    ]
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    line = np.polyval(np.polyfit(quantiles, residuals, 1), quantiles)
    expected = pd.DataFrame(
        {"residual": residuals, "theoretical_quantile": quantiles, "line_value": line},
        ranks,
    )
    assert_columns_close(result.by("rank"), expected)


@parametrize_jobs(assumptions.multicollinearity_diagnostics)
def test_vif_matches_auxiliary_regressions(result, table):
    features = (
        "age",
        "monthly_spend",
        "prior_monthly_spend",
        *studies.SPEND_FEATURES,
        "channel",
    )
    subscribers = brute_force.filled(
        table("subscribers"), table("subscribers"), features
    )
    x = build_treatment_design(subscribers, subscribers, features).drop(columns="const")
    expected = pd.DataFrame(
        {"condition_number": np.linalg.cond((x - x.mean()) / x.std())}, x.columns
    )
    for name, column in x.items():
        other_columns = x.drop(columns=name)
        residuals = column - other_columns @ brute_force.least_squares(
            other_columns, column
        )
        expected.loc[name, "vif"] = (column**2).sum() / (residuals**2).sum()
    assert_columns_close(result.by("feature"), expected)
    correlations = (
        result.stored("correlations").set_index(["feature_1", "feature_2"]).correlation
    )
    assert_close(correlations, x.corr().stack()[correlations.index])


@parametrize_jobs(inference.clean_transform_fit_compare)
def test_pipeline_compares_three_models_on_same_test_set(result, table):
    df = table("subscribers").dropna(subset="monthly_spend").fillna({"plan": "Missing"})
    df = brute_force.filled(df, df, studies.SPEND_FEATURES)
    q1, q3 = df.income.quantile([0.25, 0.75])
    df["usual"] = abs(df.income - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9
    comparison = result.by("model_name")
    for name, row in comparison.iterrows():
        train, test = brute_force.split(
            df.assign(income=np.cbrt(df.income)) if name == "transformed" else df
        )
        train = train[train.usual] if name == "unflagged" else train
        x, test_x = (
            build_treatment_design(split_df, train, studies.SPEND_FEATURES)
            for split_df in (train, test)
        )
        beta = brute_force.least_squares(x, train.monthly_spend)
        train_metrics = brute_force.regression_metrics(train.monthly_spend, x @ beta)
        test_metrics = brute_force.regression_metrics(test.monthly_spend, test_x @ beta)
        assert_close(
            row[:4],
            [
                len(train),
                train_metrics["rmse"],
                test_metrics["rmse"],
                test_metrics["r2"],
            ],
        )
    assert comparison.sort_values("test_rmse")["rank"].tolist() == [1, 2, 3]
    assert (
        set(result.runs())
        == set(result.exported("comparison").model_name)
        == set(inference.MODEL_VARIANTS)
    )


@parametrize_jobs(inference.principal_component_regression)
def test_principal_component_regression_fits_each_component_count(result, table):
    measurements = table("measurements")
    left_vectors, singular_values, _ = np.linalg.svd(
        brute_force.points(measurements, studies.MEASUREMENT_COLUMNS),
        full_matrices=False,
    )
    scores_df = measurements.join(pd.DataFrame(left_vectors * singular_values))
    for n_components, row in result.by("components").reindex(range(1, 9)).iterrows():
        (x, y), (test_x, test_y) = build_design_matrices(
            scores_df, "target_value", range(n_components)
        )
        r_squared, _, _, aic, _ = compute_fit_statistics(x, y)
        test_metrics = brute_force.regression_metrics(
            test_y, test_x @ brute_force.least_squares(x, y)
        )
        assert_close(
            row,
            [
                (singular_values[:n_components] ** 2).sum()
                / (singular_values**2).sum(),
                r_squared,
                aic,
                test_metrics["rmse"],
            ],
        )
