import math

import numpy as np
import pandas as pd
import pytest

from ogive.plans import studies
from ogive.plans.modelling import prediction
from ogive.plans.studies import CHURN_FEATURES, REQUEST_FEATURES, SPEND_FEATURES
from tests.support import brute_force
from tests.support.brute_force import (
    Z_95,
    build_preprocessed_design,
    build_treatment_design,
)
from tests.support.comparison import assert_close, assert_columns_close
from tests.support.results import parametrize_jobs


@pytest.fixture
def requests(table):
    return table("score_requests").drop_duplicates("request_id").set_index("request_id")


def standard_errors(x, covariance):
    return np.sqrt(np.einsum("ij,jk,ik->i", x, covariance, x))


@parametrize_jobs(prediction.batch_score_requests)
def test_batch_scoring_routes_requests_by_model_name(result, table, requests):
    spend_train = table("subscribers").dropna(subset="monthly_spend")
    churn_train = table("subscribers").query("churn in (0, 1)")
    ridge_weights = brute_force.ridge(
        build_preprocessed_design(spend_train, spend_train, REQUEST_FEATURES),
        spend_train.monthly_spend,
    )
    logistic_weights, _ = brute_force.logistic(
        build_preprocessed_design(churn_train, churn_train, REQUEST_FEATURES),
        churn_train.churn,
        1.0,
    )
    probability = brute_force.sigmoid(
        build_preprocessed_design(requests, churn_train, REQUEST_FEATURES)
        @ logistic_weights
    )
    expected = pd.DataFrame(
        {"probability": probability, "threshold": requests.threshold.fillna(0.5)}
    )
    expected["predicted_class"] = 1.0 * (expected.probability >= expected.threshold)
    expected.loc[requests.model_name != "churn"] = np.nan
    spend_requests = requests.query("model_name == 'spend'")
    expected["predicted_value"] = (
        build_preprocessed_design(spend_requests, spend_train, REQUEST_FEATURES)
        @ ridge_weights
    )
    actual = result.by("request_id")
    has_model = requests.model_name.isin(["spend", "churn"])
    assert_columns_close(actual, expected)
    assert actual.status.tolist() == np.where(has_model, "scored", "no_model").tolist()
    assert (
        sorted(result.stored("prediction_log").request_id)
        == requests.index[has_model].tolist()
    )
    assert (
        sorted(result.stored("unscored").request_id)
        == requests.index[~has_model].tolist()
    )


@parametrize_jobs(prediction.ols_prediction_intervals)
def test_ols_reports_confidence_and_prediction_intervals(result, table, requests):
    train = table("subscribers").dropna(subset=["monthly_spend", *SPEND_FEATURES])
    x = build_treatment_design(train, train, SPEND_FEATURES)
    request_x = build_treatment_design(requests, train, SPEND_FEATURES)
    beta = brute_force.least_squares(x, train.monthly_spend)
    dof = len(x) - x.shape[1]
    variance = ((train.monthly_spend - x @ beta) ** 2).sum() / dof
    mean = request_x @ beta
    std_error = standard_errors(request_x, variance * np.linalg.inv(x.T @ x))
    margins = brute_force.t_critical_95(dof) * np.array(
        [std_error, np.sqrt(std_error**2 + variance)]
    )
    bounds = (mean + sign * margin for margin in margins for sign in (-1, 1))
    assert_close(result.by("request_id"), np.column_stack([mean, *bounds]))
    log = result.stored("prediction_log")
    assert len(log) == len(requests) and {
        "logged_at",
        "run_id",
        "inputs",
        "obs_ci_upper",
    } <= set(log)


@parametrize_jobs(prediction.logit_probability_intervals)
def test_probability_intervals_are_computed_on_logit_scale(result, table, requests):
    train = (
        table("subscribers")
        .query("churn in (0, 1)")
        .dropna(subset=list(CHURN_FEATURES))
    )
    beta, covariance = brute_force.logistic(
        build_treatment_design(train, train, CHURN_FEATURES), train.churn
    )
    request_x = build_treatment_design(requests, train, CHURN_FEATURES)
    bounds = [
        brute_force.sigmoid(
            request_x @ beta + z * standard_errors(request_x, covariance)
        )
        for z in (0, -Z_95, Z_95)
    ]
    classes = np.heaviside(bounds[0] - requests.threshold.fillna(0.5), 1)
    assert_close(result.by("request_id"), np.column_stack([*bounds, classes]))


def expected_claims(policies, fit_model):
    train = policies.dropna(subset=["claims_count", *studies.POLICY_FEATURES])
    x = build_treatment_design(policies, train, studies.POLICY_FEATURES)
    (beta, covariance), n_terms = (
        fit_model(x.loc[train.index], train.claims_count),
        x.shape[1],
    )
    margin = Z_95 * standard_errors(x, covariance[:n_terms, :n_terms])
    return np.column_stack(
        [
            policies.claims_count,
            *(np.exp(x @ beta[:n_terms] + sign * margin) for sign in (0, -1, 1)),
        ]
    )


@parametrize_jobs(prediction.count_prediction_intervals)
def test_poisson_intervals_are_computed_on_log_scale(result, table):
    assert_close(
        result.by("row_id"),
        expected_claims(table("policies"), brute_force.poisson),
        1e-5,
    )


@parametrize_jobs(prediction.negative_binomial_intervals)
def test_negative_binomial_intervals_use_joint_information_matrix(result, table):
    assert_close(
        result.by("row_id"),
        expected_claims(table("policies"), brute_force.negative_binomial),
        1e-5,
    )


@parametrize_jobs(prediction.ordinal_class_probabilities)
def test_ordinal_probabilities_match_proportional_odds_model(result, table):
    responses = table("survey_responses")
    levels = studies.SATISFACTION_TARGET.classes
    features = studies.RESPONSE_FEATURES
    train = responses[responses.satisfaction_level.isin(levels)].dropna(
        subset=list(features)
    )
    x = build_treatment_design(responses, train, features).drop(columns="const")
    actual = result.by("row_id")
    level_indices = train.satisfaction_level.map(levels.index).to_numpy()
    parameters, _ = brute_force.fit_proportional_odds(x.loc[train.index], level_indices)
    expected = brute_force.ordinal_probabilities(x, parameters)
    assert_close(actual.drop(columns="predicted_level"), expected, 1e-5)
    assert actual.predicted_level.tolist() == [
        None if np.isnan(p[0]) else levels[p.argmax()] for p in expected
    ]


@parametrize_jobs(prediction.multiclass_probability_scoring)
def test_multiclass_scoring_returns_probabilities_for_all_accounts(result, table):
    accounts = table("accounts")
    classes = studies.PLAN_TYPE_TARGET.classes
    features = studies.ACCOUNT_FEATURES
    train = accounts[accounts.plan_type.isin(classes)]
    actual = result.by("row_id")
    weights = brute_force.fit_penalized_softmax(
        build_preprocessed_design(train, train, features), train.plan_type
    )
    expected = brute_force.softmax(
        build_preprocessed_design(accounts, train, features).to_numpy() @ weights.T
    )
    assert_close(actual.drop(columns="predicted_class"), expected, 1e-5)
    assert actual.predicted_class.tolist() == [
        classes[i] for i in expected.argmax(axis=1)
    ]


@parametrize_jobs(prediction.bootstrap_prediction_intervals)
def test_bootstrap_intervals_approximate_reference_with_more_resamples(
    result, table, requests
):
    features = list(SPEND_FEATURES[:3])
    actual = result.by("request_id")
    train = (
        table("subscribers")
        .dropna(subset="monthly_spend")[[*features, "monthly_spend"]]
        .to_numpy()
    )

    def fit_and_predict(sample):
        medians = np.nanmedian(sample[:, :-1], axis=0)
        feature_matrices = sample[:, :-1], requests[features].to_numpy()
        x, request_x = (
            np.insert(np.where(np.isnan(matrix), medians, matrix), 0, 1, axis=1)
            for matrix in feature_matrices
        )
        return request_x @ brute_force.least_squares(x, sample[:, -1])

    assert_close(actual.point_prediction, fit_and_predict(train))
    rng = np.random.default_rng(0)
    replicates = np.array(
        [fit_and_predict(rng.choice(train, len(train))) for _ in range(1000)]
    )
    lower, upper = np.quantile(replicates, [0.025, 0.975], axis=0)
    errors = (
        actual[["bootstrap_mean", "lower_bound", "upper_bound"]]
        - np.c_[replicates.mean(axis=0), lower, upper]
    )
    assert np.mean(abs(errors).max(axis=1) <= (upper - lower) / 4) >= 0.9


@parametrize_jobs(prediction.knn_predictions)
def test_knn_predictions_match_brute_force(result, table):
    train, test = brute_force.split(
        table("measurements").dropna(subset=["site", "target_value"]), math.ceil
    )
    distances = brute_force.distances(
        *(
            brute_force.points(split_df, studies.MAIN_MEASUREMENT_COLUMNS, train)
            for split_df in (test, train)
        )
    )
    actual = result.by("row_id")
    assert actual.index.tolist() == test.row_id.tolist()
    for row, neighbour_indices in zip(
        actual.itertuples(index=False), brute_force.nearest(distances, 5), strict=True
    ):
        neighbours = train.iloc[neighbour_indices]
        site = neighbours.site.mode()[0]
        assert tuple(row) == pytest.approx(
            (neighbours.target_value.mean(), site, (neighbours.site == site).mean())
        )
