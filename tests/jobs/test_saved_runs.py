import math

import numpy as np
import pandas as pd
import pytest

from ogive.plans.modelling import saved_runs
from ogive.plans.studies import CHURN_FEATURES, SPEND_FEATURES
from tests.jobs.test_explanation import grid
from tests.support import brute_force, exact_trees
from tests.support.brute_force import build_preprocessed_design
from tests.support.comparison import assert_close
from tests.support.results import parametrize_jobs


@parametrize_jobs(saved_runs.saved_run_scoring)
def test_request_scores_approximate_best_exact_tree(result, table):
    train, _ = brute_force.split(
        table("subscribers").query("churn in (0, 1)"), by="churn"
    )
    requests = table("score_requests").drop_duplicates("request_id")
    actual = result.by("request_id")

    def predict_proba(train_df, eval_df, depth):
        x, eval_x = (
            build_preprocessed_design(
                df, train_df, CHURN_FEATURES, scale=False
            ).to_numpy(float)
            for df in (train_df, eval_df)
        )
        return exact_trees.tree(x, train_df.churn.to_numpy(), depth).predict(eval_x)

    def compute_f1(train_df, eval_df, depth):
        predicted = predict_proba(train_df, eval_df, depth) > 0.5
        return (
            2 * eval_df.churn[predicted].sum() / (eval_df.churn.sum() + predicted.sum())
        )

    cv_scores = {
        d: np.mean([compute_f1(*fold, d) for fold in brute_force.folds(train, "churn")])
        for d in (2, 4, 6, math.inf)
    }
    (depth,) = actual.max_depth.fillna(math.inf).unique()
    assert (
        set(actual.train_rows) == {len(train)}
        and cv_scores[depth] >= max(cv_scores.values()) - 0.03
    )
    assert abs(actual.probability - predict_proba(train, requests, depth)).mean() < 0.07
    assert_close(
        actual.predicted_class,
        actual.probability.to_numpy() >= requests.threshold.fillna(0.5),
    )
    log = result.stored("prediction_log")
    assert sorted(log.request_id) == actual.index.tolist()
    assert set(log.run_id) == {result.runs()["decision_tree"]["run_id"]}


@parametrize_jobs(saved_runs.saved_run_importances)
def test_tree_and_permutation_importances_approximate_exact_boosting(result, table):
    features = ("age", "income", "tenure_months", "usage_hours", "plan")
    actual = result.by("importance_type", "feature")
    train, test = brute_force.split(
        table("subscribers").dropna(subset="monthly_spend"), math.ceil
    )
    x = build_preprocessed_design(train, train, features, scale=False)
    rng = np.random.default_rng(0)
    exact_model = exact_trees.fit_gradient_boosting(
        x.to_numpy(float), train.monthly_spend.to_numpy()
    )

    def compute_rmse(**overrides):
        predicted = exact_model.predict(
            build_preprocessed_design(
                test.assign(**overrides), train, features, scale=False
            ).to_numpy(float)
        )
        return brute_force.regression_metrics(test.monthly_spend, predicted)["rmse"]

    tree_importances = pd.Series(exact_model.importances, x.columns).iloc[1:]
    assert actual.importance["tree_based"].to_dict() == pytest.approx(
        tree_importances.to_dict(), abs=0.03
    )
    assert actual.test_rmse.unique() == pytest.approx([compute_rmse()], rel=0.05)
    permutation_importances = {
        name: np.mean(
            [compute_rmse(**{name: rng.permutation(test[name])}) for _ in range(5)]
        )
        - compute_rmse()
        for name in features
    }
    assert actual.importance["permutation"].to_dict() == pytest.approx(
        permutation_importances, abs=0.1 * compute_rmse()
    )
    ranked = actual.reset_index().sort_values(
        ["importance_type", "rank"], ascending=[False, True]
    )
    assert [
        entry["feature"] for entry in result.runs()["gradient_boosting"]["importances"]
    ] == ranked.feature.tolist()


@parametrize_jobs(saved_runs.saved_run_dependence)
def test_partial_dependence_averages_saved_model_predictions_over_all_rows(
    result, table
):
    subscribers = table("subscribers")
    curves = result.by("model_name", "feature", "grid_index").average_prediction
    train = subscribers.dropna(subset="monthly_spend")
    x = build_preprocessed_design(train, train, SPEND_FEATURES, scale=False).to_numpy(
        float
    )
    y = train.monthly_spend.to_numpy()
    weights = brute_force.least_squares(x, y)
    exact_model = exact_trees.fit_gradient_boosting(x, y)
    for name in SPEND_FEATURES:
        grid_dfs = (
            subscribers[list(SPEND_FEATURES)].assign(**{name: point})
            for point in grid(subscribers[name], 20)
        )
        designs = [
            build_preprocessed_design(df, train, SPEND_FEATURES, scale=False).to_numpy(
                float
            )
            for df in grid_dfs
        ]
        assert_close(
            curves["linear", name], [(design @ weights).mean() for design in designs]
        )
        abs_errors = abs(
            curves["gradient_boosting", name]
            - [exact_model.predict(design).mean() for design in designs]
        )
        assert np.mean(abs_errors <= 0.05 * y.std()) >= 2 / 3
