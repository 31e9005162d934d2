import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ogive.plans.modelling import explanation
from ogive.plans.modelling.explanation import TREE_FEATURES
from ogive.plans.studies import (
    CHURN_FEATURES,
    MEASUREMENT_COLUMNS,
    REQUEST_FEATURES,
    SPEND_FEATURES,
)
from tests.support import brute_force, exact_trees
from tests.support.brute_force import build_preprocessed_design
from tests.support.comparison import assert_close
from tests.support.results import parametrize_jobs


@pytest.fixture
def labelled(table):
    return table("subscribers").query("churn in (0, 1)")[
        ["row_id", "churn", *REQUEST_FEATURES]
    ]


@pytest.fixture
def churn_probability(labelled):
    weights, _ = brute_force.logistic(
        build_preprocessed_design(labelled, labelled, CHURN_FEATURES),
        labelled.churn,
        1.0,
    )
    return lambda df: brute_force.sigmoid(
        build_preprocessed_design(df, labelled, CHURN_FEATURES) @ weights
    )


def grid(values: pd.Series, size: int) -> list:
    distinct_values = sorted(values.dropna().unique())
    if values.dtype == object or len(distinct_values) <= size:
        return distinct_values[:size]
    return sorted(set(values.quantile(np.arange(size) / (size - 1)).round(9)))


@parametrize_jobs(explanation.penalized_model_coefficients)
def test_penalized_coefficients_match_reference_solvers(result, table, labelled):
    spend_df = table("subscribers").dropna(subset="monthly_spend")
    result_df = result.by("model_name", "term")
    x = build_preprocessed_design(spend_df, spend_df, REQUEST_FEATURES)
    assert_close(
        result_df.coefficient["ridge"][x.columns],
        brute_force.ridge(x, spend_df.monthly_spend),
    )
    # The lasso solution may not be unique, but all optima have the same predictions and L1 norm.
    actual = result_df.coefficient["lasso"][x.columns]
    expected = brute_force.lasso(x, spend_df.monthly_spend)
    assert_close(
        [*(x @ actual), abs(actual[1:]).sum()],
        [*(x @ expected), abs(expected[1:]).sum()],
    )
    x = build_preprocessed_design(labelled, labelled, REQUEST_FEATURES)
    assert_close(
        result_df.odds_ratio["logistic"][x.columns],
        np.exp(brute_force.logistic(x, labelled.churn, 1.0)[0]),
    )
    assert result_df.odds_ratio.count() == x.shape[1]


@parametrize_jobs(explanation.permutation_importance)
def test_permutation_importance_matches_rmse_increase(result, table):
    features = ("age", "income", "tenure_months", "usage_hours", "plan")
    result_df = result.by("feature")
    train, test = brute_force.split(
        table("subscribers").dropna(subset="monthly_spend"), math.ceil
    )
    weights = brute_force.least_squares(
        build_preprocessed_design(train, train, features), train.monthly_spend
    )
    rng = np.random.default_rng(0)

    def compute_rmse(**overrides):
        predicted = (
            build_preprocessed_design(test.assign(**overrides), train, features)
            @ weights
        )
        return brute_force.regression_metrics(test.monthly_spend, predicted)["rmse"]

    assert_close(result_df.baseline_rmse, [compute_rmse()] * len(features))
    for name in features:
        increase = (
            np.mean(
                [compute_rmse(**{name: rng.permutation(test[name])}) for _ in range(20)]
            )
            - compute_rmse()
        )
        assert result_df.importance[name] == pytest.approx(
            increase, abs=4 * compute_rmse() / math.sqrt(len(test))
        )
    logged_features = [
        entry["feature"] for entry in result.runs()["linear"]["importances"]
    ]
    assert (
        logged_features
        == result_df.importance.sort_values(ascending=False).index.tolist()
    )


@parametrize_jobs(explanation.tree_feature_importance)
def test_tree_importances_rank_predictive_feature_higher(result):
    for model_name in ("random_forest", "gradient_boosting"):
        ranked_df = (
            result.by("model_name", "feature").loc[model_name].sort_values("rank")
        )
        assert (
            ranked_df.importance.is_monotonic_decreasing
            and ranked_df.importance.min() >= 0
        )
        assert ranked_df.importance.sum() == pytest.approx(1)
        assert (
            ranked_df.importance["usage_hours"]
            > ranked_df.importance[["age", "usage_change"]].max()
        )


@parametrize_jobs(explanation.tree_feature_importance)
def test_gradient_boosting_importances_match_exact_reference(result, table):
    spend_df = table("subscribers").dropna(subset="monthly_spend")
    x = build_preprocessed_design(
        spend_df,
        spend_df,
        ("age", "income", "tenure_months", "usage_hours", "usage_change", "plan"),
        False,
    )
    reference_model = exact_trees.fit_gradient_boosting(
        x.to_numpy(float)[:, 1:], spend_df.monthly_spend.to_numpy()
    )
    actual = result.by("model_name", "feature").importance["gradient_boosting"]
    assert actual[x.columns[1:]].to_numpy() == pytest.approx(
        reference_model.importances, abs=0.03
    )
    assert result.stored("top_features").equals(
        result.returned.to_pandas().query("rank <= 20")
    )


@parametrize_jobs(explanation.partial_dependence)
def test_partial_dependence_averages_over_all_rows(result, labelled, churn_probability):
    for name in CHURN_FEATURES:
        curve, points = result.by("feature", "grid_index").loc[name], grid(
            labelled[name], 20
        )
        assert curve.index.tolist() == list(range(1, len(points) + 1))
        assert (
            curve.grid_level if name == "plan" else curve.grid_number
        ).tolist() == pytest.approx(points)
        means = [
            churn_probability(labelled.assign(**{name: point})).mean()
            for point in points
        ]
        assert_close(curve.average_prediction, means)


@parametrize_jobs(explanation.partial_dependence_2d)
def test_2d_partial_dependence_covers_full_grid(result, labelled, churn_probability):
    expected = [
        (
            tenure,
            usage,
            churn_probability(
                labelled.assign(tenure_months=tenure, usage_hours=usage)
            ).mean(),
        )
        for tenure, usage in product(
            grid(labelled.tenure_months, 10), grid(labelled.usage_hours, 10)
        )
    ]
    assert_close(result.by("tenure_index", "usage_index"), expected)


@parametrize_jobs(explanation.ice_curves)
def test_ice_curves_use_first_fifty_shuffled_rows(result, labelled, churn_probability):
    sample = brute_force.shuffle_rows(labelled)[:50].sort_index()
    curves = result.by("grid_index", "row_id")
    points = grid(sample.usage_hours, 20)
    assert curves.index.tolist() == list(
        product(range(1, len(points) + 1), sample.row_id)
    )
    assert_close(curves.grid_value, np.repeat(points, 50))
    assert_close(
        curves.prediction,
        pd.concat(churn_probability(sample.assign(usage_hours=p)) for p in points),
    )


@parametrize_jobs(explanation.decision_tree_rules)
def test_tree_rules_match_node_counts_and_approximate_greedy_impurity(result, labelled):
    imputed_df = brute_force.filled(labelled, labelled, TREE_FEATURES)
    impurity = 0.0
    pending_nodes = {1: imputed_df}
    for node_id, node in result.by("node_id").iterrows():
        node_df = pending_nodes.pop(node_id)
        assert (node.depth, node.row_count) == (node_id.bit_length() - 1, len(node_df))
        assert (node.positive_rate, node.predicted_class) == (
            pytest.approx(node_df.churn.mean()),
            node_df.churn.mean() > 0.5,
        )
        if node.feature is None:
            impurity += 2 * len(node_df) * node_df.churn.var(ddof=0)
        else:
            left_mask = node_df[node.feature] <= node.threshold
            pending_nodes |= {
                2 * node_id: node_df[left_mask],
                2 * node_id + 1: node_df[~left_mask],
            }
    assert not pending_nodes
    greedy_impurity = brute_force.greedy_tree_impurity(
        imputed_df[list(TREE_FEATURES)].to_numpy(), imputed_df.churn.to_numpy(), 4
    )
    assert impurity <= 1.1 * greedy_impurity


@parametrize_jobs(explanation.decision_paths)
def test_decision_paths_follow_splits_and_match_leaf_statistics(
    result, table, labelled
):
    requests = (
        table("score_requests").drop_duplicates("request_id").set_index("request_id")
    )
    imputed_df = brute_force.filled(requests, labelled, TREE_FEATURES)
    paths = result.by("request_id")
    assert paths.index.equals(requests.index)
    for request_id, row in paths.iterrows():
        node_id = 1
        for step in row.path:
            assert (step["node_id"], step["value"]) == (
                node_id,
                imputed_df.at[request_id, step["feature"]],
            )
            assert step["direction"] == (
                "<=" if step["value"] <= step["threshold"] else ">"
            )
            node_id = 2 * node_id + (step["direction"] == ">")
        assert row.leaf_id == node_id
    for leaf in paths.drop_duplicates("leaf_id").itertuples():
        conditions = " and ".join(
            "{feature} {direction} {threshold!r}".format(**step) for step in leaf.path
        )
        leaf_df = brute_force.filled(labelled, labelled, TREE_FEATURES).query(
            conditions
        )
        assert_close(
            [leaf.leaf_rows, leaf.probability], [len(leaf_df), leaf_df.churn.mean()]
        )


@parametrize_jobs(explanation.regression_tree_rules)
def test_regression_tree_rules_match_node_means(result, table):
    spend_df = table("subscribers").dropna(subset="monthly_spend")
    design_df = build_preprocessed_design(
        spend_df, spend_df, SPEND_FEATURES, scale=False
    )
    pending_nodes = {1: design_df}
    for node_id, node in result.by("node_id").iterrows():
        node_df = pending_nodes.pop(node_id)
        assert_close(
            [node.row_count, node.mean_spend],
            [len(node_df), spend_df.monthly_spend[node_df.index].mean()],
        )
        assert node_id == 1 or design_df.query(node.rule).index.equals(node_df.index)
        if node.feature:
            left_mask = node_df[node.feature] <= node.threshold
            pending_nodes |= {
                2 * node_id: node_df[left_mask],
                2 * node_id + 1: node_df[~left_mask],
            }
    assert not pending_nodes


@parametrize_jobs(explanation.multiclass_tree_rules)
def test_multiclass_tree_rules_match_node_class_proportions(result, table):
    labelled_df = table("measurements").dropna(subset="site")
    imputed_df = brute_force.filled(labelled_df, labelled_df, MEASUREMENT_COLUMNS)
    for node in result.by("node_id").itertuples():
        sites = (imputed_df.query(node.rule) if node.depth else imputed_df).site
        assert node.row_count == len(sites)
        assert dict(node.shares) == pytest.approx(
            {site: (sites == site).mean() for site in set(imputed_df.site)}
        )


@parametrize_jobs(explanation.classifier_permutation_importance)
def test_classifier_permutation_importance_matches_accuracy_decrease(result, labelled):
    (train, test), result_df = brute_force.split(labelled, by="churn"), result.by(
        "feature"
    )
    weights, _ = brute_force.logistic(
        build_preprocessed_design(train, train, CHURN_FEATURES), train.churn, 1.0
    )
    rng = np.random.default_rng(0)

    def compute_accuracy(**overrides):
        return np.mean(
            (
                build_preprocessed_design(
                    test.assign(**overrides), train, CHURN_FEATURES
                )
                @ weights
                > 0
            )
            == test.churn
        )

    assert_close(
        result_df.baseline_accuracy, [compute_accuracy()] * len(CHURN_FEATURES)
    )
    for name in CHURN_FEATURES:
        decrease = compute_accuracy() - np.mean(
            [compute_accuracy(**{name: rng.permutation(test[name])}) for _ in range(20)]
        )
        assert result_df.importance[name] == pytest.approx(
            decrease, abs=1 / math.sqrt(len(test))
        )
