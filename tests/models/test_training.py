from dataclasses import replace

import numpy as np
import pytest
from ogive.models import explain, scoring, sparse
from ogive.models.evaluation import (
    Holdout,
    classification_report,
    hold_out,
    score_splits,
)
from ogive.models.intervals import bootstrap_intervals
from ogive.models.registry import ModelStore, RunRegistry
from ogive.models.runs import train_and_evaluate_models, run_transformed_target
from ogive.models.target import Target
from ogive.models.training import ModelSpec, Trainer, fit_models
from ogive.operators.sampling import Samples, SplitConfig
from ogive.operators.transformations import Transformation, prepare
from ogive.tasks import BINARY, MULTICLASS
from ogive.validation import ConvergenceWarning
from tests.support.comparison import assert_close
from tests.support.frames import NAN, to_sorted_pandas, make_df

FEATURES = ["net.amount", "noise", "the plan"]
AMOUNT = Target("y")
LEAVES = Target("leaves", BINARY, ("no", "yes"))
TIER = Target("tier", MULTICLASS, list("abc"))
NONLINEAR_SPECS = [
    ModelSpec("decision_tree"),
    ModelSpec("random_forest", trees=8),
    ModelSpec("gradient_boosting", trees=3, rate=0.7),
    ModelSpec("knn"),
]


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(22)
    amount = rng.normal(size=400)
    plan = rng.choice(["basic", "plus"], 400)
    y = 3 * amount + 2 * (plan == "plus") + rng.normal(0, 0.3, 400)
    features = {
        "net.amount": [NAN, *amount[1:]],
        "noise": rng.normal(size=400),
        "the plan": [None, *plan[1:]],
    }
    tier = np.array(list("abc"))[np.digitize(y, [-0.5, 2.5])]
    return make_df(spark, features, y=y, leaves=np.where(y > 1, "yes", "no"), tier=tier)


def estimates(model, df):
    predictions = to_sorted_pandas(model.predict(df))
    if model.target.has_many_classes:
        return np.array(
            [
                [entry["probability"] for entry in entries]
                for entries in predictions.class_probabilities
            ]
        )
    return predictions[
        "probability" if model.target.classes else "predicted_value"
    ].to_numpy()


@pytest.mark.parametrize(
    "target, linear", [(AMOUNT, "ridge"), (LEAVES, "logistic"), (TIER, "logistic")]
)
def test_models_meet_min_score_and_predictions_match_after_reload(
    customers, folder, target, linear
):
    registry = RunRegistry(folder)
    with hold_out(
        target.usable_rows(customers, FEATURES), target, SplitConfig()
    ) as holdout:
        runs = train_and_evaluate_models(
            holdout, target, FEATURES, [ModelSpec(linear), *NONLINEAR_SPECS]
        )
    registry.record(runs)
    for run in runs:
        assert run.metrics["test"]["accuracy" if target.classes else "r2"] > 0.75
        assert_close(
            estimates(registry.models.load(run.run_id), customers),
            estimates(run.model, customers),
            1e-12,
        )
    assert registry.runs(task_type=target.task, target=target.name).count() == len(runs)
    assert registry.runs(model_family="statistical").isEmpty()
    registry.clear()
    assert registry.runs().isEmpty() and not registry.models.run_ids()


@pytest.mark.parametrize(
    "smaller, larger",
    [
        (ModelSpec("decision_tree", depth=2), ModelSpec("decision_tree", depth=None)),
        (
            ModelSpec("random_forest", trees=3, depth=3),
            ModelSpec("random_forest", trees=6, depth=3),
        ),
        (
            ModelSpec("gradient_boosting", trees=2),
            ModelSpec("gradient_boosting", trees=4),
        ),
        (
            ModelSpec("knn", neighbours=2, weights="distance"),
            ModelSpec("knn", neighbours=7),
        ),
    ],
    ids=lambda spec: spec.name,
)
def test_model_derived_from_larger_model_matches_standalone_fit(
    customers, smaller, larger
):
    models = fit_models(customers, AMOUNT, FEATURES, [smaller, larger])
    smaller_predictions, larger_predictions = (
        estimates(model, customers) for model in models
    )
    assert_close(
        smaller_predictions,
        estimates(*fit_models(customers, AMOUNT, FEATURES, [smaller]), customers),
    )
    assert not np.allclose(smaller_predictions, larger_predictions)


def test_knn_report_is_unchanged_when_partitioned(cramped, customers):
    def build_report(df):
        models = fit_models(
            df, TIER, FEATURES, [ModelSpec("decision_tree", depth=1), ModelSpec("knn")]
        )
        return to_sorted_pandas(
            classification_report(df, models),
            "model_name",
            "actual_class",
            "predicted_class",
        )

    assert build_report(cramped.createDataFrame(customers.toArrow())).equals(
        build_report(customers)
    )


def test_knn_breaks_ties_by_key_near_int64_max(spark):
    df = make_df(spark, x=[1.0] * 3, y=[10.0, 20.0, 60.0]).selectExpr(
        f"{2**63 - 1} - row_id AS row_id", "x", "y"
    )
    assert_close(
        estimates(*fit_models(df, AMOUNT, ["x"], [ModelSpec("knn", neighbours=2)]), df),
        [40] * 3,
    )


def test_trees_respect_min_leaf_and_min_split(spark, customers):
    (model,) = fit_models(
        customers,
        AMOUNT,
        FEATURES,
        [ModelSpec("decision_tree", depth=6, min_leaf=9, min_split=40)],
    )
    nodes = to_sorted_pandas(explain.extract_tree_rules(spark, model), "node_id")
    assert nodes.row_count.min() >= 9 and nodes.dropna().row_count.min() >= 40


@pytest.mark.parametrize(
    "target, specs",
    [
        (
            AMOUNT,
            [
                ModelSpec("linear"),
                ModelSpec("ridge", penalty=50),
                ModelSpec("lasso", penalty=0.2),
            ],
        ),
        (LEAVES, [ModelSpec("logistic", inverse_penalty=0.1)]),
        (TIER, [ModelSpec("logistic", inverse_penalty=0.1)]),
    ],
)
def test_sparse_solvers_match_exact_solvers(customers, monkeypatch, target, specs):
    exact_models = fit_models(customers, target, FEATURES, specs)
    monkeypatch.setattr(sparse, "MAX_DENSE_TERMS", 0)
    for model, expected in zip(
        fit_models(customers, target, FEATURES, specs), exact_models, strict=True
    ):
        assert estimates(model, customers) == pytest.approx(
            estimates(expected, customers), abs=1e-4
        )


@pytest.mark.parametrize(
    "target, spec, limits",
    [
        (AMOUNT, ModelSpec("lasso", penalty=0.01), {"least_squares.MAX_SWEEPS": 1}),
        (LEAVES, ModelSpec("logistic"), {"newton.MAX_PASSES": 2}),
        (
            LEAVES,
            ModelSpec("logistic"),
            {"sparse.MAX_DENSE_TERMS": 0, "sparse.MAX_STEPS": 2},
        ),
    ],
)
def test_solver_warns_at_iteration_limit(customers, monkeypatch, target, spec, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"ogive.models.{name}", value)
    with pytest.warns(ConvergenceWarning):
        fit_models(customers, target, FEATURES, [spec])


def test_counts_uninvertible_predictions(spark):
    df = make_df(
        spark,
        x=[1.0, 2, 3, 4, 5, -50],
        y=np.sqrt([1, 2, 3.1, 4, 5, 1]),
        split=["train"] * 4 + ["test"] * 2,
    )
    (boxcox,) = prepare(df, [Transformation("boxcox", ["y"], power=2.0)])
    metrics = run_transformed_target(
        Holdout(df, SplitConfig(), None), AMOUNT, ["x"], boxcox
    ).original_metrics
    assert [
        (split_metrics["row_count"], split_metrics["uninvertible_rows"])
        for split_metrics in metrics.values()
    ] == [(4, 0), (1, 1)]


def test_batch_scoring_of_linear_models_matches_individual_scoring(customers):
    samples = Samples.where(["row_id % 2 = 0", "`the plan` = 'plus'", "true"])
    models = [
        fitted.model
        for fitted in Trainer(
            customers, AMOUNT, FEATURES, [ModelSpec("ridge")], samples=samples
        ).fit()
    ]
    batch_predictions = to_sorted_pandas(
        score_splits(customers, models, "row_id"), "model", "part"
    ).predicted_value
    assert_close(
        batch_predictions,
        np.concatenate([estimates(model, customers) for model in models]),
    )


def test_bootstrap_intervals_support_any_regressor(customers):
    intervals = to_sorted_pandas(
        bootstrap_intervals(
            customers, customers, AMOUNT, FEATURES, ModelSpec("knn"), resamples=3
        )
    )
    assert intervals.bootstrap_mean.between(
        intervals.lower_bound - 1e-9, intervals.upper_bound + 1e-9
    ).all()
    assert intervals.bootstrap_mean.corr(intervals.y) > 0.95


def test_multiclass_partial_dependence_uses_requested_class(customers):
    (model,) = fit_models(customers, TIER, FEATURES, [ModelSpec("logistic")])
    curve = to_sorted_pandas(
        explain.partial_dependence(customers, model, ["net.amount"], 5, of_class="c"),
        "grid_index",
    )
    assert curve.average_prediction.is_monotonic_increasing
    with pytest.raises(ValueError, match="Name the class"):
        explain.partial_dependence(customers, model, ["noise"])


def test_request_threshold_overrides_model_threshold(customers):
    (model,) = fit_models(customers, LEAVES, FEATURES, [ModelSpec("logistic")])
    requests_df = customers.where("row_id < 2").selectExpr(
        "*", "'m' AS model_name", "nullif(row_id, 0) AS threshold"
    )
    scored = to_sorted_pandas(
        scoring.score_requests(requests_df, {"m": replace(model, threshold=0.0)})
    )
    assert (scored.threshold.tolist(), scored.predicted_class.tolist()) == (
        [0, 1],
        ["yes", "no"],
    )
    with pytest.raises(ValueError, match="lacks the feature columns: noise"):
        model.predict(requests_df.drop("noise"))


def test_store_rejects_unknown_removed_and_mismatched_run_ids(customers, folder):
    store, (model,) = ModelStore(folder), fit_models(
        customers, AMOUNT, FEATURES, [ModelSpec("linear")]
    )
    store.remove(store.save(model, "old"))
    model.save(folder / "mine", "theirs")
    for run_id, message in (
        ("other", "No model is saved"),
        ("old", "was removed"),
        ("mine", "belongs to run theirs"),
    ):
        with pytest.raises((FileNotFoundError, ValueError), match=message):
            store.load(run_id)
    with pytest.raises(ValueError, match="usable run id"):
        store.save(model, "../outside")


@pytest.mark.parametrize(
    "request_fit, message",
    [
        (
            lambda df: fit_models(df, AMOUNT, ["other"], [ModelSpec("linear")]),
            "Unknown columns",
        ),
        (
            lambda df: fit_models(df, AMOUNT, ["y"], [ModelSpec("linear")]),
            "cannot also be a feature",
        ),
        (
            lambda df: fit_models(df, AMOUNT, ["noise"], [ModelSpec("logistic")]),
            "choose from",
        ),
        (lambda df: ModelSpec("ridge", depth=3), "no setting called depth"),
        (
            lambda df: bootstrap_intervals(
                df, df, AMOUNT, ["noise"], ModelSpec("linear"), 1
            ),
            "two resamples",
        ),
        (
            lambda df: bootstrap_intervals(
                df.limit(2), df, AMOUNT, ["noise"], ModelSpec("linear")
            ),
            "3 usable",
        ),
    ],
)
def test_rejects_invalid_fit_requests(customers, request_fit, message):
    with pytest.raises(ValueError, match=message):
        request_fit(customers)
