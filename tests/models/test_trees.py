import math

import numpy as np
import pytest

from ogive.models import explain
from ogive.models.registry import ModelStore
from ogive.models.target import Target
from ogive.models.training import ModelSpec, Trainer, fit_models
from ogive.models.trees import blocks, boosting
from ogive.models.trees.binning import compute_bin_edges
from ogive.models.trees.predictors import PartitionedForest, TreeEnsemble
from ogive.operators.sampling import Samples
from ogive.tasks import BINARY, MULTICLASS
from tests.models.test_training import estimates
from tests.support import exact_trees
from tests.support.comparison import assert_close
from tests.support.frames import make_df
from tests.support.losses import simulate_executor_loss

NUMBER = Target("y")
TWO = Target("two", BINARY, (0, 1))
THREE = Target("three", MULTICLASS, (0, 1, 2))
FEATURES = ["a", "b", "kind"]


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(5)
    (a, b), kind = rng.normal(size=(2, 240)), rng.choice(list("pqr"), 240)
    y = 3 * a + np.sin(3 * b) + 2 * (kind == "q") + rng.normal(size=240)
    return {
        "a": a,
        "b": b,
        "kind": kind,
        "y": y,
        "two": (y > 1).astype(int),
        "three": np.digitize(y, [-1, 2]),
    }


@pytest.fixture(scope="module")
def terms(columns):
    return np.column_stack(
        [columns["a"], columns["b"], *(columns["kind"] == level for level in "pqr")]
    )


def test_tree_with_one_bin_per_value_matches_exact_greedy_tree(either, columns, terms):
    df = make_df(either, columns)
    reference = exact_trees.tree(terms, columns["y"], 3)
    shallow, deeper, full_depth = fit_models(
        df,
        NUMBER,
        FEATURES,
        [ModelSpec("decision_tree", depth=d) for d in (3, 6, None)],
    )
    assert_close(estimates(shallow, df), reference.predict(terms))
    assert_close(shallow.predictor.importances(), reference.importances)
    assert_close(
        estimates(deeper, df), exact_trees.tree(terms, columns["y"], 6).predict(terms)
    )
    assert_close(estimates(full_depth, df), columns["y"])


@pytest.mark.parametrize("target", [NUMBER, TWO, THREE], ids=lambda target: target.name)
def test_boosting_matches_exact_reference(spark, columns, terms, target):
    df = make_df(spark, columns)
    (model,) = fit_models(
        df,
        target,
        FEATURES,
        [ModelSpec("gradient_boosting", trees=5, rate=0.3, depth=2)],
    )
    reference = exact_trees.fit_gradient_boosting(
        terms, columns[target.name], 5, 0.3, 2, len(target.classes)
    )
    assert_close(estimates(model, df), reference.predict(terms))
    assert_close(model.predictor.importances(), reference.importances)


def test_boosting_shares_passes_across_samples_and_specs_despite_executor_loss(
    spark, columns, terms, monkeypatch
):
    passes = []

    def grow_level_with_executor_loss(*args):
        passes.append(
            None
            if spark.sparkContext.statusTracker().getActiveJobsIds()
            else simulate_executor_loss(spark)
        )
        blocks.grow_level(*args)

    for name, value in {
        "grow_level": grow_level_with_executor_loss,
        "CACHE_STEPS": 1,
        "CHECKPOINT_STEPS": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    df = make_df(spark, columns)
    specs = [
        ModelSpec("gradient_boosting", trees=4, rate=0.5, depth=depth)
        for depth in (1, 2)
    ]
    samples = Samples.where(["row_id % 2 = 0", "row_id % 2 = 1"])
    for result in Trainer(df, NUMBER, FEATURES, specs, samples=samples).fit():
        reference = exact_trees.fit_gradient_boosting(
            terms[result.sample :: 2],
            columns["y"][result.sample :: 2],
            4,
            0.5,
            result.spec.settings["depth"],
        )
        assert_close(
            estimates(result.model, df)[result.sample :: 2],
            reference.predict(terms[result.sample :: 2]),
        )
    assert len(passes) == 4 * 2


def test_forest_resamples_duplicates_independently_and_boosting_shrinks_first_tree(
    spark,
):
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "STRING(id % 2) AS kind", "100D * (id % 2) AS y"
    )
    forest, boosted = fit_models(
        df,
        NUMBER,
        ["kind"],
        [ModelSpec("random_forest", trees=20), ModelSpec("gradient_boosting", trees=1)],
    )
    assert_close(estimates(forest, df.limit(2)), [0, 100])
    assert_close(estimates(boosted, df.limit(2)), [45, 55])
    assert np.std([tree.rows[0] for tree in forest.predictor.trees]) == pytest.approx(
        math.sqrt(100_000), rel=0.5
    )


@pytest.mark.parametrize("positives", [1000, 100])
def test_tree_detects_rare_class_in_feature_tail(spark, positives):
    df = spark.range(100_000).selectExpr(
        "id AS row_id", "sqrt(id) AS a", f"INT(id >= {100_000 - positives}) AS two"
    )
    predictions = (
        estimates(
            *fit_models(df, TWO, ["a"], [ModelSpec("decision_tree", depth=None)]), df
        )
        > 0.5
    )
    assert predictions[-positives:].sum() >= 0.75 * max(positives, predictions.sum())


def test_bin_edges_separate_low_cardinality_values_and_isolate_frequent_value():
    assert compute_bin_edges(np.array([4, 1, 1, 2, np.inf]), 3) == [1.5, 3]
    assert {49.5, 50.5} <= set(
        compute_bin_edges(np.append(np.arange(100.0), [50] * 100), 4)
    )


def test_very_deep_tree_predicts_but_rule_extraction_raises(spark):
    df = make_df(spark, a=np.arange(80.0), y=np.arange(80) % 2 * 1.0)
    (model,) = fit_models(df, NUMBER, ["a"], [ModelSpec("decision_tree", depth=None)])
    assert model.predictor.trees[0].depth.max() > 70
    assert_close(estimates(model, df), np.arange(80) % 2)
    with pytest.raises(ValueError, match="limit its depth"):
        explain.extract_tree_rules(spark, model)


@pytest.mark.parametrize("target", [NUMBER, THREE], ids=lambda target: target.name)
def test_partitioned_forest_matches_collected_forest(
    spark, cramped, columns, folder, monkeypatch, target
):
    df = make_df(spark, columns)
    specs = [
        ModelSpec("random_forest", trees=20),
        ModelSpec("random_forest", trees=7, depth=5),
    ]
    collected = fit_models(df, target, FEATURES, specs)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_NODES", 200)
    store = ModelStore(folder)
    partitioned = fit_models(make_df(cramped, columns), target, FEATURES, specs)
    for expected, model in zip(
        collected, [partitioned[0], store.load(store.save(partitioned[1]))], strict=True
    ):
        assert isinstance(expected.predictor, TreeEnsemble) and isinstance(
            model.predictor, PartitionedForest
        )
        assert_close(estimates(model, df), estimates(expected, df))
        assert_close(model.predictor.importances(), expected.predictor.importances())


def test_forest_approximates_exact_trees_on_bootstrap_samples(spark, columns, terms):
    bootstrap_indices = np.random.default_rng(0).integers(
        len(terms), size=(100, len(terms))
    )
    reference_trees = [
        exact_trees.tree(terms[idx], columns["y"][idx], math.inf)
        for idx in bootstrap_indices
    ]
    df = make_df(spark, columns)
    (model,) = fit_models(df, NUMBER, FEATURES, [ModelSpec("random_forest")])
    assert model.predictor.importances() == pytest.approx(
        np.mean([tree.importances for tree in reference_trees], axis=0), abs=0.015
    )
    errors = estimates(model, df) - np.mean(
        [tree.predict(terms) for tree in reference_trees], axis=0
    )
    assert errors.std() < 0.06 * columns["y"].std()
