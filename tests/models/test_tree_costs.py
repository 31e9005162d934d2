"""Test that tree models keep storage, data transfer and memory usage low without changing their results."""

import pickle
import tracemalloc
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pytest

from ogive.models import explain
from ogive.models.evaluation import evaluate, hold_out
from ogive.models.target import Target
from ogive.models.training import ModelSpec, fit_models
from ogive.models.trees import growth
from ogive.models.trees.binning import Binning
from ogive.models.trees.blocks import TrainingBlocks, _pack_blocks, deserialize_block
from ogive.models.trees.growth import GrowthConfig, TreeBuilder, build_histogram
from ogive.models.trees.packing import pack_tree, unpack_tree
from ogive.models.trees.predictors import PartitionedForest, TreeEnsemble
from ogive.models.trees.tree import TREE_SCHEMA, trees_to_rows
from ogive.operators.encoding import Encoder, NumberInput
from ogive.operators.sampling import ALL_ROWS, SplitConfig
from ogive.session import BATCH_BYTES, BATCH_BYTES_SETTING, TASK_ROWS_SETTING
from ogive.tasks import BINARY
from tests.models.test_training import estimates
from tests.support.comparison import assert_close

REGRESSION_TARGET = Target("y")
ENCODER = Encoder([NumberInput("a", 0.0), NumberInput("b", 0.0)])
BINNING = Binning([list(range(199))] * 3, [3])


def make_binned_data(num_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(
        BINNING.starts[:-1, None], BINNING.starts[1:, None], (4, num_rows)
    ).astype(np.uint16)
    weights = rng.integers(1, 4, num_rows)
    return bins, np.array(
        [weights, weights * (bins[0] + rng.integers(50, size=num_rows))], float
    )


def grow_test_tree(num_rows):
    builder = TreeBuilder(GrowthConfig(1), 2, 7)
    return builder.finish(BINNING, *make_binned_data(num_rows)), builder.sums


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_noisy_df(session, num_rows, cardinality):
    feature_exprs = (
        f"DOUBLE(pmod(hash(id, {i}), {cardinality})) AS {name}"
        for i, name in enumerate("ab")
    )
    features_df = session.range(num_rows).selectExpr("id AS row_id", *feature_exprs)
    return features_df.selectExpr("*", "a + pmod(hash(row_id), 40) AS y")


@pytest.fixture(scope="module")
def modest(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "500")
    return session


def test_tree_packing_is_compact_and_lossless():
    tree, sums = grow_test_tree(5000)
    packed = pack_tree(tree, sums)
    assert len(packed) < len(pickle.dumps(tree)) / 10
    for name, values in vars(unpack_tree(packed)).items():
        assert_close(values, getattr(tree, name))


def test_partitioned_forest_uses_under_four_bytes_per_node(spark, modest):
    specs = [ModelSpec("random_forest", trees=8, depth=12)]
    df = make_noisy_df(modest, 3000, 60)
    (unpartitioned,), (partitioned,) = (
        fit_models(train_df, REGRESSION_TARGET, ["a", "b"], specs)
        for train_df in (make_noisy_df(spark, 3000, 60), df)
    )
    assert (
        partitioned.predictor.subtrees.selectExpr(
            "sum(length(packed)) / sum(size)"
        ).first()[0]
        < 4
    )
    assert_close(estimates(partitioned, df), estimates(unpartitioned, df))


def test_loads_subtrees_saved_in_legacy_list_format(spark, folder):
    tree, _ = grow_test_tree(300)
    for name, saved_tree in {
        "trees": tree.cut_back(None, 10**6),
        "subtrees": tree,
    }.items():
        spark.createDataFrame(
            trees_to_rows({(0, 0): saved_tree}), TREE_SCHEMA
        ).write.parquet((folder / name).path)
    forest = PartitionedForest.load(
        folder, {"binning": asdict(BINNING), "depth": None, "min_split": 2}
    )
    assert_close(forest.importances(), tree.gains(BINNING) / tree.gain.sum())


@pytest.mark.parametrize("values", [1, 10])
def test_rows_with_equal_bins_share_cell_and_blocks_are_balanced(modest, values):
    blocks = TrainingBlocks.prepare(
        make_noisy_df(modest, 20_000, values),
        REGRESSION_TARGET,
        [ENCODER],
        ALL_ROWS,
        256,
        0,
        "row_id",
    )
    sizes = blocks.rdd().map(lambda block: len(block[0].ids)).collect()
    assert sum(sizes) == 20_000 and max(sizes) <= 501
    assert values**2 <= blocks.cells < values**2 + len(sizes)
    assert blocks.rdd().getNumPartitions() == modest.sparkContext.defaultParallelism


def test_depth_limited_partitioned_forest_scores_without_shuffle(spark, modest):
    specs = [ModelSpec("random_forest", trees=8, depth=depth) for depth in (4, None)]
    df = make_noisy_df(modest, 3000, 60)
    shallow_model, _ = fit_models(df, REGRESSION_TARGET, ["a", "b"], specs)
    (standalone_model,) = fit_models(
        make_noisy_df(spark, 3000, 60), REGRESSION_TARGET, ["a", "b"], specs[:1]
    )
    assert isinstance(shallow_model.predictor, PartitionedForest)
    assert shallow_model.predict(
        modest.readStream.format("rate").load().selectExpr("1D AS a", "2D AS b")
    ).isStreaming
    assert_close(estimates(shallow_model, df), estimates(standalone_model, df))


def test_histogram_with_few_nodes_avoids_per_feature_row_copies():
    bins, statistics = make_binned_data(100_000)
    node_indices = np.arange(100_000) % 4
    (keys, sums), peak = measure_peak_memory(
        lambda: build_histogram(BINNING, bins, node_indices, statistics)
    )
    assert peak < 3 * statistics.nbytes
    expected = np.zeros((4 * BINNING.starts[-1], 2))
    np.add.at(expected, node_indices * BINNING.starts[-1] + bins, statistics.T)
    assert keys.tolist() == np.flatnonzero(expected[:, 0]).tolist()
    assert_close(sums.T, expected[keys])


def test_chunked_split_search_builds_same_tree_with_less_memory(monkeypatch):
    (tree, _), peak = measure_peak_memory(lambda: grow_test_tree(60_000))
    monkeypatch.setattr(growth, "PIECE_ROWS", 60_000)
    (unchunked_tree, _), unchunked_peak = measure_peak_memory(
        lambda: grow_test_tree(60_000)
    )
    assert peak < 0.75 * unchunked_peak
    for name, values in vars(tree).items():
        assert_close(values, getattr(unchunked_tree, name))
    bins, (weights, _) = make_binned_data(60_000)
    assert_close(
        np.bincount(tree.leaves(BINNING, bins), weights), tree.rows * (tree.child == 0)
    )


def test_binary_evaluation_scores_each_row_once(spark):
    scored_count = spark.sparkContext.accumulator(0)
    target = Target("high", BINARY, (0, 1))

    class CountingEnsemble(TreeEnsemble):
        def _predict(self, bins):
            scored_count.add(bins.shape[1])
            return super()._predict(bins)

    df = make_noisy_df(spark, 500, 20).selectExpr("*", "INT(y > 30) AS high")
    (model,) = fit_models(df, target, ["a", "b"], [ModelSpec("decision_tree", depth=1)])
    with hold_out(target.usable_rows(df, ["a", "b"]), target, SplitConfig()) as holdout:
        (metrics,) = evaluate(
            holdout,
            [replace(model, predictor=CountingEnsemble(**vars(model.predictor)))],
        )
    assert scored_count.value == 500 and {"f1", "roc_auc"} <= set(metrics["test"])


@pytest.mark.parametrize("chosen", [None, 100_000])
def test_forest_sets_small_batch_size_unless_configured(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    fit_models(
        make_noisy_df(session, 100, 5),
        REGRESSION_TARGET,
        ["a", "b"],
        [ModelSpec("random_forest", trees=16)],
    )
    assert session.conf.get(BATCH_BYTES_SETTING) == str(chosen or BATCH_BYTES)


def test_scoring_tree_serializes_to_under_half_of_full_size():
    (tree, _), (bins, _) = grow_test_tree(5000), make_binned_data(6000)
    scoring_tree = tree.for_scoring()
    assert len(pickle.dumps(scoring_tree)) < len(pickle.dumps(tree)) / 2
    assert_close(
        scoring_tree.value[scoring_tree.leaves(BINNING, bins)],
        tree.value[tree.leaves(BINNING, bins)],
    )


def test_boosted_tree_partial_dependence_is_exact_without_scoring_row_copies(
    spark, monkeypatch
):
    df = make_noisy_df(spark, 400, 30).selectExpr(
        "row_id",
        "nullif(a, 3) AS a",
        "b",
        "nullif(STRING(row_id % 4), '3') AS kind",
        "y + b * (row_id % 4) AS y",
    )
    features = ["kind", "a", "b"]
    (model,) = fit_models(
        df,
        REGRESSION_TARGET,
        features,
        [ModelSpec("gradient_boosting", trees=3, rate=0.7)],
    )

    def compute_average_predictions():
        one_way_df = explain.partial_dependence(df, model, features, 5)
        two_way_df = explain.partial_dependence_2d(df, model, "a", "kind", 3)
        return [
            row.average_prediction
            for result_df in (one_way_df, two_way_df)
            for row in result_df.collect()
        ]

    with monkeypatch.context() as patch:
        patch.setattr(explain, "MAX_COUNTED_NODES", 0)
        expected = compute_average_predictions()
    monkeypatch.delattr(explain, "_what_if")
    assert_close(compute_average_predictions(), expected)


def test_raw_batches_are_released_during_block_binning():
    values, allocated_bytes = list(range(5000)), []
    columns = dict.fromkeys(("a", "b", "label", "id"), values) | {
        "weights": [[1]] * 5000,
        "_block": [0] * 5000,
    }

    def iter_batches():
        for _ in range(20):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(columns)

    (packed,) = _pack_blocks([ENCODER], [Binning([[10.0], [20.0]], [])], iter_batches())
    (cells,) = deserialize_block(packed["block"][0].as_py())
    assert cells.sums(cells.weights, 1)[0].tolist() == [220, 200, 99_580]
    assert (
        max(allocated_bytes) - allocated_bytes[0] < 5 * pa.record_batch(columns).nbytes
    )
