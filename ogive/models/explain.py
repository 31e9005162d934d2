"""Model explainability: partial dependence, ICE curves, permutation importance and decision tree rules.

Perturbed rows are generated, scored and aggregated within a single stage and are never materialized. Additive
ensembles of small trees skip this step: their mean prediction is derived from the row count reaching each leaf.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import (
    NULL_DOUBLE,
    NULL_STRING,
    constant,
    literal,
    number,
    quoted,
    explode_records,
    text,
    with_expressions,
)
from ogive.models.evaluation import measure, score_splits
from ogive.models.model import Model, add_prediction_columns
from ogive.models.runs import compute_tree_importances
from ogive.models.selection import CURVE_METRICS, ERROR_METRICS, scoring_metrics
from ogive.models.trees.predictors import SingleTree, TreeEnsemble
from ogive.operators.balance import choose_range_count
from ogive.operators.batches import reduce_batches
from ogive.operators.ordering import add_row_numbers
from ogive.operators.profiling import may_have_few_values
from ogive.operators.quantiles import summarize
from ogive.operators.sampling import DEFAULT_SEED, uniform
from ogive.session import checkpoint, run_concurrently, spread
from ogive.tables import ROW_ID, create_small_df
from ogive.validation import is_numeric, require, require_columns

# Node IDs double at each level and must fit in an int.
MAX_RULE_DEPTH = 30
# Up to this tree size, counting rows per leaf is cheaper than scoring perturbed copies of the rows.
MAX_COUNTED_NODES = 255

_STEP_TYPE = (
    "struct<node_id:int, term:int, feature:string, threshold:double, direction:string>"
)


def build_feature_grids(
    rows: DataFrame, features: Sequence[str], size: int
) -> dict[str, list]:
    """Build a grid of at most ``size`` values for each feature.

    Low-cardinality features use all their distinct values. Otherwise, numeric features use evenly spaced
    quantiles and categorical features use their first levels in sort order.
    """
    require(size >= 2, "A grid needs at least two points.")
    require_columns(rows, features)
    numeric_features = [name for name in features if is_numeric(rows, name)]
    probabilities = [Fraction(i, size - 1) for i in range(size)]
    distinct_values, summaries = run_concurrently(
        partial(_collect_distinct_values, rows, features, size + 1),
        partial(
            summarize, rows, [number(name) for name in numeric_features], probabilities
        ),
    )
    grids = {name: values[:size] for name, values in distinct_values.items()}
    for name, summary in zip(numeric_features, summaries, strict=True):
        if name not in distinct_values or len(distinct_values[name]) > size:
            grids[name] = sorted(set(summary.quantiles))
    empty_features = [name for name in features if not grids[name]]
    require(
        not empty_features,
        f"Columns have only missing values: {', '.join(empty_features)}.",
    )
    return grids


def partial_dependence(
    rows: DataFrame,
    model: Model,
    features: Sequence[str],
    size: int = 20,
    of_class: object = None,
) -> DataFrame:
    """Compute the mean prediction over all rows at each grid point, varying one feature at a time.

    For multiclass or ordinal models, ``of_class`` selects the class whose probability is reported.
    """
    grids = build_feature_grids(rows, features, size)
    points = [
        (name, index, value)
        for name in features
        for index, value in enumerate(grids[name], 1)
    ]
    means = _mean_predictions(
        rows, model, [{name: value} for name, _, value in points], of_class
    )
    records = [
        (
            name,
            index,
            *((None, value) if isinstance(value, str) else (value, None)),
            mean,
        )
        for (name, index, value), mean in zip(points, means, strict=True)
    ]
    schema = "feature string, grid_index int, grid_number double, grid_level string, average_prediction double"
    return create_small_df(rows.sparkSession, records, schema)


def partial_dependence_2d(
    rows: DataFrame,
    model: Model,
    first_feature: str,
    second_feature: str,
    size: int = 10,
    of_class: object = None,
) -> DataFrame:
    """Compute the mean prediction over all rows for each combination of two features' grid points."""
    require(first_feature != second_feature, "Choose two different features.")
    grids = build_feature_grids(rows, [first_feature, second_feature], size)
    points = list(
        product(enumerate(grids[first_feature], 1), enumerate(grids[second_feature], 1))
    )
    means = _mean_predictions(
        rows,
        model,
        [{first_feature: a, second_feature: b} for (_, a), (_, b) in points],
        of_class,
    )
    records = [
        (i, j, a, b, mean) for ((i, a), (j, b)), mean in zip(points, means, strict=True)
    ]
    feature_fields = ", ".join(
        f"{quoted(name)} {_grid_type(rows, name)}"
        for name in (first_feature, second_feature)
    )
    schema = f"first_index int, second_index int, {feature_fields}, average_prediction double"
    return create_small_df(rows.sparkSession, records, schema)


def ice_curves(
    rows: DataFrame,
    model: Model,
    feature: str,
    size: int = 20,
    of_class: object = None,
    key: str = ROW_ID,
) -> DataFrame:
    """Compute individual conditional expectation (ICE) curves: each row's prediction at every grid point."""
    grid = build_feature_grids(rows, [feature], size)[feature]
    grid_value_expr = (
        f"{constant(grid, f'array<{_grid_type(rows, feature)}>')}[_case] AS grid_value"
    )
    curves_df = _what_if(rows, model, [{feature: point} for point in grid], of_class)
    return curves_df.selectExpr(
        quoted(key),
        "_case + 1 AS grid_index",
        grid_value_expr,
        "_prediction AS prediction",
    )


def permutation_importance(
    rows: DataFrame,
    model: Model,
    repeats: int = 5,
    scoring: str | None = None,
    seed: int = DEFAULT_SEED,
    key: str = ROW_ID,
) -> DataFrame:
    """Measure how much the model's score degrades when each feature's values are permuted across rows.

    Each repeat is an exact permutation of all rows: they are numbered in two random orders and self-joined
    on the row number, so each row takes the feature value of its match in the other order.
    """
    require(repeats >= 1, "Shuffle at least once.")
    features = model.encoder.features
    scoring = scoring or scoring_metrics(model.target)[0]
    replicated_df = rows.selectExpr("*", f"explode(sequence(0, {repeats})) AS _repeat")
    randomized_df = replicated_df.selectExpr(
        "*", f"{uniform(quoted(key), str(seed), '_repeat')} AS _draw"
    )
    range_expr = f"coalesce(INT(_draw * {choose_range_count(rows)}), 0)"
    numbered_df = checkpoint(
        add_row_numbers(
            randomized_df, ["_draw", quoted(key)], "_place", ["_repeat"], range_expr
        )
    )
    donor_exprs = (f"{quoted(name)} AS _donor{i}" for i, name in enumerate(features))
    donors_df = numbered_df.selectExpr("_repeat", "_place", *donor_exprs)
    feature_index_expr = (
        f"explode(sequence(0, IF(_repeat = 0, 0, {len(features) - 1}))) AS _feature"
    )
    joined_df = (
        numbered_df.where("_repeat = 0")
        .drop("_repeat")
        .join(donors_df, "_place")
        .selectExpr("*", feature_index_expr)
    )
    permuted_exprs = {
        name: f"IF(_feature = {i}, _donor{i}, {quoted(name)})"
        for i, name in enumerate(features)
    }
    permuted_df = with_expressions(joined_df, permuted_exprs)
    scored_df = score_splits(permuted_df, [model], "concat(_repeat, '/', _feature)")
    split_metrics = measure(scored_df, model.target, scoring in CURVE_METRICS)
    scores = {split: metrics[scoring] for (_, split), metrics in split_metrics.items()}

    baseline = scores["0/0"]
    sign = 1 if scoring in ERROR_METRICS else -1
    records = []
    for i, name in enumerate(features):
        importances = [
            sign * (scores[f"{repeat}/{i}"] - baseline)
            for repeat in range(1, repeats + 1)
        ]
        records.append((name, baseline, np.mean(importances), np.std(importances)))
    schema = f"feature string, baseline_{scoring} double, importance double, importance_std double"
    return create_small_df(rows.sparkSession, records, schema)


def rank_impurity_importances(
    spark: SparkSession, models: Sequence[Model]
) -> DataFrame:
    """Rank features by impurity-based importance within each tree model, starting at 1."""
    records = [
        (model.name, feature, importance, rank)
        for model in models
        for rank, (feature, importance) in enumerate(
            sorted(compute_tree_importances(model).items(), key=_descending_value_key),
            1,
        )
    ]
    return create_small_df(
        spark, records, "model_name string, feature string, importance double, rank int"
    )


def compare_importances(rows: DataFrame, model: Model) -> DataFrame:
    """Return a tree model's impurity-based importances followed by its permutation importances, each ranked."""
    permutation_rows = permutation_importance(rows, model).collect()
    std_by_feature = {row.feature: row.importance_std for row in permutation_rows}
    importances_by_method = {
        "tree_based": compute_tree_importances(model),
        "permutation": {row.feature: row.importance for row in permutation_rows},
    }
    records = [
        (
            method,
            feature,
            importance,
            std_by_feature[feature] if method == "permutation" else None,
            rank,
        )
        for method, importances in importances_by_method.items()
        for rank, (feature, importance) in enumerate(
            sorted(importances.items(), key=_descending_value_key), 1
        )
    ]
    schema = "importance_type string, feature string, importance double, importance_std double, rank int"
    return create_small_df(rows.sparkSession, records, schema)


def extract_tree_rules(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per decision tree node. Node i routes ``feature <= threshold`` to 2i and the rest to 2i+1.

    ``rule`` is the human-readable condition for reaching the node. ``estimate`` is the mean outcome or the
    class proportions of the rows that reach it.
    """
    schema = "node_id int, depth int, rule string, feature string, threshold double, row_count bigint"
    return create_small_df(
        spark,
        _tree_nodes(model).values(),
        f"{schema}, estimate {_estimate_type(model)}",
    )


def decision_paths(df: DataFrame, model: Model) -> DataFrame:
    """Add each row's ``path`` through a decision tree, along with ``leaf_id``, ``leaf_rows`` and ``estimate``."""
    nodes, node_paths = _tree_nodes(model), []
    for node_id, node in nodes.items():
        steps = [
            nodes[node_id >> levels_up]
            | {"direction": ">" if node_id >> (levels_up - 1) & 1 else "<="}
            for levels_up in range(node["depth"], 0, -1)
        ]
        node_paths.append(
            {
                "leaf_id": node_id,
                "leaf_rows": node["row_count"],
                "estimate": node["estimate"],
                "steps": steps,
            }
        )
    fields = f"leaf_id:int, leaf_rows:bigint, estimate:{_estimate_type(model)}, steps:array<{_STEP_TYPE}>"
    model.encoder.require_inputs(df)
    leaf_df = model.predictor.with_leaf(df, model.encoder, "_node").selectExpr(
        "*",
        f"{constant(node_paths, f'array<struct<{fields}>>')}[_node] AS _leaf",
        f"{model.encoder.unscaled().point} AS _values",
    )
    step_expr = "struct(s.node_id, s.feature, s.threshold, _values[s.term] AS value, s.direction)"
    return leaf_df.selectExpr(
        *map(quoted, df.columns),
        f"transform(_leaf.steps, s -> {step_expr}) AS path",
        "_leaf.leaf_id",
        "_leaf.leaf_rows",
        "_leaf.estimate",
    )


def _collect_distinct_values(
    rows: DataFrame, features: Sequence[str], count: int
) -> dict[str, list]:
    """Collect the ``count`` smallest distinct values of each categorical or likely low-cardinality numeric feature."""
    numeric_features = [name for name in features if is_numeric(rows, name)]
    value_exprs = {
        name: (NULL_DOUBLE, text(rows, name))
        for name in features
        if name not in numeric_features
    }
    value_exprs |= {
        name: (number(name), NULL_STRING)
        for name in may_have_few_values(rows, numeric_features, count)
    }
    if not value_exprs:
        return {}
    distinct_rows = (
        rows.selectExpr(
            explode_records(
                {"feature": literal(name), "number": x, "level": s}
                for name, (x, s) in value_exprs.items()
            )
        )
        .where("number IS NOT NULL OR level IS NOT NULL")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY feature ORDER BY number, level) AS place",
        )
        .where(f"place <= {count}")
        .collect()
    )
    return {
        name: sorted(
            row.number if name in numeric_features else row.level
            for row in distinct_rows
            if row.feature == name
        )
        for name in value_exprs
    }


def _tree_nodes(model: Model) -> dict[int, dict]:
    """Return the decision tree's nodes keyed by ``node_id``, in storage order."""
    require(
        model.name == "decision_tree",
        f"Rules and paths need a decision tree, not a {model.name} model.",
    )
    fits_size_limit = (
        isinstance(model.predictor, SingleTree)
        and model.predictor.trees[0].depth.max() <= MAX_RULE_DEPTH
    )
    require(
        fits_size_limit, "The tree is too large to lay out as rules; limit its depth."
    )
    (tree,), binning, terms = (
        model.predictor.trees,
        model.predictor.binning,
        model.encoder.terms,
    )
    nodes, pending = {}, {0: (1, [])}
    for node_index, (left_child, cut, row_count, value) in enumerate(
        zip(tree.child, tree.cut, tree.rows, tree.value, strict=True)
    ):
        node_id, conditions = pending.pop(node_index)
        estimate = value.tolist() if model.target.has_many_classes else value[0]
        record = {
            "node_id": node_id,
            "depth": len(conditions),
            "row_count": round(row_count),
            "estimate": estimate,
        }
        if left_child:
            term = binning.term[cut]
            threshold = binning.threshold(cut)
            record |= {"term": term, "feature": terms[term], "threshold": threshold}
            for side, op in enumerate(("<=", ">")):
                pending[left_child + side] = 2 * node_id + side, [
                    *conditions,
                    f"{terms[term]} {op} {threshold}",
                ]
        nodes[node_id] = record | {"rule": " and ".join(conditions) or "all rows"}
    return nodes


def _expand_with_overrides(
    rows: DataFrame, model: Model, scenarios: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Replicate each row once per scenario, indexed by ``_case``, and apply that scenario's feature overrides."""
    override_exprs = {}
    for name in dict.fromkeys(name for scenario in scenarios for name in scenario):
        require(
            name in model.encoder.features, f"{name} is not a feature of the model."
        )
        values_expr = constant(
            [scenario.get(name) for scenario in scenarios],
            f"array<{_grid_type(rows, name)}>",
        )
        override_exprs[name] = (
            f"coalesce({values_expr}[_case], CAST({quoted(name)} AS {_grid_type(rows, name)}))"
        )
    replicated_df = rows.selectExpr(
        "*", f"explode({constant(list(range(len(scenarios))), 'array<int>')}) AS _case"
    )
    return with_expressions(replicated_df, override_exprs)


def _what_if(
    rows: DataFrame,
    model: Model,
    scenarios: Sequence[Mapping[str, object]],
    of_class: object,
) -> DataFrame:
    """Score every row under each scenario, adding a ``_prediction`` column."""
    prepared_df, (estimate_expr,) = add_prediction_columns(
        _expand_with_overrides(spread(rows), model, scenarios), [model]
    )
    if model.target.has_many_classes:
        require(
            of_class in model.target.classes,
            "Name the class whose probability is to be followed.",
        )
        estimate_expr = f"{estimate_expr}[{list(model.target.classes).index(of_class)}]"
    return prepared_df.selectExpr("*", f"{estimate_expr} AS _prediction")


def _mean_predictions(
    rows: DataFrame, model: Model, scenarios: Sequence[Mapping], of_class: object
) -> list[float]:
    predictor = model.predictor
    is_additive = (
        isinstance(predictor, TreeEnsemble)
        and predictor.link == "identity"
        and not model.target.has_many_classes
    )
    if is_additive and max(map(len, predictor.trees)) <= MAX_COUNTED_NODES:
        return _means_from_leaf_counts(rows, model, scenarios)
    means_df = (
        _what_if(rows, model, scenarios, of_class).groupBy("_case").avg("_prediction")
    )
    return [mean for _, mean in sorted(means_df.collect())]


def _means_from_leaf_counts(
    rows: DataFrame, model: Model, scenarios: Sequence[Mapping]
) -> list[float]:
    """Compute each scenario's mean prediction from per-leaf row counts.

    A perturbed row reaches a leaf if the scenario satisfies the splits on the overridden features and the
    original row satisfies all other splits.
    """
    ensemble = model.predictor
    encoder = model.encoder
    binning = model.predictor.binning
    encoder.require_inputs(rows)
    scenario_table = (
        _expand_with_overrides(rows.limit(1), model, scenarios)
        .selectExpr(*encoder.raw_inputs(), "_case")
        .toArrow()
    )
    scenario_bins = binning.bins(encoder, scenario_table.sort_by("_case").columns)
    override_sets = [
        frozenset(map(encoder.features.index, scenario)) for scenario in scenarios
    ]
    distinct_sets = list(dict.fromkeys(override_sets))

    def count_leaf_rows(batch: pa.RecordBatch) -> list[tuple]:
        bins = binning.bins(encoder, batch.columns)
        leaves_by_set = (
            (
                leaf
                for tree in ensemble.trees
                for leaf in tree.reachable(binning, bins, overridden)
            )
            for overridden in distinct_sets
        )
        return [
            (
                len(batch),
                np.array(
                    [
                        [np.count_nonzero(mask) for _, mask in leaves]
                        for leaves in leaves_by_set
                    ]
                ),
            )
        ]

    ((row_count, counts_by_set),) = reduce_batches(
        spread(rows.selectExpr(*encoder.raw_inputs())), count_leaf_rows
    )
    sums = {}
    for overridden, leaf_counts in zip(distinct_sets, counts_by_set, strict=True):
        unchanged = set(range(len(encoder.features))) - overridden
        leaves = (
            (tree, *leaf)
            for tree in ensemble.trees
            for leaf in tree.reachable(binning, scenario_bins, unchanged)
        )
        sums[overridden] = leaf_counts @ np.array(
            [tree.value[node, 0] * mask for tree, node, mask in leaves]
        )
    return [
        sums[overridden][i] / row_count / ensemble.divisor + ensemble.start[0]
        for i, overridden in enumerate(override_sets)
    ]


def _grid_type(rows: DataFrame, name: str) -> str:
    return "double" if is_numeric(rows, name) else "string"


def _estimate_type(model: Model) -> str:
    return "array<double>" if model.target.has_many_classes else "double"


def _descending_value_key(item: tuple[str, float]) -> tuple[float, str]:
    return -item[1], item[0]
