"""Gradient boosting (Friedman 2001) of many models at once, with all samples and settings sharing each data pass.

Each model is initialized from the label mean or the class priors. Every tree fits the residuals by squared error, takes
one Newton step per leaf, and is scaled by the learning rate.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from ogive.models.trees.binning import Binning
from ogive.models.trees.blocks import Block, TrainingBlocks, grow_level
from ogive.models.trees.growth import GrowthConfig, TreeBuilder
from ogive.models.trees.predictors import TreeEnsemble, apply_inverse_link
from ogive.models.trees.tree import Tree

# Cached scores are updated with the new trees every CACHE_STEPS iterations and checkpointed every CHECKPOINT_STEPS.
CACHE_STEPS = 10
CHECKPOINT_STEPS = 50
# Class priors are clipped to [EPSILON, 1 - EPSILON], and a leaf whose Hessian is at most EPSILON gets a zero update.
EPSILON = 1e-12

# The bins and sums of a block's cells for each sample, and the cells' current raw scores for each model.
_ScoredBlock = tuple[list[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]


class _BoostingState(NamedTuple):
    sample: int
    rate: float
    depth: int | None


def fit_boosted(
    blocks: TrainingBlocks, settings: Sequence[Mapping]
) -> list[list[TreeEnsemble]]:
    """Fit one model per sample and ``settings`` entry. Entries differing only in ``trees`` share a prefix of trees."""
    steps = {}
    for sample, params in product(range(len(blocks.binnings)), settings):
        model = _BoostingState(sample, params["rate"], params["depth"])
        steps[model] = max(steps.get(model, 0), params["trees"])
    link = (
        "softmax"
        if blocks.outputs > 1
        else "logit" if blocks.target.classes else "identity"
    )
    initial_scores = _compute_initial_scores(blocks, link)
    trees = dict(zip(steps, _boost(blocks, link, initial_scores, steps), strict=True))

    def build_ensemble(sample: int, params: Mapping) -> TreeEnsemble:
        first_trees = trees[sample, params["rate"], params["depth"]][
            : params["trees"] * blocks.outputs
        ]
        return TreeEnsemble(
            blocks.binnings[sample],
            first_trees,
            initial_scores[sample].tolist(),
            link=link,
        )

    return [
        [build_ensemble(sample, params) for params in settings]
        for sample in range(len(initial_scores))
    ]


def _compute_initial_scores(blocks: TrainingBlocks, link: str) -> np.ndarray:
    """Return the constant raw scores that minimize the loss for each sample."""
    num_outputs = blocks.outputs

    def sum_block(block: Block) -> np.ndarray:
        return np.array(
            [sample.sums(sample.weights, num_outputs).sum(axis=1) for sample in block]
        )

    totals = blocks.rdd().map(sum_block).reduce(np.add)
    means = totals[:, 1:] / np.maximum(totals[:, :1], 1)
    priors = means.clip(EPSILON, 1 - EPSILON)
    return {
        "identity": means,
        "logit": np.log(priors / (1 - priors)),
        "softmax": np.log(priors),
    }[link]


def _boost(
    blocks: TrainingBlocks,
    link: str,
    starts: np.ndarray,
    steps: Mapping[_BoostingState, int],
) -> list[list[Tree]]:
    models, num_outputs = list(steps), blocks.outputs
    samples = [model.sample for model in models]
    binnings = [blocks.binnings[model.sample] for model in models]
    trees, num_applied, num_stats = (
        [[] for _ in models],
        0,
        2 if link == "identity" else 3,
    )
    scored = blocks.rdd().map(partial(_init_block_scores, samples, starts))
    try:
        for step in range(max(steps.values())):
            if step % CACHE_STEPS == 0:
                update_fn = partial(
                    _update_block_scores,
                    samples,
                    binnings,
                    [ensemble[num_applied:] for ensemble in trees],
                )
                scored = _replace(
                    scored, update_fn, durable=step > 0 and step % CHECKPOINT_STEPS == 0
                )
                num_applied = step * num_outputs
            builders = {
                (i, output): (
                    binnings[i],
                    TreeBuilder(
                        GrowthConfig(1, model.depth or math.inf),
                        num_stats,
                        step * num_outputs + output,
                    ),
                )
                for (i, model), output in product(enumerate(models), range(num_outputs))
                if step < steps[model]
            }
            row_source = partial(
                _compute_residuals,
                link,
                samples,
                binnings,
                [ensemble[num_applied:] for ensemble in trees],
            )
            while any(len(builder.open) for _, builder in builders.values()):
                grow_level(scored, row_source, builders)
            for (i, output), (_, builder) in builders.items():
                trees[i].append(
                    _build_tree_with_newton_steps(
                        builder, models[i].rate, output, num_outputs
                    )
                )
    finally:
        scored.unpersist()
    return trees


def _init_block_scores(
    samples: Sequence[int], starts: np.ndarray, block: Block
) -> _ScoredBlock:
    cells = [
        (binned.bins, binned.sums(binned.weights, starts.shape[1])) for binned in block
    ]
    return cells, [
        starts[sample, :, None].repeat(block[sample].bins.shape[1], 1)
        for sample in samples
    ]


def _replace(scored: RDD, update_fn: partial, durable: bool) -> RDD:
    """Persist the updated scores and unpersist the old. Lost partitions are recomputed from the last checkpoint."""
    updated = scored.map(update_fn).persist(StorageLevel.MEMORY_AND_DISK)
    if durable:
        updated.checkpoint()
    updated.count()
    scored.unpersist()
    return updated


def _update_block_scores(
    samples: Sequence[int],
    binnings: Sequence[Binning],
    new_trees: Sequence[Sequence[Tree]],
    scored: _ScoredBlock,
) -> _ScoredBlock:
    block, updated = scored[0], []
    for sample, binning, trees, scores in zip(
        samples, binnings, new_trees, scored[1], strict=True
    ):
        bins, _ = block[sample]
        updated.append(
            sum(
                (
                    tree.value.T.take(tree.leaves(binning, bins), axis=1)
                    for tree in trees
                ),
                scores,
            )
        )
    return block, updated


def _compute_residuals(
    link: str,
    samples: Sequence[int],
    binnings: Sequence[Binning],
    new_trees: Sequence[Sequence[Tree]],
    scored: _ScoredBlock,
    wanted: Iterable[tuple[int, int]],
) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Yield the per-cell weight, residual and Hessian for each (model, output) pair in ``wanted``.

    For squared error the Hessian equals the weight, so it is omitted.
    """
    block, scores = _update_block_scores(samples, binnings, new_trees, scored)
    for model, keys in groupby(wanted, key=lambda key: key[0]):
        bins, sums = block[samples[model]]
        weights = sums[0]
        fitted = apply_inverse_link(link, scores[model])
        residuals = sums[1:] - weights * fitted
        for _, output in keys:
            hessian = (
                []
                if link == "identity"
                else [weights * (fitted[output] * (1 - fitted[output]))]
            )
            yield (model, output), bins, np.array(
                [weights, residuals[output], *hessian]
            )


def _build_tree_with_newton_steps(
    builder: TreeBuilder, rate: float, output: int, num_outputs: int
) -> Tree:
    residuals = builder.sums[1]
    hessians = builder.sums[2 if len(builder.sums) > 2 else 0]
    node_values = np.zeros((len(residuals), num_outputs))
    np.divide(residuals, hessians, out=node_values[:, output], where=hessians > EPSILON)
    return builder.tree(node_values * rate * ((num_outputs - 1) / num_outputs or 1))
