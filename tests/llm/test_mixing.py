import math
from collections import Counter
from itertools import cycle, pairwise

import numpy as np
import pytest

from ogive.llm import queries
from ogive.llm.mixing import (
    MixtureConfig,
    mix_sources,
    plan_mixture,
    compute_source_targets,
)
from ogive.llm.splitting_tree import assign_blocks, hypergeometric_quantile
from tests.llm import brute_force
from tests.llm.support import WORD_PATTERN, column, documents


@pytest.mark.parametrize(
    "sizes, weights, budget",
    [
        ([100, 5, 40, 0, 900, 60, 60], (3, 1, 2), 1.5),
        ([10, 10, 10], (1,), 0.4),
        ([10, 500, 30], (1, 0, 1e-9), 1.0),
        ([10, 20], (1, 2), 5.0),
        ([0, 0], (1, 2), 1.5),
    ],
)
def test_source_targets_redistribute_excess_above_caps(spark, sizes, weights, budget):
    names = [*["B", "Z", "a", "é", "￮", "😀"][: len(sizes) - 1], None]
    totals = spark.createDataFrame(
        zip(range(len(sizes)), names, sizes),
        "place int, source string, source_size long",
    )
    expected = brute_force.allocate_by_water_filling(
        sizes, [weight for weight, _ in zip(cycle(weights), sizes)], budget, 2
    )
    assert column(
        compute_source_targets(totals, MixtureConfig(weights, budget)), "target"
    ) == pytest.approx(expected)


def test_hypergeometric_quantile_inverts_cdf(spark):
    distribution_params = [
        (4, 10, 5),
        (9, 10, 5),
        (0, 7, 3),
        (7, 7, 3),
        (0, 0, 0),
        (3, 9, 9),
        (700, 2000, 1000),
    ]
    cases = [
        (*params, (step + 0.37) / 20)
        for params in distribution_params
        for step in range(20)
    ]
    cases_df = spark.createDataFrame(cases, "k long, total long, n long, u double")
    for successes, total, draws, probability, quantile in cases_df.selectExpr(
        "*", hypergeometric_quantile("k", "total", "n", "u")
    ).collect():
        outcome_counts = [
            math.comb(successes, x) * math.comb(total - successes, draws - x)
            for x in range(quantile + 1)
        ]
        assert (
            sum(outcome_counts[:-1]) / math.comb(total, draws)
            < probability
            <= sum(outcome_counts) / math.comb(total, draws)
        )


def test_splitting_tree_assigns_each_block_once_with_global_shuffle_distribution(spark):
    quotas, n_shards = [9000, 3000, 1, 0], 300
    sources = spark.createDataFrame(enumerate(quotas), "source_rank long, blocks long")
    blocks_pdf = assign_blocks(sources, n_shards, seed=0).toArrow().to_pandas()
    for source_rank, quota in enumerate(quotas):
        assert sorted(blocks_pdf.block[blocks_pdf.source_rank == source_rank]) == list(
            range(quota)
        )
    assert set(np.bincount(blocks_pdf.shard, minlength=n_shards)) == {40, 41}
    assert np.bincount(
        blocks_pdf.shard[blocks_pdf.source_rank == 1]
    ).var() == pytest.approx(40 * 0.25 * 0.75, rel=0.25)


def test_plan_meets_targets_with_skewed_high_cardinality_sources(cramped):
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 30, 3000)
    sources = ["hot"] * 1500 + [f"s{i % 300}" for i in range(1499)] + [None]
    docs = documents(cramped, ["w " * size for size in sizes], source=sources)
    mixture = MixtureConfig(
        {"hot": 400} | {f"s{i}": 1 for i in range(300)}, budget=1.3, min_shards=4
    )
    plan_pdf = plan_mixture(docs, mixture).toArrow().to_pandas()
    plan_pdf["copies"] = plan_pdf.shards.map(len)
    assert sorted(plan_pdf.doc_id) == list(range(3000)) and plan_pdf.copies.max() == 2
    assert plan_pdf.copies[plan_pdf.source.isna()].tolist() == [0]
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (
            abs(source_pdf["size"] @ source_pdf.copies - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )
        assert np.ptp(source_pdf.copies[source_pdf["size"] > 0]) <= 1


def test_mixture_is_shuffled_and_matches_plan_regardless_of_partitioning(spark):
    docs = documents(
        spark,
        ["w " * (1 + i % 7) for i in range(400)],
        source=["a"] * 300 + ["b"] * 100,
    )
    mixture = MixtureConfig({"a": 1, "b": 1}, min_shards=3, block_documents=4)
    mixed_df = mix_sources(docs, mixture)
    ids = [row.doc_id for row in mixed_df.collect()]
    assert Counter(ids) == Counter(
        dict(
            enumerate(
                map(len, column(plan_mixture(docs.repartition(5), mixture), "shards"))
            )
        )
    )
    assert sum((a < 300) != (b < 300) for a, b in pairwise(ids)) > 0.4 * len(ids)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_source_ranks_and_targets_are_global_across_partitions(spark):
    session = spark.newSession()
    sizes = (np.random.default_rng(1).pareto(1, 500) * 100).astype(int).tolist()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*(f"s{i:03d}" for i in range(499)), None]
    totals = session.createDataFrame(
        zip(range(500), names, sizes), "place int, source string, source_size long"
    )
    targets = compute_source_targets(
        totals.repartition(3), MixtureConfig((3, 1, 2), 1.5)
    )
    assert column(targets, "source_rank") == list(range(500))
    assert column(targets, "target") == pytest.approx(
        brute_force.allocate_by_water_filling(sizes, ([3, 1, 2] * 167)[:500], 1.5, 2)
    )


def test_heavily_duplicated_row_is_mixed_in_chunks(either, monkeypatch):
    monkeypatch.setattr("ogive.llm.mixing.REPEATS_PER_PART", 64)
    ids = [None] * 1000 + list(range(1000))
    docs = documents(
        either, ["same words"] * 1000 + ["other words"] * 1000, ids, source=["a"] * 2000
    )
    counts_by_id = Counter(
        row.doc_id
        for row in mix_sources(
            docs, MixtureConfig((1,), budget=1.5, min_shards=4)
        ).collect()
    )
    assert counts_by_id.total() == 3000 and counts_by_id.pop(None) == pytest.approx(
        1500, abs=60
    )
    assert len(counts_by_id) == 1000 and set(counts_by_id.values()) == {1, 2}


def test_job_meets_source_targets_within_tolerance(spark, small_data_dir, corpus):
    result_pdf = (
        queries.source_mixture(spark, small_data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert result_pdf["size"].tolist() == [
        len(WORD_PATTERN.findall(document["text"])) for document in corpus
    ]
    assert (result_pdf.taken <= 2 * result_pdf["size"]).all()
    by_source = result_pdf.groupby("source")
    weights = [weight for weight, _ in zip(cycle((3, 1, 2)), by_source)]
    assert by_source.target.max().tolist() == pytest.approx(
        brute_force.allocate_by_water_filling(
            by_source["size"].sum().tolist(), weights, 1.5, 2
        )
    )
    assert (
        abs(by_source.taken.sum() - by_source.target.max())
        <= by_source["size"].max() / 2
    ).all()


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": (-1,)}, {"weights": (1,), "max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
