import numpy as np
import pandas as pd
import pytest

from ogive.operators import ordering
from ogive.operators.components import connected_components
from ogive.operators.joins import lookup_join
from ogive.session import temporary_settings
from tests.support.comparison import assert_close
from tests.support.frames import to_sorted_pandas, make_df


@pytest.fixture
def skewed():
    rng = np.random.default_rng(4)
    groups = np.where(
        rng.random(3000) < 1 / 3, "hot", rng.integers(300, size=3000).astype(str)
    )
    return pd.DataFrame(
        {"g": groups, "at": rng.integers(50, size=3000), "x": rng.normal(size=3000)}
    )


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_totals_match_pandas_cumsum(spark, skewed, groups):
    result = to_sorted_pandas(
        ordering.add_running_totals(
            make_df(spark, dict(skewed)), ["at", "row_id"], {"sum": "x"}, groups
        )
    )
    sorted_pdf = skewed.sort_values("at", kind="stable")
    grouped = sorted_pdf.groupby(groups or np.zeros(len(sorted_pdf))).x
    assert_close(result["sum"], grouped.cumsum().sort_index())
    assert_close(result.sum_total, grouped.transform("sum").sort_index())


def test_range_partitioning_splits_hot_key_evenly(spark, skewed):
    df = make_df(spark, dict(skewed))
    ranges = to_sorted_pandas(
        df.selectExpr("*", f"{ordering.range_index_sql(df, ['g', 'row_id'])} AS r")
    )
    assert ranges.sort_values("g", kind="stable").r.is_monotonic_increasing
    assert ranges.r.value_counts().max() < 0.1 * len(skewed)


def test_range_partitioning_preserves_order_with_many_ranges_and_mixed_types(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    timestamps = (
        pd.Timestamp("2024-03-31") + pd.to_timedelta(np.arange(5000) // 7, "s") / 8
    )
    df = make_df(
        session, at=timestamps, name=[f"é'{i % 7}" for i in range(5000)]
    ).repartition(4)
    for sort_keys in (["at", "name"], ["row_id / 3"]):
        ranges = to_sorted_pandas(
            df.selectExpr("row_id", f"{ordering.range_index_sql(df, sort_keys)} AS r")
        ).r
        assert ranges.is_monotonic_increasing and ranges.nunique() > 1000


def test_add_row_numbers_handles_empty_input(spark):
    assert ordering.add_row_numbers(
        make_df(spark, x=[1]).limit(0), ["x"], "n"
    ).isEmpty()


@pytest.mark.parametrize("window", [1, 7])
def test_rolling_mean_spans_block_boundaries(spark, skewed, monkeypatch, window):
    monkeypatch.setattr(ordering, "ROLLING_BLOCK_ROWS", 64)
    result = to_sorted_pandas(
        ordering.rolling_mean(
            make_df(spark, dict(skewed)), "x", ["at", "row_id"], window
        )
    )
    assert_close(
        result.rolling_mean,
        skewed.sort_values("at", kind="stable")
        .x.rolling(window, 1)
        .mean()
        .sort_index(),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_pandas_merge(either, skewed, how):
    lookup_pdf = pd.DataFrame(
        {"g": ["hot", *map(str, range(100, 400))], "name": range(301)}
    )
    result = to_sorted_pandas(
        lookup_join(
            make_df(either, dict(skewed)),
            make_df(either, dict(lookup_pdf)).drop("row_id"),
            ["g"],
            how,
        )
    )
    assert_close(result.name, skewed.merge(lookup_pdf, how).name)


def test_large_lookup_join_spreads_hot_key_across_partitions(cramped, skewed):
    df = make_df(cramped, dict(skewed))
    with temporary_settings(cramped, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, df.groupBy("g").count(), ["g"])
        partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == len(skewed) and max(partition_sizes) < 0.2 * len(
        skewed
    )


def test_lookup_join_treats_signed_zeros_in_hot_key_as_equal(cramped):
    df = make_df(cramped, point=[[0.0], [-0.0]] * 50)
    lookup_df = make_df(
        cramped, point=[[-0.0], *([float(i)] for i in range(1, 99))]
    ).toDF("found", "point")
    assert (
        to_sorted_pandas(lookup_join(df, lookup_df, ["point"])).found.tolist()
        == [0] * 100
    )


def test_connected_components_handles_long_chains_and_star_graphs(either):
    chain = [(i, i + 1) for i in range(100)]
    star = [(500, i) for i in range(501, 560)]
    edges_df = either.createDataFrame(
        [*chain, *star, (900, 901), (901, 900), (7, 7)], "a long, b long"
    )
    components = (
        to_sorted_pandas(connected_components(edges_df), "node")
        .groupby("component")
        .groups.values()
    )
    assert sorted(map(list, components)) == [
        list(range(101)),
        list(range(500, 560)),
        [900, 901],
    ]
