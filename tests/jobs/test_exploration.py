import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from ogive.plans.exploration import columns, relationships
from tests.support import brute_force
from tests.support.comparison import assert_close
from tests.support.results import parametrize_jobs


@parametrize_jobs(columns.eda_column_summary)
def test_eda_writes_summary_missing_values_and_overview_tables(result, table):
    input_df = table("subscribers").drop(columns="row_id")
    assert len(result.stored("column_summary")) == input_df.shape[1]
    missing_counts = result.stored("missing_values").set_index("variable").missing_count
    assert missing_counts.to_dict() == input_df.isna().sum().to_dict()
    expected = [*input_df.shape, input_df.duplicated().sum(), missing_counts.sum()]
    assert result.stored("overview").iloc[0].tolist() == expected


@parametrize_jobs(columns.approx_column_summary)
def test_approx_summary_is_within_error_bounds(result, table):
    subscribers = table("subscribers")
    for column, row in result.by("variable").iterrows():
        values = subscribers[column].dropna()
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(subscribers) - len(values),
        )
        assert row.unique_count == pytest.approx(values.nunique(), rel=0.05, abs=1)
        for probability, quartile in (
            pd.Series({0.25: row.q1, 0.5: row["median"], 0.75: row.q3}).dropna().items()
        ):
            tolerance = 0.001 * len(values) + 1
            rank = probability * len(values)
            assert (values == quartile).any()
            assert (
                (values < quartile).sum() + 1 - tolerance
                <= rank
                <= (values <= quartile).sum() + tolerance
            )


@parametrize_jobs(columns.variable_type_detection)
def test_schema_table_lists_example_values_in_row_order(result, table):
    schema = result.stored("schema").set_index("variable")
    subscribers = table("subscribers")
    assert schema.stored_type["income"] == "double"
    assert list(schema.example_values["city"]) == subscribers.city.dropna()[:5].tolist()
    assert list(schema.example_values["legacy_ref"]) == []


@parametrize_jobs(columns.model_readiness)
def test_readiness_warns_about_target_leakage_and_sparse_features(result):
    warnings = " ".join(
        result.stored("model_readiness").set_index("target").warnings["monthly_spend"]
    )
    assert "give the target away: prior_monthly_spend" in warnings
    assert "sparse: city" in warnings


@parametrize_jobs(relationships.chi_square_tests)
def test_chi_square_uses_full_contingency_table(result, table):
    subscribers = table("subscribers")
    result_df = result.by("variable_1", "variable_2")
    assert set(result_df.index) == set(
        combinations(("plan", "channel", "city", "autopay", "churn"), 2)
    )
    for (first_column, second_column), row in result_df.iterrows():
        observed = pd.crosstab(
            subscribers[first_column], subscribers[second_column]
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
        statistic = (
            np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
        ).sum()
        assert_close(
            [row.complete_rows, row.chi_square, row.degrees_of_freedom],
            [observed.sum(), statistic, dof],
        )
        half_stat, shapes = statistic / 2, np.arange(dof / 2 - 1, -0.25, -1)
        tail_sum = sum(
            math.exp(shape * math.log(half_stat) - half_stat - math.lgamma(shape + 1))
            for shape in shapes
        )
        assert_close(row.p_value, tail_sum + dof % 2 * math.erfc(math.sqrt(half_stat)))


@parametrize_jobs(relationships.kendall_correlation_pairs)
def test_kendall_tau_matches_brute_force(result, table):
    subscribers = table("subscribers")
    pairs = result.by("variable_1", "variable_2")
    assert len(pairs) == 6
    for column_pair, row in pairs.iterrows():
        x, y = subscribers[list(column_pair)].dropna().to_numpy().T
        assert_close(
            [row.complete_rows, row.correlation],
            [len(x), brute_force.kendall_tau(x, y)],
            1e-12,
        )


@parametrize_jobs(relationships.rolling_mean_over_time)
def test_time_span_reports_row_count_and_timestamp_range(result):
    timestamps = result.by("row_id").signed_up_at
    assert result.stored("time_span").iloc[0].tolist() == [
        len(timestamps),
        timestamps.min(),
        timestamps.max(),
    ]
