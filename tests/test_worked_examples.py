"""Test jobs against hand-computed results on small datasets with nulls, NaN and ties."""

import datetime
import hashlib
import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ogive.plans import get_all_jobs
from ogive.tasks import BINARY, COUNT_REGRESSION, MULTICLASS, ORDINAL
from tests.support.comparison import assert_same_rows
from tests.support.frames import NAN

SUBSCRIBERS = {
    "row_id": [3, 5, 6, 10, 11, 12, 20],
    "city": ["A", "A", "A", "A", "A", "a", None],
    "plan": ["x", "x", "y", None, "y", "y", "x"],
    "churn": [1, 0, 1, 1, None, 0, 0],
    "autopay": [True, False, None, None, None, None, None],
    "monthly_spend": [1.0, 2.0, 2.0, 3.0, 50.0, NAN, 4.0],
    "income": [10.0, 10.0, 10.0, 10.0, 17.0, NAN, None],
    "credit_limit": ["8", " 6 ", "6e0", "+4", "12d", "1", None],
    "tenure_months": [1, 2, 3, 3, 5, None, None],
    "last_login": [
        "2025-02-03",
        " 02/03/2025 ",
        "2025-02-03 23:59:59",
        "2025-02-30",
        "2024-02-29",
        "20250203",
        "",
    ],
}


def day(day_of_month, hour=0):
    return datetime.datetime(2025, 1, day_of_month, hour)


def metrics(*pairs, scale=None):
    return [{"scale": scale, "name": name, "value": value} for name, value in pairs]


RUNS = [
    {
        "run_id": "b",
        "task_type": BINARY,
        "workspace_id": 1,
        "created_at": day(5),
        "train_metrics": metrics(("train_f1", 0.1), scale="original_scale")
        + metrics(("F1", 0.8), ("F1", 0.7)),
        "test_metrics": metrics(
            ("F1", 0.6), ("test_f1", None), ("accuracy", NAN), ("cv_f1_mean", 0.5)
        ),
        "statistical_summary": metrics(("AIC", 12.0)),
        "coefficients": [
            ("Const", 9.0, 9.0),
            ("p", -2.0, 0.5),
            ("q", 2.0, 1.5),
            ("r", NAN, 3.0),
            (None, 5.0, 5.0),
        ],
    },
    {
        "run_id": "c",
        "task_type": COUNT_REGRESSION,
        "workspace_id": 1,
        "created_at": day(5),
        "test_metrics": metrics(
            ("test_rmse", 3.0), ("RMSE", 2.0), ("test_mae", 1.0), ("mean_deviance", NAN)
        ),
        "statistical_summary": metrics(("variance / mean", 1.8)),
        "importances": [
            (f"f{i}", value, "tree")
            for i, value in enumerate([0.1, -0.9, 0.1, None, 0.3, 0.1, 0.1])
        ],
    },
    *(
        {
            "run_id": task[0],
            "task_type": task,
            "workspace_id": 2,
            "created_at": day(1),
            "preprocessing": {"classes": ["low", "mid", "high"]},
            "test_metrics": metrics(
                ("accuracy", 0.4), ("test_accuracy", 0.9), ("log_loss", NAN)
            ),
        }
        for task in (MULTICLASS, ORDINAL)
    ),
]
EVENTS = {
    "event_id": [1, 2, 3, 4, 4, 5, 6],
    "workspace_id": [1, 1, 1, 1, 1, 2, 3],
    "occurred_at": [day(1), day(2), day(2), day(2), day(2), day(3), day(1)],
    "action": ["upload", "transform", "reset", "clean", "clean", "upload", "transform"],
    "row_count": [100, 100, 100, 90, 90, None, 7],
}
PREDICTIONS = [
    *(
        {
            "prediction_id": i,
            "run_id": "b",
            "task_type": BINARY,
            "logged_at": logged_at,
            "probability": p,
            "is_positive": is_positive,
        }
        for i, logged_at, p, is_positive in [
            (1, day(2), 0.5, True),
            (2, day(1, 23), 0.25, True),
            (3, day(2), 1.0, False),
            (3, day(2), 1.0, False),
            (4, day(2), NAN, True),
            (5, day(2), 0.9, None),
            (6, day(3), 1.5, True),
        ]
    ),
    *(
        {"prediction_id": i, "run_id": task[0], "task_type": task, "logged_at": day(1)}
        | {
            "actual_class": actual,
            "predicted_class": predicted,
            "class_probabilities": [("low", 0.5), ("high", p)],
        }
        for i, task, actual, predicted, p in [
            (10, ORDINAL, "low", "low", 0.5),
            (10, ORDINAL, "low", "low", 0.5),
            (11, ORDINAL, "high", "low", 0.125),
            (12, ORDINAL, None, "low", 0.5),
            (13, MULTICLASS, "high", "high", NAN),
            (14, MULTICLASS, "high", "High", 0.5),
        ]
    ),
]

SHUFFLED_ROW_IDS = sorted(
    [3, 5, 6, 10, 12, 20],
    key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest(),
)
ROW_IDS_BY_CLASS = [
    [row_id for row_id in SHUFFLED_ROW_IDS if row_id in row_ids]
    for row_ids in ((3, 6, 10), (5, 12, 20))
]
# Over the five complete (income, monthly_spend) pairs, the sums of squared deviations are 39.2 and 1845.2, and the
# sum of cross-products of deviations is 268.8.
INCOME_SPEND_CORRELATION = 268.8 / math.sqrt(39.2 * 1845.2)

# Job name -> (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "value_counts": (
        "true",
        "variable value row_count",
        [
            ("plan", "x", 3),
            ("plan", "y", 3),
            ("city", "A", 5),
            ("city", "a", 1),
            ("autopay", "true", 1),
            ("autopay", "false", 1),
        ],
    ),
    # Thirteen of the 24 columns are entirely null.
    "missing_by_row": (
        "row_id >= 10",
        "row_id row_number missing_count missing_pct",
        [
            (10, 4, 15, 62.5),
            (11, 5, 15, 62.5),
            (12, 6, 17, 1700 / 24),
            (20, 7, 18, 75.0),
        ],
    ),
    "daily_observation_counts": (
        "true",
        "day row_count",
        [(datetime.date(2025, 2, 3), 3), (datetime.date(2024, 2, 29), 1)],
    ),
    "event_rate_by_level": (
        "feature <> 'autopay'",
        "feature_value row_count event_count event_rate",
        [("x", 3, 1, 1 / 3), ("y", 2, 1, 0.5), ("A", 4, 3, 0.75), ("a", 1, 0, 0.0)],
    ),
    "contingency_table": (
        "true",
        "city plan row_count row_pct column_pct",
        [
            ("A", "x", 2, 50.0, 100.0),
            ("A", "y", 2, 50.0, 200 / 3),
            ("a", "x", 0, 0.0, 0.0),
            ("a", "y", 1, 100.0, 100 / 3),
        ],
    ),
    "correlation_matrix": (
        "true",
        "variable income credit_limit monthly_spend",
        [
            ("income", 1.0, None, INCOME_SPEND_CORRELATION),
            ("credit_limit", None, 1.0, -1.0),
            ("monthly_spend", INCOME_SPEND_CORRELATION, -1.0, 1.0),
        ],
    ),
    "boxplot_by_group": (
        "true",
        "category row_count q1 median q3 whisker_low whisker_high outlier_count",
        [("A", 5, 2.0, 2.0, 3.0, 1.0, 3.0, 1), ("", 6, 2.0, 2.5, 3.75, 1.0, 4.0, 1)],
    ),
    "boxplot_outlier_points": ("true", "row_id city monthly_spend", [(11, "A", 50.0)]),
    "feature_input_specs": (
        "feature IN ('age', 'income', 'autopay', 'plan', 'channel')",
        "feature options default_number default_text",
        [
            ("age", [], None, None),
            ("income", [], 10.0, None),
            ("autopay", [], 0.5, None),
            ("plan", ["x", "y"], None, "x"),
            ("channel", [], None, None),
        ],
    ),
    # After median imputation, income has six values of 10 and one of 17: mean 11 and variance 6. monthly_spend has
    # median 2.5 and median absolute deviation (MAD) 0.5.
    "zscore_outliers": (
        "row_id >= 11",
        "row_id z_score z_outlier modified_z_score modified_z_outlier",
        [
            (11, 6**0.5, False, 95 * 0.6745, True),
            (12, 6**-0.5, False, 0.0, False),
            (20, 6**-0.5, False, 3 * 0.6745, False),
        ],
    ),
    "split_and_fold_assignment": (
        "true",
        "row_id random_split fold stratified_split stratified_fold",
        [
            (
                row_id,
                "test" if row_id in SHUFFLED_ROW_IDS[:2] else "train",
                SHUFFLED_ROW_IDS.index(row_id) % 5,
                "train" if index_in_class else "test",
                index_in_class,
            )
            for row_ids in ROW_IDS_BY_CLASS
            for index_in_class, row_id in enumerate(row_ids)
        ],
    ),
    "target_recommendations": (
        "true",
        "target target_type missing_count unique_count",
        [
            ("monthly_spend", "discrete_numeric", 1, 5),
            ("churn", "binary", 1, 2),
            ("tenure_months", "ordinal_categorical_candidate", 2, 4),
            ("plan_type", "nominal_categorical", 0, 3),
            ("claims_count", "count_like_numeric", 1, 3),
            ("satisfaction_level", "constant", 1, 1),
        ],
    ),
    "compare_binary_runs": (
        "true",
        "train_f1 test_f1 test_accuracy cv_f1_mean aic bic",
        [(0.8, None, None, 0.5, 12.0, None)],
    ),
    "compare_count_runs": (
        "true",
        "train_rmse test_rmse test_mae test_mean_deviance variance_mean_ratio",
        [(None, 2.0, 1.0, None, 1.8)],
    ),
    "compare_multiclass_ordinal_runs": (
        "true",
        "run_id classes test_accuracy test_log_loss",
        [("m", "low, mid, high", 0.9, None), ("o", "low, mid, high", 0.4, None)],
    ),
    "top_effects_per_run": (
        "true",
        "kind rank name",
        [
            (kind, rank, name)
            for kind, names in {
                "coefficient": "p q",
                "odds_ratio": "r p q",
                "importance": "f1 f4 f0 f2 f5",
            }.items()
            for rank, name in enumerate(names.split(), 1)
        ],
    ),
    "reproducibility_manifest": (
        "true",
        "workspace_id original_rows working_rows cleaning_steps transformation_steps latest_run_id",
        [
            (1, 100, 90, 1, 0, "c"),
            (2, None, None, 0, 0, None),
            (3, None, 7, 0, 1, None),
        ],
    ),
    "multiclass_metrics_by_run": (
        "true",
        "run_id row_count accuracy macro_precision macro_recall macro_f1 weighted_f1 log_loss ordered_mae",
        [
            ("o", 2, 0.5, 1 / 6, 1 / 3, 2 / 9, 1 / 3, math.log(4), 1.0),
            ("m", 2, 0.5, 0.5, 0.25, 1 / 3, 2 / 3, None, None),
        ],
    ),
    "stream_daily_run_metrics": (
        "true",
        "day tp fp tn fn accuracy brier_score",
        [
            (day(1).date(), 0, 0, 0, 1, 0.0, 0.5625),
            (day(2).date(), 1, 1, 0, 0, 0.5, 0.625),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, small_data_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    tables = {
        "subscribers": SUBSCRIBERS | {"usage_hours": [0.0] * 7, "balance": [5.0] * 7},
        "accounts": {"plan_type": ["a", "A", "b"]},
        "policies": {"claims_count": [0, 0, 1, 7, None]},
        "survey_responses": {"satisfaction_level": ["good", "good", None]},
        "workspace_events": EVENTS,
        "model_runs": RUNS,
        "predictions": PREDICTIONS,
    }
    for name, data in tables.items():
        rows = pa.table(data).to_pylist() if isinstance(data, dict) else data
        schema = pq.read_schema(f"{small_data_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")

    def run_job(name):
        condition, columns, _ = EXAMPLES[name]
        return (
            get_all_jobs()[name](spark.newSession(), str(data_dir))
            .where(condition)
            .select(*columns.split())
            .toArrow()
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(results, name):
    actual = results[name].result()
    expected = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXAMPLES[name][-1]
    ]
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            expected, pa.schema(field.with_nullable(True) for field in actual.schema)
        ),
    )
