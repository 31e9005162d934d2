"""Check that no query run by a job, final or intermediate, has a physical plan that fails on large tables."""

import json
from collections import defaultdict
from concurrent.futures import wait

import pytest

from ogive.plans import get_all_jobs
from tests.support.results import parametrize_jobs

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}
# Spark inserts this exchange below an unpartitioned window, regardless of data size.
IMPLICIT_SINGLE_PARTITION_EXCHANGE = "Exchange SinglePartition, ENSURE_REQUIREMENTS"

# Jobs that profile or write full subscriber rows and are exempt from the column pruning check.
JOBS_READING_ALL_COLUMNS = {
    "approx_column_summary",
    "clean_transform_fit_compare",
    "data_preview",
    "data_readiness",
    "dataset_overview",
    "eda_column_summary",
    "feature_transformations",
    "influence_sensitivity",
    "iqr_outlier_flagging",
    "missing_by_column",
    "missing_by_row",
    "missing_value_cleaning",
    "ols_influence_diagnostics",
    "power_transformations",
    "variable_type_detection",
    "workspace_job_chain",
    "workspace_resume",
}


@pytest.fixture(scope="module")
def executions(spark, started_jobs, event_log_dir):
    """Return the SQL execution start events from the Spark event log, grouped by job name."""
    wait(started_jobs.values())
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    events_by_job = defaultdict(list)
    for log_file in event_log_dir.glob("*/events_*"):
        with log_file.open() as lines:
            for event in (
                json.loads(line) for line in lines if "SQLExecutionStart" in line[:100]
            ):
                events_by_job[event["description"]].append(event)
    return events_by_job


def operators(plan):
    yield plan
    for child in plan["children"]:
        yield from operators(child)


@parametrize_jobs(*get_all_jobs().values())
def test_plans_are_scalable_and_prune_columns(result, executions):
    job_name = result.job.__name__
    assert executions[job_name]
    for execution in executions[job_name]:
        assert (
            job_name in JOBS_READING_ALL_COLUMNS
            or "last_login:string,credit_limit"
            not in execution["physicalPlanDescription"]
        )
        for operator in operators(execution["sparkPlanInfo"]):
            assert operator["nodeName"] not in UNSCALABLE_OPERATORS
            if operator["nodeName"] in ("Window", "Sort"):
                assert (
                    IMPLICIT_SINGLE_PARTITION_EXCHANGE
                    not in operator["children"][0]["simpleString"]
                )
