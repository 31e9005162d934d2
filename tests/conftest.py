"""The Spark session, the data folder, and the results of the jobs under test."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ogive.session import TASK_ROWS_SETTING, build_session
from ogive.sources.files import Folder
from tests.support.datasets import write_dirty_copy
from tests.support.results import JobResult

CONCURRENT_JOBS = 3
UNLOGGED_EVENTS = (
    *(
        f"SparkListener{kind}"
        for kind in (
            "TaskStart",
            "TaskEnd",
            "StageSubmitted",
            "StageCompleted",
            "JobStart",
        )
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        help="a folder of TEST_DATA_DIR to run the jobs on, instead of an uneven copy of sf0.01",
    )


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(event_log_dir):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """A session whose tasks may hold so few rows that small tables take the paths meant for huge ones."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Each of the two sessions in turn."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory):
    root = Path(os.environ["TEST_DATA_DIR"])
    chosen = request.config.getoption("--data")
    return str(
        root / chosen
        if chosen
        else write_dirty_copy(root / "sf0.01", tmp_path_factory.mktemp("uneven"))
    )


@pytest.fixture(scope="session")
def table(data_dir):
    """Reads an input table into pandas, in order of its first column."""

    @cache
    def read(name):
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        return rows.sort_by(rows.column_names[0]).to_pandas()

    return lambda name: read(name).copy()


@pytest.fixture(scope="session")
def started_jobs(request, spark, data_dir, tmp_path_factory):
    """Runs each job that the selected tests check once, a few at a time, as small tables leave cores idle."""

    def run(job, output_dir):
        spark.sparkContext.setJobDescription(job.__name__)
        extra = (
            [str(output_dir)]
            if "output_dir" in inspect.signature(job).parameters
            else []
        )
        return JobResult(
            job, job(spark.newSession(), data_dir, *extra).toArrow(), output_dir
        )

    wanted = (
        item.callspec.params.get("result")
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {
        job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
        for job in dict.fromkeys(wanted)
        if job
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs):
    """The result of the job that the test names with ``@checks``."""
    return started_jobs[request.param].result()
