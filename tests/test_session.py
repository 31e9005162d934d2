import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation

from ogive import session
from ogive.sources.outputs import JobOutputs


def test_outputs_default_to_unique_path_in_shared_folder(spark):
    first_path = JobOutputs(spark).folder.path
    second_path = JobOutputs(spark).folder.path
    assert first_path != second_path and first_path.startswith(
        session.get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)


def test_checkpoint_returns_metrics_when_observation_times_out(spark, monkeypatch):
    assert session.checkpoint_with_metrics(spark.range(5), "count(*)", "sum(id)")[
        1:
    ] == (5, 10)
    finished = threading.Event()
    monkeypatch.setattr(session, "OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: finished.wait() and {}))
    assert session.checkpoint_with_metrics(spark.range(5), "count(*)", "sum(id)")[
        1:
    ] == (5, 10)
    finished.set()


def test_run_concurrently_skips_pending_actions_after_failure(spark):
    started = []

    def failing_action():
        raise ValueError("The first action failed.")

    def slow_action():
        started.append(True)
        time.sleep(0.5)

    with pytest.raises(ValueError, match="first action"):
        session.run_concurrently(failing_action, *[slow_action] * 100)
    assert len(started) < 100
