"""Simulate executor loss between the actions of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list]:
    """Simulate executor loss before each ``checkpoint``, ``collect`` or ``toArrow`` call, unless a job is active.

    Yields a list that gains one entry per simulated loss.
    """
    losses, df_class = [], type(spark.range(0))

    def with_executor_loss(action):
        def wrapper(df):
            if not spark.sparkContext.statusTracker().getActiveJobsIds():
                losses.append(simulate_executor_loss(spark))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                df_class, action, with_executor_loss(getattr(df_class, action))
            )
        yield losses
