"""Spark session configuration and helpers for checkpointing, caching and running actions concurrently."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.ogive.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_CONCURRENT_ACTIONS = 8
OBSERVATION_SECONDS = 5
# The JVM does not JIT-compile methods above this size, so very wide projections are faster without whole-stage codegen.
WIDE_PROJECTION_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Spark's default Arrow batch size suits narrow rows. With wide rows, copies of a batch take hundreds of megabytes.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_SHUFFLE_SETTINGS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. The library also works with any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("ogive").config(
        map=defaults | WIDE_PROJECTION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ogive-"))
        return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple:
    """Return the :func:`checkpoint` of ``df``, followed by the SQL aggregate values observed while computing it."""
    observation = Observation()
    names = [f"measure{i}" for i in range(len(agg_exprs))]
    metric_columns = (
        F.expr(sql).alias(name) for sql, name in zip(agg_exprs, names, strict=True)
    )
    checkpointed_df = checkpoint(df.observe(observation, *metric_columns))

    # Observed metrics arrive as a listener event, which Spark drops when its event queue is full.
    metrics = {}
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_SECONDS)
    return checkpointed_df, *(
        [metrics[name] for name in names]
        if metrics
        else checkpointed_df.selectExpr(*agg_exprs).first()
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context, unless already cached. Lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> AbstractContextManager:
    """Like :func:`temporary_settings`, but skip settings that are already configured on the session."""
    return temporary_settings(
        spark,
        {
            name: settings[name]
            for name in settings
            if spark.conf.get(name, None) is None
        },
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless a limit is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast or to hold in a single task's memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use. Defaults to the core count in local mode."""
    sc = spark.sparkContext
    configured_values = (spark.conf.get(name, None) for name in _SHUFFLE_SETTINGS)
    default = (
        1 if sc.master.startswith("local") else spark.conf.get(_SHUFFLE_SETTINGS[-1])
    )
    return max(
        int(next(filter(None, configured_values), default)), sc.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized DataFrame across all cores before expensive per-row work.

    Skips the shuffle if there are already more partitions than cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Pending actions are cancelled after the first failure.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(min(len(actions), MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
