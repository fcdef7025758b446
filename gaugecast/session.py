"""Spark session setup, shared scratch storage, and DataFrame caching and checkpointing helpers."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WINDOW_BUFFER_SETTING = "spark.sql.windowExec.buffer.in.memory.threshold"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot gauge, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Fit 200 years of daily rows for one gauge in the window operator's in-memory buffer.
    WINDOW_BUFFER_SETTING: "75000",
    # A job's steps share more generated classes than the default cache of 100 entries can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every expression costs more than building these wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A daily row takes about 10 bytes on disk, and 10 times that once it is sorted or scored.
_STORED_BYTES_PER_PARTITION = 2 << 20
_SETTINGS_LOCK = Lock()
_BUFFER_LOCK = Lock()
_BUFFER_REF_COUNTS: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "gaugecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one tuned for these jobs. Tuning does not affect results."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return (
            SparkSession.builder.appName(app_name)
            .config(map={**SESSION_SETTINGS, **(settings or {})})
            .getOrCreate()
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugecast-"))
    return spark.sparkContext.getCheckpointDir()


def checkpoint_to_shared_dir(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


@contextmanager
def with_default_conf(
    spark: SparkSession, settings: Mapping[str, str], exclusive: bool = True
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a new stream or cache picks them up.

    If ``exclusive`` is false, no lock is held and other threads may unset the values early. This is acceptable for
    settings that only affect performance.
    """
    with _SETTINGS_LOCK if exclusive else nullcontext():
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def in_memory_window_buffer(spark: SparkSession) -> Iterator[None]:
    """Raise the in-memory window buffer threshold to fit a gauge's full history, unless the session already sets it.

    Above Spark's default of 4,096 rows, a window needs task memory that a downstream sort or shuffle does not
    release. It then spills to many tiny files and opens them all for every lag, eventually exhausting the heap.
    The override is reference-counted and stays in effect until the last thread exits the context.
    """
    with _BUFFER_LOCK:
        if (
            owns_setting := spark in _BUFFER_REF_COUNTS
            or spark.conf.get(WINDOW_BUFFER_SETTING, None) is None
        ):
            spark.conf.set(
                WINDOW_BUFFER_SETTING, SESSION_SETTINGS[WINDOW_BUFFER_SETTING]
            )
            _BUFFER_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _BUFFER_LOCK:
                _BUFFER_REF_COUNTS[spark] -= 1
                if not _BUFFER_REF_COUNTS[spark]:
                    del _BUFFER_REF_COUNTS[spark]
                    spark.conf.unset(WINDOW_BUFFER_SETTING)


@contextmanager
def cached(frame: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost cache blocks are recomputed from lineage.

    Unless ``keep_partitions`` is set, small partitions are coalesced so that writes from the cache do not produce
    many small files.
    """
    cache_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": str(
            not keep_partitions
        )
    }
    with with_default_conf(frame.sparkSession, cache_conf):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def cached_by_gauge(
    days: DataFrame, partitions: int | None = None
) -> Iterator[DataFrame]:
    """Cache daily rows partitioned by gauge and sorted by date, so that per-gauge windows avoid a shuffle."""
    partitions = partitions or estimate_num_partitions(days)
    partitioned = days.repartition(partitions, "gauge_id").sortWithinPartitions(
        "gauge_id", "obs_date"
    )
    with cached(partitioned, keep_partitions=True):
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        partitioned.count()
        yield partitioned


def estimate_num_partitions(frame: DataFrame) -> int:
    """Estimate a partition count from data size (at least one per core), then cap it at the shuffle partition count.

    Spark does not coalesce a cache whose partitioning is preserved, and each partition adds a task to every
    downstream stage and a file per period to every write.
    """
    return min(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_partitions_for_size(frame),
    )


def num_partitions_for_size(
    table: DataFrame, bytes_per_partition: int = _STORED_BYTES_PER_PARTITION
) -> int:
    """Return an uncapped partition count based on the table's on-disk size, with at least one partition per core."""
    num_partitions = (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // bytes_per_partition
    )
    return max(num_partitions, table.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
