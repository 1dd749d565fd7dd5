"""Helpers for creating a Spark session, applying temporary settings and running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Concurrent writers let a task that writes to only a few partitions skip sorting its rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Event data is about 25% smaller than with Spark's default codec.
COMPACT_WRITE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Settings for tables partitioned by day.
DAY_FOLDER_SETTINGS = {
    # A small result still has one file per day, which a single coalesced task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    **UNSORTED_WRITE_SETTINGS,
    **COMPACT_WRITE_SETTINGS,
    # Listing a few months of partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **DAY_FOLDER_SETTINGS,
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session, applying any recommended settings the cluster leaves unset. They do not affect results."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings that the session leaves unset, until the last context using them exits."""
    with _lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in submission order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
