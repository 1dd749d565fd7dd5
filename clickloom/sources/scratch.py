"""Scratch space for intermediate results, kept on shared storage to survive executor loss.

Each application writes to its own new directory under `spark.checkpoint.dir`.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}

_app_scratch_dirs: dict[str, str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return _local_root().name
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _app_scratch_dirs:
            _app_scratch_dirs[app_id] = (
                f"{shared_root(spark)}/clickloom-{uuid.uuid4().hex}"
            )
        return (
            f"{_scope.get() or _app_scratch_dirs[app_id]}/{prefix}-{uuid.uuid4().hex}"
        )


def materialize(
    df: DataFrame, prefix: str = "rows", partition_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    This truncates the lineage, avoids recomputation across consumers and gives the optimizer accurate size statistics.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix), partition_by)


def materialize_with_size(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its size in bytes.

    Compression and dictionary encoding are disabled so that the file size reflects the raw data size.
    """
    scratch_dir = Folder(df.sparkSession, new_scratch_path(df.sparkSession, prefix))
    materialized_df = _write_and_read(
        df, scratch_dir.path, **_UNCOMPRESSED_PARQUET_OPTIONS
    )
    return materialized_df, scratch_dir.size()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Folder]:
    """Redirect scratch writes within the context to a new directory that is deleted on exit."""
    scope_dir = Folder(spark, new_scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.path)
    try:
        yield scope_dir
    finally:
        _scope.reset(token)
        scope_dir.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. DataFrames that read from it become invalid."""
    with _lock:
        path = _app_scratch_dirs.pop(spark.sparkContext.applicationId, None)
    if path:
        Folder(spark, path).remove()


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clickloom-", ignore_cleanup_errors=True)
