"""Locate tokenizer files and broadcast them to the executors."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import SparkSession

Built = TypeVar("Built")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 128 * 2**20

# A Python worker releases a broadcast when it runs a task that does not use it, which also evicts its entry here.
_worker_cache: WeakKeyDictionary = WeakKeyDictionary()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def make_worker_loader(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast the file and return a task-side loader that applies `build` to it and caches the result per worker.

    The file only needs to exist on the machine that submits the job.
    """
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return partial(
        _get_or_build, spark.sparkContext.broadcast(Path(path).read_bytes()), build
    )


def _get_or_build(file: Broadcast, build: Callable[[bytes], Built]) -> Built:
    if file not in _worker_cache:
        _worker_cache[file] = build(file.value)
    return _worker_cache[file]
