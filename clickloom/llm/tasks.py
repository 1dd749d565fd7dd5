"""Helpers for distributing work to Spark tasks in chunks of bounded size."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import clickloom
from clickloom.operators.skew import Lookup
from clickloom.session import tuned
from clickloom.sources.files import Folder
from clickloom.sources.scratch import materialize, shared_root

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

# NumPy needs about twenty times as much memory as the text it processes at once.
SLICE_BYTES = 2**20
# Blocks are never made smaller than this just to increase parallelism.
MIN_BLOCK_BYTES = 2**19

# Spark's default batches hold thousands of rows, which for text takes hundreds of megabytes per task.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Once a step's result is on shared storage, nothing will read its shuffle files again.
_STORE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_shipped_to: set[str] = set()
_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship this library to the executors and apply any TEXT_SETTINGS that the session has not set.

    The settings are not restored, because DataFrames are evaluated lazily. They do not affect results.
    """
    for key, value in TEXT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    sc = spark.sparkContext
    package_dir = Path(clickloom.__file__).parent
    with _lock:
        # If the library was imported from an archive, it was already shipped with --py-files.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        archive_name = f"clickloom-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        shared_dir = Folder(spark, shared_root(spark))
        shared_dir.create_file(archive_name, buffer.getvalue())
        sc.addPyFile((shared_dir / archive_name).path)
        _shipped_to.add(sc.applicationId)


def store(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage, clean up its shuffle files, and read it back."""
    with tuned(df.sparkSession, _STORE_SETTINGS):
        return materialize(df, label, partition_by)


def lookup(df: DataFrame, *keys: str) -> Lookup:
    """Materialize `df` as a lookup table for skew-tolerant joins. Null keys never match."""
    with tuned(df.sparkSession, _STORE_SETTINGS):
        return Lookup(df, keys, nulls_match=False)


def utf8(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return df.select(F.sum(octet_length("text"))).first()[0] or 0


def block_count(total_bytes: int, block_bytes: int, tasks: int) -> int:
    """Return the number of blocks needed to average at most `block_bytes` each and keep `tasks` tasks busy."""
    return max(
        ceil(total_bytes / block_bytes), min(tasks, total_bytes // MIN_BLOCK_BYTES), 1
    )


def assign_block(num_blocks: int, *keys: Column | str) -> Column:
    """Assign each row to a block by hashing `keys`: pseudo-random, but deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(num_blocks))


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Split batches at row boundaries into non-empty slices of about SLICE_BYTES."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, batch.num_rows, rows_per_slice)
        )


def add_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    func: Callable[[pa.Array], Sequence[Any]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `schema` to `df`, computed by applying `func` to each slice of `source`.

    Existing columns with the same names are replaced. Columns in `drop` are not sent to Python workers.
    """
    prepare_session(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    source_col = temp_column_name()
    input_df = df.withColumn(source_col, source).drop(*added_schema.names, *drop)
    output_schema = StructType([*input_df.drop(source_col).schema, *added_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            new_columns = (
                pa.array(values, arrow_type)
                for values, arrow_type in zip(
                    func(batch[source_col]), arrow_types, strict=True
                )
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *new_columns], names=output_schema.names
            )

    return input_df.mapInArrow(append_columns, output_schema)
