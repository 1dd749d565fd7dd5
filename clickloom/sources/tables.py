"""Parquet table abstractions for job outputs.

Ingested data goes to a `ShardPartitionedTable`, whose daily partitions are overwritten or appended to.
Derived tables use `VersionedTable`, because they are rewritten from their own contents and Spark's
overwrite mode would delete the old table before the new one exists.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from clickloom.schemas import FLAT_EVENTS, SHARD, check_schema, in_order
from clickloom.session import COMPACT_WRITE_SETTINGS, DAY_FOLDER_SETTINGS, tuned
from clickloom.sources.files import Folder, partition_value, text_partition
from clickloom.sources.scratch import new_scratch_path

CommitMetadata = dict[str, Any]


class ShardPartitionedTable:
    """A plain Parquet table partitioned by shard. A shard counts as loaded once its partition directory exists."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = FLAT_EVENTS
    ) -> None:
        self.folder = Folder(spark, path)
        self.schema = schema

    def days(self) -> list[str]:
        """Return the sorted shard days in the table."""
        return sorted(map(partition_value, self.folder.partition_names(SHARD)))

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given shards. Columns missing from a file are read as null."""
        names = [
            name
            for name in self.folder.partition_names(SHARD)
            if days is None or partition_value(name) in days
        ]
        return _read_partitions(self.folder, names, self.schema, SHARD)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite or create the partition for each shard in `df`, leaving other partitions unchanged.

        Files are staged first and each partition is moved in as a whole, so a failed write loads nothing.
        """
        _write_partitions(self._widened(df), self.folder, SHARD, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows to their shard partitions. Not idempotent: appending twice creates duplicates."""
        _write_partitions(self._widened(df), self.folder, SHARD, "append")

    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint per shard that changes whenever the shard's files change."""
        return {
            partition_value(name): (self.folder / name).signature()
            for name in self.folder.partition_names(SHARD)
        }

    def _widened(self, df: DataFrame) -> DataFrame:
        # Match columns by name and fill missing ones with typed nulls.
        check_schema(df.schema, self.schema)
        missing_cols = set(self.schema.names).difference(df.columns)
        null_cols = {
            name: lit(None).cast(self.schema[name].dataType) for name in missing_cols
        }
        return in_order(df.withColumns(null_cols), self.schema.names)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot and its commit metadata (`notes`).

    `folders` has a `write_id/partition` entry for each write that contributed to a partition. `write` is this
    version's write ID, and `replaced` lists the partitions it overwrote, or is None for a full overwrite.
    """

    number: int
    schema: dict[str, Any]
    folders: list[str]
    fingerprints: dict[str, str]
    notes: dict[str, Any]
    write: str = ""
    replaced: list[str] | None = None


_UNPUBLISHED = Version(0, {}, [], {}, {})


def get_history_path(table_path: str) -> str:
    """Return the hidden sibling directory that holds a table's version files, staged writes and replaced data."""
    parent, separator, name = str(table_path).rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.history"


class VersionedTable:
    """A versioned table stored as plain Parquet, readable by any tool and left unchanged by a failed write.

    Data is first staged next to the table. A small version file then commits the change, and directories are
    renamed into place. If the renames are interrupted, they are completed the next time the table is opened.
    Replaced data is archived rather than deleted. Metadata is committed atomically with the data, so a job
    can tell exactly whether an input has been applied. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        history = Folder(spark, get_history_path(path))
        self._versions = history / "versions"
        self._staged = history / "staged"
        self._retired = history / "retired"
        self._last_read = _UNPUBLISHED
        self._own_writes: set[str] = set()
        self._own_retirements: list[Folder] = []

    def current(self) -> Version:
        """Return the latest version, completing any pending renames. Its number is 0 before the first commit."""
        number = self._last_read.number or self._versions.count()
        while (self._versions / _version_file(number + 1)).exists():
            number += 1
        if number != self._last_read.number:
            version = Version(
                **json.loads(self._versions.read_text(_version_file(number)))
            )
            self._move_into_place(version)
            self._last_read = version
        return self._last_read

    def exists(self) -> bool:
        return self.current().number > 0

    def note(self, key: str, default: Any = None) -> Any:
        """Return the current commit metadata value for `key`."""
        return self.current().notes.get(key, default)

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(set(map(partition_value, self.current().folders)))

    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint per partition that changes whenever downstream tables need a refresh."""
        return self.current().fingerprints

    def superseded(self) -> list[str]:
        """List the directories of replaced data and failed writes. They are safe to delete while no job is running."""
        self.current()
        folders = (
            parent / name
            for parent in (self._retired, self._staged)
            for name in parent.names()
        )
        return [folder.path for folder in folders if folder.count()]

    def remove_own_superseded(self) -> None:
        """Delete superseded data that this instance both wrote and archived. Data from other runs is retained."""
        while self._own_retirements:
            self._own_retirements.pop().remove()

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read all or only the given partitions. The result is valid until one of them is overwritten."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(
                f"no table has been published in {self.folder.path}"
            )
        names = _partition_names(
            version.folders
            if partitions is None
            else _get_partition_folders(version, partitions)
        )
        return _read_partitions(
            self.folder, names, StructType.fromJson(version.schema), self.partition_by
        )

    def overwrite(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole table with `df`, discarding the previous commit metadata.

        Set `arranged` to skip the shuffle if `df` is already clustered by the partition column.
        """
        self.stage(df if arranged else self.arrange(df), None, metadata)()

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append `df` to the table as a new version."""
        self.stage(self.arrange(df), [], metadata)()

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Any],
        metadata: CommitMetadata | None = None,
        *,
        arranged: bool = False,
        quiet: Iterable[Any] = (),
    ) -> None:
        """Overwrite the given partitions with `df`, dropping any that receive no rows.

        Set `arranged` to skip the shuffle if `df` is still partitioned as it was read from this table.
        Partitions in `quiet` keep their fingerprints; use it for changes that do not affect downstream tables.
        """
        self.stage(df if arranged else self.arrange(df), partitions, metadata, quiet)()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to produce few, evenly sized files. Skewed partitions are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def stage(
        self,
        df: DataFrame,
        replacing: Iterable[Any] | None,
        metadata: CommitMetadata | None = None,
        quiet: Iterable[Any] = (),
    ) -> Callable[[], None]:
        """Stage an already clustered `df` to overwrite the partitions in `replacing`, or the whole table if None.

        Nothing changes until the returned commit function is called, so several tables can be published together.
        """
        base = self.current()
        write_id = f"{base.number + 1}-{uuid.uuid4().hex}"
        removed = (
            base.folders
            if replacing is None
            else _get_partition_folders(base, replacing)
        )
        retained = sorted(set(base.folders).difference(removed))
        added = self._write(df, write_id, is_whole=not retained)
        folders = retained + added
        changed = set(map(partition_value, added)).difference(map(str, quiet))
        unchanged = {
            value: fingerprint
            for value, fingerprint in base.fingerprints.items()
            if value not in changed
        }
        fingerprints = {
            value: unchanged.get(value, write_id)
            for value in map(partition_value, folders)
        }
        new_metadata = ({} if replacing is None else base.notes) | (metadata or {})
        replaced = _partition_names(removed) if retained else None
        version = Version(
            base.number + 1,
            df.schema.jsonValue(),
            folders,
            fingerprints,
            new_metadata,
            write_id,
            replaced,
        )

        def commit() -> None:
            self._versions.create_file(
                _version_file(version.number), json.dumps(asdict(version)).encode()
            )
            self.current()
            if removed and self._own_writes.issuperset(
                folder.partition("/")[0] for folder in removed
            ):
                self._own_retirements.append(self._retired / write_id)
            self._own_writes.add(write_id)

        return commit

    def _write(self, df: DataFrame, write_id: str, is_whole: bool) -> list[str]:
        target = self._staged / write_id
        if not self.partition_by:
            with tuned(df.sparkSession, COMPACT_WRITE_SETTINGS):
                df.write.parquet(target.path)
            return [write_id]
        _write_partitions(df, target, self.partition_by, "error")
        names = target.partition_names(self.partition_by)
        if is_whole and not names:
            # Other tools need at least one file to infer the schema of an empty table.
            df.sparkSession.read.schema(df.schema).parquet().write.parquet(
                target.path, "append"
            )
        return [f"{write_id}/{name}" for name in names]

    def _move_into_place(self, version: Version) -> None:
        """Complete any pending renames for a committed version."""
        staging_dir = self._staged / version.write
        archive_dir = self._retired / version.write
        if version.replaced is None:
            if staging_dir.exists():
                if self.folder.exists():
                    self.folder.move_to(archive_dir)
                staging_dir.move_to(self.folder)
            return
        to_publish = set(staging_dir.names())
        published = set(_partition_names(version.folders)) - to_publish
        to_archive = set(version.replaced) - published
        for name in sorted(to_publish | to_archive):
            if name in to_archive and (self.folder / name).exists():
                (self.folder / name).move_to(archive_dir / name)
            if name in to_publish:
                (staging_dir / name).merge_into(self.folder / name)


class Output:
    """The root directory for a job's output tables. Defaults to a new directory in the application's scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", partition_by)

    def shards(
        self, name: str, schema: StructType = FLAT_EVENTS
    ) -> ShardPartitionedTable:
        return ShardPartitionedTable(self.spark, f"{self.root}/{name}", schema)

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name, partition_by)
        table.overwrite(df)
        return table.read()


def refresh(
    target: VersionedTable,
    source: VersionedTable,
    build: Callable[[DataFrame], DataFrame],
) -> bool:
    """Refresh `target` from `build(source)` and return whether anything was written.

    A partitioned target is refreshed incrementally: only partitions whose source changed since the last
    refresh are rebuilt. Each must therefore depend only on the source partition with the same value.
    """
    current = source.fingerprints()
    previous = target.note("source")
    if current == previous:
        return False
    if previous is None or not target.partition_by:
        target.overwrite(build(source.read()), {"source": current})
    else:
        changed = [
            value
            for value in current.keys() | previous.keys()
            if current.get(value) != previous.get(value)
        ]
        target.replace_partitions(
            build(source.read(changed)), changed, {"source": current}
        )
    return True


def _version_file(number: int) -> str:
    return f"{number:010}.json"


def _partition_names(folders: Iterable[str]) -> list[str]:
    return sorted({folder.partition("/")[2] for folder in folders})


def _get_partition_folders(version: Version, partitions: Iterable[Any]) -> list[str]:
    requested_values = set(map(str, partitions))
    return [
        folder
        for folder in version.folders
        if partition_value(folder) in requested_values
    ]


def _write_partitions(
    df: DataFrame, root: Folder, partition_by: str, mode: str
) -> None:
    with tuned(df.sparkSession, DAY_FOLDER_SETTINGS):
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            root.path, mode, partition_by
        )


def _read_partitions(
    root: Folder, folders: list[str], schema: StructType, partition_by: str | None
) -> DataFrame:
    reader = root.spark.read.schema(schema)
    if not folders:
        return reader.parquet()
    with tuned(root.spark, DAY_FOLDER_SETTINGS):
        df = reader.option("basePath", root.path).parquet(
            *(f"{root.path}/{folder}" for folder in folders)
        )
    if partition_by and schema[partition_by].dataType == StringType():
        df = df.withColumn(partition_by, text_partition(partition_by))
    return in_order(df, schema.names)
