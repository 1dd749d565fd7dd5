"""Streaming sinks that apply each micro-batch to a table exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickloom.sources.scratch import materialize, scratch_scope
from clickloom.sources.shards import distinct_days
from clickloom.sources.tables import CommitMetadata, VersionedTable, get_history_path


def get_checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location for the stream that writes to a table."""
    return f"{get_history_path(table_path)}/checkpoint"


def foreach_batch_idempotent(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, CommitMetadata], None],
    then: Callable[[], object] = lambda: None,
) -> DataStreamWriter:
    """Return a writer that calls `write_batch(batch_df, metadata)` for each batch not yet committed to `table`.

    `write_batch` must commit to `table` with the given metadata. Spark replays the last batch after a
    failure, and the batch id in the commit metadata shows whether it was already applied. `then` refreshes
    downstream tables and runs even when the write is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            if batch_id > table.note("batch", -1):
                write_batch(batch_df, {"batch": batch_id})
            then()

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", get_checkpoint_path(table.folder.path)
    )


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A partitioned table of running aggregates (sum, min, max), keyed by all columns not listed in `merges`."""

    table: VersionedTable
    merges: Mapping[str, Callable[[str], Column]]

    def add(self, df: DataFrame, metadata: CommitMetadata) -> None:
        """Merge `df`, which must have the table's columns, into the aggregates. Rewrites only affected partitions."""
        if not self.table.exists():
            self.table.overwrite(self._combine(df), metadata)
            return
        updates_df = materialize(self._combine(df), "changes")
        affected_partitions = distinct_days(updates_df, self.table.partition_by)
        self.table.replace_partitions(
            self._combine(self.table.read(affected_partitions).unionByName(updates_df)),
            affected_partitions,
            metadata,
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        key_cols = [name for name in df.columns if name not in self.merges]
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merges.items())
        )
