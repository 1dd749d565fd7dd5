"""Streaming ingestion of the event export, as an alternative to the daily batch load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.dates import day_number
from clickloom.functions.measures import count_visitors
from clickloom.operators.events import (
    NESTED_IDENTITY,
    PACKED_IDENTITY,
    deliveries,
    unpack_identity,
)
from clickloom.operators.flatten import flatten_events
from clickloom.operators.skew import null_safe_join
from clickloom.schemas import FLAT_EVENTS, RAW_EVENTS, SHARD, TIMESTAMP
from clickloom.session import DAY_FOLDER_SETTINGS, tuned
from clickloom.sources.files import text_partition
from clickloom.sources.scratch import materialize
from clickloom.sources.tables import CommitMetadata, Output
from clickloom.streaming.feeds import replay_input
from clickloom.streaming.sinks import get_checkpoint_path, foreach_batch_idempotent


def stream_flatten_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten export files as they arrive and return the flat table's counts per shard and parameter key."""
    with tuned(spark, DAY_FOLDER_SETTINGS):
        output = replay_input(
            spark, data_dir, "raw_events", RAW_EVENTS.names, keep_flat_table
        )
    flat_df = spark.read.schema(FLAT_EVENTS).parquet(f"{output.root}/flat")
    return flat_df.groupBy(text_partition(SHARD).alias(SHARD), "event_params_key").agg(
        count("*").alias("flat_rows"),
        count("event_params_value_string_value").alias("string_values"),
        count("event_params_value_int_value").alias("int_values"),
        count_visitors().alias("visitors"),
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, regardless of how often or how late an event is redelivered."""
    output = replay_input(
        spark, data_dir, "raw_events", NESTED_IDENTITY, keep_distinct_events
    )
    return output.table("events").read().drop("day")


def keep_flat_table(raw: DataFrame, output: Output) -> DataStreamWriter:
    """Append the flattened rows to `flat`, partitioned by shard.

    Spark's file sink guarantees exactly-once results for readers that load `flat` from its root. Each batch is
    rebalanced into evenly sized partitions with few shards each, so a stream started with DAY_FOLDER_SETTINGS
    can write them without a sort.
    """
    path = f"{output.root}/flat"
    writer = (
        flatten_events(raw.hint("rebalance", SHARD))
        .writeStream.format("parquet")
        .partitionBy(SHARD)
    )
    return writer.options(path=path, checkpointLocation=get_checkpoint_path(path))


def keep_distinct_events(raw: DataFrame, output: Output) -> DataStreamWriter:
    """Append events that are not already in the `events` table.

    A redelivered event has the same timestamp as the original, so only the batch's time range is scanned.
    """
    events_table = output.table("events", "day")

    def append_new_events(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        incoming_df = batch_df.distinct()
        if events_table.exists():
            incoming_df = materialize(incoming_df, "arrived")
            days, min_ts, max_ts = incoming_df.agg(
                collect_set("day"), F.min(TIMESTAMP), F.max(TIMESTAMP)
            ).first()
            existing_df = deliveries(
                events_table.read(days).filter(col(TIMESTAMP).between(min_ts, max_ts))
            )
            incoming_df = null_safe_join(
                incoming_df, existing_df, PACKED_IDENTITY, "left_anti"
            )
        events_table.append(unpack_identity(incoming_df), metadata)

    return foreach_batch_idempotent(
        deliveries(raw).withColumn("day", day_number(TIMESTAMP)),
        events_table,
        append_new_events,
    )
